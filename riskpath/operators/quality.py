"""Data-quality rules over the raw extracts, with a quarantine of the failing rows.

Each rule yields the failing rows of one table as ``(table_name, rule, record, copies)``: the row
as JSON text and how many source rows it stands for. Referential rules are anti-joins (the fixed
course tables broadcast behind a size check, enrolment keys shuffled on the key); the repeat rule
is a group-by over all columns, reporting each repeated row once with its extra copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpath.functions.joins import sized_broadcast
from riskpath.functions.scores import is_junk_score
from riskpath.sources.tables import ENROLMENT, PRESENTATION, RawTables

QUARANTINE_COLUMNS = ["table_name", "rule", "record", "copies"]

# The rules, in report order: (table, rule).
RULES = [
    ("student_assessment", "score_not_numeric"),
    ("student_assessment", "unknown_assessment"),
    ("student_assessment", "repeated_row"),
    ("student_vle", "unknown_site"),
    ("student_vle", "unknown_enrolment"),
    ("student_vle", "repeated_row"),
    ("student_registration", "unknown_enrolment"),
    ("student_info", "missing_registration"),
    ("student_info", "repeated_row"),
]


def _tag(df: DataFrame, table: str, rule: str, copies: F.Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "_copies"])).alias("record"),
        (copies if copies is not None else F.lit(1)).cast("bigint").alias("copies"),
    )


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return _tag(counted, table, "repeated_row", F.col("_copies") - 1)


def quarantine(t: RawTables) -> DataFrame:
    """All failing rows of the nine rules."""
    sa, sv, sr, si = t.student_assessment, t.student_vle, t.student_registration, t.student_info
    # The enrolment key set is far smaller than the click log: broadcast it when it fits, so the
    # log is not shuffled for the anti-join.
    enrolments = sized_broadcast(si.select(*ENROLMENT).distinct())
    parts = [
        _tag(sa.where(is_junk_score("score")), "student_assessment", "score_not_numeric"),
        _tag(sa.join(sized_broadcast(t.assessments.select("id_assessment").distinct()), "id_assessment", "left_anti"),
             "student_assessment", "unknown_assessment"),
        repeated_rows(sa, "student_assessment"),
        _tag(sv.join(sized_broadcast(t.vle.select(*PRESENTATION, "id_site").distinct()),
                     [*PRESENTATION, "id_site"], "left_anti"), "student_vle", "unknown_site"),
        _tag(sv.join(enrolments, ENROLMENT, "left_anti"), "student_vle", "unknown_enrolment"),
        repeated_rows(sv, "student_vle"),
        _tag(sr.join(enrolments, ENROLMENT, "left_anti"), "student_registration", "unknown_enrolment"),
        _tag(enrolments.join(sr.select(*ENROLMENT).distinct(), ENROLMENT, "left_anti"),
             "student_info", "missing_registration"),
        repeated_rows(si, "student_info"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """Failing source rows per rule; every rule present, 0 when none fail."""
    counts = quarantined.groupBy("table_name", "rule").agg(F.sum("copies").alias("bad_rows"))
    spark = quarantined.sparkSession
    rules = spark.createDataFrame(RULES, "table_name string, rule string")
    return rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")
    )


# Reference SQL (DuckDB) for the rule counts.
VALIDATE_RAW_EXTRACTS_SQL = """
SELECT 'student_assessment' AS table_name, 'score_not_numeric' AS rule, COUNT(*) AS bad_rows
FROM student_assessment WHERE score IS NOT NULL AND trim(score) NOT IN ('', '?')
  AND NOT regexp_full_match(trim(score), '[+-]?[0-9]+(\\.[0-9]+)?')
UNION ALL SELECT 'student_assessment', 'unknown_assessment', COUNT(*) FROM student_assessment
  WHERE id_assessment NOT IN (SELECT id_assessment FROM assessments)
UNION ALL SELECT 'student_assessment', 'repeated_row',
  (SELECT COUNT(*) FROM student_assessment) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM student_assessment))
UNION ALL SELECT 'student_vle', 'unknown_site', COUNT(*) FROM student_vle v WHERE NOT EXISTS (
  SELECT 1 FROM vle s WHERE s.code_module = v.code_module AND s.code_presentation = v.code_presentation
    AND s.id_site = v.id_site)
UNION ALL SELECT 'student_vle', 'unknown_enrolment', COUNT(*) FROM student_vle v WHERE NOT EXISTS (
  SELECT 1 FROM student_info i WHERE i.code_module = v.code_module AND i.code_presentation = v.code_presentation
    AND i.id_student = v.id_student)
UNION ALL SELECT 'student_vle', 'repeated_row',
  (SELECT COUNT(*) FROM student_vle) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM student_vle))
UNION ALL SELECT 'student_registration', 'unknown_enrolment', COUNT(*) FROM student_registration r WHERE NOT EXISTS (
  SELECT 1 FROM student_info i WHERE i.code_module = r.code_module AND i.code_presentation = r.code_presentation
    AND i.id_student = r.id_student)
UNION ALL SELECT 'student_info', 'missing_registration', COUNT(*) FROM (
  SELECT DISTINCT code_module, code_presentation, id_student FROM student_info) i WHERE NOT EXISTS (
  SELECT 1 FROM student_registration r WHERE i.code_module = r.code_module
    AND i.code_presentation = r.code_presentation AND i.id_student = r.id_student)
UNION ALL SELECT 'student_info', 'repeated_row',
  (SELECT COUNT(*) FROM student_info) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM student_info))
"""
