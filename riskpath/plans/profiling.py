"""Profiling jobs: summary statistics, histograms, frequency tables and the feature description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.functions.scores import parse_score
from riskpath.operators import profile as prof
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.sources.tables import TABLE_NAMES, load_tables

PROFILE_GROUP = ["table_name", "column_name"]

# The six histograms of the profiling notebook: (table, column, bins).
HISTOGRAMS = [
    ("student_registration", "date_registration", 30),
    ("assessments", "date", 30),
    ("courses", "module_presentation_length", 30),
    ("student_info", "studied_credits", 40),
    ("student_assessment", "date_submitted", 30),
    ("student_assessment", "score", 50),
]

# The frequency tables of the profiling notebook: (table, columns).
VALUE_COUNTS = [
    ("vle", ["activity_type"]),
    ("student_info", ["num_of_prev_attempts", "gender", "region", "highest_education", "final_result"]),
]


def _raw_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    parts = []
    for name in TABLE_NAMES:
        df = tables.get(name)
        extra = {"score": parse_score("score")} if name == "student_assessment" else None
        parts.append(prof.to_long(df, name, extra=extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column of the extracts
    (ids included, score parsed from text)."""
    return prof.numeric_summary(_raw_long(spark, tables_dir), PROFILE_GROUP)


def numeric_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six equal-width histograms of the profiling notebook, as bin tables."""
    tables = load_tables(spark, tables_dir)
    parts = []
    for table, column, _ in HISTOGRAMS:
        df = tables.get(table)
        expr = parse_score(column) if (table, column) == ("student_assessment", "score") else F.col(column)
        parts.append(prof.to_long(df, table, columns=[], extra={column: expr}))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    bins = F.lit(None).cast("int")
    for table, column, n in HISTOGRAMS:
        bins = F.when((F.col("table_name") == table) & (F.col("column_name") == column), F.lit(n)).otherwise(bins)
    return prof.histogram(long, PROFILE_GROUP, bins)


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency tables of the six charted categorical columns, most frequent first."""
    tables = load_tables(spark, tables_dir)
    out = None
    for table, columns in VALUE_COUNTS:
        vc = prof.value_counts(tables.get(table), table, columns)
        out = vc if out is None else out.unionByName(vc)
    return out


def describe_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe every column of the enrolment feature table: numeric statistics for numbers,
    distinct count, top value and frequency for text."""
    extended = FeaturePipeline(spark, tables_dir, "describe_feature_table").extended
    numeric = [c for c, t in extended.dtypes if t in ("int", "bigint", "double")]
    text = [c for c, t in extended.dtypes if t == "string"]
    nums = prof.numeric_summary(prof.to_long(extended, "extended", numeric), PROFILE_GROUP).drop("table_name")
    nums = nums.select(
        "column_name", "count",
        F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )
    texts = prof.text_summary(extended, text).select(
        "column_name", "count", "unique", "top", "freq",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
    )
    return nums.unionByName(texts)


def _numeric_columns_by_table() -> list[tuple[str, str, str]]:
    """(table, column, SQL value expression) for every numeric column, plus the parsed score."""
    from riskpath.sources.tables import SCHEMAS

    out = []
    for name in TABLE_NAMES:
        for f in SCHEMAS[name].fields:
            if f.dataType.simpleString() in ("int", "bigint", "double"):
                out.append((name, f.name, f"CAST({f.name} AS DOUBLE)"))
        if name == "student_assessment":
            out.append((name, "score", "CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+(\\.[0-9]+)?') "
                                       "THEN CAST(trim(score) AS DOUBLE) END"))
    return out


# Reference SQL (DuckDB) for the profile of the raw tables.
PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(v) AS count, AVG(v) AS mean, "
    f"STDDEV_SAMP(v) AS std, MIN(v) AS min, QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, "
    f"QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max FROM (SELECT {e} AS v FROM {t})"
    for t, c, e in _numeric_columns_by_table()
)

# Reference SQL (DuckDB) for the six histograms.
NUMERIC_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, b.bin,
       lo + (b.bin - 1) * (hi - lo) / {n} AS lower,
       CASE WHEN b.bin = {n} THEN hi ELSE lo + b.bin * (hi - lo) / {n} END AS upper,
       (SELECT COUNT(*) FROM ({src}) x WHERE x.v IS NOT NULL AND
          least(CAST(floor((x.v - lo) * {n} / (hi - lo)) AS BIGINT) + 1, {n}) = b.bin) AS count
FROM (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
             CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi FROM ({src})) m,
     (SELECT range AS bin FROM range(1, {n} + 1)) b"""
    for t, c, n, src in [
        (t, c, n, f"SELECT " + (
            "CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(score) AS DOUBLE) END"
            if (t, c) == ("student_assessment", "score") else f"CAST({c} AS DOUBLE)") + f" AS v FROM {t}")
        for t, c, n in HISTOGRAMS
    ]
)

# Reference SQL (DuckDB) for the frequency tables.
CATEGORY_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, value, count,
       CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM (SELECT CAST({c} AS VARCHAR) AS value, COUNT(*) AS count FROM {t} WHERE {c} IS NOT NULL GROUP BY 1)"""
    for t, cols in VALUE_COUNTS for c in cols
)
