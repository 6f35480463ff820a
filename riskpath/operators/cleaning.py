"""Repairs of the raw extracts: re-delivered rows, superseded marks and region spellings.

``judged`` tables hold each distinct row once, with ``copies_`` (how often it was delivered),
``superseded_`` and ``region_`` (its unified spelling), so counts, cleaned rows and removed rows all
come from one pass over the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.joins import materialized_broadcast

MARK = ["id_assessment", "id_student"]


def judge(rows: DataFrame) -> DataFrame:
    """Distinct rows of an extract with what the repairs find about them."""
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies_"))
    superseded, region = F.lit(False), F.lit(None).cast("string")
    if {*MARK, "date_submitted"} <= set(rows.columns):
        latest = F.max("date_submitted").over(Window.partitionBy(*MARK))
        known = F.col(MARK[0]).isNotNull() & F.col(MARK[1]).isNotNull()
        superseded = F.coalesce(known & (F.col("date_submitted") < latest), F.lit(False))
    if "region" in rows.columns:
        place = F.lower(F.trim("region"))
        spellings = distinct.groupBy("region").agg(F.count("*").alias("n")).where("region is not null")
        usual = spellings.groupBy(place.alias("place_")).agg(F.min(F.struct(-F.col("n"), "region")).alias("best"))
        distinct = distinct.withColumn("place_", place).join(
            materialized_broadcast(usual.select("place_", F.col("best.region").alias("usual_"))), "place_", "left")
        region = F.col("usual_")
    return distinct.withColumn("superseded_", superseded).withColumn("region_", region).select(
        *rows.columns, "copies_", "superseded_", "region_")


def cleaned(judged: DataFrame) -> DataFrame:
    """The rows that stay, regions in their most frequent spelling."""
    kept = judged.where("not superseded_")
    if "region" in kept.columns:
        kept = kept.withColumn("region", F.coalesce("region_", "region"))
    return kept.drop("copies_", "superseded_", "region_")


def removed(judged: DataFrame) -> DataFrame:
    """Each removed row once per ``reason`` (repeat, superseded), with the ``rows`` removed."""
    reasons = F.array(F.struct(F.lit("repeat").alias("reason"), (F.col("copies_") - 1).alias("rows")),
                      F.struct(F.lit("superseded").alias("reason"), F.col("superseded_").cast("long").alias("rows")))
    return judged.withColumn("r_", F.explode(reasons)).where("r_.rows > 0").select(
        *judged.drop("copies_", "superseded_", "region_").columns, "r_.*")


def cleaning_counts(judged: DataFrame) -> DataFrame:
    """One row: rows read, removed for each reason, respelled and left."""
    respelled = F.lit(False)
    if "region" in judged.columns:
        respelled = ~F.col("superseded_") & (F.col("region") != F.col("region_"))
    none = F.lit(0).cast("long")
    return judged.agg(
        F.coalesce(F.sum("copies_"), none).alias("rows_in"),
        F.coalesce(F.sum(F.col("copies_") - 1), none).alias("repeats_removed"),
        F.count_if("superseded_").alias("superseded_removed"),
        F.count_if(respelled).alias("respelled"),
        F.count_if(~F.col("superseded_")).alias("rows_out"))


CLEAN_RAW_EXTRACTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM student_info),
n AS (SELECT region, lower(trim(region)) AS place, COUNT(*) AS n FROM i WHERE region IS NOT NULL GROUP BY ALL),
u AS (SELECT place, region AS usual FROM n QUALIFY row_number() OVER (PARTITION BY place ORDER BY n DESC, region) = 1),
v AS (SELECT DISTINCT * FROM student_vle),
a AS (SELECT DISTINCT * FROM student_assessment),
s AS (SELECT COUNT(*) AS n FROM a WHERE EXISTS (
        SELECT 1 FROM a b WHERE b.id_assessment = a.id_assessment AND b.id_student = a.id_student
                            AND b.date_submitted > a.date_submitted)),
c AS (
  SELECT 'student_info' AS table_name, (SELECT COUNT(*) FROM student_info) AS rows_in,
         (SELECT COUNT(*) FROM i) AS once, 0 AS superseded_removed,
         (SELECT COUNT(*) FROM i JOIN u ON lower(trim(i.region)) = u.place WHERE i.region <> u.usual) AS respelled
  UNION ALL SELECT 'student_vle', (SELECT COUNT(*) FROM student_vle), (SELECT COUNT(*) FROM v), 0, 0
  UNION ALL SELECT 'student_assessment', (SELECT COUNT(*) FROM student_assessment), (SELECT COUNT(*) FROM a),
                   (SELECT n FROM s), 0)
SELECT table_name, rows_in, rows_in - once AS repeats_removed, superseded_removed, respelled,
       once - superseded_removed AS rows_out
FROM c
"""
