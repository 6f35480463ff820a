"""Ingest and validation jobs over the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.functions.scores import parse_score
from riskpath.operators import cleaning
from riskpath.operators.quality import quarantine, rule_counts
from riskpath.sources.csv import bad_records, cell_report, read_csv
from riskpath.sources.tables import SCHEMAS, TABLE_NAMES, load_tables, table_path
from riskpath.sources.workspace import Workspace


def ingest_raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the seven extracts with declared schemas and write them as typed tables.

    Nothing is dropped, deduplicated or repaired; ``student_assessment`` gains ``score_value``
    (the parsed score) beside the raw text. Tables are replaced on every run, never appended, so
    a rerun after a stop leaves the same tables. Returns rows read and written per table.
    """
    ws = Workspace(spark, tables_dir, "ingest_raw_extracts")
    tables = load_tables(spark, tables_dir)
    counts = []
    for name in TABLE_NAMES:
        df = tables.get(name)
        if name == "student_assessment":
            df = df.withColumn("score_value", parse_score("score"))
        written = ws.write(df, f"typed/{name}")
        counts.append((name, tables.get(name).count(), written.count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def csv_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read CSV extracts with declared types and report, per table and column, the cells that were
    filled, null, of a wrong type or missing.

    Writes the typed tables (``typed/<table>``), which keep every record, and the records with a bad cell
    as text (``quarantine``, partitioned by table).
    """
    ws = Workspace(spark, tables_dir, "csv_reading_report")
    reports, bad = [], []
    for name in TABLE_NAMES:
        path, table = table_path(tables_dir, name, "csv"), F.lit(name).alias("table_name")
        ws.write(read_csv(spark, path, SCHEMAS[name]), f"typed/{name}")
        reports.append(cell_report(spark, path, SCHEMAS[name]).select(table, "*"))
        bad.append(bad_records(spark, path, SCHEMAS[name]).select(table, "*"))
    ws.write(reduce(DataFrame.unionByName, bad), "quarantine", partition_by=["table_name"])
    return ws.write(reduce(DataFrame.unionByName, reports), "report")


def validate_raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the extracts against referential and format rules, write the failing rows to a
    quarantine table (partitioned by table and rule) and report failing rows per rule."""
    ws = Workspace(spark, tables_dir, "validate_raw_extracts")
    q = ws.write(quarantine(load_tables(spark, tables_dir)), "quarantine", partition_by=["table_name", "rule"])
    return rule_counts(q.select("table_name", "rule", "record", F.col("copies")))


def clean_raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop re-delivered rows, keep only the latest re-mark and unify region spellings.

    Writes the cleaned tables (``clean/<table>``) and the removed rows with their reason
    (``removed/<table>``), and reports the rows of each table.
    """
    ws = Workspace(spark, tables_dir, "clean_raw_extracts")
    tables = load_tables(spark, tables_dir)
    reports = []
    for name in ("student_info", "student_vle", "student_assessment"):
        judged = ws.write(cleaning.judge(tables.get(name)), f"judged/{name}")
        ws.write(cleaning.cleaned(judged), f"clean/{name}")
        ws.write(cleaning.removed(judged), f"removed/{name}")
        reports.append(cleaning.cleaning_counts(judged).select(F.lit(name).alias("table_name"), "*"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
