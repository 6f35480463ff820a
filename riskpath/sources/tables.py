"""Declared schemas and readers for the seven raw extracts.

Types are declared, never inferred, so a change in an upstream export fails loudly instead of
silently changing a column's type. Days are integers counted from the presentation start (day 0)
and can be negative. ``score`` arrives as raw text and is parsed by
``riskpath.functions.scores.parse_score``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskpath.sources.csv import read_csv
from riskpath.sources.workspace import path_exists

# Enrolment key and course-presentation key.
ENROLMENT = ["code_module", "code_presentation", "id_student"]
PRESENTATION = ["code_module", "code_presentation"]

SCHEMAS: dict[str, T.StructType] = {
    "courses": T.StructType([
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("module_presentation_length", T.IntegerType()),
    ]),
    "vle": T.StructType([
        T.StructField("id_site", T.LongType()),
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("week_from", T.IntegerType()),
        T.StructField("week_to", T.IntegerType()),
    ]),
    "assessments": T.StructType([
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_assessment", T.LongType()),
        T.StructField("assessment_type", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "student_info": T.StructType([
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("highest_education", T.StringType()),
        T.StructField("imd_band", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("num_of_prev_attempts", T.IntegerType()),
        T.StructField("studied_credits", T.IntegerType()),
        T.StructField("disability", T.StringType()),
        T.StructField("final_result", T.StringType()),
    ]),
    "student_registration": T.StructType([
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("date_registration", T.IntegerType()),
        T.StructField("date_unregistration", T.IntegerType()),
    ]),
    "student_vle": T.StructType([
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("id_site", T.LongType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("sum_click", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "student_assessment": T.StructType([
        T.StructField("id_assessment", T.LongType()),
        T.StructField("id_student", T.LongType()),
        T.StructField("date_submitted", T.IntegerType()),
        T.StructField("is_banked", T.IntegerType()),
        T.StructField("score", T.StringType()),
    ]),
}

TABLE_NAMES = list(SCHEMAS)

# Tables whose size is fixed by the course catalogue (they do not grow with enrolments); they are
# the only ones the library broadcasts, and only behind a row-count check.
DIMENSION_TABLES = ("courses", "vle", "assessments")


def table_path(tables_dir: str, name: str, form: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{form}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema: ``<name>.parquet``, or ``<name>.csv`` if there is only that."""
    path, text = table_path(tables_dir, name), table_path(tables_dir, name, "csv")
    if not path_exists(spark, path) and path_exists(spark, text):
        return read_csv(spark, text, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The seven extracts as lazily read DataFrames."""

    courses: DataFrame
    vle: DataFrame
    assessments: DataFrame
    student_info: DataFrame
    student_registration: DataFrame
    student_vle: DataFrame
    student_assessment: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(**{name: read_table(spark, tables_dir, name) for name in TABLE_NAMES})


def load_csv_tables(spark: SparkSession, csv_dir: str) -> RawTables:
    """The seven extracts from ``<csv_dir>/<table>.csv`` (files or folders of files), even where the
    folder has Parquet files as well."""
    return RawTables(**{name: read_csv(spark, table_path(csv_dir, name, "csv"), SCHEMAS[name]) for name in TABLE_NAMES})
