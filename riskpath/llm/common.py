"""Helpers shared by the corpus operators: text rules, column expressions and written stages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.sources.workspace import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, UPPER, LOWER)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True where CRC-32 of the identifier's text leaves remainder ``fold``; a null id counts as
    empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder and read back.

    The stage is computed once, and an executor lost later costs no recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
