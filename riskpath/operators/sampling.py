"""Exact, repeatable stratified hold-out split and balanced class weights.

Each row gets a seeded 64-bit hash of its key. Within a stratum of n rows, the ``floor((p * n + 50) / 100)``
smallest hashes become test rows. The hash at that rank is selected once, so the split is a comparison
with it: only hashes are shuffled for it, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.joins import materialized_broadcast
from riskpath.operators.selection import values_at_ranks

DEFAULT_TEST_PERCENT = 10
DEFAULT_SEED = 32


def test_quota(n: F.Column, test_percent: int) -> F.Column:
    """Test rows for a stratum of ``n`` rows: ``floor((p * n + 50) / 100)``."""
    return F.floor((F.lit(test_percent) * n + F.lit(50)) / F.lit(100)).cast("bigint")


def _key_hash(key_cols: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def split_cutoffs(df: DataFrame, key_cols: list[str], strata_cols: list[str],
                  test_percent: int = DEFAULT_TEST_PERCENT, seed: int = DEFAULT_SEED) -> DataFrame:
    """The largest hash of a test row in each stratum: strata and ``cutoff``. ``key_cols`` identify a row."""
    hashes = df.select(*strata_cols, _key_hash(key_cols, seed).alias("value"))
    found = values_at_ranks(hashes, strata_cols, lambda n: F.array(test_quota(n, test_percent)))
    return found.select(*strata_cols, F.col("value").alias("cutoff"))


def with_split(df: DataFrame, cutoffs: DataFrame, key_cols: list[str], seed: int = DEFAULT_SEED,
               split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') by the cut-off of each row's stratum. Rows of a stratum without
    one are training rows."""
    strata = [c for c in cutoffs.columns if c != "cutoff"]
    test = F.coalesce(_key_hash(key_cols, seed) <= F.col("cutoff"), F.lit(False))
    return df.join(materialized_broadcast(cutoffs), strata, "left").withColumn(
        split_col, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("cutoff")


def stratified_split(
    df: DataFrame,
    key_cols: list[str],
    strata_cols: list[str],
    test_percent: int = DEFAULT_TEST_PERCENT,
    seed: int = DEFAULT_SEED,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-stratum test counts.

    The same rows, seed and percentage always give the same split, and the choice of a row does
    not depend on partitioning.
    """
    cutoffs = split_cutoffs(df, key_cols, strata_cols, test_percent, seed)
    return with_split(df, cutoffs, key_cols, seed, split_col)


def balanced_class_weights(
    labelled: DataFrame,
    importances: list[int] = (1, 2, 3),
    test_percent: int = DEFAULT_TEST_PERCENT,
    fail_label: int = 0,
) -> DataFrame:
    """Balanced weights ``n / (2 * n_c)`` over the rows left for training after the split, with
    the Fail weight multiplied by each importance."""
    per_label = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    train = per_label.select(
        "label", (F.col("n_c") - test_quota(F.col("n_c"), test_percent)).alias("train_rows")
    )
    total = Window.partitionBy()
    weights = train.select(
        "label", "train_rows", (F.sum("train_rows").over(total) / (F.lit(2.0) * F.col("train_rows"))).alias("w")
    )
    imp = F.explode(F.array(*[F.lit(i) for i in importances])).alias("importance")
    return weights.select(imp, "label", "train_rows", "w").select(
        F.col("importance").cast("int"),
        F.col("label").cast("int"),
        F.col("train_rows").cast("bigint"),
        F.when(F.col("label") == fail_label, F.col("w") * F.col("importance"))
        .otherwise(F.col("w"))
        .alias("weight"),
    )


def row_weights(train_rows: DataFrame, importance: int, fail_label: int = 0) -> DataFrame:
    """Add ``weight``: ``n / (2 * n_c)`` per label over ``train_rows``, Fail times importance."""
    per_label = train_rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n_c"))
    total = Window.partitionBy()
    w = per_label.select(
        "label",
        (F.sum("_n_c").over(total) / (F.lit(2.0) * F.col("_n_c"))
         * F.when(F.col("label") == fail_label, F.lit(float(importance))).otherwise(F.lit(1.0))
         ).alias("weight"),
    )
    return train_rows.join(F.broadcast(w), "label", "inner")
