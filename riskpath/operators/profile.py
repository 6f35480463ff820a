"""Profiling: summary statistics, exact quantiles, histograms and frequency tables.

Columns are profiled in long form, ``(table_name, column_name, value)``, so one aggregation covers
every column of every table.

Exact quantiles (linear interpolation at position ``q * (n - 1)``) are selected by rank among
each column's counted distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.joins import materialized_broadcast
from riskpath.operators.selection import values_at_ranks

QUANTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, table_name: str, columns: list[str] | None = None,
            extra: dict[str, Column] | None = None) -> DataFrame:
    """Numeric columns of ``df`` as ``(table_name, column_name, value double)``; NULLs kept."""
    cols = columns if columns is not None else [
        c for c, t in df.dtypes if t in ("int", "bigint", "double", "smallint", "tinyint", "float")
    ]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    for name, expr in (extra or {}).items():
        pairs.append(F.struct(F.lit(name).alias("column_name"), expr.cast("double").alias("value")))
    return df.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*pairs)).alias("p")).select(
        "table_name", "p.column_name", "p.value"
    )


def moments(long: DataFrame, group_cols: list[str]) -> DataFrame:
    return long.groupBy(*group_cols).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def exact_quantiles(long: DataFrame, group_cols: list[str], probs=QUANTILES) -> DataFrame:
    """Exact linearly interpolated quantiles per group, one column ``p{100q}`` per probability."""
    def places(n: Column) -> list[tuple[Column, Column]]:
        """The rank at or before each quantile, and how far the quantile lies beyond it."""
        exact = [F.lit(float(q)) * (n - 1) for q in probs]
        return [(F.floor(x).cast("bigint") + 1, x - F.floor(x)) for x in exact]

    found = values_at_ranks(long, group_cols, lambda n: F.array(
        *[r for rank, _ in places(n) for r in (rank, F.least(rank + 1, n))]))

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col("value")))

    n = F.col("n")
    return found.groupBy(*group_cols, "n").agg(*[
        (at(rank) + F.max(part) * (at(F.least(rank + 1, n)) - at(rank))).alias(f"p{int(round(q * 100))}")
        for q, (rank, part) in zip(probs, places(n))
    ]).drop("n")


def numeric_summary(long: DataFrame, group_cols: list[str]) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per group (NULL statistics when count is 0)."""
    m = moments(long, group_cols)
    q = exact_quantiles(long, group_cols)
    return m.join(q, group_cols, "left").select(
        *group_cols, "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def text_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct values, the most frequent value (ties to the
    smallest) and its frequency. Two aggregations, no window over a column's values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    vc = df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull()).groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("c"))
    per = vc.groupBy("column_name").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("c").alias("freq")
    )
    top = vc.join(per.select("column_name", "freq"), "column_name").where(F.col("c") == F.col("freq")).groupBy(
        "column_name"
    ).agg(F.min("value").alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per, "column_name", "left").join(top, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top",
        F.col("freq").cast("bigint").alias("freq"),
    )


def histogram(long: DataFrame, group_cols: list[str], bins: Column) -> DataFrame:
    """Equal-width histograms per group over [min, max] (widened by 0.5 when they are equal).

    ``bins`` is a column giving the bin count of each group. Bin b covers [lower, upper); the last
    also holds the maximum. Every bin is present, empty ones with count 0.
    """
    values = long.where(F.col("value").isNotNull())
    bounds = values.groupBy(*group_cols).agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    bounds = bounds.withColumn("n", bins).select(
        *group_cols, "n",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    b = materialized_broadcast(bounds)
    binned = values.join(b, group_cols, "inner").select(
        *group_cols,
        F.least(
            F.floor((F.col("value") - F.col("lo")) * F.col("n") / (F.col("hi") - F.col("lo"))) + 1,
            F.col("n"),
        ).cast("int").alias("bin"),
    ).groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = b.select(*group_cols, "n", "lo", "hi", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("n")
    return grid.join(binned, [*group_cols, "bin"], "left").select(
        *group_cols,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == F.col("n"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def value_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Frequency of each non-null value of each column, ranked most frequent first (ties by
    value). Values are text; integers in plain decimal."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))
    counts = df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull()).groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "count", rank.cast("int").alias("rank")
    )
