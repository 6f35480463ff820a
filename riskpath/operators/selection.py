"""Exact values at given ranks of large columns.

Equal values are counted first, so a column costs one scan and only its distinct values are shuffled. These are
then cut into ranges of a bounded number of values, and only the ranges that hold a rank are sorted. No task
grows with the column, also if every value is different.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.joins import materialized_broadcast

SMALL = 100_000  # distinct values that one task ranks


def values_at_ranks(values: DataFrame, group_cols: list[str], ranks: Callable[[Column], Column],
                    small: int = SMALL) -> DataFrame:
    """The values at some ranks (1: smallest) of each group of ``values`` (groups and ``value``).

    ``ranks`` gives an array of a group's ranks from its number of values; those outside 1 to this number
    have no row. Returns the groups, ``n`` (number of values), ``rank`` and ``value``. Null values don't count.
    Groups and ranks must be few: they are broadcast.
    """
    g = list(group_cols)
    counts = values.where(F.col("value").isNotNull()).groupBy(*g, "value").agg(F.count("*").alias("c")).persist()
    ranges = max(1, -(-counts.count() // small))
    ranged = counts.repartitionByRange(ranges, *g, "value").withColumn("range", F.spark_partition_id()).persist()
    before = Window.partitionBy(*g).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*g, "range").agg(F.sum("c").alias("size")).select(
        *g, "range", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy(*g)).alias("n"))
    targets = materialized_broadcast(sizes.withColumn("rank", F.explode(F.array_distinct(ranks(F.col("n"))))).where(
        "rank > before and rank <= before + size"))
    last = F.col("before") + F.sum("c").over(Window.partitionBy(*g, "range", "rank").orderBy("value"))
    found = ranged.join(targets, [*g, "range"]).withColumn("last", last).where("rank <= last and rank > last - c")
    found = found.select(*g, "n", "rank", "value").checkpoint(eager=True)
    ranged.unpersist()
    counts.unpersist()
    return found
