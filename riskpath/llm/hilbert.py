"""Shards along a Hilbert curve over several metadata dimensions.

Documents that are close in every dimension lie close on the curve, so each shard covers a small
box of the metadata space and the minimum and maximum of its columns let readers skip it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskpath.llm.common import written

ROW_BITS = 33  # monotonically_increasing_id keeps the partition above this many bits


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (unsigned, ``bits`` per column)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    # From the coarsest bit down, undo the reflection and exchange of axes within each sub-cube.
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            inverted = (axis & bit) != 0
            swap = np.where(inverted, 0, (axes[0] ^ axis) & low)
            if i:
                axes[i] = axis ^ swap
            axes[0] = np.where(inverted, axes[0] ^ low, axes[0] ^ swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> level) & 1)
    return index


def text_rank(text: Column) -> Column:
    """A number that orders texts by their first six bytes, for use as a dimension."""
    return F.conv(F.rpad(F.hex(F.substring(text.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def curve_position(docs: DataFrame, dimensions: Sequence[Column], bits: int) -> Column:
    """The curve index of each document, its dimensions cut at their approximate quantiles.

    A null coordinate lies in the lowest cell.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    row = docs.agg(*[F.percentile_approx(d.cast("double"), shares, 1 << (bits + 4)).alias(f"d{i}")
                     for i, d in enumerate(dimensions)]).head()
    cuts = [np.unique(np.array(c or [], dtype=float)) for c in row]

    @F.pandas_udf("long")
    def position(values: pd.DataFrame) -> pd.Series:
        cells = [np.where(values.iloc[:, i].isna(), 0, np.searchsorted(c, values.iloc[:, i], "left"))
                 for i, c in enumerate(cuts)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return position(F.struct(*[d.cast("double").alias(f"d{i}") for i, d in enumerate(dimensions)]))


def hilbert_shards(docs: DataFrame, dimensions: Sequence[Column], ties: Sequence[Column],
                   shards: int = 8, bits: int = 6) -> DataFrame:
    """``docs`` with ``curve_index``, ``shard`` and ``slot``, the place within the shard.

    Rows are sorted by curve index, then ``ties``, and cut into ``shards`` runs whose row counts
    differ by one at most. Input columns with the names of the added ones are replaced. An empty
    input gives an empty result. The sort is a range partitioning, in which a crowded cell is
    split by ``ties``; places are then counted from the row count of each partition.
    """
    keyed = docs.withColumn("curve_index", curve_position(docs, dimensions, bits))
    order = [F.col("curve_index"), *ties]
    placed = written(keyed.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("slot", F.monotonically_increasing_id()), "hilbert")
    part = F.shiftright("slot", ROW_BITS)
    counts = placed.groupBy(part.alias("part_")).agg(F.count("*").alias("rows_"))
    before = counts.select(  # one row for each partition of the sort
        "part_", (F.sum("rows_").over(Window.orderBy("part_")) - F.col("rows_")).alias("before_"),
        F.sum("rows_").over(Window.partitionBy()).alias("total_"))
    rank = F.col("before_") + F.col("slot").bitwiseAND((1 << ROW_BITS) - 1)
    return (placed.join(F.broadcast(before), part == F.col("part_"))
            .withColumn("slot", rank)
            .withColumn("shard", F.expr(f"cast(((slot + 1) * {shards} - 1) div total_ as int)"))
            .withColumn("slot", F.expr(f"slot - (shard * total_) div {shards}"))
            .drop("part_", "before_", "total_"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder of its own, in curve order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
