"""Tables of running totals that a stream adds its batches to.

The totals are sums, minima and maxima, so they can be merged in any order and no streaming state is
needed. A batch only writes its own totals, as a run. After every ``FAN`` runs of a level, these are merged into
one run of the next level, so a row is written again once per level and the cost of a batch follows the
batch, not the table. Reading merges the few runs that together hold all batches.

Which runs those are follows from the number of batches alone. Runs lie in slots that are used again after
``2 * FAN`` runs of their level. Storage therefore stays within a few times the table, and a reader may take
as long as ``FAN`` batches. A batch that is run again after a stop replaces its own runs and counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.sources.workspace import path_exists

FAN = 8


def live_runs(batches: int, fan: int = FAN) -> list[tuple[int, int]]:
    """(level, number) of the runs that hold batches 0 to ``batches - 1``: run ``j`` of a level holds
    ``fan ** level`` batches from ``j * fan ** level`` on."""
    runs, level = [], 0
    while batches:
        runs += [(level, j) for j in range(batches - batches % fan, batches)]
        batches, level = batches // fan, level + 1
    return runs


class RunningTable:
    """The table at ``path`` with one row per ``key``.

    ``totals`` is a DataFrame with the columns of a batch's totals, read for its schema only; ``merge``
    names the function that merges each column. ``derived`` columns are computed from the merged ones
    when the table is read. Batches are numbered from 0 without gaps, as those of a stream are; the
    table and the stream's checkpoint belong together.
    """

    def __init__(self, path: str, totals: DataFrame, key: list[str], merge: dict[str, Callable[[str], Column]],
                 derived: dict[str, Column] | None = None, fan: int = FAN):
        self.path, self.key, self.merge, self.derived, self.fan = path, key, merge, derived or {}, fan
        self.spark, self.schema = totals.sparkSession, totals.schema

    def _slot(self, level: int, number: int) -> str:
        return f"{self.path}/level={level}/slot={number % (2 * self.fan)}"

    def _merged(self, runs: list[tuple[int, int]]) -> DataFrame:
        """The totals of several runs, one row for each key."""
        # The paths are the runs' own, so their names aren't taken as columns.
        rows = self.spark.createDataFrame([], self.schema)
        if runs:
            rows = self.spark.read.schema(self.schema).parquet(*[f"{self._slot(*r)}/*.parquet" for r in runs])
        return self._totals(rows)

    def _totals(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *[function(c).cast(self.schema[c].dataType).alias(c) for c, function in self.merge.items()]
        ).select(*self.schema.fieldNames())

    def batches(self) -> int:
        """How many batches the table holds."""
        marks = f"{self.path}/newest"
        if not path_exists(self.spark, marks):
            return 0
        # A mark may be replaced while it is read; it then was the older one.
        newest = self.spark.read.option("ignoreMissingFiles", True).schema("batch long, slot int").parquet(marks)
        return newest.agg(F.coalesce(F.max("batch"), F.lit(-1))).head()[0] + 1

    def read(self) -> DataFrame:
        """The current table."""
        return self._merged(live_runs(self.batches(), self.fan)).withColumns(self.derived)

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add a batch's totals; several rows of one key are merged."""
        level, number = 0, batch_id
        self._write(self._totals(totals), self._slot(level, number))
        while (number + 1) % self.fan == 0:
            runs = [(level, j) for j in range(number + 1 - self.fan, number + 1)]
            level, number = level + 1, number // self.fan
            self._write(self._merged(runs), self._slot(level, number))
        self._write(self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")),
                    f"{self.path}/newest/slot={batch_id % 2}")

    @staticmethod
    def _write(rows: DataFrame, slot: str) -> None:
        rows.write.mode("overwrite").parquet(slot)
