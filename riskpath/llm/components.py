"""Connected components of a link table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpath.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (a, b): node, component (its least node).

    Each pass takes the least component among a node's neighbours, then that component's own
    component, so the number of passes grows with the logarithm of the longest chain.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    found = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = (both.join(found.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        above = found.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = written(
            found.join(near, "node").join(above, "component").select(
                "node", F.least("near", "above").alias("component"),
                (F.least("near", "above") < F.col("component")).alias("moved")), "components")
        found = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return found
