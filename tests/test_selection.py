"""Ranks, quantiles and splits are exact, however often intervals are narrowed."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpath.operators import selection
from riskpath.operators.profile import exact_quantiles
from riskpath.operators.sampling import stratified_split


@pytest.mark.parametrize("small", [selection.SMALL, 60])
def test_values_at_ranks(spark, small):
    pick = random.Random(2)
    groups = {"even": [float(i) for i in range(20000)], "tail": [pick.paretovariate(0.3) for _ in range(9000)],
              "ties": [1.0] * 9000 + [pick.random() * 3 for _ in range(3000)], "same": [7.5] * 500, "one": [-1.0]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("even", None), ("none", None)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "name string, value double").repartition(5)
    ranks = lambda n: F.array(F.lit(0), F.lit(1), n / 3, n / 2, n - 1, n, n + 1).cast("array<bigint>")
    got = {(r["name"], r["rank"]): (r.n, r.value) for r in
           selection.values_at_ranks(frame, ["name"], ranks, small).collect()}
    expected = {(k, r): (len(vs), sorted(vs)[r - 1]) for k, vs in groups.items() for n in [len(vs)]
                for r in {1, n // 3, n // 2, n - 1, n} if r > 0}
    assert got == expected


def test_values_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    frame = spark.range(20000).selectExpr("'t' AS name", "CAST(id AS DOUBLE) AS value")
    frame = frame.mapInArrow(count, "name string, value double")
    found = selection.values_at_ranks(frame, ["name"], lambda n: F.array(n / 4, n / 2).cast("array<bigint>"), 5000)
    assert {(r["rank"], r.value) for r in found.collect()} == {(5000, 4999.0), (10000, 9999.0)}
    assert seen.value == 20000


def test_quantiles_and_splits_after_narrowing(spark, monkeypatch):
    monkeypatch.setattr(selection.values_at_ranks, "__defaults__", (50,))
    frame = spark.range(90000).select(F.lit("t").alias("name"), F.rand(5).alias("value"))
    values = [r.value for r in frame.collect()]
    got = exact_quantiles(frame, ["name"], (0.0, 0.25, 0.5, 0.9, 1.0)).head()
    assert np.allclose(tuple(got)[1:], np.quantile(values, (0.0, 0.25, 0.5, 0.9, 1.0)), rtol=0, atol=1e-15)
    rows = spark.range(90000).withColumn("label", (F.col("id") % 7 == 0).cast("int"))
    split = stratified_split(rows, ["id"], ["label"])
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label, n in ((0, 90000 - 12858), (1, 12858)):
        assert counts[label, "test"] == (10 * n + 50) // 100 and counts[label, "train"] == n - (10 * n + 50) // 100
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Window" not in plan
