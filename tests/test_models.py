"""The four-class models learn from made-up rows and say when they don't."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskpath.operators import models
from riskpath.plans import dormant

CLASSES = ["Distinction", "Fail", "Pass", "Withdrawn"]


def test_counts_of_batches_add_up(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice(CLASSES), pick.choice(["train", "train", "test"]), pick.choice(["x", "y", None]),
             str(pick.randrange(4 + i // 50))) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, final_result string, split string, f1 string, f2 string")
    long = models.to_long_features(df, ["id", "final_result", "split"], [("f1", F.col("f1")), ("f2", F.col("f2"))])
    whole = models.count_outcomes(long)
    parts = [models.count_outcomes(long.where(F.col("id").between(a, b))) for a, b in ((0, 79), (80, 80), (81, 199))]
    added = models.add_counts(models.add_counts(parts[0], parts[1]), parts[2])
    assert sorted(map(str, added.collect())) == sorted(map(str, whole.collect()))
    test = long.where("split = 'test'")
    predicted = models.predict_outcomes(added, test, ["id"])
    assert sorted(predicted.collect()) == sorted(models.naive_bayes(long, ["id"]).collect())


def test_network_separates_classes(spark):
    pick = random.Random(1)
    corners = [(0, 0), (0, 1), (1, 0), (1, 1)]
    rows = [(float(c), *(v + pick.gauss(0, 0.08) for v in corners[c])) for c in range(4) for _ in range(60)]
    df = spark.createDataFrame(rows, "label double, x double, y double")
    model = models.fit_mlp(df, ["x", "y"], "label", 4, hidden=8)
    predicted = models.mlp_predict(model, df, ["x", "y"], CLASSES)
    right = F.col("predicted_class") == F.element_at(F.array(*map(F.lit, CLASSES)), F.col("label").cast("int") + 1)
    assert predicted.where(right).count() >= 0.97 * len(rows)
    assert models.settled([3.0, 2.0, 2.0], 1e-6) and not models.settled([3.0, 2.0], 1e-6) and not models.settled([3.0], 1e-6)


def test_network_learns_from_evenly_dealt_rows(spark, monkeypatch):
    from pyspark.ml.classification import MultilayerPerceptronClassifier as Network

    seen, fit = [], Network.fit
    monkeypatch.setattr(Network, "fit", lambda self, df: seen.append(
        [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]) or fit(self, df))
    rows = spark.range(0, 12_000, 1, 1).select((F.col("id") % 2).cast("double").alias("label"), F.col("id").alias("x"))
    models.fit_mlp(rows, ["x"], "label", 2, hidden=2, max_iter=2)
    cores = spark.sparkContext.defaultParallelism
    assert len(seen[0]) == cores and max(seen[0]) <= 12_000 / cores + cores


@pytest.fixture(scope="module")
def scores(spark, sf001):
    return {r.model: r for r in dormant.four_class_model_scores(spark, sf001).collect()}


def test_scores_are_those_of_the_stored_predictions(spark, sf001, scores):
    passed = {"Pass", "Distinction"}
    for name, job in (("naive_bayes", dormant.naive_bayes_outcome_model), ("network", dormant.mlp_outcome_classifier)):
        rows = job(spark, sf001).collect()
        assert scores[name].test_rows == len(rows) > 0
        assert scores[name].accuracy == pytest.approx(sum(r.final_result == r.predicted_class for r in rows) / len(rows))
        assert scores[name].error_rate == pytest.approx(1 - scores[name].accuracy)
        assert scores[name].collapsed_accuracy == pytest.approx(
            sum((r.final_result in passed) == (r.predicted_class in passed) for r in rows) / len(rows))
    assert scores["naive_bayes"].accuracy > 0.4  # four classes
