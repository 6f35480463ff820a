"""Jobs for the four-class outcome models (naive Bayes and the network) and their scores.

Both models read the scaled features with ``average_score`` mean-filled and other gaps
zero-filled, split on the pass/fail label like the trees, and predict ``final_result``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.operators import encoding as enc
from riskpath.operators import models
from riskpath.operators.sampling import DEFAULT_SEED, stratified_split
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.sources.tables import ENROLMENT

NB_CATEGORICAL = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]
NB_BINS = 10
NETWORK_TEST_PERCENT = 20


def _rows(pipeline: FeaturePipeline, test_percent: int) -> DataFrame:
    imputed = enc.impute_mean_then_zero(pipeline.scaled)
    ind = F.col("indicators")
    labelled = imputed.withColumn("label", enc.label_from_indicators(ind)).withColumn(
        "final_result", models.category_from_indicators(ind, "final_result", pipeline.vocabulary.get("final_result", []))
    )
    return stratified_split(labelled, ENROLMENT, ["label"], test_percent, DEFAULT_SEED)


def naive_bayes_predictions(pipeline: FeaturePipeline) -> DataFrame:
    """The test rows' classes, from the stored counts of the training rows."""
    rows = pipeline.ws.write(_rows(pipeline, 10), "naive_bayes_rows")
    bounds = enc.collect_bounds(enc.fit_min_max(rows))
    ind = F.col("indicators")
    features = [(c, models.category_from_indicators(ind, c, pipeline.vocabulary.get(c, []))) for c in NB_CATEGORICAL]
    features += [(c, models.equal_width_bin(F.col(c), *bounds[c], NB_BINS)) for c in enc.NUMERIC_FEATURES]
    long = models.to_long_features(rows, [*ENROLMENT, "final_result", "split"], features)
    counts = pipeline.ws.write(models.count_outcomes(long), "naive_bayes_counts")
    return models.predict_outcomes(counts, long.where(F.col("split") == "test"), ENROLMENT)


def naive_bayes_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical naive Bayes on demographics and binned features; predict each test row.

    Stores the counts that it learned, the predictions, and their accuracy and error rate.
    """
    pipeline = FeaturePipeline(spark, tables_dir, "naive_bayes_outcome_model")
    pred = pipeline.ws.stored("naive_bayes_predictions", lambda: naive_bayes_predictions(pipeline))
    pipeline.ws.write(models.four_class_scores(pred, "naive_bayes"), "test_scores")
    return pred


def network_predictions(pipeline: FeaturePipeline) -> DataFrame:
    rows = _rows(pipeline, NETWORK_TEST_PERCENT)
    keys = [k for k in pipeline.indicator_keys if not k.startswith("final_result" + enc.INDICATOR_SEPARATOR)]
    inputs = [*enc.NUMERIC_FEATURES, *keys]
    slots = [f"x{i}" for i in range(len(inputs))]
    classes = sorted(pipeline.vocabulary.get("final_result", []))
    label = F.lit(None).cast("double")
    for i, c in enumerate(classes):
        label = F.when(F.col("final_result") == c, F.lit(float(i))).otherwise(label)
    flat = rows.select(
        *ENROLMENT, "final_result", "split", label.alias("class_index"),
        *[F.col(c).cast("double").alias(s) for c, s in zip(enc.NUMERIC_FEATURES, slots)],
        *[F.coalesce(F.col("indicators").getItem(k), F.lit(0.0)).alias(s)
          for k, s in zip(keys, slots[len(enc.NUMERIC_FEATURES):])],
    )
    train = models.balanced_replicas(flat.where(F.col("split") == "train"), "final_result")
    model = models.fit_mlp(train, slots, "class_index", len(classes))
    model_path = pipeline.ws.path("network_model")
    model.write().overwrite().save(model_path)
    stored = models.load_mlp(model_path)
    pred = models.mlp_predict(stored, flat.where(F.col("split") == "test"), slots, classes)
    return pred.select(*ENROLMENT, "final_result", "predicted_class", "probability")


def mlp_outcome_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-hidden-layer network predicting the four final results of each test row.

    Stores the fitted network for later scoring, and the predictions.
    """
    pipeline = FeaturePipeline(spark, tables_dir, "mlp_outcome_classifier")
    return pipeline.ws.stored("network_predictions", lambda: network_predictions(pipeline))


def four_class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-class accuracy, error rate and pass/fail-collapsed accuracy of both models' stored
    predictions; a model is only fitted if it has none yet."""
    bayes, network = naive_bayes_outcome_model(spark, tables_dir), mlp_outcome_classifier(spark, tables_dir)
    return models.four_class_scores(bayes, "naive_bayes").unionByName(models.four_class_scores(network, "network"))
