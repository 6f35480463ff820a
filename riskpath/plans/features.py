"""Jobs over the feature stages: nested records, features, encoding, scaling and horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpath.operators import encoding as enc
from riskpath.operators import enrolments as enr
from riskpath.operators.sampling import balanced_class_weights, stratified_split
from riskpath.operators.submissions import SLOT_COLUMNS
from riskpath.operators.clicks import MONTH_COLUMNS
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.sources.csv import read_written, write_csv
from riskpath.sources.tables import ENROLMENT

TRAINING_COLUMNS = [
    "horizon", *ENROLMENT, "average_score", "vle_click_average", *SLOT_COLUMNS, *MONTH_COLUMNS,
    *enc.HORIZON_STATIC, *enc.ORDINAL_COLUMNS, "region_indicators", "label", "split",
]
HORIZON_OUTPUT = ["variant", "horizon", *enc.HORIZON_COLUMNS, "indicators"]


def prepare_enrolment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per enrolment, with its daily click list and its submission list.

    Writes the records as a stage table and exports them as header CSV with JSON lists.
    """
    pipeline = FeaturePipeline(spark, tables_dir, "prepare_enrolment_records")
    pipeline.export_prepared_csv()
    return pipeline.prepared


def extend_enrolment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-enrolment features: weighted score, clicks, course average, first scores, months.

    Writes the feature table as a stage checkpoint.
    """
    return FeaturePipeline(spark, tables_dir, "extend_enrolment_features").extended


def course_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per presentation: the mean weighted average score of its enrolments."""
    return enr.course_difficulty(FeaturePipeline(spark, tables_dir, "course_difficulty").extended)


def course_max_total_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per presentation: the largest total assessment weight any enrolment accumulated."""
    p = FeaturePipeline(spark, tables_dir, "course_max_total_weight")
    prepared_keys = p.registered.join(p.clicks.select(*ENROLMENT).distinct(), ENROLMENT, "left_semi")
    return enr.course_max_total_weight(p.submissions, prepared_keys.select(*ENROLMENT))


def course_presentation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per presentation: enrolments, outcomes, mean weighted score and total clicks."""
    return enr.course_presentation_summary(
        FeaturePipeline(spark, tables_dir, "course_presentation_summary").extended
    )


def outcome_by_engagement_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clicks per month for each final result."""
    return enr.outcome_by_engagement_month(
        FeaturePipeline(spark, tables_dir, "outcome_by_engagement_month").extended
    )


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted one-hot vocabulary of the seven categorical columns."""
    return FeaturePipeline(spark, tables_dir, "category_vocabulary").vocabulary_table


def encode_enrolment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored enrolments with one-hot indicators beside the twenty numeric features.

    Writes the encoded table with one flat 0/1 column per indicator.
    """
    return FeaturePipeline(spark, tables_dir, "encode_enrolment_features").encoded


def min_max_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted scaler: non-null count, minimum and maximum of each numeric feature."""
    return FeaturePipeline(spark, tables_dir, "min_max_bounds").bounds_table


def scale_enrolment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded table with its twenty numeric features min-max scaled into [0, 1].

    Writes the scaled table and keeps the bounds beside it.
    """
    return FeaturePipeline(spark, tables_dir, "scale_enrolment_features").scaled


def impute_for_dormant_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled features with ``average_score`` mean-filled and every other gap zero-filled."""
    scaled = FeaturePipeline(spark, tables_dir, "impute_for_dormant_models").scaled
    return enc.impute_mean_then_zero(scaled)


def cut_horizon_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and scaled "first k months" views, written as fourteen partitions."""
    pipeline = FeaturePipeline(spark, tables_dir, "cut_horizon_datasets")
    pipeline.prepared
    return pipeline.horizons.select(*HORIZON_OUTPUT)


def cut_horizon_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The "first k months" views as fourteen header CSV data sets, one flat column per indicator.

    They replace those in the folder ``output`` (by default one of the job's own), named
    ``variant=<raw or scaled>/horizon=<k>``, and are returned as read back from there.
    """
    pipeline = FeaturePipeline(spark, tables_dir, "cut_horizon_files")
    pipeline.prepared
    vocabulary, parts = pipeline.vocabulary, ["variant", "horizon"]
    flat = pipeline.horizon_values.select(*parts, *enc.HORIZON_COLUMNS, *enc.flat_from_values(vocabulary))
    path = output or pipeline.ws.path("csv")
    write_csv(flat, path, parts)
    columns = T.StructType([f for f in flat.schema.fields if f.name not in parts])
    return read_written(spark, path, columns, parts).select(
        *parts, *enc.HORIZON_COLUMNS, enc.map_from_flat(vocabulary).alias("indicators"))


def build_training_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-horizon training rows with row means, imputed slots, ordinals, label and split."""
    training = FeaturePipeline(spark, tables_dir, "build_training_tables").training()
    return training.select(*TRAINING_COLUMNS)


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test split of the scored enrolments, stratified on the pass/fail label."""
    encoded = FeaturePipeline(spark, tables_dir, "stratified_holdout_split").encoded
    labelled = encoded.select(*ENROLMENT, enc.label_from_indicators(F.col("indicators")).alias("label"))
    return stratified_split(labelled, ENROLMENT, ["label"]).select(*ENROLMENT, "label", "split")


def training_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training rows for Fail importance 1, 2 and 3."""
    encoded = FeaturePipeline(spark, tables_dir, "balanced_class_weights").encoded
    labelled = encoded.select(enc.label_from_indicators(F.col("indicators")).alias("label"))
    return balanced_class_weights(labelled)
