"""Score new extracts with a model fitted on an earlier one, without fitting anything again.

A bundle holds all that turning raw rows into predictions needs: category vocabulary, scaling bounds,
fill values and trees. It is one row of one Parquet table, so it is complete or absent, can be copied to
another cluster, and doesn't depend on the extract that it was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpath.operators import encoding as enc
from riskpath.operators.trees import NODE_FIELDS
from riskpath.plans.modeling import HORIZONS, IMPORTANCES, KEY_FIELDS, TreeStore, flag_rows
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.sources.tables import ENROLMENT
from riskpath.sources.workspace import checkpoint_root

NODES = T.StructType([*KEY_FIELDS, *NODE_FIELDS])
BUNDLE = T.StructType([
    T.StructField("vocabulary", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("bounds", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("nodes", T.ArrayType(NODES)),
])
# The outcome is what is predicted, so its categories are no input of a score.
INPUT_CATEGORIES = [c for c in enc.CATEGORICAL_COLUMNS if c != "final_result"]


def unseen_categories(vocabulary: dict[str, list[str]], columns: list[str] = INPUT_CATEGORIES) -> Column:
    """How many of a row's categories the vocabulary lacks; a missing value is the category ``nan``."""
    known = [F.coalesce(F.col(c), F.lit(enc.MISSING_CATEGORY)).isin(vocabulary.get(c, [])) for c in columns]
    return sum(((~k).cast("int") for k in known), F.lit(0))


@dataclass(frozen=True)
class ModelBundle:
    """What a fitted extract leaves behind for scoring others."""

    vocabulary: dict[str, list[str]]
    bounds: dict[str, tuple[float | None, float | None]]
    mean_score: float | None
    nodes: list[tuple]

    @classmethod
    def fit(cls, pipeline: FeaturePipeline, importances: list[int] = IMPORTANCES,
            horizons: list[int] = HORIZONS) -> ModelBundle:
        """Fit the transforms and trees on the pipeline's extract, or take those already stored for it."""
        nodes = TreeStore(pipeline).ensure(importances, horizons)
        mean = pipeline.scaled.agg(F.avg("average_score")).head()[0]
        return cls(pipeline.vocabulary, pipeline.bounds, mean,
                   [tuple(r) for r in nodes.select(*NODES.fieldNames()).collect()])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle to the new folder ``path``. A stored bundle is never changed."""
        row = (self.vocabulary, {c: list(b) for c, b in self.bounds.items()}, self.mean_score, self.nodes)
        spark.createDataFrame([row], BUNDLE).coalesce(1).write.mode("error").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        row = spark.read.schema(BUNDLE).parquet(path).head()
        if row is None:
            raise ValueError(f"no model bundle in {path}")
        return cls(row.vocabulary, {c: tuple(b) for c, b in row.bounds.items()}, row.mean_score,
                   [tuple(n) for n in row.nodes])

    def _encoded(self, extended: DataFrame) -> DataFrame:
        """Scored enrolments with the bundle's indicators; a category that it lacks has none."""
        known = {c: self.vocabulary.get(c, []) for c in INPUT_CATEGORIES}
        return extended.where(F.col("average_score").isNotNull()).select(
            *ENROLMENT, *enc.NUMERIC_FEATURES, unseen_categories(known).alias("unseen"),
            enc.indicator_map(known).alias("indicators"))

    def scaled(self, extended: DataFrame) -> DataFrame:
        """Scaled features without gaps, as the four-class models take them. Values beyond the range of
        the fitted extract lie outside 0 to 1."""
        scaled = enc.scale_features(self._encoded(extended), self.bounds)
        return enc.impute_mean_then_zero(scaled, mean=self.mean_score)

    def score(self, extended: DataFrame, importance: int = 1) -> DataFrame:
        """Every enrolment of ``extended`` that has an average score, at every horizon of the trees:
        unseen (categories that the bundle lacks), leaf_id, at_risk and fail_share.

        An unseen category has no indicator and ordinal code 0. The outcome isn't read. The prepared rows
        are checkpointed, so that trees read plain columns.
        """
        checkpoint_root(extended.sparkSession)
        nodes = extended.sparkSession.createDataFrame(self.nodes, NODES)
        rows = enc.training_features(enc.cut_horizons(self._encoded(extended), "raw", keep=["unseen"]),
                                     self.vocabulary, keep=["unseen"]).checkpoint()
        return flag_rows(rows, nodes, importance, keep=["unseen"]).select(
            F.col("horizon").cast("int"), *ENROLMENT, "unseen", "leaf_id", "at_risk", "fail_share")


def store_model_bundle(spark: SparkSession, tables_dir: str, bundle: str) -> DataFrame:
    """Fit the tree sweep on one extract, store it as a bundle in the new folder ``bundle``; return its nodes."""
    fitted = ModelBundle.fit(FeaturePipeline(spark, tables_dir, "store_model_bundle"))
    fitted.save(spark, bundle)
    return spark.createDataFrame(fitted.nodes, NODES)


def score_with_bundle(spark: SparkSession, tables_dir: str, bundle: str, importance: int = 1) -> DataFrame:
    """Flag the students of an extract with a stored bundle; fits nothing and writes the risk table."""
    pipeline = FeaturePipeline(spark, tables_dir, "score_with_bundle")
    return pipeline.ws.write(ModelBundle.load(spark, bundle).score(pipeline.extended, importance), "risk")
