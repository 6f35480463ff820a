"""Incremental refresh of the enrolment feature table.

The store keeps, per registered enrolment, mergeable partial sums of its clicks (row count, total,
monthly sums) and submissions (count, scored, weighted, weighted sum, weight sum, score sum), in a
state table partitioned by presentation. New click and submission rows are aggregated the same
way and added to the stored sums; the features follow from the sums. A presentation's course
average changes with any of its enrolments, so a refresh rewrites exactly the partitions of the
presentations that received new rows, and nothing else.

Idempotence: each rewritten partition records the refresh's ``batch_id``; a rerun of the same
batch (after a stop) skips partitions that already carry it, so the table ends up the same. Finished
batches are listed in the store, so an older one that is delivered again changes nothing.
Rewrites go through a staging copy, so no job overwrites a table it is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.functions.calendar import course_month
from riskpath.functions.joins import sized_broadcast
from riskpath.operators import clicks as click_ops
from riskpath.operators import enrolments as enr
from riskpath.operators import submissions as sub_ops
from riskpath.operators.clicks import MONTH_COLUMNS
from riskpath.sources.tables import ENROLMENT, PRESENTATION, RawTables
from riskpath.sources.workspace import _hadoop_fs, path_exists

CLICK_SUMS = ["click_rows", "sum_clicks", *MONTH_COLUMNS]
SUBMISSION_SUMS = ["submissions", "_scored", "_weighted", "_sw", "_w", "_s"]
SUMS = [*CLICK_SUMS, *SUBMISSION_SUMS]
FEATURE_COLUMNS = [*ENROLMENT, "average_score", "sum_clicks", "course_difficulty", "assessments_amount"]


def click_partials(clicks: DataFrame) -> DataFrame:
    month = course_month("date")
    return clicks.groupBy(*ENROLMENT).agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.sum("sum_click").alias("sum_clicks"),
        *[F.sum(F.when(month == m, F.col("sum_click")).otherwise(F.lit(0))).cast("bigint").alias(c)
          for m, c in enumerate(MONTH_COLUMNS, start=1)],
    )


def submission_partials(subs: DataFrame) -> DataFrame:
    return subs.groupBy(*ENROLMENT).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("score_value").alias("_scored"),
        F.count("weight").alias("_weighted"),
        F.sum(F.col("score_value") * F.col("weight")).alias("_sw"),
        F.sum("weight").alias("_w"),
        F.sum("score_value").alias("_s"),
    )


def _partials(clicks: DataFrame, subs: DataFrame) -> DataFrame:
    return click_partials(clicks).join(submission_partials(subs), ENROLMENT, "full")


def _add(a: str, b: str) -> F.Column:
    """Sum of two nullable partials (NULL only when both are)."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.col(a) + F.col(b))


def features_from_state(state: DataFrame) -> DataFrame:
    """Feature rows of enrolments with at least one click and one submission."""
    ready = state.where((F.col("click_rows") > 0) & (F.col("submissions") > 0)).withColumn(
        "_mean", F.try_divide(F.col("_s"), F.col("_scored").cast("double"))
    ).withColumn("average_score", sub_ops.average_score_expr(F.col("_mean")))
    difficulty = ready.groupBy(*PRESENTATION).agg(F.avg("average_score").alias("course_difficulty"))
    return ready.join(sized_broadcast(difficulty), PRESENTATION, "inner").select(
        *FEATURE_COLUMNS[:3], "average_score", F.col("sum_clicks").cast("bigint").alias("sum_clicks"),
        "course_difficulty", F.col("submissions").cast("bigint").alias("assessments_amount"),
    )


class FeatureStore:
    """The stored per-enrolment partial sums and the feature table derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_path = f"{self.root}/state"
        self.features_path = f"{self.root}/features"
        self.batches_path = f"{self.root}/batches"

    def _write(self, df: DataFrame, path: str, dynamic: bool) -> None:
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if dynamic else "static") \
            .partitionBy(*PRESENTATION).parquet(path)
        fs, hpath = _hadoop_fs(self.spark, staging)
        fs.delete(hpath, True)

    def build(self, tables: RawTables, batch_id: str = "initial") -> DataFrame:
        """Build the store from scratch (replacing it) over the given tables."""
        registered = enr.registered_enrolments(tables.student_info, tables.student_registration, tables.courses)
        clicks = click_ops.known_site_clicks(tables.student_vle, tables.vle)
        subs = sub_ops.submissions(tables.student_assessment, tables.assessments)
        state = registered.select(*ENROLMENT).join(_partials(clicks, subs), ENROLMENT, "left").withColumn(
            "batch_id", F.lit(batch_id)
        )
        self._write(state, self.state_path, dynamic=False)
        self._write(features_from_state(self.state()), self.features_path, dynamic=False)
        self._finish(batch_id, first=True)
        return self.features()

    def refresh(self, tables: RawTables, new_clicks: DataFrame, new_submissions: DataFrame,
                batch_id: str) -> DataFrame:
        """Merge new click and submission rows; rewrite only the presentations they touch.

        Enrolments registered since the last refresh enter the store with their first rows.
        """
        if self.spark.read.schema("batch_id string").parquet(self.batches_path).where(
                F.col("batch_id") == batch_id).count():
            return self.features()
        clicks = click_ops.known_site_clicks(new_clicks, tables.vle)
        subs = sub_ops.submissions(new_submissions, tables.assessments)
        registered = enr.registered_enrolments(tables.student_info, tables.student_registration, tables.courses)
        delta_path = f"{self.root}/deltas/{uuid.uuid4().hex}"
        (_partials(clicks, subs).join(registered.select(*ENROLMENT).distinct(), ENROLMENT, "left_semi")
         .write.parquet(delta_path))
        delta = self.spark.read.parquet(delta_path)
        touched = delta.select(*PRESENTATION).distinct()
        state = self.state().join(sized_broadcast(touched), PRESENTATION, "left_semi")
        done = state.where(F.col("batch_id") == batch_id).select(*PRESENTATION).distinct()
        pending = state.join(sized_broadcast(done), PRESENTATION, "left_anti")
        d = delta.join(sized_broadcast(done), PRESENTATION, "left_anti").select(*ENROLMENT, *[F.col(c).alias(f"_new_{c}") for c in SUMS])
        merged = pending.join(d, ENROLMENT, "full").select(
            *ENROLMENT, *[_add(c, f"_new_{c}").alias(c) for c in SUMS], F.lit(batch_id).alias("batch_id")
        )
        if merged.limit(1).count():
            self._write(merged, self.state_path, dynamic=True)
        changed = self.state().join(sized_broadcast(touched), PRESENTATION, "left_semi")
        self._write(features_from_state(changed), self.features_path, dynamic=True)
        self._finish(batch_id)
        return self.features()

    def _finish(self, batch_id: str, first: bool = False) -> None:
        done = self.spark.createDataFrame([(batch_id,)], "batch_id string")
        done.write.mode("overwrite" if first else "append").parquet(self.batches_path)

    def state(self) -> DataFrame:
        return self.spark.read.parquet(self.state_path).select(*ENROLMENT, *SUMS, "batch_id")

    def features(self) -> DataFrame:
        return self.spark.read.parquet(self.features_path).select(*FEATURE_COLUMNS)

    def exists(self) -> bool:
        return path_exists(self.spark, self.state_path)
