"""Streaming jobs over the extracts of one input folder.

Each job streams one extract (``<table>.parquet``, a file or a folder of files) with an
available-now trigger, keeps its checkpoint and output in the job's workspace, and returns the
current output table. Calling a job again resumes from its checkpoint: rows already processed are
neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpath.sources.tables import read_table, table_path
from riskpath.sources.workspace import Workspace, _hadoop_fs
from riskpath.streaming import jobs


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path the file stream source accepts for an extract: its folder, or a glob matching the
    single file (the file source lists folders, not files)."""
    path = table_path(tables_dir, name)
    fs, hpath = _hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[: -len(".parquet")] + ".[p]arquet"


def _ws(spark: SparkSession, tables_dir: str, job: str) -> Workspace:
    return Workspace(spark, tables_dir, job)


def stream_click_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop exact re-deliveries from the click stream and write each distinct record once."""
    ws = _ws(spark, tables_dir, "stream_click_dedup")
    return jobs.dedup_clicks(spark, stream_source(spark, tables_dir, "student_vle"),
                             ws.path("clicks"), ws.path("checkpoint"))


def stream_daily_click_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click totals per enrolment and site, upserted as the click log streams in."""
    ws = _ws(spark, tables_dir, "stream_daily_click_upsert")
    return jobs.daily_click_upsert(spark, stream_source(spark, tables_dir, "student_vle"),
                                   ws.path("daily"), ws.path("checkpoint"))


def stream_monthly_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrolment's clicks per 30-day month, maintained from the click stream."""
    ws = _ws(spark, tables_dir, "stream_monthly_click_features")
    return jobs.monthly_click_features(spark, stream_source(spark, tables_dir, "student_vle"),
                                       read_table(spark, tables_dir, "vle"),
                                       ws.path("monthly"), ws.path("checkpoint"))


def stream_late_click_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per presentation, click rows that arrive after later days were already logged."""
    ws = _ws(spark, tables_dir, "stream_late_click_detection")
    return jobs.late_click_detection(spark, stream_source(spark, tables_dir, "student_vle"),
                                     ws.path("late_clicks"), ws.path("checkpoint"))


def stream_running_weighted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrolment's weighted average score, kept current as submissions stream in."""
    ws = _ws(spark, tables_dir, "stream_running_weighted_scores")
    return jobs.running_weighted_scores(spark, stream_source(spark, tables_dir, "student_assessment"),
                                        read_table(spark, tables_dir, "assessments"),
                                        ws.path("scores"), ws.path("checkpoint"))


def stream_score_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions with unreadable scores or unknown assessments, diverted as they arrive."""
    ws = _ws(spark, tables_dir, "stream_score_quarantine")
    return jobs.score_quarantine(spark, stream_source(spark, tables_dir, "student_assessment"),
                                 read_table(spark, tables_dir, "assessments"),
                                 ws.path("out"), ws.path("checkpoint"))


def stream_at_risk_alerts(spark: SparkSession, tables_dir: str, importance: int = 1) -> DataFrame:
    """Alert when a streaming enrolment first reaches an at-risk leaf of the stored tree for its
    current month (trees of the sweep at ``importance``)."""
    from pyspark.sql import functions as F

    from riskpath.plans.modeling import TreeStore
    from riskpath.plans.pipeline import FeaturePipeline

    pipeline = FeaturePipeline(spark, tables_dir, "stream_at_risk_alerts")
    trees = TreeStore(pipeline).ensure().where(F.col("importance") == importance).drop("importance")
    ws = pipeline.ws
    return jobs.at_risk_alerts(spark, stream_source(spark, tables_dir, "student_vle"),
                               read_table(spark, tables_dir, "vle"), pipeline.training(), trees,
                               ws.path("alerts"), ws.path("checkpoint"))
