"""Streaming jobs: the final tables equal the batch answer, whatever the micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskpath.operators import clicks as click_ops
from riskpath.operators import submissions as sub_ops
from riskpath.plans import streams
from riskpath.sources.tables import ENROLMENT, read_table
from riskpath.streaming import jobs
from riskpath.streaming.running_table import RunningTable

from sql_reference import assert_matches_sql

CASES = [
    (streams.stream_click_dedup, jobs.STREAM_CLICK_DEDUP_SQL),
    (streams.stream_daily_click_upsert, jobs.STREAM_DAILY_CLICK_UPSERT_SQL),
    (streams.stream_monthly_click_features, click_ops.MONTHLY_CLICK_PIVOT_SQL),
    (streams.stream_late_click_detection, jobs.STREAM_LATE_CLICK_DETECTION_SQL),
    (streams.stream_running_weighted_scores, sub_ops.WEIGHTED_AVERAGE_SCORES_SQL),
    (streams.stream_score_quarantine, jobs.STREAM_SCORE_QUARANTINE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_equals_batch(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The click log of the smallest scale split into six files in log order, to stream as
    six micro-batches."""
    root = tempfile.mkdtemp(prefix="riskpath-landing-")
    clicks = read_table(spark, sf0001, "student_vle")
    ranked = clicks.withColumn("_part", F.ntile(6).over(Window.orderBy("logged_at")))
    for part in range(1, 7):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(root, f"part{part}"))
    files = []
    for part in range(1, 7):
        d = os.path.join(root, f"part{part}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return root, files


def _feed(files, upto, folder):
    """Deliver the first ``upto`` files, each with a later modification time than the one
    before, as a log shipper would."""
    base = 1_700_000_000
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, os.path.basename(os.path.dirname(f)) + ".parquet")
        if not os.path.exists(target):
            os.link(f, target)
            os.utime(target, (base + 60 * i, base + 60 * i))


def _jobs(spark, tables_dir):
    """Every stream of the click log as a function of (inbox, output, checkpoint, files per batch)."""
    vle = read_table(spark, tables_dir, "vle")
    return [
        (jobs.STREAM_CLICK_DEDUP_SQL, lambda *a: jobs.dedup_clicks(spark, *a)),
        (jobs.STREAM_DAILY_CLICK_UPSERT_SQL, lambda *a: jobs.daily_click_upsert(spark, *a)),
        (jobs.STREAM_LATE_CLICK_DETECTION_SQL, lambda *a: jobs.late_click_detection(spark, *a)),
        (click_ops.MONTHLY_CLICK_PIVOT_SQL, lambda inbox, *a: jobs.monthly_click_features(spark, inbox, vle, *a)),
    ]


@pytest.mark.parametrize("which", range(4), ids=["dedup", "daily", "late", "monthly"])
@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_same_table_after_any_batches_and_a_restart(spark, sf0001, landing, which, files_per_batch):
    sql, run = _jobs(spark, sf0001)[which]
    inbox, out = tempfile.mkdtemp(prefix="riskpath-inbox-"), tempfile.mkdtemp(prefix="riskpath-out-")
    for upto in (2, 6, 6):  # stopped after two files; the last run finds nothing new
        _feed(landing[1], upto, inbox)
        result = run(inbox, os.path.join(out, "table"), os.path.join(out, "checkpoint"), files_per_batch)
    assert_matches_sql(result, sf0001, sql)


def test_a_batch_run_again_counts_once(spark):
    rows = spark.createDataFrame([("A", "2013B", 1, 2), ("A", "2013B", 1, 3), (None, "", 1, 4)],
                                 "code_module string, code_presentation string, id_student long, n long")
    table = RunningTable(os.path.join(tempfile.mkdtemp(prefix="riskpath-out-"), "t"), rows, ENROLMENT, {"n": F.sum})
    assert table.read().count() == 0
    for batch in (0, 1, 1):
        table.add(rows, batch)
    assert sorted(r.n for r in table.read().collect()) == [8, 10]


def test_new_clicks_are_shuffled_once(spark):
    """Copies and known rows are dropped, nulls equal each other, and writing by day needs no other shuffle."""
    rows = spark.createDataFrame(
        [("M", "T", 1, 5, 3, 2, day, known) for day, known in (("2014-01-01", False), ("2014-01-01", False),
                                                               ("2014-01-02", False), ("2014-01-02", True),
                                                               (None, False), (None, False))]
        + [(None, "T", None, 5, None, 2, "2014-01-02", known) for known in (True, False)],
        "code_module string, code_presentation string, id_student long, id_site long, date int, sum_click long, "
        "logged_at string, known boolean").withColumn("logged_at", F.col("logged_at").cast("timestamp"))
    rows = rows.withColumn("logged_day", F.to_date("logged_at"))
    new = jobs.new_clicks(rows, 3)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(str(r.logged_day) for r in new.collect()) == ["2014-01-01", "None"]
