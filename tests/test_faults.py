"""Inputs that are ordinary but easy to get wrong: late files, dotted names, quotes, clean tables."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from riskpath.functions.scores import parse_score
from riskpath.operators.encoding import scale_features
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.plans.refresh import SUMS, FeatureStore, features_from_state
from riskpath.sources.tables import ENROLMENT, load_tables, read_table
from riskpath.sources.workspace import Workspace, input_fingerprint
from riskpath.streaming import jobs


def test_oldest_file_delivered_last_loses_no_click(spark, sf0001):
    clicks = read_table(spark, sf0001, "student_vle")
    inbox, out = tempfile.mkdtemp(prefix="riskpath-inbox-"), tempfile.mkdtemp(prefix="riskpath-out-")
    middle = clicks.agg(F.percentile_approx("logged_at", [0.3, 0.6])).head()[0]
    parts = [clicks.where(F.col("logged_at") >= middle[1]), clicks.where(F.col("logged_at").between(*middle)),
             clicks.where(F.col("logged_at") <= middle[0])]
    for part in parts:  # the borders are delivered twice, and each call is a restart
        part.coalesce(1).write.mode("append").parquet(inbox)
        result = jobs.dedup_clicks(spark, inbox, os.path.join(out, "log"), os.path.join(out, "checkpoint"))
    want = clicks.distinct()
    assert result.count() == want.count()
    assert result.exceptAll(want).count() == 0


def test_scaling_keeps_indicators_with_dots_in_their_names(spark):
    rows = spark.createDataFrame([(1.0, 1), (3.0, 0)], ["x", "region__St. Somewhere"])
    got = scale_features(rows, {"x": (1.0, 3.0)}).collect()
    assert [tuple(r) for r in got] == [(0.0, 1), (1.0, 0)]


def test_score_with_line_end_is_unreadable(spark):
    rows = spark.createDataFrame([("72\n",), ("72",), (" 72.5 ",)], ["score"])
    assert [r[0] for r in rows.select(parse_score("score")).collect()] == [None, 72.0, 72.5]


def test_exported_records_are_standard_csv(spark, sf0001):
    pipeline = FeaturePipeline(spark, sf0001, "csv_quotes")
    for path in glob.glob(pipeline.export_prepared_csv() + "/*.csv"):
        with open(path, newline="") as file:
            assert {len(row) for row in csv.reader(file)} <= {len(pipeline.prepared.columns)}


def test_partitioned_stage_without_rows_reads_back(spark, sf0001):
    empty = spark.createDataFrame([], "part string, value long")
    written = Workspace(spark, sf0001, "no_rows").write(empty, "stage", partition_by=["part"])
    assert written.columns == ["part", "value"] and written.count() == 0


def test_stages_belong_to_their_input(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="riskpath-input-")
    before = input_fingerprint(spark, folder)
    spark.range(3).withColumn("part", F.lit(1)).write.partitionBy("part").parquet(folder + "/t.parquet")
    first = input_fingerprint(spark, folder)
    spark.range(1).write.mode("append").parquet(folder + "/t.parquet/part=1")
    assert len({before, first, input_fingerprint(spark, folder)}) == 3

    whole = FeaturePipeline(spark, sf0001, "own_tables").base_features.count()
    tables = load_tables(spark, sf0001)
    few = replace(tables, student_info=tables.student_info.limit(40))
    assert FeaturePipeline(spark, sf0001, "own_tables", tables=few).base_features.count() < whole


def test_refresh_admits_new_enrolments_and_skips_old_batches(spark, sf0001):
    tables = load_tables(spark, sf0001)
    is_new = F.col("id_student") % 3 == 0
    old = replace(tables, student_registration=tables.student_registration.where(~is_new),
                  student_vle=tables.student_vle.where(~is_new), student_assessment=tables.student_assessment.where(~is_new))
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="riskpath-store-"))
    store.build(old)
    for batch in (0, 1, 0):
        part = is_new & (F.col("id_student") % 2 == batch)
        result = store.refresh(tables, tables.student_vle.where(part), tables.student_assessment.where(part), f"b{batch}")
    whole = FeatureStore(spark, tempfile.mkdtemp(prefix="riskpath-store-")).build(tables)
    rounded = lambda df: df.select(*ENROLMENT, F.round("average_score", 6), "sum_clicks",
                                   F.round("course_difficulty", 6), "assessments_amount")
    assert rounded(result).exceptAll(rounded(whole)).count() == 0 and result.count() == whole.count()


def test_stored_sums_give_weighted_and_plain_averages(spark):
    sums = lambda **own: [own.get(c) for c in SUMS]
    rows = [("A", "p", 1, *sums(click_rows=2, sum_clicks=5, submissions=2, _scored=2, _weighted=2, _sw=700.0, _w=10.0, _s=150.0)),
            ("A", "p", 2, *sums(click_rows=1, sum_clicks=1, submissions=2, _scored=2, _weighted=1, _sw=80.0, _w=1.0, _s=100.0)),
            ("A", "p", 3, *sums(click_rows=1, sum_clicks=1, submissions=2, _scored=1, _weighted=2, _sw=80.0, _w=2.0, _s=80.0)),
            ("A", "p", 4, *sums(click_rows=1, sum_clicks=1))]
    kinds = ", ".join(f"{c} {'double' if c in ('_sw', '_w', '_s') else 'long'}" for c in SUMS)
    state = spark.createDataFrame(rows, f"code_module string, code_presentation string, id_student long, {kinds}")
    got = {r.id_student: (r.average_score, r.course_difficulty) for r in features_from_state(state).collect()}
    assert got == {1: (70.0, 60.0), 2: (50.0, 60.0), 3: (None, 60.0)}
