"""Cleaned extracts, month-end snapshots, the backtest and explanations of stored trees."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from riskpath.operators import cleaning, snapshots
from riskpath.plans import forecasting, quality
from riskpath.sources.tables import read_table

from sql_reference import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_cleaning_counts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(quality.clean_raw_extracts(spark, tables_dir), tables_dir, cleaning.CLEAN_RAW_EXTRACTS_SQL)


@pytest.mark.parametrize("name", ["student_info", "student_assessment"])
def test_cleaning_again_changes_nothing(spark, sf0001, name):
    once = cleaning.cleaned(cleaning.judge(read_table(spark, sf0001, name)))
    counts = cleaning.cleaning_counts(cleaning.judge(once)).head()
    assert counts.rows_in == counts.rows_out > 0 and counts.respelled == 0


def test_snapshots(spark, sf0001):
    assert_matches_sql(forecasting.month_end_snapshots(spark, sf0001), sf0001, snapshots.MONTH_END_SNAPSHOTS_SQL)


def test_backtest_counts(spark, sf0001):
    rows = forecasting.next_presentation_backtest(spark, sf0001).collect()
    known = {(r.code_presentation, r.horizon): (r["count"], r.failing) for r in forecasting.month_end_snapshots(
        spark, sf0001).where("label is not null").groupBy("code_presentation", "horizon").agg(
        F.count("*").alias("count"), F.count_if(F.col("label") == 0).alias("failing")).collect()}
    terms = sorted({term for term, _ in known})
    assert {r.code_presentation for r in rows} == set(terms[2:])
    for r in rows:
        earlier = terms[:terms.index(r.code_presentation) - 1]
        assert r.train_rows == sum(known.get((t, r.horizon), (0, 0))[0] for t in earlier)
        assert (r.test_rows, r.failing) == known[r.code_presentation, r.horizon]
        assert r.flagged_failing <= min(r.flagged, r.failing)
        assert r.precision == (r.flagged_failing / r.flagged if r.flagged else 0)
