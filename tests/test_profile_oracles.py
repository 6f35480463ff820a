"""Profiling and validation jobs against DuckDB reference SQL, on regular and odd rows."""

from __future__ import annotations

import pytest

from riskpath.operators.quality import VALIDATE_RAW_EXTRACTS_SQL
from riskpath.plans import profiling, quality

from sql_reference import assert_matches_sql

CASES = [
    (profiling.profile_raw_tables, profiling.PROFILE_RAW_TABLES_SQL),
    (profiling.numeric_histograms, profiling.NUMERIC_HISTOGRAMS_SQL),
    (profiling.category_value_counts, profiling.CATEGORY_VALUE_COUNTS_SQL),
    (quality.validate_raw_extracts, VALIDATE_RAW_EXTRACTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
