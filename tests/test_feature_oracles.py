"""Feature-table jobs against DuckDB reference SQL, on regular and odd rows."""

from __future__ import annotations

import pytest

from riskpath.operators import encoding as enc
from riskpath.operators import enrolments as enr
from riskpath.plans import activity, features

from sql_reference import assert_matches_sql

CASES = [
    (features.extend_enrolment_features, enr.EXTEND_ENROLMENT_FEATURES_SQL),
    (features.course_difficulty, enr.COURSE_DIFFICULTY_SQL),
    (features.course_presentation_summary, enr.COURSE_PRESENTATION_SUMMARY_SQL),
    (features.outcome_by_engagement_month, enr.OUTCOME_BY_ENGAGEMENT_MONTH_SQL),
    (features.course_max_total_weight, enr.COURSE_MAX_TOTAL_WEIGHT_SQL),
    (activity.enrolment_join_loss_report, enr.ENROLMENT_JOIN_LOSS_REPORT_SQL),
    (features.category_vocabulary, enr.EXTENDED_CTES + enc.CATEGORY_VOCABULARY_SQL_TAIL),
    (features.min_max_bounds, enr.EXTENDED_CTES + enc.MIN_MAX_BOUNDS_SQL_TAIL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
