"""Click, submission and registration jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from riskpath.operators import clicks as click_ops
from riskpath.operators import enrolments as enr_ops
from riskpath.operators import submissions as sub_ops
from riskpath.plans import activity

from sql_reference import assert_matches_sql

CASES = [
    (activity.daily_site_clicks, click_ops.DAILY_SITE_CLICKS_SQL),
    (activity.monthly_click_pivot, click_ops.MONTHLY_CLICK_PIVOT_SQL),
    (activity.daily_active_students, click_ops.DAILY_ACTIVE_STUDENTS_SQL),
    (activity.activity_type_clicks_by_month, click_ops.ACTIVITY_TYPE_CLICKS_BY_MONTH_SQL),
    (activity.weighted_average_scores, sub_ops.WEIGHTED_AVERAGE_SCORES_SQL),
    (activity.first_assessment_slots, sub_ops.FIRST_ASSESSMENT_SLOTS_SQL),
    (activity.score_type_audit, sub_ops.SCORE_TYPE_AUDIT_SQL),
    (activity.assessment_submission_summary, sub_ops.ASSESSMENT_SUBMISSION_SUMMARY_SQL),
    (activity.assessment_weight_audit, sub_ops.ASSESSMENT_WEIGHT_AUDIT_SQL),
    (activity.withdrawals_by_month, enr_ops.WITHDRAWALS_BY_MONTH_SQL),
    (activity.student_attempt_history, enr_ops.STUDENT_ATTEMPT_HISTORY_SQL),
    (activity.preview_enrolments, enr_ops.PREVIEW_ENROLMENTS_SQL),
    (activity.activity_type_engagement_by_outcome, enr_ops.ACTIVITY_TYPE_ENGAGEMENT_BY_OUTCOME_SQL),
    (activity.registration_lead_outcomes, enr_ops.REGISTRATION_LEAD_OUTCOMES_SQL),
    (activity.assessment_type_scores_by_outcome, sub_ops.ASSESSMENT_TYPE_SCORES_BY_OUTCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
