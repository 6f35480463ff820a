"""Jobs over the click log, submissions and registrations that need no feature stages.

Each job takes ``(spark, tables_dir)``, reads the extracts it needs with declared schemas and
returns the result DataFrame (lazy unless the job writes a table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpath.operators import clicks as click_ops
from riskpath.operators import enrolments as enr
from riskpath.operators import submissions as sub_ops
from riskpath.sources.tables import read_table


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_ops.known_site_clicks(
        read_table(spark, tables_dir, "student_vle"), read_table(spark, tables_dir, "vle")
    )


def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sub_ops.submissions(
        read_table(spark, tables_dir, "student_assessment"), read_table(spark, tables_dir, "assessments")
    )


def daily_site_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per enrolment, site, day and activity type over the click log on known sites."""
    return click_ops.daily_site_clicks(_clicks(spark, tables_dir))


def monthly_click_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per enrolment in each of the first seven 30-day months, and in total."""
    return click_ops.monthly_click_pivot(_clicks(spark, tables_dir))


def daily_active_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active students, clicks and click rows per presentation and course day."""
    return click_ops.daily_active_students(_clicks(spark, tables_dir))


def activity_type_clicks_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, students and sites per presentation, activity type and 30-day month."""
    return click_ops.activity_type_clicks_by_month(_clicks(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct students per learning site (exact for small sites)."""
    return click_ops.approx_distinct_students(_clicks(spark, tables_dir))


def approx_click_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of daily clicks and activity day per presentation."""
    return click_ops.approx_click_quantiles(read_table(spark, tables_dir, "student_vle"))


def weighted_average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted average score per enrolment (plain mean fallback, NULL if a score is missing)."""
    return sub_ops.weighted_average_scores(_submissions(spark, tables_dir))


def first_assessment_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first seven submission scores of each enrolment, as slot columns."""
    return sub_ops.first_assessment_slots(_submissions(spark, tables_dir))


def score_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission rows whose score text is present but not a number."""
    return sub_ops.score_type_audit(read_table(spark, tables_dir, "student_assessment"))


def assessment_submission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assessment: submissions, missing and junk scores, mean score, lateness, banked."""
    return sub_ops.assessment_submission_summary(
        read_table(spark, tables_dir, "student_assessment"), read_table(spark, tables_dir, "assessments")
    )


def assessment_weight_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per presentation: assessment and exam counts, weight totals and NULL weights."""
    return sub_ops.assessment_weight_audit(
        read_table(spark, tables_dir, "courses"), read_table(spark, tables_dir, "assessments")
    )


def withdrawals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals per presentation and 30-day month."""
    return enr.withdrawals_by_month(read_table(spark, tables_dir, "student_registration"))


def student_attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt number and previous result of each enrolment on its module."""
    return enr.student_attempt_history(read_table(spark, tables_dir, "student_info"))


def preview_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five demographic rows in enrolment-key order."""
    return enr.preview_enrolments(read_table(spark, tables_dir, "student_info"))


def enrolment_join_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments kept and dropped by each join and filter of the feature pipeline."""
    return enr.join_loss_report(
        read_table(spark, tables_dir, "student_info"),
        read_table(spark, tables_dir, "student_registration"),
        read_table(spark, tables_dir, "courses"),
        _clicks(spark, tables_dir),
        _submissions(spark, tables_dir),
    )


def activity_type_engagement_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of material students of each final result use, and how much."""
    return enr.activity_type_engagement_by_outcome(read_table(spark, tables_dir, "student_info"),
                                                   _clicks(spark, tables_dir))


def registration_lead_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome mix by registration lead time, in 30-day bands before the start."""
    return enr.registration_lead_outcomes(read_table(spark, tables_dir, "student_info"),
                                          read_table(spark, tables_dir, "student_registration"))


def assessment_type_scores_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and lateness per assessment type for each final result."""
    outcomes = enr.distinct_enrolments(read_table(spark, tables_dir, "student_info"))
    return sub_ops.assessment_type_scores_by_outcome(_submissions(spark, tables_dir), outcomes)
