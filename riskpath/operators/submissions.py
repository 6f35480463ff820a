"""Submission operators: scores, weights and the first assessments of each enrolment.

A submission gets its presentation from its assessment, so every operator starts from the
submissions joined to the (fixed, broadcast) assessment table. Aggregations are per enrolment
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.joins import sized_broadcast
from riskpath.functions.scores import is_junk_score, is_missing_score, parse_score
from riskpath.sources.tables import ENROLMENT, PRESENTATION

FIRST_SLOTS = 7
SLOT_COLUMNS = [f"assessment_{i}_score" for i in range(1, FIRST_SLOTS + 1)]

# Order of an enrolment's submissions: by day, then assessment, then score with missing first.
def submission_order() -> list[F.Column]:
    return [
        F.col("date_submitted").asc(),
        F.col("id_assessment").asc(),
        F.col("score_value").asc_nulls_first(),
    ]


def submissions(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Submissions of known assessments with their presentation, type, due day and weight.

    Adds ``score_value``: the parsed score (NULL when missing or unreadable). Repeats are kept.
    """
    meta = sized_broadcast(
        assessments.select(*PRESENTATION, "id_assessment", "assessment_type", "date", "weight")
    )
    return student_assessment.join(meta, "id_assessment", "inner").withColumn(
        "score_value", parse_score("score")
    )


def weighted_average_scores(subs: DataFrame) -> DataFrame:
    """Per enrolment: submission count and the weighted average score.

    NULL if any score is missing (even at weight 0); else ``sum(score*weight)/sum(weight)`` when
    no weight is NULL and the weights sum above 0; else the plain mean.
    """
    agg = subs.groupBy(*ENROLMENT).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("score_value").alias("_scored"),
        F.count("weight").alias("_weighted"),
        F.sum(F.col("score_value") * F.col("weight")).alias("_sw"),
        F.sum("weight").alias("_w"),
        F.avg("score_value").alias("_mean"),
    )
    return agg.select(
        *ENROLMENT,
        "submissions",
        average_score_expr(F.col("_mean")).alias("average_score"),
    )


def average_score_expr(mean: F.Column) -> F.Column:
    """The weighted-average rule over the partial sums of ``weighted_average_scores`` and the plain mean."""
    return (
        F.when(F.col("_scored") < F.col("submissions"), F.lit(None).cast("double"))
        .when(
            (F.col("_weighted") == F.col("submissions")) & (F.col("_w") > 0),
            F.col("_sw") / F.col("_w"),
        )
        .otherwise(mean)
    )


WEIGHTED_AVERAGE_SCORES_SQL = """
WITH s AS (
  SELECT a.code_module, a.code_presentation, sa.id_student, a.weight,
         CASE WHEN regexp_full_match(trim(sa.score), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(sa.score) AS DOUBLE) END AS score_value
  FROM student_assessment sa JOIN assessments a USING (id_assessment))
SELECT code_module, code_presentation, id_student, COUNT(*) AS submissions,
       CASE WHEN COUNT(score_value) < COUNT(*) THEN NULL
            WHEN COUNT(weight) = COUNT(*) AND SUM(weight) > 0
              THEN SUM(score_value * weight) / SUM(weight)
            ELSE AVG(score_value) END AS average_score
FROM s GROUP BY ALL
"""


def submission_slots(subs: DataFrame, slots: int = FIRST_SLOTS) -> DataFrame:
    """Per enrolment: the scores of its first ``slots`` submissions in submission order.

    ``row_number() <= slots`` lets Spark insert a partial group limit before the shuffle, so a
    very active enrolment sends at most ``slots`` rows per map task.
    """
    w = Window.partitionBy(*ENROLMENT).orderBy(*submission_order())
    return (
        subs.select(*ENROLMENT, "date_submitted", "id_assessment", "score_value")
        .withColumn("_slot", F.row_number().over(w))
        .where(F.col("_slot") <= slots)
        .groupBy(*ENROLMENT)
        .agg(*[
            F.max(F.when(F.col("_slot") == i, F.col("score_value"))).alias(f"assessment_{i}_score")
            for i in range(1, slots + 1)
        ])
    )


def first_assessment_slots(subs: DataFrame, slots: int = FIRST_SLOTS) -> DataFrame:
    """Per enrolment: submission count and the scores of its first ``slots`` submissions."""
    counts = subs.groupBy(*ENROLMENT).agg(F.count(F.lit(1)).alias("submissions"))
    return counts.join(submission_slots(subs, slots), ENROLMENT, "inner").select(
        *ENROLMENT, "submissions", *[f"assessment_{i}_score" for i in range(1, slots + 1)]
    )


FIRST_ASSESSMENT_SLOTS_SQL = """
WITH s AS (
  SELECT a.code_module, a.code_presentation, sa.id_student, sa.date_submitted, sa.id_assessment,
         CASE WHEN regexp_full_match(trim(sa.score), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(sa.score) AS DOUBLE) END AS score_value
  FROM student_assessment sa JOIN assessments a USING (id_assessment)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY code_module, code_presentation, id_student
                               ORDER BY date_submitted, id_assessment, score_value NULLS FIRST) AS slot
  FROM s)
SELECT code_module, code_presentation, id_student, COUNT(*) AS submissions,
""" + ",\n".join(
    f"       MAX(score_value) FILTER (WHERE slot = {i}) AS assessment_{i}_score"
    for i in range(1, FIRST_SLOTS + 1)
) + """
FROM r GROUP BY ALL
"""


def score_type_audit(student_assessment: DataFrame) -> DataFrame:
    """Submission rows whose score text is present but is not a number, as in the source."""
    return student_assessment.where(is_junk_score("score")).select(
        "id_assessment", "id_student", "date_submitted", "is_banked", "score"
    )


SCORE_TYPE_AUDIT_SQL = """
SELECT id_assessment, id_student, date_submitted, is_banked, score
FROM student_assessment
WHERE score IS NOT NULL AND trim(score) NOT IN ('', '?')
  AND NOT regexp_full_match(trim(score), '[+-]?[0-9]+(\\.[0-9]+)?')
"""


def assessment_submission_summary(
    student_assessment: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Per assessment (all of them): submissions, students, missing and junk scores, mean score,
    late and banked submissions."""
    due = sized_broadcast(assessments.select("id_assessment", "date"))
    per = (
        student_assessment.join(due, "id_assessment", "inner")
        .groupBy("id_assessment")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.countDistinct("id_student").alias("students"),
            F.count(F.when(is_missing_score("score"), 1)).alias("missing_scores"),
            F.count(F.when(is_junk_score("score"), 1)).alias("junk_scores"),
            F.avg(parse_score("score")).alias("mean_score"),
            F.count(
                F.when(F.col("date").isNotNull() & (F.col("date_submitted") > F.col("date")), 1)
            ).alias("late"),
            F.count(F.when(F.col("is_banked") == 1, 1)).alias("banked"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return assessments.join(per, "id_assessment", "left").select(
        "id_assessment",
        *PRESENTATION,
        "assessment_type",
        *[
            F.coalesce(c, zero).alias(c)
            for c in ("submissions", "students", "missing_scores", "junk_scores")
        ],
        "mean_score",
        F.coalesce("late", zero).alias("late"),
        F.coalesce("banked", zero).alias("banked"),
    )


ASSESSMENT_SUBMISSION_SUMMARY_SQL = """
WITH p AS (
  SELECT sa.*, a.date,
         CASE WHEN regexp_full_match(trim(sa.score), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(sa.score) AS DOUBLE) END AS score_value,
         (sa.score IS NULL OR trim(sa.score) IN ('', '?')) AS missing
  FROM student_assessment sa JOIN assessments a USING (id_assessment)),
g AS (
  SELECT id_assessment, COUNT(*) AS submissions, COUNT(DISTINCT id_student) AS students,
         COUNT(*) FILTER (WHERE missing) AS missing_scores,
         COUNT(*) FILTER (WHERE NOT missing AND score_value IS NULL) AS junk_scores,
         AVG(score_value) AS mean_score,
         COUNT(*) FILTER (WHERE date IS NOT NULL AND date_submitted > date) AS late,
         COUNT(*) FILTER (WHERE is_banked = 1) AS banked
  FROM p GROUP BY id_assessment)
SELECT a.id_assessment, a.code_module, a.code_presentation, a.assessment_type,
       COALESCE(g.submissions, 0) AS submissions, COALESCE(g.students, 0) AS students,
       COALESCE(g.missing_scores, 0) AS missing_scores, COALESCE(g.junk_scores, 0) AS junk_scores,
       g.mean_score, COALESCE(g.late, 0) AS late, COALESCE(g.banked, 0) AS banked
FROM assessments a LEFT JOIN g USING (id_assessment)
"""


def assessment_weight_audit(courses: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per presentation: assessments, exams, coursework and exam weight totals, NULL weights."""
    is_exam = F.col("assessment_type") == "Exam"
    per = assessments.groupBy(*PRESENTATION).agg(
        F.count(F.lit(1)).alias("assessments"),
        F.count(F.when(is_exam, 1)).alias("exams"),
        F.sum(F.when(~is_exam, F.col("weight"))).alias("coursework_weight"),
        F.sum(F.when(is_exam, F.col("weight"))).alias("exam_weight"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("null_weights"),
    )
    zero = F.lit(0).cast("bigint")
    return courses.select(*PRESENTATION).join(per, PRESENTATION, "left").select(
        *PRESENTATION,
        F.coalesce("assessments", zero).alias("assessments"),
        F.coalesce("exams", zero).alias("exams"),
        F.coalesce("coursework_weight", F.lit(0.0)).alias("coursework_weight"),
        F.coalesce("exam_weight", F.lit(0.0)).alias("exam_weight"),
        F.coalesce("null_weights", zero).alias("null_weights"),
    )


ASSESSMENT_WEIGHT_AUDIT_SQL = """
SELECT c.code_module, c.code_presentation,
       COUNT(a.id_assessment) AS assessments,
       COUNT(*) FILTER (WHERE a.assessment_type = 'Exam') AS exams,
       COALESCE(SUM(a.weight) FILTER (WHERE a.assessment_type <> 'Exam'), 0) AS coursework_weight,
       COALESCE(SUM(a.weight) FILTER (WHERE a.assessment_type = 'Exam'), 0) AS exam_weight,
       COUNT(*) FILTER (WHERE a.id_assessment IS NOT NULL AND a.weight IS NULL) AS null_weights
FROM courses c LEFT JOIN assessments a
  ON a.code_module = c.code_module AND a.code_presentation = c.code_presentation
GROUP BY ALL
"""


def assessment_type_scores_by_outcome(subs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per final result and assessment type: submissions, readable scores, mean score and the
    share of submissions after the due day.

    ``outcomes`` has one row per enrolment with its ``final_result``; submissions are reduced to
    (enrolment, type) partial sums before the join.
    """
    late = F.col("date").isNotNull() & (F.col("date_submitted") > F.col("date"))
    per = subs.groupBy(*ENROLMENT, "assessment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("score_value").alias("scored"),
        F.sum("score_value").alias("total"),
        F.count(F.when(late, 1)).alias("late"),
    )
    return per.join(outcomes.select(*ENROLMENT, "final_result"), ENROLMENT, "inner").groupBy(
        "final_result", "assessment_type"
    ).agg(
        F.sum("n").cast("bigint").alias("submissions"),
        F.sum("scored").cast("bigint").alias("scored"),
        F.try_divide(F.sum("total"), F.sum("scored").cast("double")).alias("mean_score"),
        (F.sum("late") / F.sum("n")).alias("late_share"),
    )


ASSESSMENT_TYPE_SCORES_BY_OUTCOME_SQL = """
WITH s AS (
  SELECT a.code_module, a.code_presentation, sa.id_student, a.assessment_type,
         (a.date IS NOT NULL AND sa.date_submitted > a.date) AS late,
         CASE WHEN regexp_full_match(trim(sa.score), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(sa.score) AS DOUBLE) END AS score_value
  FROM student_assessment sa JOIN assessments a USING (id_assessment)),
o AS (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info)
SELECT final_result, assessment_type, COUNT(*) AS submissions, COUNT(score_value) AS scored,
       AVG(score_value) AS mean_score, AVG(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share
FROM s JOIN o USING (code_module, code_presentation, id_student)
GROUP BY ALL
"""
