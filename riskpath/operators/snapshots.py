"""Month-end snapshots: what was known about each enrolled student at the end of each month.

Clicks and submissions are aggregated once per enrolment, with one value for each horizon; only these
small rows are then fanned out to the horizons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpath.functions.calendar import DAYS_PER_MONTH, FEATURE_MONTHS
from riskpath.functions.joins import sized_broadcast
from riskpath.operators.clicks import MONTH_COLUMNS
from riskpath.sources.tables import ENROLMENT, PRESENTATION

HORIZONS = range(1, FEATURE_MONTHS + 1)
COPIED = ["gender", "region", "highest_education", "imd_band", "age_band", "num_of_prev_attempts",
          "studied_credits", "disability"]


def enrolled_at(registration: DataFrame) -> DataFrame:
    """(horizon, enrolment) of students registered before the end of the month and not yet gone."""
    end = F.col("horizon") * DAYS_PER_MONTH
    came = F.col("date_registration").isNull() | (F.col("date_registration") < end)
    stays = F.col("date_unregistration").isNull() | (F.col("date_unregistration") >= end)
    return (registration.withColumn("horizon", F.explode(F.array(*map(F.lit, HORIZONS))))
            .where(came & stays).select("horizon", *ENROLMENT).distinct())


def scores_by_horizon(subs: DataFrame) -> DataFrame:
    """Per enrolment an array with the number and mean score of submissions before each month's end."""
    before = {k: F.col("date_submitted") < k * DAYS_PER_MONTH for k in HORIZONS}
    return subs.groupBy(*ENROLMENT).agg(F.array(*[
        F.struct(F.count_if(b).alias("submissions"), F.avg(F.when(b, F.col("score_value"))).alias("average_score"))
        for b in before.values()]).alias("by_horizon"))


def month_end_rows(info: DataFrame, registration: DataFrame, monthly: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per horizon and enrolled student, but for ``course_difficulty``.

    ``monthly`` holds clicks per month, ``subs`` submissions with parsed scores. Students without
    either stay. If an enrolment has several different rows in ``info``, the first in order counts.
    """
    result = F.col("final_result")
    label = F.when(result.isin("Fail", "Withdrawn"), 0).when(result.isin("Pass", "Distinction"), 1)
    students = info.groupBy(*ENROLMENT).agg(F.min(F.struct(*COPIED, label.alias("label"))).alias("s")).select(
        *ENROLMENT, "s.*")
    known = students.join(monthly.drop("total_clicks"), ENROLMENT, "left").join(scores_by_horizon(subs), ENROLMENT, "left")
    h = F.col("horizon")
    months = [F.when(F.lit(m) <= h, F.coalesce(c, F.lit(0).cast("long"))).alias(c)
              for m, c in enumerate(MONTH_COLUMNS, start=1)]
    clicks = sum((F.when(F.lit(m) <= h, F.coalesce(c, F.lit(0))).otherwise(0)
                  for m, c in enumerate(MONTH_COLUMNS, start=1)), F.lit(0))
    at = F.get("by_horizon", h - 1)
    return known.join(enrolled_at(registration), ENROLMENT).select(
        "horizon", *ENROLMENT, *COPIED, *months, (clicks / h).alias("vle_click_average"),
        F.coalesce(at["submissions"], F.lit(0).cast("long")).alias("submissions"),
        at["average_score"].alias("average_score"), "label")


def with_difficulty(rows: DataFrame) -> DataFrame:
    """``rows`` with the mean score of their presentation at the same horizon."""
    mean = rows.groupBy("horizon", *PRESENTATION).agg(F.avg("average_score").alias("course_difficulty"))
    return rows.join(sized_broadcast(mean), ["horizon", *PRESENTATION]).select(
        *[c for c in rows.columns if c != "label"], "course_difficulty", "label")


MONTH_END_SNAPSHOTS_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS horizon FROM range(1, 8)),
e AS (
  SELECT DISTINCT h.horizon, i.* FROM student_info i, h WHERE EXISTS (
    SELECT 1 FROM student_registration r
    WHERE r.code_module = i.code_module AND r.code_presentation = i.code_presentation AND r.id_student = i.id_student
      AND (r.date_registration IS NULL OR r.date_registration < 30 * horizon)
      AND (r.date_unregistration IS NULL OR r.date_unregistration >= 30 * horizon))),
c AS (
  SELECT v.code_module, v.code_presentation, v.id_student,
""" + ",\n".join(
    f"         COALESCE(SUM(v.sum_click) FILTER (WHERE greatest(v.date, 0) // 30 = {m - 1}), 0) AS m{m}" for m in HORIZONS
) + """
  FROM student_vle v JOIN vle s USING (code_module, code_presentation, id_site) GROUP BY ALL),
s AS (
  SELECT h.horizon, a.code_module, a.code_presentation, sa.id_student, COUNT(*) AS submissions,
         AVG(CASE WHEN regexp_full_match(trim(sa.score), '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN CAST(trim(sa.score) AS DOUBLE) END) AS average_score
  FROM h, student_assessment sa JOIN assessments a USING (id_assessment)
  WHERE sa.date_submitted < 30 * h.horizon GROUP BY ALL)
SELECT e.horizon, code_module, code_presentation, id_student, gender, region, highest_education, imd_band, age_band,
       num_of_prev_attempts, studied_credits, disability,
""" + ",\n".join(
    f"       CASE WHEN {m} <= e.horizon THEN COALESCE(m{m}, 0) END AS vle_click_month_{m}" for m in HORIZONS
) + """,
       (""" + " + ".join(f"CASE WHEN {m} <= e.horizon THEN COALESCE(m{m}, 0) ELSE 0 END" for m in HORIZONS) + """
       ) / e.horizon AS vle_click_average,
       COALESCE(s.submissions, 0) AS submissions, s.average_score,
       AVG(s.average_score) OVER (PARTITION BY e.horizon, code_module, code_presentation) AS course_difficulty,
       CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 0 WHEN final_result IN ('Pass', 'Distinction') THEN 1 END
         AS label
FROM e LEFT JOIN c USING (code_module, code_presentation, id_student)
       LEFT JOIN s USING (horizon, code_module, code_presentation, id_student)
"""
