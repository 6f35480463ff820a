"""Enrolment-level operators: the joins into one record per enrolment and the feature table.

The plan aggregates each fact table to the enrolment grain first (partial aggregation on the map
side) and only then joins, so the joins see one row per enrolment per side. The three course
tables are fixed in size and broadcast behind a row-count check. Nested per-enrolment lists are
built only for the nested record itself, never on the feature path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpath.functions.calendar import course_month
from riskpath.functions.joins import sized_broadcast
from riskpath.operators.clicks import MONTH_COLUMNS, daily_site_clicks, monthly_click_pivot
from riskpath.operators.submissions import SLOT_COLUMNS, submission_slots, weighted_average_scores
from riskpath.sources.tables import ENROLMENT, PRESENTATION

INFO_COLUMNS = [
    "gender", "region", "highest_education", "imd_band", "age_band",
    "num_of_prev_attempts", "studied_credits", "disability", "final_result",
]


def distinct_enrolments(student_info: DataFrame) -> DataFrame:
    """One row per enrolment of the demographics table (repeated rows are copies)."""
    return student_info.dropDuplicates(ENROLMENT)


def registered_enrolments(
    student_info: DataFrame, student_registration: DataFrame, courses: DataFrame
) -> DataFrame:
    """Distinct enrolments with a registration row and a known course (inner joins)."""
    reg = student_registration.select(*ENROLMENT, "date_registration", "date_unregistration")
    course = sized_broadcast(courses.select(*PRESENTATION, "module_presentation_length"))
    return (
        distinct_enrolments(student_info)
        .join(reg, ENROLMENT, "inner")
        .join(course, PRESENTATION, "inner")
    )


ENROLMENT_COLUMNS = [*ENROLMENT, *INFO_COLUMNS, "date_registration", "date_unregistration",
                     "module_presentation_length"]


def prepare_enrolment_records(
    registered: DataFrame, clicks: DataFrame, subs: DataFrame
) -> DataFrame:
    """One nested record per enrolment with at least one click and one submission.

    ``vles`` lists daily clicks per (site, day, activity type), sorted by site, day and type;
    ``assessments`` lists every submission sorted by day, assessment and score (missing first).
    Each list is bounded by the course's sites times its days, or its assessments, which the
    fixed course tables limit.
    """
    daily = daily_site_clicks(clicks.repartition(*ENROLMENT))  # one shuffle for the totals, lists and joins
    vles = daily.groupBy(*ENROLMENT).agg(
        F.sort_array(
            F.collect_list(F.struct("id_site", "date", "activity_type", "sum_click"))
        ).alias("vles")
    )
    record = F.struct(
        "id_assessment",
        "date_submitted",
        F.col("score_value").alias("score"),
        "assessment_type",
        "date",
        "weight",
    )
    assessed = subs.groupBy(*ENROLMENT).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("date_submitted").alias("k1"),
                    F.col("id_assessment").alias("k2"),
                    F.col("score_value").alias("k3"),
                    record.alias("v"),
                )
            )
        ).alias("_sorted")
    )
    assessed = assessed.select(
        *ENROLMENT, F.transform("_sorted", lambda x: x["v"]).alias("assessments")
    )
    return (
        registered.join(vles, ENROLMENT, "inner")
        .join(assessed, ENROLMENT, "inner")
        .select(*ENROLMENT_COLUMNS, "vles", "assessments")
    )


def submission_features(subs: DataFrame) -> DataFrame:
    """Per enrolment: submission count, weighted average and the first seven scores."""
    averages = weighted_average_scores(subs)
    return averages.join(submission_slots(subs), ENROLMENT, "inner").withColumnRenamed(
        "submissions", "assessments_amount"
    )


def click_features(clicks: DataFrame) -> DataFrame:
    """Per enrolment: clicks in each of the first seven months and in total."""
    return monthly_click_pivot(clicks).withColumnRenamed("total_clicks", "sum_clicks")


def enrolment_base_features(
    registered: DataFrame, clicks: DataFrame, subs: DataFrame
) -> DataFrame:
    """Feature row per enrolment that has clicks and submissions, before the course average."""
    return (
        registered.join(click_features(clicks), ENROLMENT, "inner")
        .join(submission_features(subs), ENROLMENT, "inner")
    )


EXTENDED_COLUMNS = [
    *ENROLMENT_COLUMNS, "assessments_amount", "average_score", "sum_clicks", "course_difficulty",
    *SLOT_COLUMNS, *MONTH_COLUMNS,
]


def course_difficulty(features: DataFrame) -> DataFrame:
    """Per presentation: enrolments, scored enrolments and the mean weighted average score."""
    return features.groupBy(*PRESENTATION).agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count("average_score").alias("scored"),
        F.avg("average_score").alias("course_difficulty"),
    )


def attach_course_difficulty(base: DataFrame) -> DataFrame:
    """Add each presentation's mean average score to its enrolments.

    The per-presentation table has one row per presentation, a count fixed by the course
    catalogue, so it is broadcast (checked) instead of windowing over a few huge groups.
    ``base`` should be a materialized table: it is read twice.
    """
    stats = sized_broadcast(course_difficulty(base).select(*PRESENTATION, "course_difficulty"))
    return base.join(stats, PRESENTATION, "inner").select(*EXTENDED_COLUMNS)


def course_max_total_weight(subs: DataFrame, prepared_keys: DataFrame) -> DataFrame:
    """Per presentation: the largest per-enrolment total weight, floor 0.

    An enrolment whose submissions include a NULL weight is skipped; a presentation whose
    enrolments are all skipped reports 0.
    """
    totals = (
        subs.join(prepared_keys, ENROLMENT, "left_semi")
        .groupBy(*ENROLMENT)
        .agg(
            F.sum("weight").alias("total"),
            (F.count("weight") == F.count(F.lit(1))).alias("complete"),
        )
    )
    return totals.groupBy(*PRESENTATION).agg(
        F.greatest(
            F.coalesce(F.max(F.when(F.col("complete"), F.col("total"))), F.lit(0.0)), F.lit(0.0)
        ).alias("max_weight")
    )


def course_presentation_summary(extended: DataFrame) -> DataFrame:
    """Per presentation: enrolments, outcome counts, mean weighted score and total clicks."""
    outcome = F.col("final_result")
    return extended.groupBy(*PRESENTATION, "module_presentation_length").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count(F.when(outcome == "Withdrawn", 1)).alias("withdrawn"),
        F.count(F.when(outcome == "Fail", 1)).alias("failed"),
        F.count(F.when(outcome == "Pass", 1)).alias("passed"),
        F.count(F.when(outcome == "Distinction", 1)).alias("distinctions"),
        F.avg("average_score").alias("mean_average_score"),
        F.sum("sum_clicks").cast("bigint").alias("total_clicks"),
    ).select(
        *PRESENTATION, "module_presentation_length", "enrolments", "withdrawn", "failed",
        "passed", "distinctions", "mean_average_score", "total_clicks",
    )


def outcome_by_engagement_month(extended: DataFrame) -> DataFrame:
    """Mean monthly clicks and share of zero-click months per final result and month.

    Aggregates first (one row per result), then unpivots the small result: the feature table is
    never exploded.
    """
    aggs = [F.count(F.lit(1)).alias("enrolments")]
    for m, name in enumerate(MONTH_COLUMNS, start=1):
        aggs.append(F.avg(name).alias(f"mean_{m}"))
        aggs.append(F.avg((F.col(name) == 0).cast("double")).alias(f"zero_{m}"))
    per = extended.groupBy("final_result").agg(*aggs)
    months = F.explode(
        F.array(*[
            F.struct(F.lit(m).alias("month"), F.col(f"mean_{m}").alias("mean_clicks"),
                     F.col(f"zero_{m}").alias("zero_click_share"))
            for m in range(1, len(MONTH_COLUMNS) + 1)
        ])
    ).alias("m")
    return per.select("final_result", "enrolments", months).select(
        "final_result", "m.month", "enrolments", "m.mean_clicks", "m.zero_click_share"
    )


def withdrawals_by_month(student_registration: DataFrame) -> DataFrame:
    """Withdrawals per presentation and 30-day month (before-start ones in month 1)."""
    d = F.col("date_unregistration")
    return (
        student_registration.where(d.isNotNull())
        .withColumn("month", course_month(d))
        .groupBy(*PRESENTATION, "month")
        .agg(
            F.count(F.lit(1)).alias("withdrawals"),
            F.count(F.when(d < 0, 1)).alias("before_start"),
        )
    )


WITHDRAWALS_BY_MONTH_SQL = """
SELECT code_module, code_presentation,
       CAST(floor(greatest(date_unregistration, 0) / 30) AS INTEGER) + 1 AS month,
       COUNT(*) AS withdrawals, COUNT(*) FILTER (WHERE date_unregistration < 0) AS before_start
FROM student_registration WHERE date_unregistration IS NOT NULL
GROUP BY ALL
"""


def student_attempt_history(student_info: DataFrame) -> DataFrame:
    """Each enrolment's attempt number on its module and the result of the previous attempt.

    Presentation codes sort as year then B before J, which is their text order. Windows are per
    student, so each holds at most one row per presentation of the catalogue.
    """
    e = distinct_enrolments(student_info).select(*ENROLMENT, "final_result")
    per_module = Window.partitionBy("id_student", "code_module").orderBy("code_presentation")
    per_student = Window.partitionBy("id_student")
    return e.select(
        *ENROLMENT,
        "final_result",
        F.row_number().over(per_module).cast("int").alias("attempt_no"),
        F.lag("final_result").over(per_module).alias("previous_result"),
        F.count(F.lit(1)).over(per_student).cast("int").alias("enrolments_total"),
    )


STUDENT_ATTEMPT_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info)
SELECT code_module, code_presentation, id_student, final_result,
       CAST(row_number() OVER (PARTITION BY id_student, code_module ORDER BY code_presentation) AS INTEGER) AS attempt_no,
       lag(final_result) OVER (PARTITION BY id_student, code_module ORDER BY code_presentation) AS previous_result,
       CAST(COUNT(*) OVER (PARTITION BY id_student) AS INTEGER) AS enrolments_total
FROM e
"""


def preview_enrolments(student_info: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` demographic rows in enrolment-key order, numbered from 1.

    A top-``n`` sort (each task keeps its own ``n`` best rows); the numbering window only ever
    sees those ``n`` rows.
    """
    first = student_info.orderBy(*ENROLMENT).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*ENROLMENT)).cast("int").alias("position"),
        *ENROLMENT,
        *INFO_COLUMNS,
    )


PREVIEW_ENROLMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY code_module, code_presentation, id_student) AS INTEGER) AS position, *
FROM (SELECT * FROM student_info ORDER BY code_module, code_presentation, id_student LIMIT 5)
"""


def join_loss_report(
    student_info: DataFrame,
    student_registration: DataFrame,
    courses: DataFrame,
    clicks: DataFrame,
    subs: DataFrame,
) -> DataFrame:
    """Enrolments kept and dropped by each inner join and filter of the feature pipeline.

    Each test becomes a flag on the distinct enrolments (left joins to key sets aggregated to the
    enrolment grain), and one aggregation counts the running conjunctions.
    """
    e = student_info.select(*ENROLMENT).distinct()
    reg = student_registration.select(*ENROLMENT).distinct().withColumn("_reg", F.lit(True))
    course = sized_broadcast(courses.select(*PRESENTATION).distinct()).withColumn("_course", F.lit(True))
    clicked = clicks.select(*ENROLMENT).distinct().withColumn("_clicks", F.lit(True))
    scored = weighted_average_scores(subs).select(
        *ENROLMENT,
        F.lit(True).alias("_subs"),
        F.col("average_score").isNotNull().alias("_scored"),
    )
    flags = (
        e.join(reg, ENROLMENT, "left")
        .join(course, PRESENTATION, "left")
        .join(clicked, ENROLMENT, "left")
        .join(scored, ENROLMENT, "left")
    )
    f = [F.coalesce(F.col(c), F.lit(False)) for c in ("_reg", "_course", "_clicks", "_subs", "_scored")]
    running = [F.lit(True)]
    for flag in f:
        running.append(running[-1] & flag)
    stages = ["student_info", "with_registration", "with_course", "with_clicks",
              "with_submissions", "with_average_score"]
    counts = flags.agg(*[F.count(F.when(r, 1)).alias(f"s{i}") for i, r in enumerate(running)])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(name).alias("stage"),
            F.col(f"s{i}").alias("enrolments"),
            (F.col(f"s{i - 1}") - F.col(f"s{i}") if i else F.lit(0).cast("bigint")).alias("dropped"),
        )
        for i, name in enumerate(stages)
    ]))
    return counts.select(rows.alias("r")).select("r.*")


# Reference SQL (DuckDB) for the feature table; the jobs over it reuse this chain of CTEs.
_SCORE_SQL = ("CASE WHEN regexp_full_match(trim(sa.score), '[+-]?[0-9]+(\\.[0-9]+)?') "
              "THEN CAST(trim(sa.score) AS DOUBLE) END")
EXTENDED_CTES = """
WITH e AS (
  SELECT i.*, r.date_registration, r.date_unregistration, c.module_presentation_length
  FROM (SELECT DISTINCT * FROM student_info) i
  JOIN student_registration r USING (code_module, code_presentation, id_student)
  JOIN courses c USING (code_module, code_presentation)),
clicks AS (
  SELECT v.*, CAST(floor(greatest(v.date, 0) / 30) AS INTEGER) + 1 AS month
  FROM student_vle v JOIN vle s ON s.code_module = v.code_module
   AND s.code_presentation = v.code_presentation AND s.id_site = v.id_site),
cf AS (
  SELECT code_module, code_presentation, id_student, SUM(sum_click) AS sum_clicks,
""" + ",\n".join(
    f"    COALESCE(SUM(sum_click) FILTER (WHERE month = {m}), 0) AS vle_click_month_{m}" for m in range(1, 8)
) + """
  FROM clicks GROUP BY ALL),
subs AS (
  SELECT a.code_module, a.code_presentation, sa.id_student, sa.date_submitted, sa.id_assessment,
         a.weight, """ + _SCORE_SQL + """ AS score_value
  FROM student_assessment sa JOIN assessments a USING (id_assessment)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code_module, code_presentation, id_student
            ORDER BY date_submitted, id_assessment, score_value NULLS FIRST) AS slot FROM subs),
sf AS (
  SELECT code_module, code_presentation, id_student, COUNT(*) AS assessments_amount,
         CASE WHEN COUNT(score_value) < COUNT(*) THEN NULL
              WHEN COUNT(weight) = COUNT(*) AND SUM(weight) > 0 THEN SUM(score_value * weight) / SUM(weight)
              ELSE AVG(score_value) END AS average_score,
""" + ",\n".join(
    f"    MAX(score_value) FILTER (WHERE slot = {i}) AS assessment_{i}_score" for i in range(1, 8)
) + """
  FROM ranked GROUP BY ALL),
base AS (
  SELECT * FROM e JOIN cf USING (code_module, code_presentation, id_student)
  JOIN sf USING (code_module, code_presentation, id_student)),
extended AS (
  SELECT base.*, d.course_difficulty FROM base JOIN (
    SELECT code_module, code_presentation, AVG(average_score) AS course_difficulty
    FROM base GROUP BY ALL) d USING (code_module, code_presentation))
"""

EXTEND_ENROLMENT_FEATURES_SQL = EXTENDED_CTES + "SELECT " + ", ".join(EXTENDED_COLUMNS) + " FROM extended"

COURSE_DIFFICULTY_SQL = EXTENDED_CTES + """
SELECT code_module, code_presentation, COUNT(*) AS enrolments, COUNT(average_score) AS scored,
       AVG(average_score) AS course_difficulty
FROM extended GROUP BY ALL
"""

COURSE_PRESENTATION_SUMMARY_SQL = EXTENDED_CTES + """
SELECT code_module, code_presentation, module_presentation_length, COUNT(*) AS enrolments,
       COUNT(*) FILTER (WHERE final_result = 'Withdrawn') AS withdrawn,
       COUNT(*) FILTER (WHERE final_result = 'Fail') AS failed,
       COUNT(*) FILTER (WHERE final_result = 'Pass') AS passed,
       COUNT(*) FILTER (WHERE final_result = 'Distinction') AS distinctions,
       AVG(average_score) AS mean_average_score, SUM(sum_clicks) AS total_clicks
FROM extended GROUP BY ALL
"""

OUTCOME_BY_ENGAGEMENT_MONTH_SQL = EXTENDED_CTES + """
SELECT final_result, m.month, COUNT(*) AS enrolments,
       AVG(CASE m.month """ + " ".join(f"WHEN {i} THEN vle_click_month_{i}" for i in range(1, 8)) + """ END) AS mean_clicks,
       AVG(CASE WHEN (CASE m.month """ + " ".join(f"WHEN {i} THEN vle_click_month_{i}" for i in range(1, 8)) + """ END) = 0 THEN 1.0 ELSE 0.0 END) AS zero_click_share
FROM extended CROSS JOIN (SELECT range AS month FROM range(1, 8)) m
GROUP BY ALL
"""

COURSE_MAX_TOTAL_WEIGHT_SQL = EXTENDED_CTES + """,
tot AS (
  SELECT s.code_module, s.code_presentation, s.id_student, SUM(s.weight) AS total,
         COUNT(s.weight) = COUNT(*) AS complete
  FROM subs s JOIN base b USING (code_module, code_presentation, id_student) GROUP BY ALL)
SELECT code_module, code_presentation,
       greatest(COALESCE(MAX(total) FILTER (WHERE complete), 0), 0) AS max_weight
FROM tot GROUP BY ALL
"""

ENROLMENT_JOIN_LOSS_REPORT_SQL = EXTENDED_CTES + """,
s1 AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info),
s2 AS (SELECT * FROM s1 WHERE (code_module, code_presentation, id_student) IN
         (SELECT (code_module, code_presentation, id_student) FROM student_registration)),
s3 AS (SELECT * FROM s2 WHERE (code_module, code_presentation) IN
         (SELECT (code_module, code_presentation) FROM courses)),
s4 AS (SELECT * FROM s3 WHERE (code_module, code_presentation, id_student) IN
         (SELECT (code_module, code_presentation, id_student) FROM clicks)),
s5 AS (SELECT * FROM s4 WHERE (code_module, code_presentation, id_student) IN
         (SELECT (code_module, code_presentation, id_student) FROM subs)),
s6 AS (SELECT * FROM s5 WHERE (code_module, code_presentation, id_student) IN
         (SELECT (code_module, code_presentation, id_student) FROM sf WHERE average_score IS NOT NULL)),
c AS (
  SELECT 1 AS step, 'student_info' AS stage, (SELECT COUNT(*) FROM s1) AS enrolments UNION ALL
  SELECT 2, 'with_registration', (SELECT COUNT(*) FROM s2) UNION ALL
  SELECT 3, 'with_course', (SELECT COUNT(*) FROM s3) UNION ALL
  SELECT 4, 'with_clicks', (SELECT COUNT(*) FROM s4) UNION ALL
  SELECT 5, 'with_submissions', (SELECT COUNT(*) FROM s5) UNION ALL
  SELECT 6, 'with_average_score', (SELECT COUNT(*) FROM s6))
SELECT step, stage, enrolments, COALESCE(lag(enrolments) OVER (ORDER BY step) - enrolments, 0) AS dropped
FROM c
"""


def activity_type_engagement_by_outcome(student_info: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per final result and activity type: enrolments that used that kind of material, their
    clicks on it, and clicks per such enrolment.

    Clicks are reduced to (enrolment, activity type) first, so the join to the outcomes sees one
    row per pair.
    """
    per = clicks.groupBy(*ENROLMENT, "activity_type").agg(F.sum("sum_click").alias("c"))
    outcome = distinct_enrolments(student_info).select(*ENROLMENT, "final_result")
    return per.join(outcome, ENROLMENT, "inner").groupBy("final_result", "activity_type").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.sum("c").cast("bigint").alias("clicks"),
        (F.sum("c") / F.count(F.lit(1))).alias("clicks_per_enrolment"),
    )


ACTIVITY_TYPE_ENGAGEMENT_BY_OUTCOME_SQL = """
WITH per AS (
  SELECT v.code_module, v.code_presentation, v.id_student, s.activity_type, SUM(v.sum_click) AS c
  FROM student_vle v JOIN vle s ON s.code_module = v.code_module
   AND s.code_presentation = v.code_presentation AND s.id_site = v.id_site
  GROUP BY ALL),
o AS (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info)
SELECT final_result, activity_type, COUNT(*) AS enrolments, SUM(c) AS clicks,
       SUM(c) / COUNT(*) AS clicks_per_enrolment
FROM per JOIN o USING (code_module, code_presentation, id_student)
GROUP BY ALL
"""


def registration_lead_outcomes(student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Outcome mix by how long before the start an enrolment registered, in 30-day bands.

    Band 0 holds registrations in the last 30 days before the start or after it; band b holds
    those 30*b to 30*b+29 days before. Enrolments without a registration day are left out.
    """
    d = F.col("date_registration")
    rows = distinct_enrolments(student_info).select(*ENROLMENT, "final_result").join(
        student_registration.select(*ENROLMENT, "date_registration"), ENROLMENT, "inner"
    ).where(d.isNotNull()).withColumn(
        "lead_band", (F.greatest(-d, F.lit(0)) / F.lit(30)).cast("int")
    )
    outcome = F.col("final_result")
    return rows.groupBy("lead_band").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count(F.when(outcome == "Withdrawn", 1)).alias("withdrawn"),
        F.count(F.when(outcome == "Fail", 1)).alias("failed"),
        F.count(F.when(outcome == "Pass", 1)).alias("passed"),
        F.count(F.when(outcome == "Distinction", 1)).alias("distinctions"),
        F.avg((outcome == "Withdrawn").cast("double")).alias("withdrawn_share"),
    )


REGISTRATION_LEAD_OUTCOMES_SQL = """
WITH e AS (
  SELECT i.final_result, CAST(floor(greatest(-r.date_registration, 0) / 30) AS INTEGER) AS lead_band
  FROM (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
  JOIN student_registration r USING (code_module, code_presentation, id_student)
  WHERE r.date_registration IS NOT NULL)
SELECT lead_band, COUNT(*) AS enrolments,
       COUNT(*) FILTER (WHERE final_result = 'Withdrawn') AS withdrawn,
       COUNT(*) FILTER (WHERE final_result = 'Fail') AS failed,
       COUNT(*) FILTER (WHERE final_result = 'Pass') AS passed,
       COUNT(*) FILTER (WHERE final_result = 'Distinction') AS distinctions,
       AVG(CASE WHEN final_result = 'Withdrawn' THEN 1.0 ELSE 0.0 END) AS withdrawn_share
FROM e GROUP BY ALL
"""
