"""Click-log operators.

The click log is the largest table and is skewed: one presentation's homepage holds about a tenth
of all rows and clicks per student are very uneven. Every operator here joins it to the fixed
site table through a checked broadcast (no shuffle of the log for the join) and aggregates with
map-side partial aggregation, so a hot key leaves each map task as a single partial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpath.functions.calendar import FEATURE_MONTHS, course_month
from riskpath.functions.joins import materialized_broadcast, sized_broadcast
from riskpath.sources.tables import ENROLMENT, PRESENTATION

SITE_KEY = [*PRESENTATION, "id_site"]
MONTH_COLUMNS = [f"vle_click_month_{m}" for m in range(1, FEATURE_MONTHS + 1)]


def known_site_clicks(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Click rows on sites listed for their presentation, with the site's ``activity_type``.

    Rows on unknown sites are left out; repeats and re-deliveries are kept.
    """
    sites = sized_broadcast(vle.select(*SITE_KEY, "activity_type"))
    return student_vle.join(sites, SITE_KEY, "inner")


def daily_site_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per enrolment, site, day and activity type: summed clicks and row count."""
    return clicks.groupBy(*ENROLMENT, "id_site", "date", "activity_type").agg(
        F.sum("sum_click").alias("sum_click"),
        F.count(F.lit(1)).alias("click_rows"),
    )


DAILY_SITE_CLICKS_SQL = """
SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, v.date, s.activity_type,
       SUM(v.sum_click) AS sum_click, COUNT(*) AS click_rows
FROM student_vle v
JOIN vle s ON s.code_module = v.code_module AND s.code_presentation = v.code_presentation
          AND s.id_site = v.id_site
GROUP BY ALL
"""


def monthly_click_pivot(clicks: DataFrame) -> DataFrame:
    """Clicks per enrolment in each of the first seven 30-day months, plus the total.

    One aggregation with seven conditional sums: no pivot shuffle, no per-row arrays.
    """
    month = course_month("date")
    month_sums = [
        F.sum(F.when(month == m, F.col("sum_click")).otherwise(F.lit(0))).cast("bigint").alias(name)
        for m, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    return clicks.groupBy(*ENROLMENT).agg(
        *month_sums, F.sum("sum_click").cast("bigint").alias("total_clicks")
    )


MONTHLY_CLICK_PIVOT_SQL = """
WITH c AS (
  SELECT v.code_module, v.code_presentation, v.id_student, v.sum_click,
         CAST(floor(greatest(v.date, 0) / 30) AS INTEGER) + 1 AS month
  FROM student_vle v
  JOIN vle s ON s.code_module = v.code_module AND s.code_presentation = v.code_presentation
            AND s.id_site = v.id_site)
SELECT code_module, code_presentation, id_student,
""" + ",\n".join(
    f"       COALESCE(SUM(sum_click) FILTER (WHERE month = {m}), 0) AS vle_click_month_{m}"
    for m in range(1, FEATURE_MONTHS + 1)
) + """,
       SUM(sum_click) AS total_clicks
FROM c GROUP BY ALL
"""


def daily_active_students(clicks: DataFrame) -> DataFrame:
    """Distinct active students, clicks and click rows per presentation and course day."""
    return clicks.groupBy(*PRESENTATION, "date").agg(
        F.countDistinct("id_student").alias("active_students"),
        F.sum("sum_click").alias("clicks"),
        F.count(F.lit(1)).alias("click_rows"),
    )


DAILY_ACTIVE_STUDENTS_SQL = """
SELECT v.code_module, v.code_presentation, v.date,
       COUNT(DISTINCT v.id_student) AS active_students, SUM(v.sum_click) AS clicks,
       COUNT(*) AS click_rows
FROM student_vle v
JOIN vle s ON s.code_module = v.code_module AND s.code_presentation = v.code_presentation
          AND s.id_site = v.id_site
GROUP BY ALL
"""


def activity_type_clicks_by_month(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct students and distinct sites per presentation, activity type and month."""
    return (
        clicks.withColumn("month", course_month("date"))
        .groupBy(*PRESENTATION, "activity_type", "month")
        .agg(
            F.sum("sum_click").alias("clicks"),
            F.countDistinct("id_student").alias("students"),
            F.countDistinct("id_site").alias("sites"),
        )
    )


ACTIVITY_TYPE_CLICKS_BY_MONTH_SQL = """
SELECT v.code_module, v.code_presentation, s.activity_type,
       CAST(floor(greatest(v.date, 0) / 30) AS INTEGER) + 1 AS month,
       SUM(v.sum_click) AS clicks, COUNT(DISTINCT v.id_student) AS students,
       COUNT(DISTINCT v.id_site) AS sites
FROM student_vle v
JOIN vle s ON s.code_module = v.code_module AND s.code_presentation = v.code_presentation
          AND s.id_site = v.id_site
GROUP BY ALL
"""


# Below this estimated count the sketch's answer is replaced by an exact count.
EXACT_DISTINCT_BELOW = 128


def approx_distinct_students(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students per site and activity type, exact for small sites.

    Large sites use a HyperLogLog++ sketch (a few KB per site per map task, whatever the
    volume). Sites whose estimate is small get an exact count from a second pass restricted to
    those sites, so small counts carry no sketch error.
    """
    keys = ["id_site", "activity_type"]
    approx = clicks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id_student", rsd).alias("approx_students"),
    )
    approx = materialized_broadcast(approx)
    small = approx.where(F.col("approx_students") < EXACT_DISTINCT_BELOW).select(*keys)
    exact = (
        clicks.join(F.broadcast(small), keys, "left_semi")
        .select(*keys, "id_student")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("exact_students"))
    )
    return approx.join(exact, keys, "left").select(
        "id_site",
        "activity_type",
        "rows",
        F.least(F.coalesce("exact_students", "approx_students"), "rows").cast("bigint").alias("students"),
    )


def approx_click_quantiles(student_vle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate 0.5/0.9/0.99 quantiles of clicks and day per presentation.

    ``percentile_approx`` keeps a bounded summary per group and map task; with accuracy
    ``10_000`` the rank error is at most n / 10_000.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = student_vle.groupBy(*PRESENTATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("sum_click", probs, accuracy).alias("cq"),
        F.percentile_approx("date", probs, accuracy).alias("dq"),
    )
    return agg.select(
        *PRESENTATION,
        "rows",
        *[F.col("cq")[i].cast("bigint").alias(f"clicks_p{p}") for i, p in enumerate((50, 90, 99))],
        *[F.col("dq")[i].cast("int").alias(f"date_p{p}") for i, p in enumerate((50, 90, 99))],
    )
