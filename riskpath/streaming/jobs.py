"""Structured Streaming jobs over the click log and the submissions.

Sources are Parquet folders read as file streams, oldest files first, many files to a micro-batch.
Every job keeps its progress in a checkpoint folder and writes its output idempotently per
micro-batch, so a stop and restart resumes where it left off and never counts a batch twice:

- the deduplicated log is kept by day, and each batch adds only the rows that its days lack;
- tables of totals merge each batch's own totals (``running_table``), so they don't depend on where
  a batch ends and need no streaming state;
- side tables hold one folder for each batch, rewritten if the batch is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpath.functions.calendar import DAYS_PER_MONTH, FEATURE_MONTHS
from riskpath.functions.joins import sized_broadcast
from riskpath.functions.scores import is_junk_score, parse_score
from riskpath.operators.clicks import MONTH_COLUMNS, known_site_clicks, monthly_click_pivot
from riskpath.operators.submissions import average_score_expr
from riskpath.operators.trees import FAIL, route_rows
from riskpath.sources.tables import ENROLMENT, PRESENTATION, SCHEMAS
from riskpath.sources.workspace import path_exists
from riskpath.streaming.running_table import RunningTable

CLICK_COLUMNS = [f.name for f in SCHEMAS["student_vle"].fields]
SUBMISSION_COLUMNS = [f.name for f in SCHEMAS["student_assessment"].fields]


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _run(stream: DataFrame, write, checkpoint: str) -> None:
    """Give every micro-batch of what has arrived to ``write(batch, batch_id)``."""
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# Deduplicated click log ---------------------------------------------------------------------

def new_clicks(rows: DataFrame, parts: int) -> DataFrame:
    """Each distinct click that no row of ``rows`` marks as ``known``, with its ``logged_day``.

    Equal rows meet in one of the ``parts`` of their day, which is also how the log is written: one shuffle
    and one sort do for both.
    """
    part = F.pmod(F.xxhash64(*CLICK_COLUMNS), F.lit(parts))
    equal = Window.partitionBy("logged_day", "part", "logged_at", *CLICK_COLUMNS[:-1]).orderBy(F.desc("known"))
    return (rows.withColumn("part", part).repartition("logged_day", "part")
            .withColumn("copy", F.row_number().over(equal)).where("copy = 1 and not known")
            .select(*CLICK_COLUMNS, "logged_day"))


def dedup_clicks(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int = 100) -> DataFrame:
    """Drop exact re-deliveries (rows identical in all seven columns) from the click stream.

    A re-delivery repeats the original's ``logged_at``, so the log is kept by day and each
    micro-batch is compared only with the days that it contains. Files may arrive in any order. A
    batch that is run again after a stop finds its own rows and adds none of them twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CLICK_COLUMNS, F.to_date("logged_at").alias("logged_day"), F.lit(False).alias("known"))
        days = [r[0] for r in rows.select("logged_day").distinct().collect()]
        if path_exists(spark, out_dir):
            same_days = F.col("logged_day").isin([d for d in days if d])
            if None in days:
                same_days |= F.col("logged_day").isNull()
            known = spark.read.schema(log_schema).parquet(out_dir).where(same_days)
            rows = rows.unionByName(known.withColumn("known", F.lit(True)))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        new_clicks(rows, -(-4 * tasks // max(1, len(days)))).write.mode("append").partitionBy("logged_day").parquet(out_dir)

    log_schema = T.StructType([*SCHEMAS["student_vle"].fields, T.StructField("logged_day", T.DateType())])
    clicks = read_stream(spark, source, "student_vle", max_files_per_trigger)
    _run(clicks, write, checkpoint)
    return spark.read.schema(log_schema).parquet(out_dir).select(*CLICK_COLUMNS)


# Daily click totals ---------------------------------------------------------------------------

DAILY_KEY = [*ENROLMENT, "id_site", "date"]


def daily_click_upsert(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int = 100) -> DataFrame:
    """Keep daily click totals per enrolment and site up to date as the click log streams in."""
    def totals(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy(*DAILY_KEY).agg(
            F.sum("sum_click").alias("sum_click"), F.count(F.lit(1)).alias("click_rows"),
            F.max("logged_at").alias("last_logged_at"))

    clicks = read_stream(spark, source, "student_vle", max_files_per_trigger)
    table = RunningTable(out_dir, totals(clicks), DAILY_KEY,
                         {"sum_click": F.sum, "click_rows": F.sum, "last_logged_at": F.max})
    _run(clicks, lambda batch, batch_id: table.add(totals(batch), batch_id), checkpoint)
    return table.read()


# Monthly click features -----------------------------------------------------------------------

def monthly_table(clicks: DataFrame, vle: DataFrame, path: str) -> RunningTable:
    return RunningTable(path, monthly_click_pivot(known_site_clicks(clicks, vle)), ENROLMENT,
                        dict.fromkeys([*MONTH_COLUMNS, "total_clicks"], F.sum))


def monthly_click_features(spark: SparkSession, source: str, vle: DataFrame, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Each enrolment's clicks per 30-day month (1..7) and in total, from the click stream joined
    to the static site table; late rows count in their own month."""
    clicks = read_stream(spark, source, "student_vle", max_files_per_trigger)
    table = monthly_table(clicks, vle, out_dir)
    _run(clicks, lambda batch, batch_id: table.add(
        monthly_click_pivot(known_site_clicks(batch, vle)), batch_id), checkpoint)
    return table.read()


# Late click detection -------------------------------------------------------------------------

LATE_SLACK_DAYS = 2


def first_logged(clicks: DataFrame) -> DataFrame:
    """When each course day of each presentation was first logged."""
    return clicks.groupBy(*PRESENTATION, "date").agg(F.min("logged_at").alias("first_logged"))


def day_table(clicks: DataFrame, path: str) -> RunningTable:
    return RunningTable(path, first_logged(clicks), [*PRESENTATION, "date"], {"first_logged": F.min})


def late_clicks(clicks: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``clicks`` logged after a day more than two days later was, with ``lag_days``.

    ``days`` (first_logged of all rows so far) has one row for each course day, so both joins are
    broadcasts and no presentation's clicks come together in one task.
    """
    same = [F.col(f"clicks.{c}").eqNullSafe(F.col(f"days.{c}")) for c in PRESENTATION]
    later = Window.partitionBy(*PRESENTATION).orderBy("date").rangeBetween(
        LATE_SLACK_DAYS + 1, Window.unboundedFollowing)
    passed = days.where("date is not null").withColumn("passed_at", F.min("first_logged").over(later))
    late = (clicks.alias("clicks")
            .join(sized_broadcast(passed).alias("days"), [*same, F.col("clicks.date") == F.col("days.date")])
            .where("logged_at > passed_at").select("clicks.*"))
    seen = days.groupBy(*PRESENTATION).agg(F.collect_list(F.struct("date", "first_logged")).alias("seen"))
    newest = F.array_max(F.transform(F.filter("seen", lambda d: d["first_logged"] < F.col("logged_at")),
                                     lambda d: d["date"]))
    return late.alias("clicks").join(sized_broadcast(seen).alias("days"), same).select(
        "clicks.*", (newest - F.col("date")).cast("int").alias("lag_days"))


def late_click_detection(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int = 100) -> DataFrame:
    """Count, per presentation, click rows that arrive after later days were already logged.

    Late rows are written to a side table (``late``), the counts to ``summary``. Files must arrive in
    the order of the log.
    """
    none = F.lit(0).cast("long")

    def all_rows(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy(*PRESENTATION).agg(F.count("*").alias("rows")).select(
            "*", none.alias("late_rows"), F.lit(None).cast("int").alias("max_lag_days"))

    def late_rows(late: DataFrame) -> DataFrame:
        return late.groupBy(*PRESENTATION).agg(
            none.alias("rows"), F.count("*").alias("late_rows"), F.max("lag_days").alias("max_lag_days"))

    clicks = read_stream(spark, source, "student_vle", max_files_per_trigger)
    days = day_table(clicks, f"{out_dir}/days")
    summary = RunningTable(f"{out_dir}/summary", all_rows(clicks), PRESENTATION,
                           {"rows": F.sum, "late_rows": F.sum, "max_lag_days": F.max})

    def write(batch: DataFrame, batch_id: int) -> None:
        days.add(first_logged(batch), batch_id)
        late = late_clicks(batch, days.read())
        side = f"{out_dir}/late/batch_id={batch_id}"
        late.write.mode("overwrite").parquet(side)
        late = spark.read.schema(late.schema).parquet(side)
        summary.add(all_rows(batch).unionByName(late_rows(late)), batch_id)

    _run(clicks, write, checkpoint)
    return summary.read()


# Running weighted scores ----------------------------------------------------------------------

def running_weighted_scores(spark: SparkSession, source: str, assessments: DataFrame, out_dir: str,
                            checkpoint: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Each enrolment's weighted average score, kept current as submissions stream in.

    The table holds the partial sums of the weighted-average rule beside the score.
    """
    meta = sized_broadcast(assessments.select(*PRESENTATION, "id_assessment", "weight"))

    def totals(subs: DataFrame) -> DataFrame:
        scored = subs.join(meta, "id_assessment", "inner").withColumn("score_value", parse_score("score"))
        return scored.groupBy(*ENROLMENT).agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count("score_value").alias("_scored"),
            F.count("weight").alias("_weighted"),
            F.sum(F.col("score_value") * F.col("weight")).alias("_sw"),
            F.sum("weight").alias("_w"),
            F.sum("score_value").alias("_s"))

    subs = read_stream(spark, source, "student_assessment", max_files_per_trigger)
    sums = totals(subs)
    mean = F.try_divide(F.col("_s"), F.col("_scored").cast("double"))
    table = RunningTable(out_dir, sums, ENROLMENT, dict.fromkeys(sums.columns[len(ENROLMENT):], F.sum),
                         {"average_score": average_score_expr(mean)})
    _run(subs, lambda batch, batch_id: table.add(totals(batch), batch_id), checkpoint)
    return table.read().select(*ENROLMENT, "submissions", "average_score")


# Score quarantine ----------------------------------------------------------------------------

def score_quarantine(spark: SparkSession, source: str, assessments: DataFrame, out_dir: str,
                     checkpoint: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Divert submissions with unreadable scores or unknown assessments to a quarantine table as
    they arrive; pass clean rows, with the parsed score, to the typed submission table."""
    subs = read_stream(spark, source, "student_assessment", max_files_per_trigger)
    known = sized_broadcast(assessments.select("id_assessment").distinct().withColumn("_known", F.lit(True)))
    tagged = subs.join(known, "id_assessment", "left").select(
        *SUBMISSION_COLUMNS,
        F.array_compact(F.array(
            F.when(is_junk_score("score"), F.lit("score_not_numeric")),
            F.when(F.col("_known").isNull(), F.lit("unknown_assessment")),
        )).alias("reasons"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.size("reasons") > 0).select(*SUBMISSION_COLUMNS, F.explode("reasons").alias("reason")).write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        batch.where(F.size("reasons") == 0).select(*SUBMISSION_COLUMNS).withColumn(
            "score_value", parse_score("score")).write.mode("overwrite").parquet(
            f"{out_dir}/submissions/batch_id={batch_id}")

    _run(tagged, write, checkpoint)
    return spark.read.parquet(f"{out_dir}/quarantine").select(*SUBMISSION_COLUMNS, "reason")


# Reference SQL (DuckDB): what each stream's table holds once the whole extract has streamed.
STREAM_CLICK_DEDUP_SQL = "SELECT DISTINCT * FROM student_vle"

STREAM_DAILY_CLICK_UPSERT_SQL = """
SELECT code_module, code_presentation, id_student, id_site, date, SUM(sum_click) AS sum_click,
       COUNT(*) AS click_rows, MAX(logged_at) AS last_logged_at
FROM student_vle GROUP BY ALL
"""

STREAM_LATE_CLICK_DETECTION_SQL = """
WITH r AS (
  SELECT code_module, code_presentation, date,
         MAX(date) OVER (PARTITION BY code_module, code_presentation ORDER BY logged_at
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
  FROM student_vle)
SELECT code_module, code_presentation, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE earlier - date > 2) AS late_rows,
       CAST(MAX(earlier - date) FILTER (WHERE earlier - date > 2) AS INTEGER) AS max_lag_days
FROM r GROUP BY ALL
"""

STREAM_SCORE_QUARANTINE_SQL = """
SELECT id_assessment, id_student, date_submitted, is_banked, score, 'score_not_numeric' AS reason
FROM student_assessment
WHERE score IS NOT NULL AND trim(score) NOT IN ('', '?')
  AND NOT regexp_full_match(trim(score), '[+-]?[0-9]+(\\.[0-9]+)?')
UNION ALL
SELECT id_assessment, id_student, date_submitted, is_banked, score, 'unknown_assessment'
FROM student_assessment WHERE id_assessment NOT IN (SELECT id_assessment FROM assessments)
"""


# At-risk alerts ------------------------------------------------------------------------------

def ended_months(days: DataFrame) -> DataFrame:
    """Months 1 to 7 that have ended in each presentation: horizon and ended_at, the time at which
    a later day was first logged."""
    months = F.explode(F.sequence(F.lit(1), F.lit(FEATURE_MONTHS)))
    return (days.withColumn("horizon", months).where(F.col("date") >= F.col("horizon") * DAYS_PER_MONTH)
            .groupBy(*PRESENTATION, "horizon").agg(F.min("first_logged").alias("ended_at")))


def first_alerts(monthly: DataFrame, days: DataFrame, features: DataFrame, trees: DataFrame) -> DataFrame:
    """The first month at whose end each enrolment is in an at-risk leaf of that month's tree.

    An enrolment's row of ``features`` at a horizon gets the clicks of ``monthly`` up to it.
    """
    h = F.col("horizon")
    upto = [F.when(F.lit(i) <= h, F.col(c)).cast("double").alias(c) for i, c in enumerate(MONTH_COLUMNS, start=1)]
    clicks = sum((F.when(F.lit(i) <= h, F.col(c)).otherwise(0) for i, c in enumerate(MONTH_COLUMNS, start=1)),
                 F.lit(0))
    rows = monthly.join(sized_broadcast(ended_months(days)), PRESENTATION).select(
        *ENROLMENT, "horizon", "ended_at", *upto, (clicks / h).alias("vle_click_average"))
    static = features.drop(*MONTH_COLUMNS, "vle_click_average")
    weight = F.col("fail_weight") + F.col("pass_weight")
    verdicts = trees.where(F.col("prediction") == FAIL).select(
        "horizon", F.col("node_id").alias("leaf_id"), (F.col("fail_weight") / weight).alias("fail_share"))
    at_risk = route_rows(rows.join(static, [*ENROLMENT, "horizon"]), trees, ["horizon"]).join(
        sized_broadcast(verdicts), ["horizon", "leaf_id"])
    first = at_risk.groupBy(*ENROLMENT).agg(
        F.min(F.struct("horizon", "leaf_id", "fail_share", "ended_at")).alias("a"))
    return first.select(*ENROLMENT, F.col("a.horizon").cast("int").alias("month"), "a.leaf_id", "a.fail_share",
                        F.col("a.ended_at").alias("alerted_at"))


def at_risk_alerts(spark: SparkSession, source: str, vle: DataFrame, features: DataFrame,
                   trees: DataFrame, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int = 100) -> DataFrame:
    """Alert when a streaming enrolment first reaches an at-risk leaf of the tree for its current
    month.

    A month is judged once it has ended in the presentation, so students who stop clicking are
    judged too. The alerts depend only on the rows seen so far, not on micro-batches: a late row can
    still change them. Each batch writes the table of alerts anew.
    """
    clicks = read_stream(spark, source, "student_vle", max_files_per_trigger)
    monthly = monthly_table(clicks, vle, f"{out_dir}/monthly")
    days = day_table(clicks, f"{out_dir}/days")

    def write(batch: DataFrame, batch_id: int) -> None:
        monthly.add(monthly_click_pivot(known_site_clicks(batch, vle)), batch_id)
        days.add(first_logged(batch), batch_id)
        first_alerts(monthly.read(), days.read(), features, trees).write.mode("overwrite").parquet(
            f"{out_dir}/alerts")

    _run(clicks, write, checkpoint)
    alerts = first_alerts(monthly.read(), days.read(), features, trees)
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts") if path_exists(
        spark, f"{out_dir}/alerts") else alerts
