"""Forecasts that see only what was known at the time: month-end snapshots and their backtest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.operators.clicks import MONTH_COLUMNS, known_site_clicks, monthly_click_pivot
from riskpath.operators.sampling import row_weights
from riskpath.operators.snapshots import HORIZONS, month_end_rows, with_difficulty
from riskpath.operators.submissions import submissions
from riskpath.operators.trees import FAIL, fit_tree, node_rows_to_df, route_rows, sql_string
from riskpath.plans.modeling import CONCURRENT_FITS, KEY_FIELDS
from riskpath.sources.tables import ENROLMENT, load_tables
from riskpath.sources.workspace import Workspace

NUMBERS = ["num_of_prev_attempts", "studied_credits", *MONTH_COLUMNS, "vle_click_average", "submissions",
           "average_score", "course_difficulty"]
CATEGORIES = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]


def month_end_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows from only what was known at each month's end, for students still enrolled.

    Written once, one partition per horizon, and shared by the jobs over the same extracts.
    """
    t, ws = load_tables(spark, tables_dir), Workspace(spark, tables_dir, "month_end_snapshots")
    rows = ws.publish(month_end_rows(
        t.student_info, t.student_registration, monthly_click_pivot(known_site_clicks(t.student_vle, t.vle)),
        submissions(t.student_assessment, t.assessments)), "month_end_rows")
    return ws.publish(with_difficulty(rows), "month_end_snapshots", partition_by=["horizon"])


def snapshot_features(train: DataFrame) -> dict[str, str]:
    """Names and SQL of the features: numbers, -1 where missing, and an indicator for each category that
    ``train`` has."""
    seen = train.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in CATEGORIES]).head()
    return {c: f"coalesce(CAST({c} AS DOUBLE), -1D)" for c in NUMBERS} | {
        f"{c} is {value}": f"coalesce(CAST({c} = {sql_string(value)} AS DOUBLE), 0D)"
        for c in CATEGORIES for value in seen[c]}


def predicted(rows: DataFrame, trees: DataFrame, features: dict[str, str]) -> DataFrame:
    """The leaf and prediction of each snapshot by the tree of its horizon.

    The trees' conditions hold the features' SQL itself. Were the features columns computed before, the
    optimizer would try every combination of column and SQL in these conditions, and not come to an end.
    """
    verdicts = trees.select("horizon", F.col("node_id").alias("leaf_id"), "prediction")
    return route_rows(rows, trees, ["horizon"], features.__getitem__).join(
        F.broadcast(verdicts), ["horizon", "leaf_id"]).select("horizon", *ENROLMENT, "leaf_id", "label", "prediction")


def next_presentation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well trees of finished terms warn in a later term, month by month.

    A term is judged by a tree of all earlier terms except the one just before, whose results are not
    final yet. Writes the trees and every test row's prediction.
    """
    ws = Workspace(spark, tables_dir, "next_presentation_backtest")
    rows = month_end_snapshots(spark, tables_dir).where(F.col("label").isNotNull())
    info = load_tables(spark, tables_dir).student_info
    terms = sorted(r[0] for r in info.select("code_presentation").distinct().collect() if r[0] is not None)
    n = {(r.code_presentation, r.horizon): r["count"] for r in rows.groupBy("code_presentation", "horizon").count().collect()}
    scores = []
    for at, term in enumerate(terms[2:], start=1):
        train = rows.where(F.col("code_presentation").isin(terms[:at]))
        train_rows = {k: sum(n.get((t, k), 0) for t in terms[:at]) for k in HORIZONS}
        judged = [k for k in HORIZONS if train_rows[k] and n.get((term, k))]
        if not judged:
            continue
        features = snapshot_features(train)
        columns = [(name, F.expr(sql)) for name, sql in features.items()]

        def fit(k: int) -> DataFrame:
            nodes = fit_tree(spark, row_weights(train.where(F.col("horizon") == k), 1), columns,
                             ws.path("models", f"{at}-{k}"))
            return node_rows_to_df(spark, nodes, {"importance": 1, "horizon": k}, KEY_FIELDS)

        with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
            fitted = list(pool.map(fit, judged))
        trees = fitted[0]
        for more in fitted[1:]:
            trees = trees.unionByName(more)
        trees = ws.write(trees.coalesce(1), f"trees/{at}")
        predictions = ws.write(predicted(rows.where(F.col("code_presentation") == term), trees, features),
                               f"predictions/{at}")
        failing, flagged = F.col("label") == FAIL, F.col("prediction") == FAIL
        scores += [(term, r.horizon, train_rows[r.horizon], r.test_rows, r.failing, r.flagged, r.hits)
                   for r in predictions.groupBy("horizon").agg(
                       F.count("*").alias("test_rows"), F.count_if(failing).alias("failing"),
                       F.count_if(flagged).alias("flagged"), F.count_if(failing & flagged).alias("hits")).collect()]
    table = spark.createDataFrame(scores, "code_presentation string, horizon int, train_rows long, test_rows long, "
                                          "failing long, flagged long, flagged_failing long")
    hits = F.col("flagged_failing").cast("double")
    return table.withColumns({"precision": F.coalesce(F.try_divide(hits, F.col("flagged")), F.lit(0.0)),
                              "recall": F.coalesce(F.try_divide(hits, F.col("failing")), F.lit(0.0))})
