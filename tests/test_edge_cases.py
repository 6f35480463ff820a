"""Hand-worked edge cases of the feature, encoding, scoring and rule operators, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskpath.functions.calendar import course_month
from riskpath.functions.scores import is_junk_score, parse_score
from riskpath.operators import encoding as enc
from riskpath.operators import explain as ex
from riskpath.operators import profile as prof
from riskpath.operators.clicks import monthly_click_pivot
from riskpath.operators.sampling import balanced_class_weights, stratified_split
from riskpath.operators.submissions import first_assessment_slots, weighted_average_scores
from riskpath.plans.explaining import binary_scores

SUB_SCHEMA = ("code_module string, code_presentation string, id_student bigint, "
              "date_submitted int, id_assessment bigint, score_value double, weight double")


def _subs(spark, pairs, student=1):
    rows = [("AAA", "2013J", student, i, 100 + i, s, w) for i, (s, w) in enumerate(pairs)]
    return spark.createDataFrame(rows, SUB_SCHEMA)


@pytest.mark.parametrize("pairs,expected", [
    ([(80.0, 10.0), (60.0, 30.0)], 65.0),
    ([(80.0, 0.0), (60.0, 0.0)], 70.0),
    ([(80.0, 10.0), (60.0, None)], 70.0),
    ([(80.0, 10.0), (None, 0.0)], None),
])
def test_weighted_average_rule(spark, pairs, expected):
    row = weighted_average_scores(_subs(spark, pairs)).first()
    assert row.average_score == expected
    assert row.submissions == len(pairs)


def test_first_slots_fill_and_ignore(spark):
    two = first_assessment_slots(_subs(spark, [(50.0, 1.0), (60.0, 1.0)])).first()
    assert (two.assessment_1_score, two.assessment_2_score, two.assessment_3_score) == (50.0, 60.0, None)
    nine = first_assessment_slots(_subs(spark, [(float(i), 1.0) for i in range(9)])).first()
    assert nine.submissions == 9 and nine.assessment_7_score == 6.0


def test_course_month_boundaries(spark):
    days = [-25, 0, 29, 30, 209, 210, None]
    got = [r.m for r in spark.createDataFrame([(d,) for d in days], "d int").select(
        course_month("d").alias("m")).collect()]
    assert got == [1, 1, 1, 2, 7, 8, None]


def test_monthly_pivot_example(spark):
    rows = [("AAA", "2013J", 1, d, c) for d, c in [(-5, 3), (29, 2), (30, 4), (210, 9)]]
    df = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student bigint, date int, sum_click bigint")
    r = monthly_click_pivot(df).first()
    assert [r[f"vle_click_month_{m}"] for m in range(1, 8)] == [5, 4, 0, 0, 0, 0, 0]
    assert r.total_clicks == 18


def test_score_text_forms(spark):
    # Made-up score texts covering numbers, padding, missing markers and junk.
    texts = ["72", " 64 ", "72.0", "-3", "?", "", None, "absent", "7O", "n/a", "1.5.2"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        parse_score("s").alias("v"), is_junk_score("s").alias("junk")).collect()
    assert [r.v for r in rows] == [72.0, 64.0, 72.0, -3.0, None, None, None, None, None, None, None]
    assert [r.junk for r in rows] == [False] * 7 + [True] * 4


def test_vocabulary_and_indicators(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    vocab = enc.collect_vocabulary(enc.fit_vocabulary(df, ["c"]))
    assert vocab == {"c": ["a", "b", "nan"]}
    maps = [r.m for r in df.select(enc.indicator_map(vocab, ["c"]).alias("m")).collect()]
    assert maps[2] == {"c__a": 0.0, "c__b": 0.0, "c__nan": 1.0}
    assert all(sum(m.values()) == 1.0 for m in maps)


def test_min_max_scaling(spark):
    df = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (None, None), (30.0, 5.0)], "x double, y double")
    bounds = enc.collect_bounds(enc.fit_min_max(df, ["x", "y"]))
    got = [(r.x, r.y) for r in enc.scale_features(df, bounds).collect()]
    assert got == [(0.0, 0.0), (0.5, 0.0), (None, None), (1.0, 0.0)]


def test_ordinal_and_row_mean(spark):
    df = spark.createDataFrame([({"g__a": 0.0, "g__b": 1.0, "g__c": 1.0},), ({"g__a": 0.0, "g__b": 0.0, "g__c": 0.0},)],
                               "m map<string,double>")
    got = [r.o for r in df.select(enc.ordinal_from_indicators(F.col("m"), ["g__a", "g__b", "g__c"]).alias("o")).collect()]
    assert got == [1, 0]
    means = spark.createDataFrame([(80.0, None, 60.0)], "a double, b double, c double").select(
        enc.row_mean(["a", "b", "c"]).alias("m")).first().m
    assert means == 70.0


def test_histogram_bins(spark):
    long = spark.createDataFrame([("t", "c", float(v)) for v in range(5)], "table_name string, column_name string, value double")
    h = prof.histogram(long, ["table_name", "column_name"], F.lit(2)).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 3]
    assert (h[0].lower, h[0].upper, h[1].upper) == (0.0, 2.0, 4.0)


def test_exact_quantiles_interpolate(spark):
    long = spark.createDataFrame([("t", "c", float(v)) for v in (1, 2, 3, 4)] + [("t", "d", 7.0)],
                                 "table_name string, column_name string, value double")
    q = {r.column_name: r for r in prof.exact_quantiles(long, ["table_name", "column_name"]).collect()}
    assert (q["c"].p25, q["c"].p50, q["c"].p75) == (1.75, 2.5, 3.25)
    assert (q["d"].p25, q["d"].p50) == (7.0, 7.0)


def test_stratified_counts_example(spark):
    rows = [(i, 0) for i in range(25)] + [(100 + i, 1) for i in range(74)]
    df = spark.createDataFrame(rows, "id bigint, label int")
    split = stratified_split(df, ["id"], ["label"])
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts[(0, "test")] == 3 and counts[(1, "test")] == 7
    again = stratified_split(df.repartition(7), ["id"], ["label"])
    assert sorted(split.collect()) == sorted(again.collect())


def test_balanced_weights_example(spark):
    labels = spark.createDataFrame([(0,)] * 2 + [(1,)] * 6, "label int")
    w = {(r.importance, r.label): r.weight for r in balanced_class_weights(labels, test_percent=0).collect()}
    assert w[(1, 0)] == 2.0 and abs(w[(1, 1)] - 2 / 3) < 1e-12 and w[(3, 0)] == 6.0


def test_binary_scores_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 1), (1, 0), (1, 1)], "label int, prediction int").withColumn("g", F.lit(1))
    r = binary_scores(df, ["g"]).first()
    assert (r.accuracy, r.precision) == (0.4, 0.5) and abs(r.recall - 1 / 3) < 1e-12


def test_rule_check_is_half_open(spark):
    df = spark.createDataFrame([(10.0,), (50.0,)], "v double")
    got = [r.ok for r in df.select(ex.satisfies(F.col("v"), F.lit(10.0), F.lit(50.0)).alias("ok")).collect()]
    assert got == [False, True]


def test_violation_values_are_plain_decimals(spark):
    values = [45.0, 49.666666666666664, 0.0001, 0.00001, 12345678.9, -2.5e-5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(ex.plain_decimal(F.col("v")).alias("s")).collect()]
    assert got == ["45.0", "49.666666666666664", "0.0001", "0.00001", "12345678.9", "-0.000025", "0.0"]
