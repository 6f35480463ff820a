"""Physical-plan checks: the work stays in the JVM, the click log is reduced before it is
shuffled, dimensions are broadcast, and results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from riskpath.operators import encoding as enc
from riskpath.operators import clicks as click_ops
from riskpath.operators import submissions as sub_ops
from riskpath.plans import activity, features
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.operators import enrolments as enr
from riskpath.sources.tables import load_tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    activity.daily_site_clicks, activity.monthly_click_pivot, activity.weighted_average_scores,
    activity.first_assessment_slots, activity.enrolment_join_loss_report, features.extend_enrolment_features,
    features.build_training_tables,
])
def test_no_python_in_batch_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_feature_plan_reduces_clicks_before_shuffle(spark, sf001):
    p = FeaturePipeline(spark, sf001, "plan_check")
    plan = _plan(enr.enrolment_base_features(p.registered, p.clicks, p.submissions))
    assert "BroadcastHashJoin" in plan
    assert "HashAggregate" in plan and "partial_sum" in plan
    assert "WindowGroupLimit" in plan
    scan_lines = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert all("logged_at" not in line for line in scan_lines)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    clicks = click_ops.known_site_clicks(t.student_vle, t.vle)
    shuffled = click_ops.known_site_clicks(t.student_vle.repartition(13), t.vle.repartition(3))
    a = click_ops.monthly_click_pivot(clicks)
    b = click_ops.monthly_click_pivot(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    subs = sub_ops.submissions(t.student_assessment, t.assessments)
    subs2 = sub_ops.submissions(t.student_assessment.repartition(11), t.assessments)
    x = sub_ops.first_assessment_slots(subs)
    y = sub_ops.first_assessment_slots(subs2)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_clicks_meet_by_enrolment_at_once(spark, sf0001):
    """The nested records need one shuffle of the clicks, not another one by site and day."""
    p = FeaturePipeline(spark, sf0001, "plan_test")
    plan = enr.prepare_enrolment_records(p.registered, p.clicks, p.submissions)._jdf.queryExecution().executedPlan()
    shuffles = [line for line in plan.toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("id_site" in line for line in shuffles)


def test_indicators_without_stored_names(spark):
    vocabulary = {"gender": ["F", "M", "nan"], "region": ["a `b`"]}
    rows = spark.createDataFrame([("F", "a `b`"), (None, "c")], "gender string, region string")
    columns = list(vocabulary)
    flat = rows.select(*enc.flat_indicator_exprs(vocabulary, columns))
    expected = [r[0] for r in flat.select(enc.map_from_flat(vocabulary, columns)).collect()]
    values = flat.select(enc.values_from_flat(vocabulary, columns).alias("indicators"))
    assert dict(values.dtypes) == {"indicators": "array<double>"}
    assert [r[0] for r in values.select(enc.map_from_values(vocabulary, columns)).collect()] == expected
    assert values.select(*enc.flat_from_values(vocabulary, columns)).collect() == flat.collect()
