"""A stored model bundle scores extracts that it was not fitted on."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskpath.plans.bundle import ModelBundle
from riskpath.plans.pipeline import FeaturePipeline
from riskpath.operators import encoding as enc
from riskpath.sources.tables import ENROLMENT, load_tables

HORIZONS = [2, 7]


@pytest.fixture(scope="module")
def fitted(spark, sf001, tmp_path_factory):
    """The pipeline of one extract, and its bundle read back from storage."""
    pipeline = FeaturePipeline(spark, sf001, "bundle_test")
    path = str(tmp_path_factory.mktemp("bundle") / "model")
    ModelBundle.fit(pipeline, [1, 2], HORIZONS).save(spark, path)
    with pytest.raises(Exception, match="already exists"):
        ModelBundle.fit(pipeline, [1], [2]).save(spark, path)
    return pipeline, ModelBundle.load(spark, path)


def test_scaled_features_of_the_same_extract(fitted):
    pipeline, bundle = fitted
    columns = [*ENROLMENT, *enc.NUMERIC_FEATURES]
    own = enc.impute_mean_then_zero(pipeline.scaled).select(*columns)
    again = bundle.scaled(pipeline.extended).select(*columns)
    assert own.exceptAll(again).isEmpty() and again.exceptAll(own).isEmpty()


def test_unseen_categories_and_outcomes(spark, sf001, fitted):
    """New regions and age bands are counted and get no indicator; outcomes change nothing."""
    _, bundle = fitted
    tables = load_tables(spark, sf001)
    odd = F.col("id_student") % 2 == 1
    info = (tables.student_info.withColumn("region", F.when(odd, F.lit("Nowhere")).otherwise(F.col("region")))
            .withColumn("age_band", F.when(odd, F.lit(None)).otherwise(F.col("age_band"))))
    new = FeaturePipeline(spark, sf001, "bundle_test", replace(tables, student_info=info)).extended
    scored = bundle.score(new)
    assert {tuple(r) for r in scored.select(F.col("id_student") % 2, "unseen").distinct().collect()} == {(0, 0), (1, 2)}
    renamed = new.withColumn("final_result", F.lit("Unknown yet"))
    assert bundle.score(renamed).exceptAll(scored).isEmpty()
    one = new.select("code_module", "code_presentation").orderBy("code_presentation", "code_module").head()
    here = (F.col("code_module") == one[0]) & (F.col("code_presentation") == one[1])
    alone, among = bundle.score(new.where(here)), scored.where(here)
    assert alone.count() == among.count() > 0 and alone.exceptAll(among).isEmpty()
