"""CSV extracts read with declared schemas: an exact round trip of the Parquet extracts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from riskpath.plans.pipeline import FeaturePipeline
from riskpath.sources.tables import TABLE_NAMES, load_csv_tables, load_tables


def test_csv_round_trip_and_features(spark, odd_dir):
    parquet = load_tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="riskpath-csv-")
    for name in TABLE_NAMES:
        df = parquet.get(name)
        if name == "student_vle":
            df = df.withColumn("logged_at", F.date_format("logged_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        df.write.option("header", True).option("emptyValue", "").option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(root, f"{name}.csv"))
    csv = load_csv_tables(spark, root)
    for name in TABLE_NAMES:
        a, b = parquet.get(name), csv.get(name)
        if name == "student_assessment":
            # CSV cannot tell an empty score from a missing one; compare the rest exactly.
            a = a.withColumn("score", F.when(F.col("score") != "", F.col("score")))
            b = b.withColumn("score", F.when(F.col("score") != "", F.col("score")))
        assert a.schema.simpleString() == b.schema.simpleString(), name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    from_csv = FeaturePipeline(spark, odd_dir, "csv_features", tables=csv).base_features
    assert from_csv.count() > 0


def test_prepared_records_csv_export_round_trip(spark, odd_dir):
    pipeline = FeaturePipeline(spark, odd_dir, "prepared_export_test")
    table = pipeline.prepared
    path = pipeline.export_prepared_csv()
    schema = {f.name: f.dataType for f in table.schema.fields}
    back = spark.read.option("header", True).option("escape", "\"").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = back.select(*[
        F.from_json(c, schema[c]).alias(c) if c in ("vles", "assessments") else F.col(c).cast(schema[c]).alias(c)
        for c in table.columns
    ])
    assert table.exceptAll(back).count() == 0 and back.exceptAll(table).count() == 0
