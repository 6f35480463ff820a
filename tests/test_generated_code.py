"""Wide rows are handled by code that the JVM compiles: it leaves methods over 8,000 bytes to its interpreter."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from riskpath.operators import encoding as enc
from riskpath.operators.trees import assemble


def longest_method(df, capsys) -> int:
    capsys.readouterr()
    df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)), default=0)


def test_feature_vectors(spark, capsys):
    names, keys = [f"x{i}" for i in range(45)], [f"k{i}" for i in range(40)]
    rows = spark.range(4).select(
        F.lit(1).alias("label"), F.lit(2.0).alias("w"), F.create_map(F.lit("k2"), F.col("id") * 1.0).alias("m"),
        *[F.when(F.col("id") == 1, None).when(F.col("id") == 2, float("nan")).otherwise(F.col("id") + i).alias(n)
          for i, n in enumerate(names)]).localCheckpoint()
    features = [(n, F.col(n)) for n in names] + [(k, F.coalesce(F.col("m")[k], F.lit(0.0))) for k in keys]
    assembled = assemble(rows, features, "label", ["w"])
    assert longest_method(assembled, capsys) < 8000
    # Rows 1 and 2 lack features.
    assert [(r.label, r.w, list(r.features.toArray())) for r in assembled.collect()] == [
        (1.0, 2.0, [*(k + i for i in range(45)), 0, 0, k, *[0] * 37]) for k in (0, 3)]


def test_indicator_columns(spark, capsys, tmp_path):
    vocabulary = {"region": [f"r{i}" for i in range(60)]}
    others = [f"x{i}" for i in range(30)]
    spark.range(3).select(*[(F.col("id") * 1.0).alias(c) for c in others], F.array(
        *[F.col("id") * 100.0 + i for i in range(60)]).alias("indicators")).write.parquet(str(tmp_path / "t"))
    flat = spark.read.parquet(str(tmp_path / "t")).select(*others, *enc.flat_from_values(vocabulary))
    assert longest_method(flat, capsys) < 8000
    assert flat.columns == [*others, *[f"region__r{i}" for i in range(60)]]
    assert sorted(map(list, flat.collect())) == [[k] * 30 + [k * 100.0 + i for i in range(60)] for k in range(3)]
