"""CSV files keep every value, and cells that can't be read are reported."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskpath.plans import features, quality
from riskpath.sources.csv import bad_records, cell_report, read_csv, read_written, write_csv
from riskpath.sources.tables import TABLE_NAMES, load_tables, table_path

SCHEMA = "id long, `a name` string, day int, x double, seen timestamp, last string"
TEXTS = [None, "", " ", " both ", "NA", "None", "null", "a,b", 'say "hi"', '"', '""', "back\\slash\\", "\\\"", "one\ntwo",
         "one\r\ntwo", "\n", "tab\t", "é🙂", "'", "#no comment", "1", "\\", ",", "\r"]


def _rows(texts):
    return [(i, t, (None, -3, 0)[i % 3], (None, 0.1, 1e300, -0.0, 1 / 3)[i % 5], None, texts[-1 - i])
            for i, t in enumerate(texts)]


@pytest.mark.parametrize("texts", [TEXTS, [t for t in TEXTS if t is None or not set(t) & {"\n", "\r"}]])
def test_every_value_comes_back(spark, tmp_path, texts):
    frame = spark.createDataFrame(_rows(texts), SCHEMA).withColumn(
        "seen", F.when(F.col("id") % 2 == 0, F.expr("timestamp_micros(1420070400000000 + id)")))
    for parts in (1, 5):
        write_csv(frame.repartition(parts), str(tmp_path / "t"))
        back = read_csv(spark, str(tmp_path / "t"), frame.schema)
        assert sorted(back.collect()) == sorted(frame.collect())
        assert sorted(read_written(spark, str(tmp_path / "t"), frame.schema).collect()) == sorted(frame.collect())
        assert back.count() == len(texts) and back.select("last").where("last = 'NA'").count() == 1


def test_header_decides_the_order(spark, tmp_path):
    (tmp_path / "t.csv").write_text(",b,a\n0,x,1\n1,y,2\n")
    got = read_csv(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "a int, b string").schema)
    assert [tuple(r) for r in got.collect()] == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="no column c"):
        read_csv(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "a int, c string").schema)


def test_bad_cells_are_reported_and_kept_apart(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'n,text,x,last\n1,a,0.5,z\n2.5,"b,""c",,\n,"",1e3,""\n7x,d,1.5d\n4\n5,"e\nf",nope,\n 6,g,2,h\n')
    schema = spark.createDataFrame([], "n int, text string, x double, last string").schema
    path = str(tmp_path / "t.csv")
    report = {r[0]: tuple(r)[1:] for r in cell_report(spark, path, schema).collect()}
    assert report == {"n": (4, 1, 2, 0), "text": (6, 0, 0, 1), "x": (3, 1, 2, 1), "last": (3, 2, 0, 2)}
    bad = sorted(tuple(r) for r in bad_records(spark, path, schema).collect())
    assert bad == sorted([("n", '2.5,"b,""c",,'), ("n", "7x,d,1.5d"), ("x", "7x,d,1.5d"), ("last", "7x,d,1.5d"),
                          ("text", "4"), ("x", "4"), ("last", "4"), ("x", '5,"e\nf",nope,')])
    rows = {r.text: (r.n, r.x, r["last"]) for r in read_csv(spark, path, schema).collect()}
    assert rows["b,\"c"] == (None, None, None) and rows[""] == (None, 1000.0, "") and rows["g"] == (6, 2.0, "h")


def test_jobs_read_and_write_csv(spark, odd_dir, tmp_path):
    tables = load_tables(spark, odd_dir)
    for name in TABLE_NAMES:
        write_csv(tables.get(name), table_path(str(tmp_path), name, "csv"))
    expected, output = features.cut_horizon_datasets(spark, odd_dir), str(tmp_path / "out")
    key = ["variant", "horizon", "code_module", "code_presentation", "id_student"]
    plain = lambda df: df.withColumn("indicators", F.array_sort(F.map_entries("indicators"))).orderBy(*key).collect()
    for _ in range(2):  # a second run replaces the files
        got = features.cut_horizon_files(spark, str(tmp_path), output)
        assert got.dtypes == expected.dtypes
        assert plain(got) == plain(expected)
    assert len([d for v in ("raw", "scaled") for d in os.listdir(f"{output}/variant={v}")]) == 14
    report = quality.csv_reading_report(spark, str(tmp_path)).collect()
    assert all(r.wrong_type == r.missing == 0 for r in report)
    assert all(r.filled + r.nulls == tables.get(r.table_name).count() for r in report)
