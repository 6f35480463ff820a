"""Running tables hold every batch once, whatever is merged, stopped or read in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskpath.streaming.running_table import RunningTable, live_runs

KEY = ["name"]


def _files(path):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path)
            for f in names if f.endswith(".parquet") and "newest" not in d}


def test_live_runs_hold_every_batch_once():
    for fan in (2, 3, 8):
        for batches in range(200):
            held = [b for level, j in live_runs(batches, fan) for b in range(j * fan**level, (j + 1) * fan**level)]
            assert sorted(held) == list(range(batches))
            assert len(live_runs(batches, fan)) <= fan * 8


def test_many_batches_with_a_reader_and_stops(spark, tmp_path):
    def batch(b):
        names = [f"n{b % 7}", f"n{b % 3}", f"n{b % 3}", None]
        return spark.createDataFrame([(n, b + 1, b) for n in names], "name string, total long, newest int")

    fan, path, expected = 3, str(tmp_path / "t"), {}
    table = lambda: RunningTable(path, batch(0), KEY, {"total": F.sum, "newest": F.max},
                                 {"twice": F.col("total") * 2}, fan)
    assert table().read().count() == 0
    held = None
    for b in range(50):
        for name, total, newest in batch(b).collect():
            expected[name] = (expected.get(name, (0, 0))[0] + total, newest)
        for _ in range(2 if b % 9 in (2, 8) else 1):  # stopped after its merges, and run again
            table().add(batch(b), b)
        if b in (20, 40):
            held = table().read(), dict(expected)
        if b in (20 + fan - 1, 40 + fan - 1):  # a reader may take some batches' time
            assert {r["name"]: (r.total, r.newest) for r in held[0].collect()} == held[1]
        if b in (0, 7, 8, 26, 49):
            rows = table().read().collect()
            assert {r["name"]: (r.total, r.newest) for r in rows} == expected and len(rows) == len(expected)
            assert all(r.twice == 2 * r.total for r in rows)
    slots = {os.path.dirname(f) for f in _files(path)}
    assert len(slots) <= 2 * fan * 4  # four levels, however many batches


def test_an_empty_batch(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "name string, total long")
    table = RunningTable(str(tmp_path / "t"), rows, KEY, {"total": F.sum}, fan=2)
    for b, part in enumerate([rows.limit(0), rows, rows.limit(0), rows.limit(0), rows]):
        table.add(part, b)
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]
