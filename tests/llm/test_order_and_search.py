import random
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from riskpath.llm.hilbert import hilbert_index, hilbert_shards, text_rank
from riskpath.llm.va_search import top_k


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark):
    pick = random.Random(1)
    rows = [(i % 190, pick.choice(["a", "a", "b", None, "é"]), pick.choice([None, 5, pick.randrange(900)]), 3)
            for i in range(203)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, slot int")
    got = hilbert_shards(docs, [text_rank(F.col("source")), F.col("size")], [F.col("doc_id")]).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == 203 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert hilbert_shards(docs.limit(0), [F.col("size")], [F.col("doc_id")]).count() == 0


def test_search_finds_what_brute_force_finds(spark):
    pick = random.Random(9)
    vector = lambda: [pick.gauss(0, 0.4) for _ in range(6)]
    rows = [(i, vector(), 1) for i in range(500)]
    rows += [(600 + i, rows[50][1], 1) for i in range(9)]  # ties
    rows += [(700, None, 1), (750, [None] * 6, 1), (751, [float("nan")] * 6, 1), (752, [float("inf")] * 6, 1),
             (None, vector(), 1), (753, [9.0], 1), (754, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in top_k(frame, F.col("vec_id") % 50 == 0, query_block=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    use = {i: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))).astype(int)
           for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    for q in (i for i in use if i % 50 == 0):
        best = sorted((-int(use[q] @ x), i) for i, x in use.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert not got
    assert top_k(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0
