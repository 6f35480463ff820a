import random

import numpy as np
from pyspark.sql import functions as F

from riskpath.llm.hard_negatives import hard_negatives, strassen


def test_product_is_exact():
    pick = np.random.default_rng(2)
    for n, k, m in ((1, 1, 1), (70, 65, 131), (200, 64, 33), (129, 257, 100), (0, 5, 3)):
        a, b = (pick.integers(-2**27, 2**27, shape) for shape in ((n, k), (k, m)))
        assert (strassen(a, b) == a @ b).all()


def _brute_force(rows, width, low=30, high=90):
    use = [(i, lab, np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, width - len(v)))).astype(int))
           for i, v, lab in rows if None not in (i, v, lab) and None not in v and np.isfinite(v).all()]
    found, seen = [], set()
    for i, lab, v in use:
        if i % 20 or (i, lab, tuple(v)) in seen:
            continue
        seen.add((i, lab, tuple(v)))
        scored = sorted((-int(v @ x), j, other) for j, other, x in use if j != i)
        for p, positive, _ in [s for s in scored if s[2] == lab][:5]:
            under = [s for s in scored if s[2] != lab and -low * p <= -100 * s[0] <= -high * p][:10]
            found += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(under, 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark):
    pick = random.Random(6)
    vector = lambda: [pick.gauss(0.1, 0.4) for _ in range(7)]
    rows = [(i, vector(), i % 3) for i in range(400)]
    rows += [(500 + i, rows[41][1], i % 3) for i in range(30)]  # ties
    rows += [(40, rows[40][1], 1), (40, rows[40][1], 1), (77, rows[77][1], 2)]  # repeated rows
    rows += [(600, None, 1), (620, [None] * 7, 1), (640, [float("nan")] * 7, 1), (641, [float("inf")] * 7, 2),
             (None, vector(), 1), (660, vector(), None), (680, [9.0], 1), (700, [], 1), (720, [-0.5] * 7, 9)]
    frame = spark.createDataFrame([(*r, "x") for r in rows],
                                  "vec_id long, embedding array<float>, label int, score string")
    for block in (8192, 6):
        got = hard_negatives(frame, F.col("vec_id") % 20 == 0, anchor_block=block).collect()
        assert sorted(tuple(r) for r in got) == _brute_force(rows, 7)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
