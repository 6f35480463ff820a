"""Properties of the pipeline outputs and brute-force checks of the tree and model operators."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpath.operators import explain as ex
from riskpath.operators import models
from riskpath.operators.trees import NODE_COLUMNS, gini, heavier_label, node_schema
from riskpath.plans import features


def test_scaled_features_in_unit_interval(spark, odd_dir):
    scaled = features.scale_enrolment_features(spark, odd_dir)
    for c, t in scaled.dtypes:
        if t == "double":
            lo, hi = scaled.agg(F.min(c), F.max(c)).first()
            assert lo is None or (0.0 <= lo <= hi <= 1.0), c


def test_one_hot_families_sum_to_one(spark, odd_dir):
    enc_rows = features.encode_enrolment_features(spark, odd_dir).select("indicators").collect()
    for r in enc_rows:
        fams: dict[str, float] = {}
        for k, v in r.indicators.items():
            fams[k.split("__")[0]] = fams.get(k.split("__")[0], 0.0) + v
        assert set(fams.values()) == {1.0}


def test_training_split_exact_and_same_in_every_horizon(spark, odd_dir):
    t = features.build_training_tables(spark, odd_dir)
    per = {}
    for r in t.groupBy("horizon", "label").agg(F.count(F.lit(1)).alias("n"),
                                                F.count(F.when(F.col("split") == "test", 1)).alias("t")).collect():
        assert r.t == (10 * r.n + 50) // 100
        per.setdefault(r.horizon, set()).add((r.label, r.n, r.t))
    assert len({frozenset(v) for v in per.values()}) == 1
    tests = t.where("split = 'test'").groupBy("code_module", "code_presentation", "id_student").count()
    assert tests.where("count <> 7").count() == 0
    slots_above = t.where("horizon = 1 AND assessment_2_score IS NOT NULL").count()
    assert slots_above == 0


def _random_tree(rng: random.Random, max_depth: int = 4):
    """A made-up random tree: node rows in pre-order with random leaf weights."""
    nodes = []

    def grow(parent, depth):
        nid = len(nodes)
        nodes.append({"node_id": nid, "parent_id": parent, "depth": depth, "left_id": None, "right_id": None,
                      "feature": None, "threshold": None})
        if depth < max_depth and rng.random() < 0.7:
            nodes[nid]["feature"] = rng.choice(["a", "b", "c"])
            nodes[nid]["threshold"] = float(rng.randint(0, 10)) + 0.5
            nodes[nid]["left_id"] = grow(nid, depth + 1)
            nodes[nid]["right_id"] = grow(nid, depth + 1)
        return nid

    grow(None, 0)
    for n in reversed(nodes):
        if n["left_id"] is None:
            n["fail_weight"], n["pass_weight"] = float(rng.randint(0, 9)), float(rng.randint(0, 9))
        else:
            l, r = nodes[n["left_id"]], nodes[n["right_id"]]
            n["fail_weight"], n["pass_weight"] = l["fail_weight"] + r["fail_weight"], l["pass_weight"] + r["pass_weight"]
        n["impurity"] = gini(n["fail_weight"], n["pass_weight"])
        n["prediction"] = heavier_label(n["fail_weight"], n["pass_weight"])
        n["n_rows"] = None
    return nodes


def _brute_foils(nodes):
    by = {n["node_id"]: n for n in nodes}

    def path(nid):
        out = []
        while by[nid]["parent_id"] is not None:
            nid = by[nid]["parent_id"]
            out.append(nid)
        return out[::-1]

    leaves = [n for n in nodes if n["left_id"] is None]
    out = {}
    for a in leaves:
        best = None
        for b in leaves:
            if b["prediction"] == a["prediction"]:
                continue
            pa, pb = path(a["node_id"]), path(b["node_id"])
            lca = [x for x, y in zip(pa, pb) if x == y][-1]
            dist = a["depth"] + b["depth"] - 2 * by[lca]["depth"] - 1
            cand = (dist, b["node_id"], lca)
            best = cand if best is None or cand < best else best
        if best:
            out[a["node_id"]] = best
    return out


def test_nearest_foils_match_brute_force(spark):
    rng = random.Random(7)
    trees = [_random_tree(rng) for _ in range(12)]
    rows = [tuple([t] + [n[c] for c in NODE_COLUMNS]) for t, tree in enumerate(trees) for n in tree]
    nodes = spark.createDataFrame(rows, node_schema([T.StructField("tree", T.IntegerType())]))
    got = {(r.tree, r.leaf_id): (r.distance, r.foil_leaf_id, r.lca_id)
           for r in ex.nearest_foils(nodes, ["tree"]).collect()}
    want = {(t, leaf): v for t, tree in enumerate(trees) for leaf, v in _brute_foils(tree).items()}
    assert got == want


def test_naive_bayes_matches_brute_force(spark):
    # Made-up labelled rows with two categorical features for the test.
    rng = random.Random(3)
    classes = ["Distinction", "Fail", "Pass", "Withdrawn"]
    rows = []
    for i in range(160):
        c = rng.choice(classes)
        rows.append((i, c, "test" if i % 5 == 0 else "train",
                     rng.choice("xy" if c in ("Pass", "Distinction") else "xyz"), str(rng.randint(1, 4))))
    df = spark.createDataFrame(rows, "id bigint, final_result string, split string, f1 string, f2 string")
    long = models.to_long_features(df, ["id", "final_result", "split"], [("f1", F.col("f1")), ("f2", F.col("f2"))])
    got = {r.id: r.predicted_class for r in models.naive_bayes(long, ["id"]).collect()}
    train = [r for r in rows if r[2] == "train"]
    domain = {f: {r[3 + f] for r in rows} for f in (0, 1)}
    want = {}
    for r in rows:
        if r[2] != "test":
            continue
        scores = []
        for c in classes:
            members = [t for t in train if t[1] == c]
            s = math.log(len(members) / len(train))
            for f in (0, 1):
                n = sum(1 for t in members if t[3 + f] == r[3 + f])
                s += math.log((n + 1) / (len(members) + len(domain[f])))
            scores.append((-round(s, 9), c))
        want[r[0]] = min(scores)[1]
    assert got == want
