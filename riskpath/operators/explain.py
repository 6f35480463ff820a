"""Explaining tree predictions: decision paths, nearest contrasting leaves and rule sentences.

Everything that depends only on the tree (paths, foils, merged rules) is computed once per leaf
with joins and aggregations over node tables, then joined to the scored rows on
``(tree key, leaf_id)``. The per-leaf tables are bounded by the tree size, so that join is a
broadcast and the rows are never shuffled for it; each row fans out to at most one rule per tested
feature.

A rule is ``(feature, sign, low, high)``: the interval ``(low, high]`` with a NULL bound open.
``sign`` is ``<=`` (only ``high``), ``>`` (only ``low``) or ``between``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.functions.joins import sized_broadcast
from riskpath.operators.trees import TREE_KEY


def _edges(nodes: DataFrame, key: list[str]) -> DataFrame:
    """One row per (node, parent): the parent's test and the direction taken towards the node."""
    child = nodes.where(F.col("parent_id").isNotNull()).select(
        *key, F.col("node_id").alias("node"), F.col("parent_id").alias("anc")
    )
    parent = nodes.select(
        *key, F.col("node_id").alias("anc"), F.col("depth").alias("anc_depth"),
        "left_id", "feature", "threshold",
    )
    return child.join(parent, [*key, "anc"], "inner").select(
        *key, "node", "anc", "anc_depth",
        F.when(F.col("node") == F.col("left_id"), F.lit("<=")).otherwise(F.lit(">")).alias("sign"),
        "feature", "threshold",
    )


def ancestors(nodes: DataFrame, key: list[str] = TREE_KEY) -> DataFrame:
    """Every (node, ancestor) pair with the ancestor's test and the direction taken there.

    Built level by level with equi-joins on the parent edge; the number of rounds is the tree
    depth, and the result has one row per node per level above it.
    """
    edges = _edges(nodes, key)
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    level = edges
    result = edges
    for _ in range(max_depth - 1):
        up = edges.select(*key, F.col("node").alias("anc"), F.col("anc").alias("up_anc"),
                          F.col("anc_depth").alias("up_depth"), F.col("sign").alias("up_sign"),
                          F.col("feature").alias("up_feature"), F.col("threshold").alias("up_threshold"))
        level = level.select(*key, "node", "anc").join(up, [*key, "anc"], "inner").select(
            *key, "node", F.col("up_anc").alias("anc"), F.col("up_depth").alias("anc_depth"),
            F.col("up_sign").alias("sign"), F.col("up_feature").alias("feature"),
            F.col("up_threshold").alias("threshold"),
        )
        result = result.unionByName(level)
    return result


def leaf_paths(nodes: DataFrame, key: list[str] = TREE_KEY, anc: DataFrame | None = None) -> DataFrame:
    """Root-to-leaf tests of every leaf: (key, leaf_id, step, node_id, feature, sign, threshold)."""
    leaf_ids = nodes.where(F.col("left_id").isNull()).select(*key, F.col("node_id").alias("node"))
    anc = anc if anc is not None else ancestors(nodes, key)
    return anc.join(leaf_ids, [*key, "node"], "inner").select(
        *key, F.col("node").alias("leaf_id"), (F.col("anc_depth") + 1).cast("int").alias("step"),
        F.col("anc").alias("node_id"), "feature", "sign", "threshold",
    )


def leaf_ancestors(nodes: DataFrame, key: list[str] = TREE_KEY, paths: DataFrame | None = None) -> DataFrame:
    """Each leaf with its ancestor ids from the root down (empty for a one-leaf tree)."""
    leaf_rows = nodes.where(F.col("left_id").isNull()).select(
        *key, F.col("node_id").alias("leaf_id"), "prediction"
    )
    paths = (paths if paths is not None else leaf_paths(nodes, key)).groupBy(*key, "leaf_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "node_id"))).alias("_p")
    )
    return leaf_rows.join(paths, [*key, "leaf_id"], "left").select(
        *key, "leaf_id", "prediction",
        F.coalesce(F.transform("_p", lambda x: x["node_id"]), F.array().cast("array<int>")).alias("ancestors"),
    )


def nearest_foils(nodes: DataFrame, key: list[str] = TREE_KEY, anc: DataFrame | None = None) -> DataFrame:
    """For each leaf, the closest leaf predicting another label.

    ``distance`` counts the internal nodes on the tree path between the two leaves (siblings: 1),
    i.e. ``depth(L) + depth(F) - 2 * depth(lca) - 1``; ties go to the smallest leaf id.

    For every node and label, the shallowest (then leftmost) leaf of that label in its subtree is
    an aggregation over (leaf, ancestor) pairs. A leaf's candidates are then, for each of its
    ancestors, that best leaf in the ancestor's other subtree: no leaf pairs are enumerated.
    """
    anc = anc if anc is not None else ancestors(nodes, key)
    leaf = nodes.where(F.col("left_id").isNull()).select(
        *key, F.col("node_id").alias("leaf"), F.col("depth").alias("leaf_depth"), "prediction"
    )
    members = leaf.select(*key, F.col("leaf").alias("sub"), "leaf", "leaf_depth", "prediction").unionByName(
        anc.join(leaf.withColumnRenamed("leaf", "node"), [*key, "node"], "inner").select(
            *key, F.col("anc").alias("sub"), F.col("node").alias("leaf"), "leaf_depth", "prediction"
        )
    )
    best = members.groupBy(*key, "sub", "prediction").agg(
        F.min(F.struct("leaf_depth", "leaf")).alias("best")
    )
    children = nodes.select(*key, F.col("node_id").alias("anc"), "left_id", "right_id")
    leaf_anc = anc.join(leaf.withColumnRenamed("leaf", "node"), [*key, "node"], "inner").join(
        children, [*key, "anc"], "inner"
    ).select(
        *key, F.col("node").alias("leaf_id"), "leaf_depth", "prediction", "anc", "anc_depth",
        F.when(F.col("sign") == "<=", F.col("right_id")).otherwise(F.col("left_id")).alias("sub"),
    )
    cand = leaf_anc.join(
        best.withColumnRenamed("prediction", "foil_prediction"), [*key, "sub"], "inner"
    ).where(F.col("foil_prediction") != F.col("prediction")).select(
        *key, "leaf_id",
        (F.col("leaf_depth") + F.col("best.leaf_depth") - 2 * F.col("anc_depth") - 1).alias("distance"),
        F.col("best.leaf").alias("foil_leaf_id"),
        F.col("anc").alias("lca_id"),
    )
    chosen = cand.groupBy(*key, "leaf_id").agg(
        F.min(F.struct("distance", "foil_leaf_id", "lca_id")).alias("c")
    )
    return chosen.select(
        *key, "leaf_id",
        F.col("c.foil_leaf_id").cast("int").alias("foil_leaf_id"),
        F.col("c.lca_id").cast("int").alias("lca_id"),
        F.col("c.distance").cast("int").alias("distance"),
    )


def merge_rules(tests: DataFrame, group_cols: list[str]) -> DataFrame:
    """Intersect the tests on each feature into one interval rule per (group, feature)."""
    agg = tests.groupBy(*group_cols, "feature").agg(
        F.max(F.when(F.col("sign") == ">", F.col("threshold"))).alias("low"),
        F.min(F.when(F.col("sign") == "<=", F.col("threshold"))).alias("high"),
    )
    sign = (
        F.when(F.col("low").isNotNull() & F.col("high").isNotNull(), F.lit("between"))
        .when(F.col("low").isNotNull(), F.lit(">"))
        .otherwise(F.lit("<="))
    )
    return agg.select(*group_cols, "feature", sign.alias("sign"), "low", "high")


def _tests_from(nodes: DataFrame, foils: DataFrame, key: list[str], side: str,
                paths: DataFrame | None = None) -> DataFrame:
    """Tests from the common ancestor down: of the leaf itself (``own``) or of its foil."""
    paths = paths if paths is not None else leaf_paths(nodes, key)
    depth = nodes.select(*key, F.col("node_id").alias("lca_id"), F.col("depth").alias("lca_depth"))
    f = foils.join(depth, [*key, "lca_id"], "inner")
    target = "leaf_id" if side == "own" else "foil_leaf_id"
    return f.join(
        paths.withColumnRenamed("leaf_id", target), [*key, target], "inner"
    ).where(F.col("step") - 1 >= F.col("lca_depth")).select(
        *key, "leaf_id", "feature", "sign", "threshold"
    )


def foil_rules(nodes: DataFrame, foils: DataFrame, key: list[str] = TREE_KEY,
               paths: DataFrame | None = None) -> DataFrame:
    """Per leaf: the merged rules of its foil's path from their common ancestor down."""
    return merge_rules(_tests_from(nodes, foils, key, "foil", paths), [*key, "leaf_id"])


def supporting_rules(nodes: DataFrame, foils: DataFrame, key: list[str] = TREE_KEY,
                     paths: DataFrame | None = None, foil_merged: DataFrame | None = None) -> DataFrame:
    """Per leaf: its own merged rules from the common ancestor down, minus any rule equal to a
    foil rule on the same feature or mirroring it (other sign, shared boundary)."""
    own = merge_rules(_tests_from(nodes, foils, key, "own", paths), [*key, "leaf_id"])
    foil_merged = foil_merged if foil_merged is not None else foil_rules(nodes, foils, key, paths)
    foil = foil_merged.select(
        *key, "leaf_id", "feature", F.col("sign").alias("f_sign"),
        F.col("low").alias("f_low"), F.col("high").alias("f_high"),
    )
    same = F.col("low").eqNullSafe(F.col("f_low")) & F.col("high").eqNullSafe(F.col("f_high"))
    mirror = (F.col("sign") != F.col("f_sign")) & (
        F.coalesce(F.col("low") == F.col("f_high"), F.lit(False))
        | F.coalesce(F.col("high") == F.col("f_low"), F.lit(False))
    )
    matched = own.join(foil, [*key, "leaf_id", "feature"], "inner").where(same | mirror).select(
        *key, "leaf_id", "feature"
    )
    return own.join(matched, [*key, "leaf_id", "feature"], "left_anti")


def leaf_rules(nodes: DataFrame, foils: DataFrame, paths: DataFrame, foil_merged: DataFrame,
               support: DataFrame, key: list[str] = TREE_KEY) -> DataFrame:
    """Every leaf with its weights, verdict and foil, and its rules as arrays: ``path_rules`` from
    the root down, ``foil_rules`` and ``support_rules`` by feature name."""
    leaf = [*key, "leaf_id"]
    low, high = path_rule_bounds(F.col("sign"), F.col("threshold"))
    steps = paths.select(*leaf, "step", "feature", "sign", low.alias("low"), high.alias("high"))
    out = nodes.where(F.col("left_id").isNull()).select(
        *key, F.col("node_id").alias("leaf_id"), "prediction", "impurity", "fail_weight", "pass_weight",
    ).join(foils.select(*leaf, "foil_leaf_id", "distance"), leaf, "left")
    rule = ["feature", "sign", "low", "high"]
    for name, rules, order in (("path_rules", steps, ["step"]), ("foil_rules", foil_merged, []),
                               ("support_rules", support, [])):
        lists = rules.groupBy(*leaf).agg(F.sort_array(F.collect_list(F.struct(*order, *rule))).alias("r_"))
        plain = F.transform("r_", lambda x: F.struct(*[x[c].alias(c) for c in rule]))
        none = F.array().cast("array<struct<feature:string,sign:string,low:double,high:double>>")
        out = out.join(lists, leaf, "left").withColumn(name, F.coalesce(plain, none)).drop("r_")
    return out


def satisfies(value: Column, low: Column, high: Column) -> Column:
    """``low < value <= high`` with NULL bounds open."""
    return (low.isNull() | (value > low)) & (high.isNull() | (value <= high))


def attach_per_leaf(rows: DataFrame, per_leaf: DataFrame, key: list[str] = TREE_KEY) -> DataFrame:
    """Join a per-leaf table to routed rows on (tree key, leaf) without shuffling the rows."""
    return rows.join(sized_broadcast(per_leaf), [*key, "leaf_id"], "inner")


def feature_map(columns: list[str], map_col: str | None = "region_indicators") -> Column:
    """All of a row's feature values as ``map<string,double>`` for rule lookups by name."""
    kv = []
    for c in columns:
        kv += [F.lit(c), F.col(c).cast("double")]
    named = F.create_map(*kv)
    return F.map_concat(named, F.col(map_col)) if map_col else named


# Sentence parts of the rule texts.
def _one_decimal(x: Column) -> Column:
    """One decimal, halves away from zero."""
    return F.round(x, 1).cast("decimal(38,1)").cast("string")


def condition_text(sign: Column, low: Column, high: Column) -> Column:
    return (
        F.when(sign == "<=", F.concat(F.lit("smaller or equal to "), _one_decimal(high)))
        .when(sign == ">", F.concat(F.lit("larger than "), _one_decimal(low)))
        .otherwise(F.concat(F.lit("between "), _one_decimal(low), F.lit(" and "), _one_decimal(high)))
    )


def feature_text(feature: Column) -> Column:
    return F.regexp_replace(feature, "_", " ")


def sample_sentence(feature: Column, sign: Column, low: Column, high: Column, value: Column) -> Column:
    return F.concat(
        F.lit("The "), feature_text(feature), F.lit(" was "), condition_text(sign, low, high),
        F.lit(" for the sample, namely "), _one_decimal(value), F.lit("."),
    )


def foil_sentence(feature: Column, sign: Column, low: Column, high: Column) -> Column:
    return F.concat(
        F.lit("The "), feature_text(feature), F.lit(" was "), condition_text(sign, low, high),
        F.lit(" for the foil."),
    )


def plain_decimal(value: Column) -> Column:
    """A double as the JVM's shortest round-trip digits, always in plain decimal notation with at
    least one decimal (45.0, 0.00001, 12345678.9)."""
    text = value.cast("string")
    widened = F.regexp_replace(
        F.regexp_replace(text.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ".0"
    )
    in_range = (F.abs(value) >= F.lit(1e-18)) & (F.abs(value) < F.lit(1e20))
    return F.when(text.contains("E") & in_range, widened).otherwise(text)


def violation_sentence(feature: Column, sign: Column, low: Column, high: Column, value: Column) -> Column:
    return F.concat(
        F.lit("The "), feature_text(feature), F.lit(" of the sample is not "),
        condition_text(sign, low, high), F.lit("; it's "), plain_decimal(value), F.lit("."),
    )


def path_rule_bounds(sign: Column, threshold: Column) -> tuple[Column, Column]:
    """A single test as interval bounds."""
    return (
        F.when(sign == ">", threshold).cast("double"),
        F.when(sign == "<=", threshold).cast("double"),
    )
