"""Route, score and explain training rows with any node table.

These functions take the training rows (every horizon, both splits) and a node table keyed by
``key``: ``["importance"]`` for one given tree applied at every horizon, or
``["importance", "horizon"]`` for a sweep of fitted trees. Outputs carry the horizon of the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.functions.calendar import FEATURE_MONTHS
from riskpath.functions.joins import sized_broadcast
from riskpath.operators import explain as ex
from riskpath.operators.trees import FAIL, route_rows
from riskpath.sources.tables import ENROLMENT
from riskpath.sources.workspace import checkpoint_root

ROW_KEY = ["horizon", *ENROLMENT]


class LeafTables:
    """The per-leaf tables of a node table, each computed once and checkpointed.

    They are small (bounded by the tree sizes), so checkpointing them is cheap and keeps every
    later join from re-deriving paths and foils from the node table.
    """

    def __init__(self, nodes: DataFrame, key: list[str]):
        checkpoint_root(nodes.sparkSession)
        self.key = key
        self.nodes = nodes.checkpoint()
        self.anc = ex.ancestors(self.nodes, key).checkpoint()
        self.paths = ex.leaf_paths(self.nodes, key, self.anc).checkpoint()
        self.foils = ex.nearest_foils(self.nodes, key, self.anc).checkpoint()
        self.foil_rules = ex.foil_rules(self.nodes, self.foils, key, self.paths).checkpoint()
        self.support = ex.supporting_rules(self.nodes, self.foils, key, self.paths, self.foil_rules).checkpoint()
        self.leaf_ancestors = ex.leaf_ancestors(self.nodes, key, self.paths).checkpoint()
        self.rules = ex.leaf_rules(self.nodes, self.foils, self.paths, self.foil_rules, self.support, key).checkpoint()


# The most recent node table and its per-leaf tables (holding the DataFrame keeps its id unique).
_LAST: list[tuple[DataFrame, LeafTables]] = []


def leaf_tables(nodes: DataFrame, key: list[str]) -> LeafTables:
    """The checkpointed per-leaf tables of ``nodes`` (computed once per node DataFrame)."""
    if _LAST and _LAST[0][0] is nodes and _LAST[0][1].key == key:
        return _LAST[0][1]
    tables = LeafTables(nodes, key)
    _LAST[:] = [(nodes, tables)]
    return tables


def _tree_key_cols(key: list[str]) -> list[str]:
    return [k for k in key if k != "horizon"]


def routed(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    return route_rows(training, nodes, key)


def predictions(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Routed rows with their leaf's prediction (label and split kept)."""
    r = routed(training, nodes, key)
    pred = sized_broadcast(nodes.select(
        *key, F.col("node_id").alias("leaf_id"), F.col("prediction").cast("int").alias("prediction")
    ))
    return r.join(pred, [*key, "leaf_id"], "inner")


def leaf_assignment(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Every row routed through its tree(s): the two row means, the leaf and its prediction."""
    return predictions(training, nodes, key).select(
        *_tree_key_cols(key), *ROW_KEY, "vle_click_average", "average_score", "leaf_id", "prediction",
    )


def leaf_summary(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Per row: leaf, its class weights, the verdict and the leaf's Gini impurity."""
    r = routed(training, nodes, key)
    leaf = sized_broadcast(nodes.select(
        *key, F.col("node_id").alias("leaf_id"), "fail_weight", "pass_weight", "prediction", "impurity"
    ))
    return r.join(leaf, [*key, "leaf_id"], "inner").select(
        *_tree_key_cols(key), *ROW_KEY, "leaf_id", "fail_weight", "pass_weight",
        F.when(F.col("prediction") == FAIL, F.lit("Fail")).otherwise(F.lit("Pass")).alias("predicted_class"),
        "impurity",
    )


def leaf_segments(training: DataFrame, nodes: DataFrame, key: list[str],
                  horizons: list[int] | None = None) -> DataFrame:
    """Rows per leaf of each tree (every leaf present, 0 when empty), with ancestors, verdict and
    train/test/fail counts."""
    r = routed(training, nodes, key)
    counts = r.groupBy(*key, *([] if "horizon" in key else ["horizon"]), "leaf_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when(F.col("label") == FAIL, 1)).alias("fail_rows"),
    )
    anc = leaf_tables(nodes, key).leaf_ancestors
    if "horizon" not in key:
        hs = horizons or list(range(1, FEATURE_MONTHS + 1))
        anc = anc.withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in hs])))
    zero = F.lit(0).cast("bigint")
    return anc.join(counts, [*key, *([] if "horizon" in key else ["horizon"]), "leaf_id"], "left").select(
        *_tree_key_cols(key), "horizon", "leaf_id",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "train_rows", "test_rows", "fail_rows")],
        "ancestors", F.col("prediction").cast("int").alias("prediction"),
    )


def decision_paths(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """One row per (row, internal node passed): the test, the direction and the row's value."""
    r = routed(training, nodes, key).withColumn("_features", ex.feature_map(_numeric_columns(training)))
    paths = leaf_tables(nodes, key).paths
    return ex.attach_per_leaf(r, paths, key).select(
        *_tree_key_cols(key), *ROW_KEY, "step", "node_id", "feature", "sign", "threshold",
        F.col("_features")[F.col("feature")].alias("value"),
    )


def _numeric_columns(training: DataFrame) -> list[str]:
    skip = {*ENROLMENT, "horizon", "label", "split", "region_indicators", "importance", "leaf_id"}
    return [c for c, t in training.dtypes if c not in skip and t in ("double", "int", "bigint")]


def _with_foils(training: DataFrame, nodes: DataFrame, key: list[str]):
    r = routed(training, nodes, key).withColumn("_features", ex.feature_map(_numeric_columns(training)))
    return r, leaf_tables(nodes, key)


def contrastive_rules(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Per row: the merged rules of its leaf's nearest foil that the row's values violate."""
    r, lt = _with_foils(training, nodes, key)
    joined = ex.attach_per_leaf(r, lt.foil_rules, key).withColumn(
        "value", F.col("_features")[F.col("feature")]
    )
    return joined.where(~ex.satisfies(F.col("value"), F.col("low"), F.col("high"))).select(
        *_tree_key_cols(key), *ROW_KEY, "feature", "sign", "low", "high", "value",
    )


def supporting_rules(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Per row: its own merged rules from the common ancestor down that the foil does not share."""
    r, lt = _with_foils(training, nodes, key)
    return ex.attach_per_leaf(r, lt.support, key).select(
        *_tree_key_cols(key), *ROW_KEY, "feature", "sign", "low", "high",
        F.col("_features")[F.col("feature")].alias("value"),
    )


def foil_segments(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Per leaf and horizon: the nearest leaf with another verdict, and the rows that reach the leaf."""
    segments = leaf_segments(training, nodes, key)
    lead = list(dict.fromkeys([*key, "horizon", "leaf_id"]))
    return segments.select(*lead, "rows").join(
        sized_broadcast(ex.nearest_foils(nodes, key)), [*key, "leaf_id"]
    ).select(*lead, "foil_leaf_id", "lca_id", "distance", "rows")


def merged_rules(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Per leaf and horizon: its path as one interval rule per feature, and the rows that meet all of
    its rules, which are those that reach the leaf."""
    rules = ex.merge_rules(ex.leaf_paths(nodes, key), [*key, "leaf_id"])
    lead = list(dict.fromkeys([*key, "horizon", "leaf_id"]))
    return leaf_segments(training, nodes, key).select(*lead, "rows").join(
        sized_broadcast(rules), [*key, "leaf_id"]
    ).select(*lead, "feature", "sign", "low", "high", "rows")


KINDS = ("path", "foil", "violation", "support")


def explanations(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Per row: its leaf, verdict and nearest foil, and an array of sentences for each of KINDS.

    The rules of each leaf are arrays in one small broadcast table, so the rows are read once and
    never shuffled.
    """
    r, lt = _with_foils(training, nodes, key)

    def value(rule: Column) -> Column:
        return F.col("_features")[rule["feature"]]

    def sample(rule: Column) -> Column:
        return ex.sample_sentence(rule["feature"], rule["sign"], rule["low"], rule["high"], value(rule))

    violated = F.filter("foil_rules", lambda x: ~ex.satisfies(value(x), x["low"], x["high"]))
    return ex.attach_per_leaf(r, lt.rules, key).select(
        *_tree_key_cols(key), *ROW_KEY, "leaf_id",
        F.when(F.col("prediction") == FAIL, F.lit("Fail")).otherwise(F.lit("Pass")).alias("predicted_class"),
        "impurity", "fail_weight", "pass_weight", "foil_leaf_id", "distance",
        F.transform("path_rules", sample).alias("path"),
        F.transform("foil_rules", lambda x: ex.foil_sentence(
            x["feature"], x["sign"], x["low"], x["high"])).alias("foil"),
        F.transform(violated, lambda x: ex.violation_sentence(
            x["feature"], x["sign"], x["low"], x["high"], value(x))).alias("violation"),
        F.transform("support_rules", sample).alias("support"),
    )


def rule_sentences(training: DataFrame, nodes: DataFrame, key: list[str]) -> DataFrame:
    """Path, foil, violation and support rules of every row as English sentences."""
    def numbered(kind: str) -> Column:
        return F.transform(kind, lambda text, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).cast("int").alias("step"), text.alias("sentence")))

    part = [*_tree_key_cols(key), *ROW_KEY]
    return explanations(training, nodes, key).select(*part, F.explode(F.concat(*map(numbered, KINDS))).alias("s")).select(
        *part, "s.*")


def binary_scores(assigned: DataFrame, group_cols: list[str], truth: str = "label",
                  predicted: str = "prediction") -> DataFrame:
    """Accuracy, precision and recall with Fail (0) as the positive class; 0 when undefined."""
    t, p = F.col(truth), F.col(predicted)
    agg = assigned.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t == p, 1)).alias("_correct"),
        F.count(F.when((p == FAIL) & (t == FAIL), 1)).alias("_tp"),
        F.count(F.when(p == FAIL, 1)).alias("_pp"),
        F.count(F.when(t == FAIL, 1)).alias("_ap"),
    )
    def ratio(a: str, b: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))
    return agg.select(
        *group_cols, "rows",
        ratio("_correct", "rows").alias("accuracy"),
        ratio("_tp", "_pp").alias("precision"),
        ratio("_tp", "_ap").alias("recall"),
    )
