"""Decision trees as node tables: fit with MLlib, export, collapse, and route rows.

A tree is a small table, one row per node: ``node_id`` (pre-order, left first), ``parent_id``,
``depth``, ``left_id``/``right_id`` (NULL at leaves), the split ``feature`` and ``threshold``
(``value <= threshold`` goes left), ``n_rows`` training rows reaching the node,
``fail_weight``/``pass_weight`` (class-weighted sums) and ``prediction`` (the heavier label, Fail
on ties). Trees are keyed by the columns in ``TREE_KEY``; a table can hold many trees.

Routing a row is one nested ``CASE WHEN`` per tree, generated from the node table, so scoring
stays in whole-stage code generation with no Python per row. A node table reaches the driver
only to generate that expression; it is bounded by ``2 ** (max_depth + 1)`` nodes per tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TREE_KEY = ["importance", "horizon"]
FAIL, PASS = 0, 1

NODE_FIELDS = [
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("impurity", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("fail_weight", T.DoubleType()),
    T.StructField("pass_weight", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
]
NODE_COLUMNS = [f.name for f in NODE_FIELDS]


# Depth 5 and no split of a node with fewer than 50 training rows.
MAX_DEPTH = 5
MIN_ROWS_TO_SPLIT = 50
TREE_SEED = 43


def node_schema(key_fields: Iterable[T.StructField] = ()) -> T.StructType:
    return T.StructType([*key_fields, *NODE_FIELDS])


def gini(fail_w: float, pass_w: float) -> float:
    total = fail_w + pass_w
    if total <= 0:
        return 0.0
    f, p = fail_w / total, pass_w / total
    return 1.0 - f * f - p * p


def heavier_label(fail_w: float, pass_w: float) -> int:
    return FAIL if fail_w >= pass_w else PASS


def weighted_by_importance(nodes: DataFrame, importances: Iterable[int]) -> DataFrame:
    """One copy of a tree per Fail importance: Fail weights multiplied, verdicts recomputed."""
    imp = F.explode(F.array(*[F.lit(int(i)) for i in importances])).alias("importance")
    out = nodes.select(imp, *nodes.columns).withColumn(
        "fail_weight", F.col("fail_weight") * F.col("importance")
    )
    total = F.col("fail_weight") + F.col("pass_weight")
    f = F.col("fail_weight") / total
    p = F.col("pass_weight") / total
    return out.withColumn(
        "prediction", F.when(F.col("fail_weight") >= F.col("pass_weight"), F.lit(FAIL)).otherwise(F.lit(PASS))
    ).withColumn("impurity", F.when(total > 0, F.lit(1.0) - f * f - p * p).otherwise(F.lit(0.0)))


def collapse_small_nodes(raw: list[dict], feature_names: list[str],
                         min_rows_to_split: int = MIN_ROWS_TO_SPLIT) -> list[dict]:
    """Turn an exported MLlib tree into node rows, making every node with fewer than
    ``min_rows_to_split`` training rows a leaf, and renumbering the kept nodes in pre-order.

    Growth is greedy, so the splits above a collapsed node are the ones a learner honouring the
    minimum would have chosen too.
    """
    by_id = {r["id"]: r for r in raw}
    out: list[dict] = []

    def visit(old_id: int, parent: int | None, depth: int) -> int:
        r = by_id[old_id]
        stats = list(r["impurityStats"]) + [0.0, 0.0]
        fail_w, pass_w = float(stats[0]), float(stats[1])
        new_id = len(out)
        row = {
            "node_id": new_id, "parent_id": parent, "depth": depth, "left_id": None,
            "right_id": None, "feature": None, "threshold": None,
            "impurity": gini(fail_w, pass_w), "n_rows": int(r["rawCount"]),
            "fail_weight": fail_w, "pass_weight": pass_w,
            "prediction": heavier_label(fail_w, pass_w),
        }
        out.append(row)
        splittable = r["leftChild"] >= 0 and int(r["rawCount"]) >= min_rows_to_split
        if splittable:
            split = r["split"]
            row["feature"] = feature_names[split["featureIndex"]]
            row["threshold"] = float(split["leftCategoriesOrThreshold"][0])
            row["left_id"] = visit(r["leftChild"], new_id, depth + 1)
            row["right_id"] = visit(r["rightChild"], new_id, depth + 1)
        return new_id

    visit(0, None, 0)
    return out


def fit_tree(
    spark: SparkSession,
    train: DataFrame,
    features: list[tuple[str, Column]],
    model_path: str,
    label_col: str = "label",
    weight_col: str = "weight",
    max_depth: int = MAX_DEPTH,
    min_rows_to_split: int = MIN_ROWS_TO_SPLIT,
    max_bins: int = 64,
    seed: int = TREE_SEED,
) -> list[dict]:
    """Fit a class-weighted Gini tree with MLlib, save it, and return its collapsed node rows.

    MLlib has no minimum-rows-to-split parameter, so the tree is grown with one row per child
    allowed and nodes under the minimum are collapsed afterwards. The saved model's node data
    (pre-order ids, weighted class sums, raw counts, splits) is read back from ``model_path``.
    """
    assembled = assemble(train, features, label_col, [weight_col])
    return fit_assembled(spark, assembled, [n for n, _ in features], weight_col, model_path,
                         max_depth, min_rows_to_split, max_bins, seed)


def assemble(train: DataFrame, features: list[tuple[str, Column]], label_col: str,
             weight_cols: list[str]) -> DataFrame:
    """Training rows as (label, weights..., features vector); rows with a NULL or NaN feature dropped.

    The features are one array throughout: with a column for each, the code generated for a row
    grows too long for the JVM to compile, and runs several times slower.
    """
    from pyspark.ml.functions import array_to_vector

    given = F.filter(F.array(*[expr.cast("double") for _, expr in features]), lambda x: x.isNotNull() & ~F.isnan(x))
    data = train.select(
        F.col(label_col).cast("double").alias("label"),
        *[F.col(w).cast("double").alias(w) for w in weight_cols],
        given.alias("features"),
    ).where(F.size("features") == len(features))
    return data.withColumn("features", array_to_vector("features"))


def fit_assembled(spark: SparkSession, assembled: DataFrame, feature_names: list[str], weight_col: str,
                  model_path: str, max_depth: int = MAX_DEPTH, min_rows_to_split: int = MIN_ROWS_TO_SPLIT,
                  max_bins: int = 64, seed: int = TREE_SEED) -> list[dict]:
    """Fit one tree on assembled rows, save the MLlib model, return the collapsed node rows."""
    from pyspark.ml.classification import DecisionTreeClassifier

    model = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", weightCol=weight_col, impurity="gini",
        maxDepth=max_depth, minInstancesPerNode=1, maxBins=max_bins, seed=seed,
    ).fit(assembled)
    model.write().overwrite().save(model_path)
    raw = [r.asDict(recursive=True) for r in spark.read.parquet(model_path + "/data").collect()]
    return collapse_small_nodes(raw, feature_names, min_rows_to_split)


def collect_trees(nodes: DataFrame, key: list[str] = TREE_KEY) -> dict[tuple, list[dict]]:
    """Node rows grouped by tree key (on the driver: a tree of depth 5 has 63 nodes at most)."""
    rows = nodes.select(*key, *NODE_COLUMNS).collect()
    trees: dict[tuple, list[dict]] = {}
    for r in rows:
        d = r.asDict()
        trees.setdefault(tuple(d[k] for k in key), []).append(d)
    return trees


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def leaf_expression_sql(tree: list[dict], value_of: Callable[[str], str]) -> str:
    """SQL ``CASE WHEN`` giving the leaf id a row reaches (``value <= threshold`` goes left).

    Built as text and parsed once: generating it through Column objects costs one driver round
    trip per node.
    """
    by_id = {n["node_id"]: n for n in tree}

    def build(node_id: int) -> str:
        n = by_id[node_id]
        if n["left_id"] is None:
            return str(int(node_id))
        return (f"CASE WHEN {value_of(n['feature'])} <= CAST('{float(n['threshold'])!r}' AS DOUBLE) "
                f"THEN {build(n['left_id'])} ELSE {build(n['right_id'])} END")

    return build(0)


def leaf_expression(tree: list[dict], value_of: Callable[[str], str]) -> Column:
    return F.expr(f"CAST({leaf_expression_sql(tree, value_of)} AS INT)")


def training_value_of(columns: Iterable[str], map_col: str = "region_indicators") -> Callable[[str], str]:
    """Feature lookup for training rows (SQL text): a column by name, else a key of the map."""
    present = set(columns)

    def value_of(name: str) -> str:
        if name in present:
            return f"CAST({sql_ident(name)} AS DOUBLE)"
        return f"{sql_ident(map_col)}[{sql_string(name)}]"

    return value_of


def route_rows(rows: DataFrame, nodes: DataFrame, key: list[str] = TREE_KEY,
               value_of: Callable[[str], str] | None = None) -> DataFrame:
    """Add ``leaf_id`` (and the tree key columns not already in ``rows``) for every tree whose
    key matches the row.

    Key columns missing from ``rows`` (e.g. ``importance``) are added by exploding their values,
    so a row is routed through each tree of its horizon in one scan.
    """
    trees = collect_trees(nodes, key)
    value_of = value_of or training_value_of(rows.columns)
    missing = [k for k in key if k not in rows.columns]
    out = rows
    for k in missing:
        values = sorted({t[key.index(k)] for t in trees})
        out = out.withColumn(k, F.explode(F.array(*[F.lit(v) for v in values])))
    if not trees:
        return out.withColumn("leaf_id", F.lit(None).cast("int")).limit(0)
    branches = []
    for tkey, tree in trees.items():
        cond = " AND ".join(f"{sql_ident(k)} = {int(v)}" for k, v in zip(key, tkey))
        branches.append(f"WHEN {cond} THEN {leaf_expression_sql(tree, value_of)}")
    case = F.expr("CAST(CASE " + " ".join(branches) + " END AS INT)")
    return out.withColumn("leaf_id", case).where(F.col("leaf_id").isNotNull())


def leaves(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("left_id").isNull())


def node_rows_to_df(spark: SparkSession, rows: list[dict], key_values: dict,
                    key_fields: list[T.StructField]) -> DataFrame:
    data = [tuple(key_values[f.name] for f in key_fields) + tuple(r[c] for c in NODE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, node_schema(key_fields))
