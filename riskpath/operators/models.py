"""Four-class outcome models: categorical naive Bayes and a one-hidden-layer network.

Naive Bayes is counting: per (class, feature, value) counts on the training rows, add-one
smoothing over every value seen in any row, and a sum of log-probabilities per row. A row's score
for class c is ``base(c) + sum of adjustments`` where ``base(c)`` assumes every value unseen in c
and each observed (class, feature, value) adds the difference; the table of adjustments is bounded
by classes x features x values and is broadcast, so no row x class grid is ever built.

The network is MLlib's multilayer perceptron (sigmoid hidden layer, softmax output, L-BFGS). It
has no row weights, so classes are balanced by replicating the rows of smaller classes.
"""

from __future__ import annotations

import math
import warnings

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.functions.joins import materialized_broadcast, sized_broadcast

SCORE_DIGITS = 9
# Rows that the network's solver takes as they lie, and the most that one of its tasks holds otherwise.
FEW_ROWS, TASK_ROWS = 10_000, 100_000


def equal_width_bin(x: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin 1..``bins`` of ``x`` over [lo, hi] (widened by 0.5 when equal); NULL stays NULL."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1, F.lit(bins)).cast("int")


def category_from_indicators(indicators: Column, column: str, categories: list[str]) -> Column:
    """The category of ``column`` whose indicator is 1.0 (first one wins)."""
    expr = F.lit(None).cast("string")
    for cat in reversed(categories):
        expr = F.when(F.coalesce(indicators.getItem(f"{column}__{cat}"), F.lit(0.0)) == 1.0, F.lit(cat)).otherwise(expr)
    return expr


def to_long_features(df: DataFrame, id_cols: list[str], features: list[tuple[str, Column]]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("string").alias("value")) for name, expr in features
    ]))
    return df.select(*id_cols, pairs.alias("p")).select(*id_cols, "p.feature", "p.value")


def count_outcomes(long: DataFrame, target: str = "final_result", split_col: str = "split") -> DataFrame:
    """What naive Bayes learns from rows: ``target``, ``feature``, ``value`` and ``n``, the number of
    'train' rows. Values of other rows are listed too, so that smoothing knows them.

    ``long`` holds one row per (row, feature): the id columns, ``target``, ``split_col``, ``feature``
    and ``value``. Counts of further rows can be added with ``add_counts``.
    """
    return long.groupBy(target, "feature", "value").agg(F.count_if(F.col(split_col) == "train").alias("n"))


def add_counts(counts: DataFrame, more: DataFrame) -> DataFrame:
    """The counts of two sets of rows together: the same as counting all of them at once."""
    return counts.unionByName(more).groupBy([c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def naive_bayes(long: DataFrame, id_cols: list[str], target: str = "final_result",
                split_col: str = "split", alpha: float = 1.0) -> DataFrame:
    """Count the 'train' rows of ``long`` and predict every 'test' row."""
    counts = count_outcomes(long, target, split_col)
    return predict_outcomes(counts, long.where(F.col(split_col) == "test"), id_cols, target, alpha)


def predict_outcomes(counts: DataFrame, rows: DataFrame, id_cols: list[str], target: str = "final_result",
                     alpha: float = 1.0) -> DataFrame:
    """Predict ``rows`` (one row per feature, as for ``count_outcomes``) from stored ``counts``.

    Returns ``id_cols``, ``target`` and ``predicted_class``; ties go to the smallest class name.
    """
    counts = materialized_broadcast(counts)
    features = counts.groupBy("feature").agg(F.countDistinct("value").alias("v_f"))
    v_f = {r["feature"]: int(r["v_f"]) for r in features.collect()}
    # Each row counts once for each feature.
    class_rows = counts.groupBy(target).agg((F.sum("n") / F.lit(len(v_f))).alias("n_c")).where("n_c > 0")
    n_c = {r[target]: float(r["n_c"]) for r in class_rows.orderBy(target).collect()}
    classes, total = list(n_c), sum(n_c.values())
    # Base score: the prior plus every feature at its unseen-value probability.
    base = {
        c: F.lit(float(
            math.log(n_c[c] / total)
            + sum(math.log(alpha / (n_c[c] + alpha * v)) for v in v_f.values())
        ))
        for c in classes
    }
    nc_col = F.lit(0.0)
    for c in classes:
        nc_col = F.when(F.col(target) == c, F.lit(n_c[c])).otherwise(nc_col)
    vf_col = F.lit(0.0)
    for f, v in v_f.items():
        vf_col = F.when(F.col("feature") == f, F.lit(float(v))).otherwise(vf_col)
    adjust = counts.where("n > 0 and value is not null").select(
        F.col(target).alias("_class"), "feature", "value",
        (F.log((F.col("n") + F.lit(alpha)) / (nc_col + F.lit(alpha) * vf_col))
         - F.log(F.lit(alpha) / (nc_col + F.lit(alpha) * vf_col))).alias("delta"),
    )
    matched = rows.join(sized_broadcast(adjust), ["feature", "value"], "left")
    per_row = matched.groupBy(*id_cols, target).agg(*[
        F.sum(F.when(F.col("_class") == c, F.col("delta"))).alias(f"_adj{i}") for i, c in enumerate(classes)
    ])
    scores = [F.round(base[c] + F.coalesce(F.col(f"_adj{i}"), F.lit(0.0)), SCORE_DIGITS) for i, c in enumerate(classes)]
    best_class = F.lit(classes[0])
    best_score = scores[0]
    for c, s in zip(classes[1:], scores[1:]):
        better = s > best_score
        best_class = F.when(better, F.lit(c)).otherwise(best_class)
        best_score = F.when(better, s).otherwise(best_score)
    return per_row.select(*id_cols, target, best_class.alias("predicted_class"))


def balanced_replicas(df: DataFrame, target: str) -> DataFrame:
    """Replicate each class's rows ``round(largest / n_c)`` times to balance the classes."""
    counts = {r[target]: r["n"] for r in df.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    largest = max(counts.values())
    reps = F.lit(1)
    for c, n in counts.items():
        reps = F.when(F.col(target) == c, F.lit(max(1, round(largest / n)))).otherwise(reps)
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), reps))).drop("_rep")


def fit_mlp(train: DataFrame, feature_cols: list[str], label_col: str, n_classes: int,
            hidden: int = 128, max_iter: int = 200, seed: int = 32, restarts: int = 3):
    """Fit a network with one hidden layer.

    The solver can give up while the loss still falls. It is then started again from the weights
    that it reached, up to ``restarts`` times, and a warning tells if it never settled. Each of its
    steps waits for the slowest task, so the rows, unless few, are first dealt evenly among all cores.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import VectorAssembler

    cores, rows = train.sparkSession.sparkContext.defaultParallelism, train.count()
    if rows > FEW_ROWS:
        train = train.repartition(cores * math.ceil(rows / (cores * TASK_ROWS)))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(train).select(
        label_col, "features").persist(StorageLevel.MEMORY_AND_DISK)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol=label_col, layers=[len(feature_cols), hidden, n_classes],
        maxIter=max_iter, seed=seed, blockSize=128,
    )
    left = max_iter
    try:
        for _ in range(restarts + 1):
            model = mlp.setMaxIter(left).fit(assembled)
            losses = list(model.summary().objectiveHistory)
            left -= len(losses) - 1
            if left <= 0 or settled(losses, mlp.getTol()):
                return model
            mlp = mlp.setInitialWeights(model.weights)
    finally:
        assembled.unpersist()
    warnings.warn(f"the network's solver gave up at a loss of {losses[-1]:.4g}", stacklevel=2)
    return model


def settled(losses: list[float], tolerance: float) -> bool:
    """Whether the last step changed the loss by no more than ``tolerance``, or that share of it."""
    return len(losses) > 1 and abs(losses[-2] - losses[-1]) <= tolerance * max(abs(losses[-1]), 1.0)


def load_mlp(path: str):
    """Reload a stored network for scoring."""
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel

    return MultilayerPerceptronClassificationModel.load(path)


def mlp_predict(model, rows: DataFrame, feature_cols: list[str], classes: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(rows)
    scored = model.transform(assembled).withColumn("_p", vector_to_array("probability"))
    names = F.array(*[F.lit(c) for c in classes])
    return scored.withColumn(
        "predicted_class", F.element_at(names, F.col("prediction").cast("int") + 1)
    ).withColumn("probability", F.array_max("_p")).drop("_p", "features", "rawPrediction", "prediction")


def four_class_scores(predictions: DataFrame, model: str, truth: str = "final_result",
                      predicted: str = "predicted_class") -> DataFrame:
    """Test rows, accuracy, error rate, and accuracy after collapsing to pass/fail."""
    passed = ("Pass", "Distinction")
    def collapsed(c: Column) -> Column:
        return F.when(c.isin(*passed), F.lit("pass")).otherwise(F.lit("fail"))
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("accuracy"),
        F.avg((collapsed(F.col(truth)) == collapsed(F.col(predicted))).cast("double")).alias("collapsed_accuracy"),
    )
    return agg.select(
        F.lit(model).alias("model"), "test_rows",
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        (F.lit(1.0) - F.coalesce("accuracy", F.lit(0.0))).alias("error_rate"),
        F.coalesce("collapsed_accuracy", F.lit(0.0)).alias("collapsed_accuracy"),
    )
