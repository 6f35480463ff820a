"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature's contribution is a lookup table over its bins, learned by boosting shallow trees on
one feature after the other; the strongest pairs of features then get tables of their own. A score
is a sum of table entries.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = ("words", "word_length", "distinct_words", "top_word", "repeated_next", "distinct_lines",
            "words_per_line", "upper", "digits", "marks", "marked_words", "stops", "non_ascii", "deflated")
UPPER, DIGIT, MARK = (np.array([chr(i).isascii() and test(chr(i)) for i in range(256)]) for test in (
    str.isupper, str.isdigit, lambda c: c.isprintable() and not c.isalnum() and c not in " .,"))


def text_features(text: str | None) -> list[float]:
    """FEATURES of a whole text: its size, repetition and use of characters. Empty texts have 0."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    distinct = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    n, size = len(words), len(raw)
    return [
        np.log(n), (size - counts[32] - counts[10]) / n, len(distinct) / n,
        max(distinct.values()) / n, sum(map(str.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines), n / len(lines), counts[UPPER].sum() / size,
        counts[DIGIT].sum() / size, counts[MARK].sum() / size,
        sum(not x[-1].isalnum() and x[-1] not in ".," for x in distinct) / len(distinct),
        (counts[46] + counts[44]) / n, counts[128:].sum() / size, len(zlib.compress(raw, 1)) / size]


@F.pandas_udf(ArrayType(DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_features, na_action=None)


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two leaves."""
    g, w = np.cumsum(gradient), np.cumsum(weight) + 1.0
    gain = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0) - g[-1] ** 2 / w[-1]
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values, for each bin, of a tree of ``depth`` cuts along the longest gains (bins may have
    two dimensions)."""
    cuts = [(best_cut(gradient.sum(axis=tuple(set(range(gradient.ndim)) - {a})),
                      weight.sum(axis=tuple(set(range(gradient.ndim)) - {a}))), a)
            for a in range(gradient.ndim)]
    (gain, at), axis = max(cuts)
    if not depth or gain <= 1e-9:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + 1.0))
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in zip(
        np.split(gradient, [at], axis), np.split(weight, [at], axis))], axis)


@dataclass
class AdditiveModel:
    """``cuts``: bin borders of each feature; ``tables``: (features, their lookup table)."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[tuple[tuple[int, ...], np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        if self.tables:
            bins = self.bins(x)
            for of, table in self.tables:
                total += table[tuple(bins[list(of)])]
        return 1 / (1 + np.exp(-total))


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 60, pairs: int = 6,
                 rate: float = 0.2) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` of 0 and 1.

    With labels of one kind or none, every text scores their smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    model.cuts = [np.unique(np.quantile(x[:, i], np.arange(1, bins) / bins)) for i in range(x.shape[1])]
    binned, total = model.bins(x), np.full(len(y), model.base)

    def statistics(of: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(len(model.cuts[i]) + 1 for i in of)
        cell = np.ravel_multi_index(tuple(binned[list(of)]), shape)
        p = 1 / (1 + np.exp(-total))
        sums = [np.bincount(cell, v, np.prod(shape)).reshape(shape) for v in (y - p, p * (1 - p))]
        return cell, *sums

    def boost(terms: list[tuple[int, ...]]) -> None:
        tables = {of: np.zeros(tuple(len(model.cuts[i]) + 1 for i in of)) for of in terms}
        for _ in range(cycles):
            for of in terms:
                cell, gradient, weight = statistics(of)
                step = rate * shallow_tree(gradient, weight)
                tables[of] += step
                total[:] += step.ravel()[cell]
        model.tables += tables.items()

    def gain(of: tuple[int, ...]) -> float:
        _, gradient, weight = statistics(of)
        return float((gradient * shallow_tree(gradient, weight)).sum())

    boost([(i,) for i in range(x.shape[1])])
    boost(sorted(combinations(range(x.shape[1]), 2), key=gain)[-pairs:])
    return model


def fit_quality(featured: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Fit to the rows of ``featured`` (doc_id, features) that ``labels`` (doc_id, quality) marks.

    Learns from ``sample`` labelled rows at most, chosen by a hash of their id. Null labels are
    left out; an id with several labels counts as their mean, rounded.
    """
    marks = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg((F.avg("quality") >= 0.5).cast("int").alias("label_")))
    rows = (featured.join(marks, "doc_id").select("doc_id", "features", "label_")
            .orderBy(F.xxhash64("doc_id"), "features").limit(sample).toPandas())
    x = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit_additive(x, rows["label_"].to_numpy(dtype=float))


def score_quality(featured: DataFrame, model: AdditiveModel) -> DataFrame:
    """``featured`` with ``score``, the probability that the text is good."""

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(features.tolist(), dtype=float).reshape(-1, len(FEATURES))))

    return featured.withColumn("score", score("features"))
