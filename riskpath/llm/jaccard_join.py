"""Join of texts whose sets of word n-grams overlap, with count vectors as bounds.

The grams of a text are hashed into groups; the number in each group makes the text a point. Two
texts share at most the sum, over the groups, of the smaller count, so most pairs are ruled out by
their points and only the others compare their sets.

Texts meet where they share one of their rarest grams, which all pairs above the threshold do.
Since counts of grams over the corpus are known, texts that share too little with all others
together drop out first. Copies of a set are joined once. To find the groups of linked texts, each
text is compared with the most typical one of each meeting place. Texts that are not yet in one group,
though they meet, are then compared by a tree over the points: its leaves hold texts alike, and boxes
around them rule out most pairs of leaves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from riskpath.llm.common import written
from riskpath.llm.components import components
from riskpath.llm.corpus_counts import Corpus, totals_of
from riskpath.llm.hashing import BASE, scramble, windows, word_hashes

GROUPS = 32
PAGE = 128  # texts of a leaf
SETS = ("doc_id long, n_shingles long, set_key binary, alone long, rare array<long>, point array<int>, "
        "shingles binary")


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words, if there are fewer.

    White space separates words, A-Z count as lower case.
    """
    words = word_hashes(text.lower())
    if not len(words):
        return words
    length = min(size, len(words))
    return np.unique(scramble(windows(words, length) * BASE + np.uint64(length)))


def _similar(percent: int):
    @F.pandas_udf(BooleanType())
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    return similar


def _rare_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The set of each document; those that may be linked have their rare grams, point and grams."""

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([shingles(x, size) for x in table["text"].to_pylist()])
        return keys, np.ones(len(keys))

    def describe(table: pa.Table, told: pa.Table) -> pa.Table:
        own = [shingles(x, size) for x in table["text"].to_pylist()]
        spread = np.abs(totals_of(np.concatenate(own), told))
        rows, at = [], 0
        for grams in own:
            n, held = len(grams), spread[at:at + len(grams)]
            at += n
            need = -(-percent * n // 100)  # fewest grams shared with any linked set
            key = hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if n else None
            if n and (held > 1).sum() >= need:
                rarest = np.lexsort((grams, held))[:n - need + 1]
                rare = grams[rarest[held[rarest] > 1]].view(np.int64)
                point = np.bincount((grams % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                rows.append((n, key, int((held == 1).sum()), rare, point.astype(np.int32), grams.tobytes()))
            else:
                rows.append((n, key, None, None, None, None))
        columns = zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()))
        return pa.table([table["doc_id"].cast(pa.int64()), *(pa.array(c, kind) for c, kind in columns)],
                        ["doc_id", "n_shingles", "set_key", "alone", "rare", "point", "shingles"])

    corpus = Corpus(docs.select("doc_id", "text"))
    return corpus.apply(corpus.totals(keys_of, bits=32), describe, SETS)


def _stars(places: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of each text with the most typical one of each place, and those that are linked."""
    typical = places.groupBy("gram").agg(
        F.min(F.struct("alone", "set_key"))["set_key"].alias("a"), F.count("*").alias("n")).where("n > 1")
    pairs = written(places.join(typical.drop("n"), "gram").where("set_key != a")
                    .select("a", F.col("set_key").alias("b")).distinct(), "stars")
    side = lambda x: sets.select(F.col("set_key").alias(x), F.col("shingles").alias(f"shingles_{x}"))
    linked = pairs.join(side("a"), "a").join(side("b"), "b").where(_similar(percent)("shingles_a", "shingles_b"))
    return pairs, written(linked.select("a", "b"), "links")


def _compare(percent: int):
    """Links between the texts of two leaves that are in one family, but not yet in one group."""

    def compare(table: pa.Table) -> pa.Table:
        left, right = (table.filter(pa.array(np.array(table["side"]) == side)) for side in (0, 1))
        sets = [np.frombuffer(x, np.uint64) for t in (left, right) for x in t["shingles"].to_pylist()]
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(x) for x in sets])
        ends = np.cumsum(sizes)
        m = left.num_rows
        own, other = number[:ends[m - 1]], number[ends[m - 1]:]
        owner = np.repeat(np.arange(right.num_rows), sizes[m:])
        points = [np.array(t["point"].to_pylist()) for t in (left, right)]
        family, group = ([np.array(t[c].to_pylist(), dtype=object) for t in (left, right)]
                         for c in ("family", "component"))
        found = []
        for i in range(m):
            n = sizes[i] + sizes[m:]
            bound = np.minimum(points[0][i], points[1]).sum(axis=1)
            may = ((family[0][i] == family[1]) & (group[0][i] != group[1])
                   & ((100 + percent) * bound >= percent * n))
            if may.any():
                held = np.zeros(len(number), dtype=bool)
                held[own[ends[i] - sizes[i]:ends[i]]] = True
                both = np.bincount(owner, held[other], right.num_rows)
                found += [(i, j) for j in np.flatnonzero(may & ((100 + percent) * both >= percent * n))]
        i, j = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": left["set_key"].take(pa.array(i)), "b": right["set_key"].take(pa.array(j))})

    return compare


def _across(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of one family that are in different groups.

    ``families`` has set_key, family and component. Texts are sorted by family, group and size and
    packed into the leaves of a tree; a leaf's box has the largest count of each coordinate. Two
    leaves are compared if they share a family, if one holds texts outside the family's largest group,
    and if their boxes allow the overlap that their smallest sets need.
    """
    sizes = families.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    order = ["family", "outside", "component", "n_shingles", "set_key"]
    leaves = written(
        families.join(main, "family").withColumn("outside", F.col("component") != F.col("main"))
        .join(sets.select("set_key", "n_shingles", "point", "shingles"), "set_key")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("leaf", F.floor(F.monotonically_increasing_id() / PAGE)), "leaves")
    boxes = written(leaves.groupBy("family", "leaf").agg(
        F.max("outside").alias("outside"), F.min("n_shingles").alias("n"),
        F.array(*[F.max(F.col("point")[g]) for g in range(GROUPS)]).alias("box")), "boxes")
    side = lambda x: boxes.select("family", *[F.col(c).alias(f"{c}_{x}") for c in ("leaf", "outside", "n", "box")])
    most = F.aggregate(F.zip_with("box_a", "box_b", lambda a, b: F.least(a, b)), F.lit(0), lambda t, x: t + x)
    pairs = (side("a").where("outside_a").join(side("b"), "family")
             .where("leaf_a <= leaf_b or not outside_b")
             .where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
             .select("leaf_a", "leaf_b").distinct())
    texts = leaves.select("leaf", "set_key", "family", "component", "point", "shingles")
    both = [pairs.join(texts.withColumnRenamed("leaf", x), x).withColumn("side", F.lit(i))
            for i, x in enumerate(("leaf_a", "leaf_b"))]
    return (both[0].unionByName(both[1]).groupBy("leaf_a", "leaf_b")
            .applyInArrow(_compare(percent), "a binary, b binary"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates of each row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id.

    Texts are linked if the Jaccard similarity of their sets of word runs is at least ``percent``
    hundredths; a group holds all that links reach, and is named by its smallest doc_id. Null
    texts and texts without words have no set and are groups of their own. Rows without a doc_id
    take part, but can't name a group.
    """
    described = written(_rare_sets(docs, size, percent), "shingle-sets")
    sets = written(described.where("rare is not null").groupBy("set_key").agg(
        *[F.first(c).alias(c) for c in ("n_shingles", "alone", "rare", "point", "shingles")]), "distinct-sets")
    stars, links = _stars(sets.select("set_key", "alone", F.explode("rare").alias("gram")), sets, percent)
    groups = components(links)
    families = (components(stars).withColumnRenamed("component", "family")
                .join(groups, "node", "left").select(
                    F.col("node").alias("set_key"), "family", F.coalesce("component", "node").alias("component")))
    more = written(_across(families, sets, percent), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    named = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    grouped = written(named.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
                      .withColumn("component", F.coalesce("component", "set_key")), "named-sets")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "set_key")
            .join(grouped.join(least, "component").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def keep_representatives(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The document with the smallest doc_id of each group. Repeated rows are kept once, and rows
    without a doc_id always."""
    kept = (near_duplicates(docs, size, percent).where("doc_id = component_id or doc_id is null")
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
