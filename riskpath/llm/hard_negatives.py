"""Hard negatives for contrastive training, from exact scores of anchors against all vectors.

Anchors go to every task in blocks of bounded size. A task multiplies tiles of anchors and candidates
with Strassen's recursion on 64-bit integers and keeps two kinds of bounded lists, which merge across
tiles and tasks: the best rows of an anchor's own label, then the best rows of other labels within a
window below each of these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 32  # matrices with a side of at most this are multiplied directly
TILE = 1024  # anchors and candidates of a tile
LARGEST = np.iinfo(np.int64).max  # the id in free places of a list; their score is its negative
FOUND = "heap long, vec_id long, score long"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven products of halves instead of eight.

    Odd sides are padded with zeros. Sums wrap modulo 2**64, so the result is exact whenever it fits.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    if n % 2 or k % 2 or m % 2:
        return strassen(np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2))))[:n, :m]
    n, k, m = n // 2, k // 2, m // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * n, 2 * m), dtype=np.int64)
    out[:n, :m], out[:n, m:] = p1 + p4 - p5 + p7, p3 + p5
    out[n:, :m], out[n:, m:] = p2 + p4, p1 - p2 + p3 + p6
    return out


class Heaps:
    """The ``size`` best (score, id) of each of ``count`` lists, ties to the smaller id."""

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), -LARGEST)
        self.ids = np.full((count, size), LARGEST)

    def merge(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in a tile: row i of ``scores``, where ``allowed``, belongs to list ``lists[i]``."""
        worst, last = self.scores[lists, -1, None], self.ids[lists, -1, None]
        row, column = np.nonzero(allowed & ((scores > worst) | ((scores == worst) & (ids < last))))
        if not len(row):
            return
        size, touched = self.scores.shape[1], np.unique(row)
        owner = np.concatenate([np.repeat(touched, size), row])
        score = np.concatenate([self.scores[lists[touched]].ravel(), scores[row, column]])
        name = np.concatenate([self.ids[lists[touched]].ravel(), ids[column]])
        order = np.lexsort((name, -score, owner))
        starts = np.searchsorted(owner[order], touched)
        best = order[starts[:, None] + np.arange(size)]
        self.scores[lists[touched]], self.ids[lists[touched]] = score[best], name[best]

    def batch(self) -> pa.RecordBatch:
        """What the lists hold, as rows of heap, vec_id and score."""
        heap, place = np.nonzero(self.scores > -LARGEST)
        return pa.RecordBatch.from_pydict(
            {"heap": heap, "vec_id": self.ids[heap, place], "score": self.scores[heap, place]})


def _integers(batch: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and integer vectors of the rows of ``batch`` that have finite components only."""
    batch = batch.filter(batch.column(0).is_valid().to_numpy(False) & batch.column(1).is_valid().to_numpy(False)
                         & batch.column(2).is_valid().to_numpy(False)) if batch.num_rows else batch
    lists = batch.column(2)
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(lengths), width))
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    usable = np.isfinite(values).all(axis=1)
    ids, labels = (batch.column(i).to_numpy()[usable] for i in (0, 1))
    return ids, labels, np.floor(values[usable] * scale).astype(np.int64)


Visit = Callable[[Heaps, np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]


def _scan(anchors: np.ndarray, width: int, scale: int, heaps: tuple[int, int], visit: Visit):
    """A task's function: ``visit`` sees the scores of all tiles, and the lists that it fills are returned."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Heaps(*heaps)
        for batch in batches:
            ids, labels, vectors = _integers(batch, width, scale)
            for c in range(0, len(ids), TILE):
                tile = vectors[c:c + TILE].T
                for a in range(0, len(anchors), TILE):
                    rows = np.arange(a, min(a + TILE, len(anchors)))
                    visit(found, rows, strassen(anchors[rows], tile), ids[c:c + TILE], labels[c:c + TILE])
        yield found.batch()

    return scan


def _best(rows: DataFrame, scan, size: int) -> DataFrame:
    """The ``size`` best rows of each list over all tasks, with their rank."""
    order = Window.partitionBy("heap").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= size))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, anchor_block: int = 8192) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's best rows of its own label:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label. Components count as ``floor(scale * x)``, a score is the
    integer inner product with the anchor (it must fit 64 bits), and ties go to the smaller vec_id. The
    ``positives`` best other rows of an anchor's label each give the ``negatives`` best rows of other
    labels that score between ``low`` and ``high`` hundredths of them.

    Rows without id, label or vector, or with null or non-finite components, take no part. Shorter
    vectors count as filled up with zeros. A row is no candidate for an anchor with its id; repeated
    candidates each count, and repeated anchors are answered once. Other columns are ignored, and a table
    without rows gives none. Anchors are answered in blocks of about ``anchor_block``, the only rows that
    reach the driver at once; each block reads the table twice.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    width, = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).head()
    width = max(width, 1)
    asked = rows.where(is_anchor & F.col("vec_id").isNotNull()).distinct()
    blocks = -(-asked.count() // anchor_block)
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        own = [_integers(b, width, scale) for b in part.to_batches()]
        if not sum(len(x[0]) for x in own):
            continue
        ids, labels, anchors = (np.concatenate(x) for x in zip(*own))

        def same_label(found: Heaps, at: np.ndarray, scores: np.ndarray, other: np.ndarray, label: np.ndarray) -> None:
            found.merge(at, scores, other, (labels[at, None] == label) & (ids[at, None] != other))

        best = _best(rows, _scan(anchors, width, scale, (len(ids), positives), same_label), positives).toArrow()
        anchor, place, positive, bar = (best[c].to_numpy() for c in ("heap", "rank", "vec_id", "score"))
        bars = np.full((positives, len(ids)), -1)  # no score lies in the window below a negative one
        bars[place - 1, anchor] = bar

        def other_label(found: Heaps, at: np.ndarray, scores: np.ndarray, other: np.ndarray, label: np.ndarray) -> None:
            differs = labels[at, None] != label
            for i, under in enumerate(bars[:, at, None]):
                window = (100 * scores >= low * under) & (100 * scores <= high * under)
                found.merge(i * len(ids) + at, scores, other, differs & window & (under >= 0))

        pairs = spark.createDataFrame(pa.table({
            "heap": (place - 1) * len(ids) + anchor, "anchor_id": ids[anchor], "positive_id": positive,
            "positive_score": bar}))
        found = _best(rows, _scan(anchors, width, scale, (positives * len(ids), negatives), other_label), negatives)
        result = result.unionByName(found.join(F.broadcast(pairs), "heap").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return result
