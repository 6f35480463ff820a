"""Exact top-k search by inner product with a vector-approximation file.

Every component is kept as the cell of a grid. A scan of the cells gives each vector an upper
bound of its score; exact vectors are then read from the highest bound down, until the k-th best
score found is above every bound left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = 8  # width of a cell, in units of the integer components
READ = 64  # exact vectors read at a time


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of ``column`` as rows of integers, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(np.int64)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


class _Best:
    """The k best (score, id) of one query, ties to the smaller id."""

    def __init__(self, query: np.ndarray, own: int, k: int):
        self.query, self.own, self.k = query, own, k
        self.scores = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int64)

    def floor(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def read(self, bounds: np.ndarray, exact: np.ndarray, ids: np.ndarray) -> None:
        """Read exact vectors in the order of their bounds, as long as one could still matter."""
        left = np.flatnonzero((bounds >= self.floor()) & (ids != self.own))
        left = left[np.argsort(-bounds[left], kind="stable")]
        for at in range(0, len(left), READ):
            rows = left[at:at + READ]
            if bounds[rows[0]] < self.floor():
                return
            scores = np.concatenate([self.scores, exact[rows] @ self.query])
            found = np.concatenate([self.ids, ids[rows]])
            best = np.lexsort((found, -scores))[:self.k]
            self.scores, self.ids = scores[best], found[best]


def _scan(queries: np.ndarray, own: np.ndarray, k: int, width: int):
    """A task's function: its k best rows for each query."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(q, o, k) for q, o in zip(queries, own)]
        slack = np.abs(queries).sum(axis=1) * (CELL - 1) / 2
        centred = queries.T.astype(np.float64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                exact = _matrix(part.column(1), width)
                ids = part.column(0).to_numpy()
                cells = exact // CELL
                bounds = (cells * CELL + (CELL - 1) / 2) @ centred + slack
                for i, one in enumerate(best):
                    one.read(bounds[:, i], exact, ids)
        for i, one in enumerate(best):
            if len(one.ids):
                yield pa.RecordBatch.from_pydict({
                    "query": np.full(len(one.ids), i, dtype=np.int64),
                    "query_id": np.full(len(one.ids), one.own, dtype=np.int64),
                    "vec_id": one.ids, "score": one.scores})

    return scan


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, query_block: int = 2048) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, its ``k``
    highest inner products with the other rows: query_id, rank, vec_id, score.

    Components count as ``floor(scale * x)``. Rows without an id or with null or non-finite
    components take no part; shorter vectors count as filled up with zeros. A row is never its
    own candidate, nor are rows that repeat its id; a repeated query row is answered once for
    each distinct vector. Queries are answered in blocks of about ``query_block``, the only rows
    that are sent to every task; each task returns its k best for each query.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, "embedding").where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    width, = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).head()
    asked = rows.where(is_query).distinct()
    blocks = -(-asked.count() // query_block)
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        ids = own.column(0).to_numpy()
        queries = _matrix(own.column(1).combine_chunks(), width)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        best = (rows.mapInArrow(_scan(queries, ids, k, width),
                                "query long, query_id long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        found = found.unionByName(best.select("query_id", "rank", "vec_id", "score"))
    return found
