"""Counts of hashed keys over a whole corpus, given back to the documents that hold them.

Documents are dealt into blocks of a few MB. Each block sends its distinct keys and their counts,
as packed arrays of steps from key to key, to the tasks that each own a range of hashes; these sort the keys, add up equal
ones and answer each block in the order of its keys. So no key, however common, is sent more than
once by a block, and the answers take few bytes. A range gets one entry from every block for a key
that all of them hold, and each block sends one row for each range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
RANGE_KEYS = 1 << 20
ASKED = "block long, part long, keys binary, counts binary"
TOLD = "block long, part long, totals binary"
# totals: the sum of a key's counts, negative where an earlier block holds the key as well.

Keys = Callable[..., tuple[np.ndarray, np.ndarray]]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, small ones in few bytes once compressed: all lowest bytes, then all the next ones, up
    to the highest that any number needs, after one byte that tells how many. The sign is the lowest bit."""
    folded = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    width = max(1, -(-int(folded.max(initial=0)).bit_length() // 8))
    return bytes([width]) + folded.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpacked(part: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    columns = np.frombuffer(part, np.uint8, offset=1).reshape(part[0], -1)
    raw = np.zeros((columns.shape[1], 8), np.uint8)
    raw[:, :part[0]] = columns.T
    folded = raw.view("<u8").ravel()
    return (folded >> np.uint64(1)).astype(np.int64) ^ -(folded & np.uint64(1)).astype(np.int64)


def joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts])


def _question(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int, bits: int) -> pa.Table:
    """The distinct keys of a block and their counts, one row for each range of hashes."""
    distinct, place = np.unique(keys, return_inverse=True)
    sums = np.rint(np.bincount(place, counts, len(distinct))).astype(np.int64)
    low = np.uint64(32)
    parts, first = np.unique((distinct >> low) * np.uint64(ranges) >> low, return_index=True)
    if bits < 64:  # the range tells the leading bits, these are the next ones
        distinct = distinct * np.uint64(ranges) >> np.uint64(64 - bits)
    distinct = distinct.view(np.int64)
    cut = list(zip(first.tolist(), [*first[1:].tolist(), len(distinct)]))
    return pa.table({
        "block": pa.array([block] * len(parts), pa.int64()), "part": parts.astype(np.int64),
        "keys": pa.array([packed(np.diff(distinct[a:b], prepend=0)) for a, b in cut], pa.binary()),
        "counts": pa.array([packed(sums[a:b]) for a, b in cut], pa.binary())})


class Corpus:
    """``docs`` (doc_id, text and what else the steps need) in blocks, read from one shuffle.

    A null text is empty. Rows are dealt by a hash of both columns, so copies of one text spread
    over all blocks. ``ranges`` suits keys of about one for each five bytes of text.
    """

    def __init__(self, docs: DataFrame):
        docs = docs.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
        size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0]
        self.blocks = 1 + size // BLOCK_BYTES
        self.ranges = 1 + size // (5 * RANGE_KEYS)
        self.docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.blocks)))

    def totals(self, keys_of: Keys, bits: int = 64, told: DataFrame | None = None,
               least: int | None = None) -> DataFrame:
        """The sum over all blocks of the counts of each key of each block, packed by range.

        ``keys_of`` gives keys (evenly spread 64-bit hashes) and counts of a block's documents; with
        ``told``, earlier totals, it gets the block's rows of these as well. Fewer ``bits`` than 64
        send fewer bytes, but take two keys for one with a chance of RANGE_KEYS in 2**bits or little more,
        whatever the size of the corpus: 32 suit filters only, 40 suit statistics. With ``least``,
        the answer is only whether the sum is that large, 1 or 0.
        """
        ranges = self.ranges

        def ask(group: tuple, table: pa.Table) -> pa.Table:
            return _question(group[0].as_py(), *keys_of(table), ranges, bits)

        def ask_again(group: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
            return _question(group[0].as_py(), *keys_of(table, told), ranges, bits)

        blocks = self.docs.groupBy("block")
        asked = (blocks.applyInArrow(ask, ASKED) if told is None else
                 blocks.cogroup(told.groupBy("block")).applyInArrow(ask_again, ASKED))

        def add(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            steps = [unpacked(x) for x in table["keys"].to_pylist()]
            keys = joined([np.cumsum(x) for x in steps])
            counts = joined([unpacked(x) for x in table["counts"].to_pylist()])
            _, first, place = np.unique(keys, return_index=True, return_inverse=True)
            sums = np.bincount(place, counts).astype(np.int64)[place]
            if least is None:
                sums[first[place] != np.arange(len(keys))] *= -1
            else:
                sums = (sums >= least).astype(np.int64)
            ends = np.cumsum([len(x) for x in steps]).tolist()
            return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array(
                [packed(sums[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())})

        return asked.groupBy("part").applyInArrow(add, TOLD)

    def apply(self, told: DataFrame, then: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``then`` on the documents and the totals of each block."""
        return self.docs.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(then, schema)


def totals_of(keys: np.ndarray, told: pa.Table) -> np.ndarray:
    """The totals in ``told``, the answer to a block's ``keys``, for each of these keys."""
    totals = joined([unpacked(x) for x in told.sort_by("part")["totals"].to_pylist()])
    return totals[np.unique(keys, return_inverse=True)[1]]
