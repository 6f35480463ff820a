"""Near duplicates by SimHash fingerprints, found with a pigeonring filter.

A fingerprint's 64 bits form a ring of 8 segments. If two fingerprints differ in at most 2 bits, some
segment starts a chain whose differences never exceed their share of the budget: none in the first 3
segments (3 * 2 / 8 < 1), at most one in the first 7. One half of segments 4 to 7 is then free of
differences too, so the two share 40 bits at known places. Only fingerprints that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskpath.llm.common import written
from riskpath.llm.components import components

SEGMENTS, WIDTH, DISTANCE = 8, 8, 2
EQUAL = -(-SEGMENTS // DISTANCE) - 1  # leading segments of a chain with a budget under one bit
HALF = (SEGMENTS - 1 - EQUAL) // 2  # half of those that follow with a budget under two bits
SEED = 42
HOT_SHARE = 1000  # a fingerprint of more than one row in so many is joined by broadcast

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, size: int = 3) -> int:
    """The SimHash of the runs of ``size`` words of ``text``, repeats included, A-Z in lower case.

    A bit is set if it is set in more than half of the runs' hashes. A text with fewer words is one
    run; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    runs = max(1, len(words) - size + 1)
    starts, stops = [0, *ends[:runs - 1].tolist()], (ends[-runs:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, runs)
    octets = hashes.astype("<u8").view(np.uint8).reshape(runs, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > runs, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long that holds the 64 bits) of each row of ``docs`` (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x or b"", size) for x in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def _chain_masks() -> list[int]:
    """The places that two close fingerprints share: for each start of a chain and each half."""
    masks = []
    for start in range(SEGMENTS):
        for half in range(2):
            later = [EQUAL + half * HALF + i for i in range(HALF)]
            masks.append(sum(0xFF << WIDTH * ((start + i) % SEGMENTS) for i in [*range(EQUAL), *later]))
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _stars(near: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the members of one chain group, in time proportional to its size.

    ``free`` are the bits in which members may differ. Two of them are within two bits exactly if
    changing at most one bit in each gives the same value; each such value links all that reach it to
    the first of them.
    """
    reached = (near[:, None] ^ free).ravel()
    order = np.argsort(reached, kind="stable")
    same = np.flatnonzero(reached[order][1:] == reached[order][:-1]) + 1
    first = np.arange(len(order))
    first[same] = 0
    first = np.maximum.accumulate(first)
    member = order // len(free)
    a, b = near[member[first[same]]], near[member[same]]
    return np.minimum(a, b), np.maximum(a, b)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links within each chain group (chain, members)."""
    masks = [np.uint64(m) for m in _chain_masks()]
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    free = [np.concatenate([[np.uint64(0)], bits[bits & m == 0]]) for m in masks]
    for batch in batches:
        groups = zip(batch.column(0).to_pylist(), batch.column(1))
        for chain, members in groups:
            a, b = _stars(members.values.to_numpy().view(np.uint64), free[chain])
            pairs = np.unique(np.stack([a, b]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def close_fingerprints(found: DataFrame) -> DataFrame:
    """Links (a, b) that join all values of ``found`` (fingerprint, distinct) within two bits.

    Not every pair is returned, but each is connected by links between pairs within two bits. The 24
    bits that a chain leaves open bound what one group can hold, whatever the number of documents.
    """
    chains = F.array(*[F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(_chain_masks())])
    groups = (found.select("fingerprint", F.explode(chains).alias("c")).groupBy("c.chain", "c.key")
              .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return groups.select("chain", "members").mapInArrow(_verify, "a long, b long").distinct()


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the component_id of their fingerprint. Fingerprints of very many rows, of which
    there are few, are joined by broadcast, so that their rows stay where they are."""
    total = rows.count()
    hot = F.col("n") * HOT_SHARE > total
    few = groups.where(hot).select("fingerprint", "component_id")
    rest = groups.where(~hot).select("fingerprint", F.col("component_id").alias("other"))
    marked = written(rows.join(F.broadcast(few), "fingerprint", "left"), "simhash-hot")
    return (marked.where("component_id is not null").unionByName(
        marked.where("component_id is null").drop("component_id").join(rest, "fingerprint", "left")
        .withColumnRenamed("other", "component_id")))


def near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """The group of near duplicates of each row of ``docs`` (doc_id, text): doc_id, fingerprint,
    component_id.

    Two texts are linked if their fingerprints differ in at most two bits; a group holds all that
    links reach, and is named by its smallest doc_id. Null texts and texts without words have
    fingerprint zero and are linked like any other. Repeated rows are each returned. Rows without a
    doc_id take part, but can't name a group. Other columns of ``docs`` are ignored, and a table
    without rows gives none.
    """
    rows = written(fingerprints(docs, size), "fingerprints")
    found = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")),
                    "distinct-fingerprints")
    links = written(close_fingerprints(found.select("fingerprint")), "fingerprint-links")
    named = (found.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = written(named.join(least, "component").select("fingerprint", "n", "component_id"), "simhash-groups")
    return _with_group(rows, groups).select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
