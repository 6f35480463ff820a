"""Removal of byte strings that occur more than once in a corpus, by comparing sparse suffixes.

Ordering every suffix takes many times the size of the text. Here a suffix is taken only at anchors:
the least hash of a byte gram in each stretch. Equal strings have equal anchors, so all string
starts between two anchors are compared at once, by 64-bit hashes of the bytes around the anchor.
These hashes are dealt into ranges, and equal ones are counted within each range. Where only some
strings around an anchor agree, they are compared one by one in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpath.llm.corpus_counts import Corpus, totals_of
from riskpath.llm.hashing import BASE, SYMBOLS, scramble, windows
from riskpath.llm.repeated_windows import covered, spans_of

SECOND = 1 << 40  # added to the ranges of the second comparison
CLEANED = "doc_id long, n_bytes long, n_removed long, spans array<int>, kept binary"


def leftmost_least(values: np.ndarray, doublings: int) -> np.ndarray:
    """Place of the least value in each run of ``2 ** doublings``, the first one of equals."""
    place = np.arange(len(values), dtype=np.int32)
    for size in (1 << i for i in range(doublings)):
        later = values[size:] < values[:-size]
        values = np.where(later, values[size:], values[:-size])
        place = np.where(later, place[size:], place[:-size])
    return place


class Stretches:
    """The starts of all strings of ``length`` bytes in a text, in stretches with one anchor.

    ``anchor`` is a key of the gram that all strings of the stretch hold, ``whole`` one of all
    bytes of the stretch, ``strings`` one of each string; ``sizes`` counts the starts.
    """

    def __init__(self, text: bytes, length: int):
        symbols = SYMBOLS[np.frombuffer(text, dtype=np.uint8)]
        self.strings = scramble(windows(symbols, length))
        self.sizes = np.empty(0, dtype=np.int64)
        self.anchor = self.whole = np.empty(0, dtype=np.uint64)
        if len(self.strings):
            doublings = (length // 2).bit_length()
            grams = scramble(windows(symbols, length + 1 - (1 << doublings)))
            place = leftmost_least(grams, doublings)
            first = np.flatnonzero(np.diff(place, prepend=-1))
            self.sizes = np.diff(first, append=len(place))
            self.anchor = scramble(grams[place[first]] * BASE)
            shape = (place[first] - first).astype(np.uint64) * np.uint64(length) + self.sizes.astype(np.uint64)
            self.whole = scramble((self.strings[first] * BASE + self.strings[first + self.sizes - 1]) * BASE + shape)


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_bytes, n_removed, spans and kept.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes (8 at least) that starts
    anywhere else too, in the same document or another, overlaps included; every copy goes.
    ``spans`` lists start and end of each removed run; ``kept`` is the rest, which may hold parts of
    characters. Null, empty and short texts lose nothing.
    """
    def stretches(table: pa.Table) -> list[Stretches]:
        return [Stretches(x, length) for x in table["text"].to_pylist()]

    def first_keys(own: list[Stretches]) -> np.ndarray:
        return np.concatenate([*(s.anchor for s in own), *(s.whole for s in own)])

    def compare(own: list[Stretches], told: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which stretches occur again as a whole, which only share their anchor, and, of those
        that other stretches have to be compared with, how often each counts."""
        keys = first_keys(own)
        anchor, whole = np.split(totals_of(keys, told), 2)
        again = np.abs(whole) > 1
        partly = np.abs(whole) < np.abs(anchor)
        first = np.zeros(len(whole), dtype=bool)
        first[np.unique(np.split(keys, 2)[1], return_index=True)[1]] = True
        return again, partly & ~again, np.where(partly & first & (whole > 0), 1 + again, 0)

    def strings(own: list[Stretches]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([s.strings for s in own]), np.concatenate([s.sizes for s in own])

    def suffix_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = first_keys(stretches(table))
        return keys, np.ones(len(keys))

    def string_keys(table: pa.Table, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        own = stretches(table)
        keys, sizes = strings(own)
        weight = np.repeat(compare(own, told)[2], sizes)
        return keys[weight > 0], weight[weight > 0]

    def clean(table: pa.Table, told: pa.Table) -> pa.Table:
        second = np.array(told["part"]) >= SECOND
        own = stretches(table)
        keys, sizes = strings(own)
        again, partly, weight = compare(own, told.filter(pa.array(~second)))
        asked = np.repeat(weight, sizes) > 0
        repeated = np.repeat(again, sizes)
        counts = np.zeros(len(keys), dtype=np.int64)
        counts[asked] = np.abs(totals_of(keys[asked], told.filter(pa.array(second))))
        repeated |= np.repeat(partly, sizes) & (counts > 1)
        rows, at = [], 0
        for text, s in zip(table["text"].to_pylist(), own):
            gone = covered(np.flatnonzero(repeated[at:at + len(s.strings)]), length, len(text))
            at += len(s.strings)
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if gone.any() else text
            rows.append((len(text), int(gone.sum()), spans_of(gone), kept))
        n, removed, spans, kept = zip(*rows)
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "n_bytes": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.int32())), "kept": pa.array(kept, pa.binary())})

    corpus = Corpus(docs.select("doc_id", "text"))
    first = corpus.totals(suffix_keys)
    second = corpus.totals(string_keys, told=first)
    return corpus.apply(first.union(second.withColumn("part", F.col("part") + SECOND)), clean, CLEANED)
