"""Removal of word passages that occur more than once in a corpus.

The Rabin-Karp hash of every window of consecutive words is counted over the corpus. Windows that
occur again merge into the longest spans to remove.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskpath.llm.corpus_counts import Corpus, totals_of
from riskpath.llm.hashing import scramble, windows, word_hashes

CLEANED = "doc_id long, n_words long, n_removed long, spans array<int>, kept string"


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` from one of ``starts``."""
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge)[:-1] > 0


def spans_of(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true places, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))).astype(np.int32)


def remove_repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, n_removed, spans and kept.

    A word goes if it lies in a window of ``length`` words whose sequence starts anywhere else too,
    in the same document or another; every copy goes. ``spans`` lists start and end of each removed
    run of words, ``kept`` joins the other words by one space. White space separates words. Null,
    empty and short texts lose nothing; rows that repeat a text lose each passage in all of them.
    """
    def hashes(text: bytes) -> np.ndarray:
        return scramble(windows(word_hashes(text), length))

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([hashes(x) for x in table["text"].to_pylist()])
        return keys, np.ones(len(keys))

    def clean(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        own = [hashes(x) for x in texts]
        repeated = np.abs(totals_of(np.concatenate(own), told)) > 1
        rows, at = [], 0
        for text, keys in zip(texts, own):
            words = text.split()
            gone = covered(np.flatnonzero(repeated[at:at + len(keys)]), length, len(words))
            at += len(keys)
            rows.append((len(words), int(gone.sum()), spans_of(gone),
                         b" ".join(compress(words, (~gone).tolist()) if gone.any() else words).decode()))
        n, removed, spans, kept = zip(*rows)
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.int32())), "kept": pa.array(kept, pa.string())})

    corpus = Corpus(docs.select("doc_id", "text"))
    return corpus.apply(corpus.totals(keys_of), clean, CLEANED)
