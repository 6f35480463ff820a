"""Packing of tokenized documents into training sequences of balanced cost.

The cost of a piece grows with its length (projections) and with its square (attention within the
document). Documents are dealt from the longest down, each to the cheapest sequence that still has
room, so the sequences of a batch take about the same time.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

ID_BYTES = 4  # ids are kept as little-endian unsigned 32-bit numbers
# How the tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?:\s|$)")
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def byte_pair_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file: one token in base 64 and its id on each line."""
    tokens = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=tokens,
                             special_tokens={"<|endoftext|>": len(tokens)})


class SpacedEncoder:
    """Token ids of whole texts, each distinct word encoded once.

    A byte-level tokenizer never joins a space that stands before a word to what precedes it, so
    such a text can be cut there. Texts with other spacing are encoded whole. ``keep`` words are
    remembered at most.
    """

    def __init__(self, ranks: bytes, keep: int = 200_000):
        self.encoding = byte_pair_encoding(ranks)
        self.keep = keep
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __call__(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self._encode(text)
        head, *words = text.split(" ")
        known = self.known
        for word in [x for x in set(words) if x not in known]:
            if len(known) >= self.keep:
                known.clear()
                return self(text) if len(words) < self.keep else self._encode(text)
            known[word] = self._encode(" " + word)
        return self._encode(head) + b"".join(map(known.__getitem__, words))


def deal(lengths: np.ndarray, room: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Places for documents of ``lengths`` tokens: (document, start, length, sequence, offset).

    Full sequences are cut off first. What is left of each document goes, from the longest down,
    to the cheapest sequence that has room for it, or, if none has, is cut across the cheapest
    ones with any room. There are only as many sequences as the tokens fill, so all but ``room - 1``
    places at most are used. ``width`` is the model's hidden size, which weighs both costs.
    """
    places, at = [], 0
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - room + 1, room):
            places.append((doc, start, room, at, 0))
            at += 1
    rest = lengths % room
    free = np.full(-(-int(rest.sum()) // room), room, dtype=np.int64)
    cost = np.zeros(len(free))
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, end = int(lengths[doc] - rest[doc]), int(lengths[doc])
        while start < end:
            fits = free >= end - start
            into = int(np.where(fits if fits.any() else free > 0, cost, np.inf).argmin())
            length = min(end - start, int(free[into]))
            places.append((doc, start, length, at + into, room - int(free[into])))
            free[into] -= length
            cost[into] += length + length * length / (6 * width)
            start += length
    return places


def pack_documents(docs: DataFrame, ranks_file: str | None = None, room: int = 1024,
                   width: int = 1024, block: int = 2000) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``room`` tokens, one row per piece.

    A document is its text's token ids, then id 0; a null text is empty. ``ids`` holds the piece's
    token ids, ``start`` the number of its document's ids before it, ``offset`` its place in the
    sequence. Each task packs its own rows in blocks of ``block`` documents without a shuffle, and
    a block leaves less than one sequence of padding. ``ranks_file``, the tokenizer's tokens by
    rank, is by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; its content
    is sent to the tasks.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = bytes(ID_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SpacedEncoder(ranks.value)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, batch.num_rows, block):
                part = batch.slice(first, block)
                tokens = [encode(x or "") + end for x in part.column(1).to_pylist()]
                lengths = np.array([len(x) // ID_BYTES for x in tokens], dtype=np.int64)
                doc, start, length, into, offset = np.array(deal(lengths, room, width)).T
                ids = [tokens[d][s * ID_BYTES:(s + n) * ID_BYTES]
                       for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), *map(pa.array, (
                        start, length, lengths[doc], sequence + into, offset)), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                sequence += int(into.max()) + 1

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
