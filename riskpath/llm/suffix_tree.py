"""Language-model scores from a probabilistic suffix tree over words.

The tree holds contexts of one or more words before a token. A context is kept if it is repeated
and if its next words differ enough from those of its own ending. Each token is predicted in the
longest context of the tree that precedes it, smoothed by the shorter ones and at last by the word's
own frequency. Contexts and their counts stay spread over the cluster: each block of documents
asks only for those that it holds, so the tree may grow with the corpus. Strings are counted from
the shortest up, and only where their context is common enough to be kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpath.llm.corpus_counts import Corpus, totals_of
from riskpath.llm.hashing import BASE, scramble, word_hashes

END = scramble(np.array([1], dtype=np.uint64))  # the token after the last word
START = scramble(np.array([2], dtype=np.uint64))  # stands before the first word
UNITS = 1 << 16  # gains are added up in whole parts of a nat
LEVEL_BITS = 40  # range numbers of answers keep the length of their strings above these bits
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


class Events(NamedTuple):
    """The tokens of a block of texts, and for each length of string what is known at each token."""

    sizes: np.ndarray  # tokens of each text
    own: np.ndarray  # 1 for tokens to learn from
    found: list[np.ndarray]  # strings that end with the token
    seen: list[np.ndarray]  # how often these occur in training
    counts: list[np.ndarray]  # how often the context before the token does
    ask: np.ndarray  # where the next longer string has to be counted


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and the number of tokens of each.

    Words are separated by ASCII white space, A-Z count as lower case; each text has an end token.
    """
    own = [np.append(word_hashes((x or b"").lower()), END) for x in texts]
    return np.concatenate(own), np.array([len(x) for x in own])


def previous(values: np.ndarray, sizes: np.ndarray, first: np.ndarray | int) -> np.ndarray:
    """The value of the token before each token, ``first`` at the start of a text."""
    out = np.roll(values, 1)
    out[np.cumsum(sizes) - sizes] = first
    return out


def strings_of(tokens: np.ndarray, sizes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, ... ``depth + 1`` tokens that end with each token, 0 where the text,
    with its start, has fewer."""
    found, first = [tokens], START
    for _ in range(depth):
        before = previous(found[-1], sizes, first)
        found.append(np.where(before != 0, scramble(before * BASE + tokens), np.uint64(0)))
        first = 0
    return found


def score_texts(docs: DataFrame, depth: int = 2, least: int = 2, least_gain: float = 100.0,
                shorter_weight: float = 0.4) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, held_out) by a tree learned from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (each token by its own frequency, with one added to its count) and score, the log10
    probability of the text in the tree; all words never seen count as one word. A null text is
    empty and has only its end. A context of up to ``depth`` words is kept if it occurs ``least``
    times in training and its count times the Kullback-Leibler divergence of its next words from
    those of the context one word shorter is ``least_gain`` nats or more. ``shorter_weight`` is the
    share of each prediction that is left to the next shorter context.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(tokens_of(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"token": keys.view(np.int64), "n": n})

    learned = docs.where("not held_out").select(F.col("text").cast("binary"))
    words, train_tokens = (learned.mapInArrow(count, "token long, n long").groupBy("token")
                           .agg(F.sum("n").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head())
    # No next word gains more than log(train_tokens), so rarer contexts can't reach least_gain.
    enough = max(least, 1, least_gain / np.log(max(train_tokens, 2)))

    def may_gain(n: np.ndarray, shorter: np.ndarray | int) -> np.ndarray:
        """Where a context that occurs ``n`` times, without its first word ``shorter`` times, can reach
        ``least_gain``: it makes no next word more than shorter / n times as likely."""
        return (n >= enough) & (n * np.log(np.maximum(shorter, 1) / np.maximum(n, 1)) >= least_gain)

    def told_of(told: pa.Table, level: int) -> pa.Table:
        return told.filter(pc.equal(pc.shift_right(told["part"], LEVEL_BITS), level))

    def events(table: pa.Table, told: pa.Table | None, levels: int) -> Events:
        """What is known of each token once strings of up to ``levels`` tokens are counted."""
        tokens, sizes = tokens_of(table["text"].to_pylist())
        own = np.repeat(~table["held_out"].to_numpy().astype(bool), sizes).astype(np.int64)
        found, seen, counts = strings_of(tokens, sizes, min(levels, depth)), [], []
        ask = np.ones(len(tokens), dtype=bool)
        for level in range(levels):
            total = own.copy()
            total[ask] = np.abs(totals_of(found[level][ask], told_of(told, level)))
            seen.append(total)
            # Each text has one end, and one start. If no other text holds the shorter string, none
            # holds the longer one.
            counts.append(previous(total, sizes, 0 if level else seen[0][-1]))
            n = counts[level]
            last = level + 1 == depth  # no longer context needs these counts
            ask = (may_gain(n, counts[level - 1] if level else train_tokens) if last else n >= enough) & (total > own)
        return Events(sizes, own, found, seen, counts[:depth], ask)

    def strings(level: int) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
        def keys_of(table: pa.Table, told: pa.Table | None = None) -> tuple[np.ndarray, np.ndarray]:
            known = events(table, told, level)
            return known.found[level][known.ask], known.own[known.ask]
        return keys_of

    def contexts(known: Events) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, where the context before a token may be kept, and these contexts."""
        for d, n in enumerate(known.counts):
            at = np.flatnonzero(may_gain(n, known.counts[d - 1] if d else train_tokens))
            yield at, previous(known.found[d], known.sizes, 0 if d else START)[at]

    def gains(table: pa.Table, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        known = events(table, told, depth + 1)
        keys, sums, shorter = [], [], np.full(len(known.own), train_tokens)
        for d, (at, context) in enumerate(contexts(known)):
            n = known.counts[d]
            gain = np.log(np.maximum(known.seen[d + 1][at], 1) / n[at] * shorter[at] / np.maximum(known.seen[d][at], 1))
            keys.append(context)
            sums.append(gain * known.own[at] * UNITS)
            shorter = n
        return np.concatenate(keys), np.concatenate(sums)

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        known = events(table, told, depth + 1)
        sizes, seen, common = known.sizes, known.seen, list(contexts(known))
        kept = totals_of(np.concatenate([c for _, c in common]), told_of(told, depth + 1)) > 0
        alone = (seen[0] + 1) / (train_tokens + words + 1)
        chance = alone.copy()
        cuts = np.cumsum([len(at) for at, _ in common])[:-1]
        for (at, _), n, both, own in zip(common, known.counts, seen[1:], np.split(kept, cuts)):
            at = at[own]
            chance[at] = (1 - shorter_weight) * both[at] / n[at] + shorter_weight * chance[at]
        doc = np.repeat(np.arange(len(sizes)), sizes)
        sums = lambda x: np.bincount(doc, x, len(sizes))
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "held_out": table["held_out"], "n_tokens": sizes,
            "n_known": sums(seen[0] > 0).astype(np.int64), "base_score": sums(np.log10(alone)),
            "score": sums(np.log10(chance))})

    corpus = Corpus(docs.select("doc_id", "held_out", "text"))
    told = None
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(depth + 2):
        answer = (corpus.totals(strings(level), 40 if level else 64, told) if level <= depth else
                  corpus.totals(gains, 32, told, least=round(least_gain * UNITS)))
        # Placed by block once, not again with each later answer.
        answer = answer.withColumn("part", F.col("part") + (level << LEVEL_BITS)).repartition(partitions, "block")
        told = answer if told is None else told.unionByName(answer)
    return corpus.apply(told, score, SCORED).withColumn("train_tokens", F.lit(train_tokens).cast("long"))
