"""Groups of spelling variants: rare words next to a far more frequent one, one edit away.

The letters of a word are hashed to a few symbols. Words one edit apart have reduced words that are
equal or one edit apart, so the one-edit neighbourhoods of reduced words are generated and joined to
the reduced vocabulary; only the words that meet there are compared letter by letter. A pair is
generated once: a deletion from its longer word, a replacement from the word with the smaller symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.llm.common import lower_ascii, written
from riskpath.llm.hashing import powers, scramble

SYMBOLS = 8
RUN = "[A-Za-zÀ-ÿ]"  # Latin letters, with those of Latin-1
NEIGHBOURS = "key long, word string, n long, same boolean"


def words_of(text: Column, least: int = 7) -> Column:
    """The runs of at least ``least`` Latin letters in ``text``, repeats included, A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"{RUN}{{{least},}}"), F.lit(0))


def _reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols 1 to SYMBOLS of words of one length, and the powers of the hash base at their places."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (scramble(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1),
            powers(letters.shape[1]))


def _neighbourhood(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(index of word, hash of reduced neighbour, whether it is the reduced word itself)."""
    symbols, power = _reduced(words)
    terms = symbols * power
    whole = terms.sum(axis=1)
    yield np.arange(len(words)), whole, True
    for i in range(symbols.shape[1]):
        for step in range(1, SYMBOLS):
            at = np.flatnonzero(symbols[:, i] + np.uint64(step) <= SYMBOLS)
            yield at, whole[at] + np.full(1, step, np.uint64) * power[i], False
    # Without place i, later symbols move one place down. Equal symbols in a row give one neighbour.
    before = np.cumsum(terms, axis=1) - terms
    after = np.cumsum((symbols[:, 1:] * power[:-1])[:, ::-1], axis=1)[:, ::-1]
    for i in range(symbols.shape[1]):
        last = i + 1 == symbols.shape[1]
        at = np.flatnonzero(np.ones(len(words), bool) if last else symbols[:, i] != symbols[:, i + 1])
        yield at, before[at, i] + (np.uint64(0) if last else after[at, i]), False


def _generate(own: bool):
    """A task's function: the reduced words themselves (``own``) or their neighbourhoods as well."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                of_length = np.flatnonzero(lengths == length)
                for at, key, same in _neighbourhood([words[i] for i in of_length]):
                    rows = pa.array(of_length[at])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(scramble(key).view(np.int64)), batch.column(0).take(rows),
                         batch.column(1).take(rows), pa.array(np.full(len(at), same))],
                        ["key", "word", "n", "same"])
                    if own:
                        break

    return generate


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each unordered pair of words of ``vocabulary`` (word, n; words distinct) that differ by one inserted,
    deleted or replaced letter: word, n, other, other_n."""
    asked = vocabulary.mapInArrow(_generate(False), NEIGHBOURS)
    held = (vocabulary.mapInArrow(_generate(True), NEIGHBOURS)
            .select("key", F.col("word").alias("other"), F.col("n").alias("other_n")))
    once = ~F.col("same") | (F.col("word") < F.col("other"))
    return (asked.join(held, "key").where(once & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n"))


def _roots(formed: DataFrame) -> DataFrame:
    """The last word that the forms of each word of ``formed`` (word, form) lead to: word, root.

    A form is more frequent than its word, so there are no rings; each pass doubles the way gone.
    """
    found = formed.select("word", F.col("form").alias("root"))
    while True:
        step = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = written(found.join(step, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def group_variants(words: DataFrame, least: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """The more frequent form of each distinct word of ``words`` (word, one row per occurrence):
    word, form, root, n, n_near, form_n.

    Words of at least ``least`` letters and ``occurrences`` occurrences (n) count. A word's form is the
    most frequent of its near words (ties: the first in code-point order), if that occurs at least
    ``ratio`` (over 1) times as often, else null. ``root`` is where following the forms ends: the word
    itself, if it has none. Null words and other columns are ignored, and a table without rows gives none.
    """
    vocabulary = written(words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= occurrences), "vocabulary")
    both = F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    best = (near_words(vocabulary).select(both.alias("p")).groupBy("p.word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("p.near_n")).alias("less"), "p.near")).alias("best")))
    formed = F.col("best.less") * -1 >= F.col("n") * ratio
    found = written(vocabulary.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
