"""Benchmark decontamination by winnowing.

Of every run of consecutive word k-grams that a forbidden window spans, the least hash is kept as a
fingerprint, in the benchmark and in the documents. A document that holds a window keeps the same
least hash there, so a join of fingerprints finds every one. Hits are then extended to whole windows
and compared word by word.

All of it is built-in functions on arrays. ``_let`` binds a value to a name inside a row, so that it
is computed once and not once for each array element that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpath.functions.joins import rows_within
from riskpath.llm.common import lower_ascii, written

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW, GRAM = 13, 5


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    """Lower-case words of letters, digits and characters beyond ASCII; null has none."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD)
    return F.filter(parts, lambda w: w != "")


def _starts(length: Column, size: int) -> Column:
    """0, 1, ... for each run of ``size`` elements among ``length``."""
    return F.when(length >= size, F.sequence(F.lit(0), length - size)).otherwise(F.array().cast("array<int>"))


def _grams(words: Column, size: int) -> Column:
    return F.transform(_starts(F.size(words), size), lambda i: F.xxhash64(F.slice(words, i + 1, size)))


def fingerprints(words: Column, window: int) -> Column:
    """The distinct least k-gram hashes of all runs of ``window`` words."""
    gram = min(GRAM, window)
    run = window - gram + 1
    return _let(_grams(words, gram), lambda grams: F.array_distinct(F.transform(
        _starts(F.size(grams), run), lambda i: F.array_min(F.slice(grams, i + 1, run)))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Forbidden windows of ``benchmark`` (item_id, text): length, window (its words), items.

    A window is 13 consecutive words; a shorter item is one window, an empty one has none.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (words.withColumn("length", length).withColumn("start", F.explode(starts))
            .groupBy("length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def contaminated_texts(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each text of ``texts`` (text_key, text) that holds a forbidden window: text_key,
    n_hit (words inside any occurrence) and items (sorted ids of the items it shares).

    Texts of one ``text_key`` must be equal.
    """
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # 13 at most
    empty = F.array().cast("array<struct<length:int,mark:bigint>>")

    def marks(words: Column, sizes: list[int]) -> Column:
        return F.flatten(F.array(empty, *[F.transform(fingerprints(words, n), lambda h: F.struct(
            F.lit(n).alias("length"), h.alias("mark"))) for n in sizes]))

    marked = windows.select(F.explode(F.flatten(F.array(empty, *[
        F.when(F.col("length") == n, marks(F.col("window"), [n])).otherwise(empty) for n in lengths
    ]))).alias("m")).select("m.*").distinct()
    marked = written(marked, "benchmark-marks")
    fits = marked.count() <= rows_within(marked.schema)
    if fits:  # the join leaves texts in place, so those with a hit can bring their words along
        marked = F.broadcast(marked)
        prints = (texts.select("text_key", words_of(F.col("text")).alias("words"))
                  .select("text_key", "words", F.explode(marks(F.col("words"), lengths)).alias("m")))
    else:
        prints = texts.select("text_key", F.lit(None).cast("array<string>").alias("words"), F.explode(_let(
            words_of(F.col("text")), lambda words: marks(words, lengths))).alias("m"))
    hits = written(prints.select("text_key", "words", "m.*").join(marked, ["length", "mark"])
                   .groupBy("text_key", "length").agg(F.collect_set("mark").alias("marks"), F.first("words").alias("words")),
                   "fingerprint-hits")
    if not fits:  # the words of each text with a hit, once for equal texts
        held = (texts.join(hits.select("text_key").distinct(), "text_key", "left_semi")
                .groupBy("text_key").agg(F.first("text").alias("text"))
                .select("text_key", words_of(F.col("text")).alias("words")))
        hits = hits.drop("words").join(held, "text_key")

    def around(words: Column, found: Column, size: int) -> Column:
        """Starts of the windows of ``size`` words around the k-grams whose hash was found."""
        gram = min(GRAM, size)
        near = _let(_grams(words, gram), lambda grams: F.flatten(F.transform(
            F.filter(F.transform(grams, lambda g, i: F.when(F.array_contains(found, g), i)), lambda i: i.isNotNull()),
            lambda i: F.sequence(F.greatest(i - (size - gram), F.lit(0)), i))))
        return F.filter(F.array_distinct(near), lambda i: i + size <= F.size(words))

    starts = F.lit(None).cast("array<int>")
    for n in lengths:
        starts = F.when(F.col("length") == n, around(F.col("words"), F.col("marks"), n)).otherwise(starts)
    tried = hits.select(
        "text_key", "length", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.slice("words", i + 1, F.col("length")).alias("window")))).alias("w")
    ).select("text_key", "length", "w.*")
    found = tried.join(windows, ["length", "window"])
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    return found.groupBy("text_key").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, n_hit, items and contaminated: at least one word in twenty lies in a
    window of words that a benchmark item has too.

    Null and empty texts have no words. Items without an id mark words but are not listed. Equal
    texts are judged once. Input columns with the names of the added ones are replaced.
    """
    keyed = docs.drop("n_words", "n_hit", "items", "contaminated").withColumn(
        "text_key", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    hit = contaminated_texts(keyed.select("text_key", "text"), benchmark)
    return (keyed.withColumn("n_words", F.size(words_of(F.col("text"))).cast("long"))
            .join(hit, "text_key", "left").drop("text_key")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
