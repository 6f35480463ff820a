"""The corpus operators applied to whole tables, each row reduced to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.llm import (decontaminate, hilbert, jaccard_join, packing, quality, repeated_windows, secrets,
                          simhash, suffix_dedup, suffix_tree, va_search)
from riskpath.llm.common import in_fold, written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    featured = written(docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
                                   quality.features_of("text").alias("features")), "features")
    model = quality.fit_quality(featured.where("not held_out"), _table(spark, tables_dir, "labels"))
    return quality.score_quality(featured, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def suffix_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, by a suffix tree learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 7, 2))
    return suffix_tree.score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                                                "base_score", "score")


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard along a Hilbert curve over source, language and length.

    Sources and languages that start alike share a cell; within it, rows are in order of the whole names.
    """
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    dims = [hilbert.text_rank(F.col("source")), hilbert.text_rank(F.col("lang")), F.col("n_chars")]
    placed = hilbert.hilbert_shards(docs, dims, [F.col(c) for c in ("source", "lang", "text_crc32", "doc_id")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def number(kind: str) -> Column:
        of_kind = F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", *map(number, ("assign", "access", "hex")),
        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"), number("novel"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return va_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document shares with the benchmark."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                        _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    cleaned = repeated_windows.remove_repeated_windows(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    cleaned = suffix_dedup.remove_repeated_strings(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of texts with close ones."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))
