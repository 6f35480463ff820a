"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's result
under the session's checkpoint folder and reads it back for the next one.

All stages take a null text for an empty one, read texts of any length whole, and give an empty table
for an empty one. All but the last keep every column of their input, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpath.llm import decontaminate, jaccard_join, packing, quality, secrets
from riskpath.llm.common import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the labelled ones, doesn't reject.

    Repeated rows get one score, and a score of exactly 0.5 keeps a document. Without labels of both
    kinds all have the same score.
    """
    featured = written(docs.withColumn("features", quality.features_of("text")).select("doc_id", "features"),
                       "features")
    model = quality.fit_quality(featured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_quality(
        docs.select(F.struct("*").alias("document"), quality.features_of("text").alias("features")), model)
    return scored.where("score >= 0.5").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return jaccard_join.keep_representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of the benchmark.

    Documents without words stay. Repeated rows stay or go together.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    whole = docs.select("text", F.struct("*").alias("document"))
    return decontaminate.contamination(whole, benchmark).where("not contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret in their texts replaced by a mark; ``n_chars`` follows the new text.

    A null text stays null. Repeated rows are masked alike.
    """
    masked = secrets.mask_secrets(F.col("text"), secrets.secret_spans(F.col("text")))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences, one row per piece.

    An empty text is its end token alone. Repeated rows are packed one by one. Of the input's columns
    only ``doc_id`` is kept.
    """
    return packing.pack_documents(docs)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each_group),
          ("decontamination", drop_contaminated), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
