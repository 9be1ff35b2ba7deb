"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.curriculum import training_order
from aurum.llm.near_duplicates import keep_one_of_each
from aurum.llm.packing import pack_documents
from aurum.llm.passages import remove_repeated_passages
from aurum.llm.quality import good_documents, quality_rules
from aurum.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    """Texts may have changed: ``n_chars``, if there is one, follows them."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc")  # its names can't clash with the verdict's
    judged = quality_rules(docs.select("doc_id", "text", rest), good_documents(labels), marked=labels).withColumn("_row_number", F.monotonically_increasing_id())
    # The row number keeps the filter above the rules; pushed below, it would
    # compute the counts anew for each of their uses.
    return judged.where("kept and _row_number >= 0").select(
        *[F.col(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that another document has already."""
    return _measured(remove_repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target wants them, in training order."""
    return _measured(training_order(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in full sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each on what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
