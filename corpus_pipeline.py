"""Prepares a document collection for training, stage by stage.

Each stage takes the documents that the one before it kept, written as
Parquet and read back, so a lost executor costs at most one stage.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, near_duplicates, packing, personal_data, quality
from eventide.llm.queries import WORD_TOKENIZER, tokenizer_file
from eventide.llm.storage import free_name, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality.train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    verdict = free_name(docs, "verdict")
    judged = docs.withColumn(verdict, quality.judge_quality(model)("text"))
    return judged.filter(F.col(f"{verdict}.kept")).drop(verdict)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_duplicates(docs)


def decontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that consist mostly of them."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _recounted(decontamination.without_passages(docs, benchmark))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _recounted(personal_data.without_personal_data(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents' tokens out to training windows."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=2)


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", decontaminated_documents),
    ("personal data", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
