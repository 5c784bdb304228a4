"""The operators of this package, applied to whole tables of a folder.

Each function takes a Spark session and the folder of the Parquet tables, and
returns one row per document (or piece of one) with counts and checksums that
sum up the operator's output.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination, filter_audit, languages, license_scan, middle_filling, near_duplicates, packing, personal_data, quality,
    secret_scan, token_files, toxicity, vantage_trees,
)
from eventide.streaming.replay import work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_list(findings: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of sorted findings, joined by commas; ``order`` is the place of the kind."""
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(
        ":", F.element_at(names, x.order + 1), x.start.cast("string"), x.end.cast("string"))), ",")


def _count(findings: Column, order: int) -> Column:
    return F.size(F.filter(findings, lambda x: x.order == order)).cast("bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as directly addressable files, and read them back."""
    path = work_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=1)
    return token_files.read_documents(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", quality.judge_quality(model)("text").alias("judged")).select("doc_id", "judged.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, links and copies of every document."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training windows."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity verdict, grade and expected severity of every document."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", toxicity.grade_toxicity(model)("text").alias("graded")).select("doc_id", "graded.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of the plain patterns' findings, and all spans."""
    kinds = secret_scan.KINDS
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secrets()("text").alias("found"))
    order = F.array(*[F.lit(kind) for kind in kinds])
    found = found.withColumn("found", F.transform("found", lambda x: F.struct(
        x.start.alias("start"), (F.array_position(order, x.kind).cast("int") - 1).alias("order"), x.end.alias("end"))))
    base = F.filter("found", lambda x: x.order < 3)
    return found.select(
        "doc_id", *[_count(F.col("found"), i).alias(f"n_{kinds[i]}") for i in range(3)],
        F.sha2(_span_list(base, kinds), 256).alias("base_sha256"), _span_list(F.col("found"), kinds).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence notices in all documents."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, _table(spark, folder, "benchmark"), "found").select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name theirs."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents")
    pieces = languages.read_pieces(tokenizer_file(PIECE_VOCABULARY))
    model = languages.train_languages(docs.filter(~held_out), pieces)
    detected = docs.select("doc_id", held_out.alias("held_out"), languages.detect_language(model)("text").alias("detected"))
    return detected.select("doc_id", "held_out", "detected.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the plain patterns' findings, and all spans."""
    kinds = personal_data.KINDS
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_findings(docs, personal_data.train_spans(docs), "plain", "added").select("doc_id", "plain", "added")
    every = F.array_sort(F.concat("plain", "added"))
    return found.select(
        "doc_id", *[_count(F.col("plain"), i).alias(f"n_{kinds[i]}") for i in range(4)],
        F.sha2(_span_list(F.col("plain"), kinds), 256).alias("base_sha256"), _span_list(every, kinds).alias("spans"))


def middle_moved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved behind its end, as checksums of the result and of the text rebuilt from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    moved = middle_filling.move_middles(docs).select("doc_id", "moved.*")
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_filling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2%
    capital letters.  D: a markup-like symbol.  E: the text of a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return filter_audit.audit_filters(
        _table(spark, folder, "documents"), filters, "E", part=F.coalesce("source", F.lit("")), labels=_table(spark, folder, "labels"),
        losses={"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return vantage_trees.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
