"""Token-id files with direct access to any token.

Ids are cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id,
level 1 the next chunk of the ids that need one, and so on.  A bitmap beside
each level tells which ids go on, and a rank directory (the set bits before
every 512th place) gives an id's place in the next level.  One token is
therefore read with a few look-ups and without decoding its neighbours.

A file set is a Parquet table of blocks in ascending ``doc_id`` order.  A
block holds whole documents of about a million tokens, their ids and token
counts, and the levels.  Each writing task numbers its blocks, so blocks can
be written in any order and again after a lost executor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text_bytes import text_slices
from eventide.llm.word_tokens import word_tokens

BLOCK_TOKENS = 1 << 20
RANK_STEP = 512

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL)),
])
BLOCK_COLUMNS = """part int, block int, tokens_before bigint, doc_ids array<bigint>, doc_tokens array<bigint>,
    levels array<struct<chunks: binary, more: binary, ranks: binary>>"""
DOCUMENT_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of unsigned ids below 2^32, each with bitmap and rank directory."""
    levels = []
    rest = np.asarray(ids, np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        ranks = np.concatenate([[0], np.cumsum(more)])[::RANK_STEP]
        levels.append({
            "chunks": rest.astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": ranks.astype("<u4").tobytes(),
        })
        rest = rest[more] >> np.uint32(8)
    return levels


def all_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """Every id of a block."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def id_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place, read through the rank directories alone."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        step = place // RANK_STEP
        before = int.from_bytes(level["more"][step * RANK_STEP // 8:byte + 1], "little")
        before &= (1 << (place - step * RANK_STEP)) - 1
        place = int.from_bytes(level["ranks"][4 * step:4 * step + 4], "little") + before.bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, *,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of ``text``, each document followed by ``end_id``, to the folder ``path``.

    NULL texts count as empty.  Documents with a NULL ``doc_id`` come first;
    those with equal ids follow each other in the order of their texts.
    Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = word_tokens(tokenizer)
        number = before = size = 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def block() -> pa.RecordBatch:
            row = {
                "part": part, "block": number, "tokens_before": before, "doc_ids": doc_ids,
                "doc_tokens": [len(x) // 4 for x in ids], "levels": to_levels(np.frombuffer(b"".join(ids), "<u4")),
            }
            return pa.RecordBatch.from_pylist([row], _BLOCK)

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1)):
                for encoded in encoder.encode([text.decode() for text in texts]):
                    doc_ids.append(next(keys))
                    ids.append(encoded + end)
                    size += len(ids[-1]) // 4
                    if size >= block_tokens:
                        yield block()
                        number, before, size, doc_ids, ids = number + 1, before + size, 0, [], []
        if ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_COLUMNS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: where its ids start, how many there are, and their checksum."""
    files = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    sizes = files.groupBy("part").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)).alias("tokens"))
    # One row for each writing task, so this is small enough for one window and a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = memoryview(all_ids(row["levels"]).astype("<u4").tobytes())
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]),
                    pa.array(row["doc_tokens"], pa.int64()), pa.array(sums, pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = files.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("tokens_before")).alias("first"), "doc_ids", "doc_tokens", "levels")
    return placed.mapInArrow(documents, DOCUMENT_COLUMNS)


def token_at(spark: SparkSession, path: str, doc_id: int, place: int) -> int | None:
    """Token ``place`` (from 0) of one document; None if there is no such token."""
    files = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    for row in files.filter(F.array_contains("doc_ids", doc_id)).toLocalIterator():
        at = row.doc_ids.index(doc_id)
        if 0 <= place < row.doc_tokens[at]:
            return id_at([level.asDict() for level in row.levels], sum(row.doc_tokens[:at]) + place)
    return None
