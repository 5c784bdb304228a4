"""Join of near-identical documents: n-gram Jaccard similarity through an LSH forest.

A document is the set of its five-word shingles.  Documents with equal sets
count as one text.  Every text has a path of MinHash values in each of 32
trees.  A tree is a sorted table of paths, so texts with a common prefix stand
next to each other.  Texts that share a long enough prefix, directly or
through others, form a candidate group.  The similarity of every two texts of
a group is then computed exactly, in blocks, so that a task neither holds a
large group nor emits its pairs.

Matching begins with whole paths.  The links found there tell how many were
missed, and the prefix is shortened until the target recall is reached.  Long
prefixes keep texts apart that merely share a few passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected
from eventide.llm.storage import written
from eventide.llm.text_bytes import ALPHANUMERIC, TextBytes, mix, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TREES = 32
PATH_LENGTH = 10
#: Share of the texts' links that must be found.
TARGET_RECALL = 0.999
#: Size of a block of texts that one task compares with another, in texts and in shingles.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000

_FACTORS = (mix(np.arange(1, TREES * PATH_LENGTH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, TREES * PATH_LENGTH + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32)

#: Bytes of a path: the number of its tree, then its MinHash values, two bytes each.
PATH_BYTES = 2 * (1 + PATH_LENGTH)

SIGNATURE = "struct<text_key: bigint, n_shingles: bigint, paths: binary>"
_SIGNATURE = pa.struct([("text_key", pa.int64()), ("n_shingles", pa.int64()), ("paths", pa.binary())])
NEIGHBOURS = "text_key bigint, neighbour bigint, common int, path binary"
_NEIGHBOURS = pa.schema([("text_key", pa.int64()), ("neighbour", pa.int64()), ("common", pa.int32()), ("path", pa.binary())])
LINKED = "text_key bigint, n_links bigint, linked_to bigint, weakest double"
_LINKED = pa.schema([("text_key", pa.int64()), ("n_links", pa.int64()), ("linked_to", pa.int64()), ("weakest", pa.float64())])


def chance_found(similarity: np.ndarray, length: int) -> np.ndarray:
    """The chance that two texts share a prefix of this length in at least one tree."""
    return 1 - (1 - similarity ** length) ** TREES


def shortened(length: int, found: dict[float, int], similarity: float, recall: float) -> int:
    """The longest prefix, up to ``length``, that reaches the target recall.

    ``found`` counts the links found with ``length`` by their similarity.  Each
    stands for itself and its share of missed ones.  One link at the threshold
    is always taken to exist, so that a few links prove nothing.
    """
    values = np.array([similarity, *found])
    there = np.array([1, *found.values()]) / np.array([1, *chance_found(values[1:], length)])
    while length > 1 and there @ chance_found(values, length) < recall * there.sum():
        length -= 1
    return length


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of ASCII letters and digits and of other characters beyond
    ASCII, with A to Z lower-cased.  A text of fewer than five words is one
    shingle, and a text without words has none.
    """
    words = TextBytes(texts).runs(ALPHANUMERIC)
    firsts, hashes = words.windows(SHINGLE_WORDS)
    begins, ends = np.searchsorted(firsts, words.first), np.searchsorted(firsts, words.last)
    for i, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist(), strict=True)):
        if begin < end:
            yield np.unique(hashes[begin:end])
        else:
            short = words.hashes[words.first[i]:words.last[i]]
            yield np.frombuffer(hashlib.blake2b(short.tobytes(), digest_size=8).digest(), np.uint64) if len(short) else short


def text_key(shingles: np.ndarray) -> int | None:
    """A 64-bit fingerprint of a shingle set; None for an empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def tree_paths(shingles: np.ndarray) -> bytes:
    """The paths of a shingle set in all trees, one after the other."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(values), 1024):
        hashed = values[None, i:i + 1024] * _FACTORS[:, None]
        hashed += _SHIFTS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    labels = lowest.astype(np.uint16).reshape(TREES, PATH_LENGTH)
    return np.column_stack([np.arange(TREES, dtype=np.uint16), labels]).tobytes()


def signed(docs: DataFrame) -> DataFrame:
    """Per document: fingerprint of its shingle set, the set's size, and its paths."""

    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            for shingles in shingle_sets(part):
                paths = tree_paths(shingles) if len(shingles) else None
                rows.append({"text_key": text_key(shingles), "n_shingles": len(shingles), "paths": paths})
        return pa.array(rows, _SIGNATURE)

    column = F.arrow_udf(sign, SIGNATURE).asNondeterministic()("text")
    return docs.select("doc_id", column.alias("signature")).select("doc_id", "signature.*")


def _neighbours(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Texts that follow each other in a sorted tree, with the length of their common prefix.

    The first and the last row also come with their paths, to be compared
    with those of other tasks.
    """
    keys, labels = np.zeros(0, np.int64), np.zeros((0, 1 + PATH_LENGTH), np.uint16)
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint16).reshape(-1, 1 + PATH_LENGTH)
        if not len(keys):
            yield _outer(batch.column("text_key")[0].as_py(), paths[0])
        keys = np.concatenate([keys[-1:], batch.column("text_key").to_numpy()])
        labels = np.concatenate([labels[-1:], paths])
        common = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        near = np.flatnonzero((common >= shortest) & (keys[1:] != keys[:-1]))
        yield pa.RecordBatch.from_arrays([
            pa.array(keys[near]), pa.array(keys[near + 1]), pa.array(common[near], pa.int32()), pa.nulls(len(near), pa.binary()),
        ], schema=_NEIGHBOURS)
    if len(keys):
        yield _outer(int(keys[-1]), labels[-1])


def _outer(key: int, path: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"text_key": key, "path": path.tobytes()}], _NEIGHBOURS)


def neighbours(texts: DataFrame, shortest: int) -> DataFrame:
    """Neighbours in the sorted trees that share a prefix of at least ``shortest`` values."""

    def compared(places: DataFrame) -> DataFrame:
        return places.sortWithinPartitions("path", "text_key").mapInArrow(lambda batches: _neighbours(batches, shortest), NEIGHBOURS)

    paths = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.substring("paths", tree * PATH_BYTES + 1, F.lit(PATH_BYTES)))
    places = texts.select("text_key", F.explode(paths).alias("path"))
    inside = written(compared(places.repartitionByRange("path", "text_key")), "neighbours")
    # Two rows of each task are left: one task compares them.
    across = compared(inside.filter("path is not null").select("text_key", "path").repartition(1))
    return inside.unionByName(across).filter("neighbour is not null").drop("path")


def similarities(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each set with each of the others."""
    sizes = np.array([len(x) for x in (*sets, *others)])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, columns, times = np.unique(np.concatenate([*sets, *others]), return_inverse=True, return_counts=True)
    shared = times > 1
    numbers = np.cumsum(shared) - 1
    inside = shared[columns]
    rows, columns = rows[inside], numbers[columns[inside]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(others)), np.float32)
    width = 4096
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, [begin, begin + width])
        held = np.zeros((len(sizes), width), np.float32)
        held[rows[a:b], columns[a:b] - begin] = 1
        common += held[:len(sets)] @ held[len(sets):].T
    union = sizes[:len(sets), None] + sizes[None, len(sets):] - common
    return common / union


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks; rows come sorted by pair and text."""
    columns = ("candidates", "left_block", "right_block")

    def rows() -> Iterator[tuple[tuple[int, ...], int, int, np.ndarray]]:
        for batch in batches:
            places = [batch.column(name).to_pylist() for name in (*columns, "text_key", "block")]
            for i, (*pair, key, block) in enumerate(zip(*places, strict=True)):
                yield tuple(pair), key, block, batch.column("shingles")[i].values.to_numpy().view(np.uint64)

    out: dict[str, list] = {name: [] for name in _LINKED.names}
    for (_, left, right), texts in groupby(rows(), key=lambda row: row[0]):
        sets = ({}, {})
        for _, key, block, shingles in texts:
            sets[block != left][key] = shingles
        keys = [*sets[0], *sets[1]]
        n = len(sets[0])
        if left == right:
            near = similarities([*sets[0].values()], [*sets[0].values()])
            np.fill_diagonal(near, 0)
        elif n and n < len(keys):
            near = np.zeros((len(keys), len(keys)))
            near[:n, n:] = similarities([*sets[0].values()], [*sets[1].values()])
            near[n:, :n] = near[:n, n:].T
        else:
            continue
        # The tolerance keeps pairs exactly at the threshold.
        linked = near >= similarity - 1e-6
        labels = np.arange(len(keys))
        while True:
            lowest = np.minimum(labels, np.where(linked, labels[None, :], len(keys)).min(axis=1, initial=len(keys)))
            if (lowest == labels).all():
                break
            labels = lowest
        for i in np.flatnonzero(linked.any(axis=1)).tolist():
            out["text_key"].append(keys[i])
            out["n_links"].append(int(linked[i].sum()))
            out["linked_to"].append(keys[labels[i]])
            out["weakest"].append(float(near[i][linked[i]].min()))
        if len(out["text_key"]) > 10_000:
            yield pa.RecordBatch.from_pydict(out, _LINKED)
            out = {name: [] for name in _LINKED.names}
    yield pa.RecordBatch.from_pydict(out, _LINKED)


def linked_texts(docs: DataFrame, texts: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Per text with a link: links within each pair of blocks, a text of the same class, and the weakest link's similarity."""

    def shingle(column: pa.Array) -> pa.Array:
        sets = [shingles for part in text_slices(column) for shingles in shingle_sets(part)]
        return pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))

    grouped = texts.join(candidates.select(F.col("node").alias("text_key"), F.col("root").alias("candidates")), "text_key", "left")
    roots = candidates.select(F.col("root").alias("text_key")).distinct()
    members = grouped.filter("candidates is not null").unionByName(
        texts.join(roots, "text_key").withColumn("candidates", F.col("text_key")))
    blocks = members.groupBy("candidates").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks"))
    placed = members.join(blocks, "candidates").withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("n_blocks")))
    sets = docs.select("doc_id", "text").join(placed.withColumnRenamed("first_id", "doc_id"), "doc_id").withColumn(
        "shingles", F.arrow_udf(shingle, "array<bigint>").asNondeterministic()("text"))
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1))).select(
        "candidates", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"),
        "text_key", "block", "shingles")
    keys = ["candidates", "left_block", "right_block"]
    return paired.repartition(*keys).sortWithinPartitions(*keys, "text_key").mapInArrow(
        lambda batches: _compared(batches, similarity), LINKED)


def duplicate_classes(docs: DataFrame, *, similarity: float = MIN_SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document: its class, links and copies.

    ``class_id`` is the smallest ``doc_id`` of the documents that are linked
    to this one, directly or through others; a document without links is its
    own class.  ``n_links`` counts other texts with a Jaccard similarity of
    at least ``similarity``, and ``n_copies`` documents with the same shingle
    set, this one included.  Documents without words, NULL texts among them,
    are never linked.  Repeated ``doc_id`` values count as one document, and
    rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    signatures = written(signed(docs), "signatures")
    wordy = signatures.filter("text_key is not null")
    texts = wordy.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("n_shingles").alias("n_shingles"))
    firsts = wordy.join(texts.select("text_key", F.col("first_id").alias("doc_id")), ["text_key", "doc_id"])
    near = neighbours(firsts, shortened(PATH_LENGTH, {}, similarity, recall))

    length, shorter = None, PATH_LENGTH
    while shorter != length:
        length = shorter
        candidates = connected(near.filter(F.col("common") >= length).select("text_key", "neighbour"))
        linked = written(linked_texts(docs, texts.drop("n_copies"), candidates, similarity), "linked")
        # Every text counts once, by its weakest link: large groups of close copies say nothing about the others.
        weakest = linked.groupBy("text_key").agg(F.min("weakest").alias("weakest")).groupBy(F.round("weakest", 2).alias("weakest")).count()
        shorter = shortened(length, {row.weakest: row["count"] for row in weakest.collect()}, similarity, recall)
    classes = connected(linked.select("text_key", "linked_to"))
    links = linked.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    rooted = texts.join(links, "text_key", "left").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "first_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "text_key").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    described = rooted.join(ids, "root").select("text_key", "class_id", "n_links", "n_copies")
    return signatures.filter("text_key is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"), F.lit(1).cast("bigint").alias("n_copies"),
    ).unionByName(wordy.select("doc_id", "text_key").join(described, "text_key").drop("text_key"))


def without_duplicates(docs: DataFrame, *, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every class, and rows without an id."""
    repeats = duplicate_classes(docs, similarity=similarity).filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
