"""Nearest neighbours by largest inner product, with vantage-point trees.

The vectors are dealt out to shards, and each shard becomes one tree.  A node
splits its vectors in two halves by their distance from a vantage point; the
triangle inequality then bounds how near a query can come to either half, and
a half that is too far away is skipped.  ``relax`` multiplies that bound: with
1 the search is exact, and larger factors skip more and may miss neighbours.

Inner products are not distances.  Each vector gets one more component that
brings it to the length of the shard's longest one, and queries are scaled to
that length.  Among vectors of one length the nearest has the largest inner
product.

Queries pass through the trees in blocks: a block first visits the leaf that
each query falls into, which sets a bound, and then all leaves that the bound
cannot rule out, each by one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of vectors in one shard, at most, as they lie in the table.
SHARD_BYTES = 64 << 20
LEAF_ROWS = 1024
#: Queries that pass through a tree together.
BLOCK_QUERIES = 512
#: Factor on the lower bound of a half's distance.
RELAX = 1.2

FOUND = "query_id bigint, vec_id bigint, score double"


class VantageTree:
    """Vectors of one shard, in the order of the leaves of their tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Copies of a vector are searched once; only their smallest ids can be among the nearest.
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        raw = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
        _, first, copy_of = np.unique(raw, return_index=True, return_inverse=True)
        self.vectors = vectors[first].astype(np.float64)
        by_vector = np.argsort(copy_of, kind="stable")
        begins = np.searchsorted(copy_of[by_vector], np.arange(len(first) + 1))
        self.ids = [ids[by_vector[begin:min(end, begin + k + 1)]] for begin, end in zip(begins[:-1], begins[1:], strict=True)]
        self.k = k
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = math.sqrt(squares.max())
        self.lift = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.order = np.arange(len(first))
        self.root = self._split(0, len(first), np.random.default_rng(0))

    def _split(self, begin: int, end: int, random: np.random.Generator) -> tuple:
        """A leaf (begin, end), or a node: its range, vantage point, the halves' reaches and the halves."""
        if end - begin <= LEAF_ROWS:
            return begin, end
        members = self.order[begin:end]
        point = members[random.integers(len(members))]
        product = self.vectors[members] @ self.vectors[point] + self.lift[members] * self.lift[point]
        distances = np.sqrt(np.maximum(2 * self.length**2 - 2 * product, 0))
        half = len(members) // 2
        near_first = np.argpartition(distances, half)
        self.order[begin:end], distances = members[near_first], distances[near_first]
        reach = distances[:half].max(), distances[half:].min()
        return begin, end, point, reach, self._split(begin, begin + half, random), self._split(begin + half, end, random)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest of each query in this shard: query number, vector id and score."""
        block = Block(self, query_ids, queries.astype(np.float64), relax)
        block.visit_own_leaf(self.root, np.arange(len(queries)))
        block.visit_rest(self.root, np.arange(len(queries)), np.zeros(len(queries)))
        return block.rows, block.found, block.scores


class Block:
    """Queries on their way through a tree, with the nearest vectors that each has met."""

    def __init__(self, tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, relax: float):
        self.tree, self.query_ids, self.queries, self.relax = tree, query_ids, queries, relax
        self.scale = tree.length / np.sqrt(np.einsum("ij,ij->i", queries, queries))
        self.least = np.full(len(queries), -np.inf)
        self.own_leaf = np.zeros(len(queries), np.int64)
        self.rows, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def _distances(self, point: int, some: np.ndarray) -> np.ndarray:
        product = self.queries[some] @ self.tree.vectors[point] * self.scale[some]
        return np.sqrt(np.maximum(2 * self.tree.length**2 - 2 * product, 0))

    def visit_own_leaf(self, node: tuple, some: np.ndarray) -> None:
        if not len(some):
            return
        if len(node) == 2:
            self.own_leaf[some] = node[0]
            self._meet(node, some)
            return
        _, _, point, reach, inner, outer = node
        inside = self._distances(point, some) < sum(reach) / 2
        self.visit_own_leaf(inner, some[inside])
        self.visit_own_leaf(outer, some[~inside])

    def visit_rest(self, node: tuple, some: np.ndarray, bounds: np.ndarray) -> None:
        """Visit the leaves below ``node`` that are not farther than the k-th nearest so far."""
        worst = np.sqrt(np.maximum(2 * self.tree.length**2 - 2 * self.least[some] * self.scale[some], 0))
        open_ = self.relax * bounds <= worst * (1 + 1e-9) + 1e-6 * self.tree.length
        some, bounds = some[open_], bounds[open_]
        if not len(some):
            return
        if len(node) == 2:
            self._meet(node, some[self.own_leaf[some] != node[0]])
            return
        _, _, point, (inner_reach, outer_reach), inner, outer = node
        distances = self._distances(point, some)
        self.visit_rest(inner, some, np.maximum(bounds, distances - inner_reach))
        self.visit_rest(outer, some, np.maximum(bounds, outer_reach - distances))

    def _meet(self, leaf: tuple, some: np.ndarray) -> None:
        """Score a leaf's vectors and keep each query's ``k`` nearest; ties go to smaller ids."""
        if not len(some):
            return
        tree, k = self.tree, self.tree.k
        members = tree.order[leaf[0]:leaf[1]]
        queries = self.queries[some]
        product = queries @ tree.vectors[members].T
        # Matrix products of equal vectors may differ in the last bits: take what comes near, then score it alike.
        margin = 1e-12 * tree.length / self.scale[some] * tree.length
        least = self.least[some]
        if len(members) > k + 1:  # one of the vectors may be the query's own
            least = np.maximum(least, np.partition(product, -k - 1, axis=1)[:, -k - 1])
        at, columns = np.nonzero(product >= (least - margin)[:, None])
        scores = np.einsum("ij,ij->i", queries[at], tree.vectors[members[columns]])
        ids = [tree.ids[i] for i in members[columns]]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        rows = np.concatenate([self.rows, np.repeat(some[at], sizes)])
        found = np.concatenate([self.found, *ids])
        scores = np.concatenate([self.scores, np.repeat(scores, sizes)])
        other = found != self.query_ids[rows]
        rows, found, scores = rows[other], found[other], scores[other]
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.least[rows[rank == k - 1]] = scores[rank == k - 1]
        self.rows, self.found, self.scores = rows[rank < k], found[rank < k], scores[rank < k]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    value = vector.cast("array<double>")
    return F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    table: DataFrame, query: Column, *, k: int = 20, relax: float = RELAX, id_column: str = "vec_id", vector: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``k`` nearest other rows of every row that fulfils ``query``: query_id, rank, vec_id and score.

    Scores are inner products in double precision, and ties go to the smaller
    id.  A query with fewer other rows gets all of them.  Rows without an id,
    and vectors that are NULL, empty, zero or hold NULL or non-finite components
    take no part; neither do vectors of another length than the longest ones.
    An empty table gives no rows.

    Every core gets a shard, and there are more where shards would grow beyond
    ``shard_bytes``.  A task holds one shard and a block of queries.
    """
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.coalesce(query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length")).first()
    length = size["length"] or 0
    spark = table.sparkSession
    item = 8 if "double" in rows.schema["vector"].dataType.simpleString() else 4
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(size["n"] * length * item / shard_bytes))
    rows = rows.filter(F.size("vector") == length)
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.filter("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asks", "id", "vector")
    dealt = held.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        tree = now = None
        for batch in batches:
            shard, asks, ids = (batch[name].to_numpy(zero_copy_only=False) for name in ("shard", "asks", "id"))
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, length)
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (asks[1:] != asks[:-1])) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                if shard[begin] != now:
                    waiting, tree, now = [], None, shard[begin]
                if not asks[begin]:
                    waiting.append((ids[begin:end], vectors[begin:end]))
                    continue
                if waiting:
                    tree, waiting = VantageTree(*(np.concatenate(x) for x in zip(*waiting, strict=True)), k), []
                for at in range(begin, end if tree else begin, BLOCK_QUERIES):
                    some = slice(at, min(end, at + BLOCK_QUERIES))
                    number, found, scores = tree.search(ids[some], vectors[some], relax)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some][number]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    nearest_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return dealt.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
