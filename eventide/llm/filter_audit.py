"""How document filters interact: what each removes alone, and in every order.

Filters overlap, so what one of them removes depends on those before it.  For
every set of filters (a coalition) one pass counts the documents that the set
removes.  Any order's steps are differences of these counts.

A filter's fair share of all removals, its Shapley value, solves a
constrained least-squares problem: shares that add up to what all filters
remove, and whose sums come closest to what each coalition removes, where
coalitions weigh by the Shapley kernel.  The normal equations are solved in
rational numbers, so the shares are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts whose steps are worked out together.
PARTS_AT_ONCE = 64


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players, the factor of every coalition's value in the player's share.

    Coalitions are numbered by their players' bits.
    """
    full = (1 << n) - 1
    # Row i: the i-th normal equation, n shares and a multiplier on the left, the values' factors on the right.
    rows = [[Fraction(0)] * (n + 1 + full + 1) for _ in range(n + 1)]
    for coalition in range(1, full):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if coalition >> i & 1]
        for i in inside:
            for j in inside:
                rows[i][j] += weight
            rows[i][n + 1 + coalition] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + full] = Fraction(1)
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [row[n + 1:] for row in rows[:n]]


def coalition_counts(
    docs: DataFrame, filters: Mapping[str, Column], *, part: Column, labels: DataFrame, losses: Mapping[str, Column],
) -> DataFrame:
    """Per part: ``documents``, ``removed`` by each coalition, and how many of those each loss names.

    The last filter is not in ``filters``: it removes a document whose text
    also belongs to a smaller id.  Documents are first counted by text, so
    the copies of one text meet as a few rows however many there are.
    """
    copy = 1 << len(filters)
    fails = reduce(Column.__add__, [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())], F.lit(0))
    rows = docs.select(
        F.col("doc_id").alias("doc_id"), part.alias("part"), fails.alias("fails"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    if losses:
        marks = [F.max(F.coalesce(mark.cast("int"), F.lit(0))).alias(name) for name, mark in losses.items()]
        rows = rows.join(labels.groupBy("doc_id").agg(*marks), "doc_id", "left")
    counted = rows.groupBy("digest", "part", "fails", *losses).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", *losses)
    original = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = counted.withColumn("original", original).select("part", *losses, F.inline(F.array(
        F.struct(F.col("fails"), F.col("original").cast("bigint").alias("n")),
        F.struct((F.col("fails") + copy).alias("fails"), (F.col("n") - F.col("original")).alias("n")))))

    def removed(n: Column) -> Column:
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(coalition) != 0, n).otherwise(0)) for coalition in range(2 * copy)])

    return split.groupBy("part").agg(
        F.sum("n").alias("documents"), removed(F.col("n")).alias("removed"),
        *[removed(F.col("n") * F.coalesce(name, F.lit(0))).alias(name) for name in losses])


def audit_filters(
    docs: DataFrame, filters: Mapping[str, Column], copies: str, *, part: Column, labels: DataFrame, losses: Mapping[str, Column],
) -> DataFrame:
    """One row per part, order of filters and step.

    ``filters`` maps one-letter names to the condition on which a document
    fails; ``copies`` names the filter that removes a text owned by a smaller
    id.  ``losses`` maps column names to conditions on ``labels``.  Each row
    counts documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter, but went earlier), ``unique_fails``
    (they fail only this filter), one column per loss, and ``shapley``, the
    filter's removals summed over all orders.

    A NULL text reads as empty, and NULL conditions do not fail.  Of rows that repeat both
    text and id one counts as the original.  A document with several labels
    counts as a loss if one of them says so.  An empty table has no parts.
    """
    names = [*filters, copies]
    n = len(names)
    everyone = (1 << n) - 1
    orders = list(permutations(range(n)))
    own = np.array([1 << i for order in orders for i in order])
    after = np.array([sum(1 << i for i in order[:k + 1]) for order in orders for k in range(n)])
    before = after - own
    labelled = ["".join(names[i] for i in order) for order in orders for _ in range(n)]
    shares = np.array([[int(factorial(n) * x) for x in row] for row in shapley_weights(n)])
    filter_of = np.array([i for order in orders for i in order])
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    lost = tuple(losses)
    counts = ("kept", "removed", "redundant", "unique_fails", *lost, "shapley")

    def all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(i, PARTS_AT_ONCE)
                documents = some["documents"].to_numpy()[:, None]
                removed, *marked = (some[name].flatten().to_numpy().reshape(-1, everyone + 1) for name in ("removed", *lost))
                here = removed[:, after] - removed[:, before]
                columns = [
                    documents - removed[:, after], here, removed[:, own] - here, removed[:, [everyone]] - removed[:, everyone - own],
                    *[x[:, after] - x[:, before] for x in marked], (removed @ shares.T)[:, filter_of],
                ]
                yield pa.RecordBatch.from_arrays([
                    some["part"].take(pa.array(np.repeat(np.arange(some.num_rows), len(own)))),
                    pa.array(labelled * some.num_rows), pa.array(np.tile(steps, some.num_rows)), *[pa.array(x.ravel()) for x in columns],
                ], ["part", "filter_order", "step", *counts])

    table = coalition_counts(docs, filters, part=part, labels=labels, losses=losses)
    return table.mapInArrow(all_steps, "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in counts))
