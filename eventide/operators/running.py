"""Keyed running aggregates: one output row per input row.

Each function keeps every input column and adds the running value for the
row's key, over the rows of that key up to and including it in arrival
order (``seq``).  NULL keys form one key; NULL values are skipped, and a
running value is NULL while every value so far is NULL.  The work is a
bucketed prefix scan (see ``eventide.operators.scan``), so one hot key does
not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Buckets, prefix_aggregate


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def running_sum(df: DataFrame, keys, value: str, *, order: str = "seq", out: str = "running_sum",
                buckets: Buckets | None = None) -> DataFrame:
    """Sum of ``value`` so far for the key."""
    return prefix_aggregate(df, _keys(keys), order, {out: ("sum", F.col(value))}, buckets=buckets)


def running_max(df: DataFrame, keys, value: str, *, order: str = "seq", out: str = "running_max",
                buckets: Buckets | None = None) -> DataFrame:
    """Largest ``value`` so far for the key."""
    return prefix_aggregate(df, _keys(keys), order, {out: ("max", F.col(value))}, buckets=buckets)


def running_min(df: DataFrame, keys, value: str, *, order: str = "seq", out: str = "running_min",
                buckets: Buckets | None = None) -> DataFrame:
    """Smallest ``value`` so far for the key."""
    return prefix_aggregate(df, _keys(keys), order, {out: ("min", F.col(value))}, buckets=buckets)


def running_count(df: DataFrame, keys, *, order: str = "seq", out: str = "row_number",
                  buckets: Buckets | None = None) -> DataFrame:
    """1-based position of the row within its key, in arrival order."""
    return prefix_aggregate(df, _keys(keys), order, {out: ("count", F.lit(1))}, buckets=buckets)


def running_max_by(df: DataFrame, keys, value: str, carry: Sequence[str], *, order: str = "seq",
                   prefix: str = "best_", buckets: Buckets | None = None) -> DataFrame:
    """The whole record holding the largest ``value`` so far for the key.

    Adds ``prefix + c`` for the order column, ``value`` and every column in
    ``carry``, taken from the winning row: the greatest ``value``, and on a
    tie the earliest arrival.  All NULL while no row has a value.
    """
    fields = [order, value, *[c for c in carry if c not in (order, value)]]
    rank = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("first"),
                    F.struct(*[F.col(c).alias(c) for c in fields]).alias("row"))
    best = F.when(F.col(value).isNotNull(), rank)
    tmp = "__best"
    out = prefix_aggregate(df, _keys(keys), order, {tmp: ("max", best)}, buckets=buckets)
    return out.select(*df.columns, *[F.col(f"{tmp}.row.{c}").alias(prefix + c) for c in fields])


# Associative folds a running reduce can use; each skips NULL operands.
FOLDS = {"add": "sum", "max": "max", "min": "min"}


def running_reduce(df: DataFrame, keys, value: str, fold: str = "add", *, order: str = "seq",
                   out: str = "folded", buckets: Buckets | None = None) -> DataFrame:
    """Left fold of ``value`` per key with an associative binary function.

    A key's first row passes its own value unchanged; a NULL operand yields
    the other operand.  ``fold`` names the function (``add``, ``max`` or
    ``min``); associativity is what lets the fold be split into buckets.
    """
    return prefix_aggregate(df, _keys(keys), order, {out: (FOLDS[fold], F.col(value))}, buckets=buckets)


def running_values(df: DataFrame, keys, order: str, specs: dict[str, tuple[str, Column]], *,
                   inclusive: bool = True, buckets: Buckets | None = None) -> DataFrame:
    """Several running aggregates in one pass (see ``prefix_aggregate``)."""
    return prefix_aggregate(df, _keys(keys), order, specs, inclusive=inclusive, buckets=buckets)
