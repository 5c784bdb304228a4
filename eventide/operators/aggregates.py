"""User aggregates with create, add, merge and result steps.

A ``UserAggregate`` names its accumulators as ``(kind, value)`` pairs: the
accumulator starts empty (create), takes ``value`` of every row (add), and
accumulators of two partial results combine by ``kind`` (merge).  Spark runs
add before the shuffle and merge after it, so the aggregate is partial +
final like a built-in one.  ``result`` turns the accumulators into the
output value.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import window_aggregate


@dataclass(frozen=True)
class UserAggregate:
    accumulators: Mapping[str, tuple[str, Column]]
    result: Callable[[Mapping[str, Column]], Column]


def mean_of(value: Column) -> UserAggregate:
    """Mean of the non-null values as a double; NULL when there are none."""
    return UserAggregate(
        {"sum": ("sum", value), "count": ("count", value)},
        lambda acc: F.when(acc["count"] > 0, acc["sum"].cast("double") / acc["count"]),
    )


def aggregate_windows(df: DataFrame, keys, time: str, size: _dt.timedelta, agg: UserAggregate,
                      out: str, *, slide: _dt.timedelta | None = None) -> DataFrame:
    """Apply a user aggregate per key and event-time window."""
    names = {n: f"__acc_{n}" for n in agg.accumulators}
    w = window_aggregate(df, keys, time, size, {names[n]: spec for n, spec in agg.accumulators.items()}, slide=slide)
    value = agg.result({n: F.col(c) for n, c in names.items()})
    return w.withColumn(out, value).drop(*names.values())
