"""Window assignment, window aggregates, count windows, sessions, eviction.

Time windows are epoch-aligned and half-open, ``[start, end)``; a window's
result time is ``max_ts = end - 1 ms``.  Windows without rows give nothing.
Aggregates are given as ``{name: (kind, Column)}`` with ``kind`` one of
``sum``, ``count``, ``max``, ``min`` so that every window can be computed with
a partial aggregate before the shuffle, and sessions and count windows can
merge partial results.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.operators.scan import Buckets, choose_buckets, null_safe_key_columns, prefix_aggregate
from eventide.operators.running import running_count

AggSpec = Mapping[str, tuple[str, Column]]

ONE_MS = _dt.timedelta(milliseconds=1)

_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](c)


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def micros(d: _dt.timedelta) -> int:
    """A duration in whole microseconds."""
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def duration_text(d: _dt.timedelta) -> str:
    """A duration as a Spark interval string (``'3600000000 microseconds'``)."""
    return f"{micros(d)} microseconds"


def interval(d: _dt.timedelta) -> Column:
    """A duration as a day-time interval literal."""
    return F.lit(d)


def window_start_of(ts: Column, size: _dt.timedelta) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros(size))))


def max_ts_of(end: Column) -> Column:
    """A window's result time: its end minus one millisecond."""
    return end - F.lit(ONE_MS)


def window_aggregate(
    df: DataFrame,
    keys,
    time: str,
    size: _dt.timedelta,
    aggs: AggSpec | Mapping[str, Column],
    *,
    slide: _dt.timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and tumbling (or sliding) event-time window.

    Returns the keys, ``window_start``, ``window_end``, ``max_ts`` and one
    column per aggregate.  ``aggs`` values may be ``(kind, Column)`` pairs or
    ready aggregate Columns.  A sliding window (``slide`` < ``size``) copies
    each row into every window holding it, including windows that reach
    before the first or after the last row.
    """
    k = _keys(keys)
    w = F.window(time, duration_text(size), duration_text(slide or size))
    cols = [(_agg(*v) if isinstance(v, tuple) else v).alias(n) for n, v in aggs.items()]
    out = df.groupBy(*k, w.alias("__w")).agg(*cols)
    return out.select(
        *k,
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        max_ts_of(F.col("__w.end")).alias("max_ts"),
        *aggs.keys(),
    )


# ---------------------------------------------------------------- count windows


def count_windows(
    df: DataFrame,
    keys,
    size: int,
    aggs: AggSpec,
    *,
    slide: int | None = None,
    order: str = "seq",
    fire_fields: Sequence[str] = ("seq", "event_time"),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Windows over the last ``size`` rows of a key, firing every ``slide`` rows.

    Rows of a key are numbered 1, 2, ... in ``order``.  A window fires at
    every row whose number ``k`` is a multiple of ``slide`` and covers rows
    ``max(1, k - size + 1) .. k``; with ``slide == size`` (the default) these
    are consecutive blocks and an incomplete last block never fires.  The
    result has the keys, ``fire_<field>`` of the firing row, ``rows`` (rows
    covered) and the aggregates.

    Rows are first numbered by a bucketed prefix count, then cut into blocks
    of ``gcd(size, slide)`` rows; each block is aggregated once and its
    partial result added to the ``size / gcd`` windows that cover it, so the
    work is a pair of ordinary aggregations however hot a key is.
    """
    slide = slide or size
    k = _keys(keys)
    g = math.gcd(size, slide)
    fields = [order, *[c for c in fire_fields if c != order and c in df.columns]]
    numbered = running_count(df, k, order=order, out="__k", buckets=buckets)
    fire = F.struct(*[F.col(c).alias(c) for c in fields])
    blocks = numbered.groupBy(*k, ((F.col("__k") - 1) / g).cast("long").alias("__b")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max("__k").alias("__last"),
        F.max(F.struct(F.col(order).alias("__o"), fire.alias("row"))).alias("__fire"),
        *[_agg(kind, c).alias(name) for name, (kind, c) in aggs.items()],
    )
    # Block b holds rows b*g+1 .. (b+1)*g and is covered by the windows that
    # fire at k = m*slide with (b+1)*g <= k <= b*g + size.
    first_m = F.ceil(((F.col("__b") + 1) * g) / F.lit(slide)).cast("long")
    last_m = F.floor((F.col("__b") * g + size) / F.lit(slide)).cast("long")
    # With slide > size some blocks lie between two windows.
    spread = blocks.filter(first_m <= last_m).withColumn("__m", F.explode(F.sequence(first_m, last_m)))
    fired = spread.groupBy(*k, "__m").agg(
        F.sum("__n").alias("rows"),
        F.max("__last").alias("__last"),
        F.max("__fire").alias("__fire"),
        *[_MERGE[kind](F.col(name)).alias(name) for name, (kind, _) in aggs.items()],
    )
    fired = fired.filter(F.col("__last") == F.col("__m") * slide)
    return fired.select(
        *k,
        *[F.col(f"__fire.row.{c}").alias(f"fire_{c}") for c in fields],
        "rows",
        *aggs.keys(),
    )


# --------------------------------------------------------------------- sessions


def session_windows(
    df: DataFrame,
    keys,
    time: str,
    gap: _dt.timedelta,
    aggs: AggSpec,
    *,
    until: str | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Sessions per key: a new one starts where event time pauses > ``gap``.

    Rows of a key are ordered by ``time``; a gap of exactly ``gap`` stays in
    the session.  Returns the keys, ``session_start`` (first time),
    ``session_end`` (last time + gap) and the aggregates.  A row may itself
    stand for a stretch of events, from ``time`` to the column ``until``; this
    is how sessions found in parts of the data become whole ones.

    Rows are first pre-aggregated per (key, distinct time).  A prefix scan
    over those finds each time's predecessor, flags session starts, and a
    second scan carries the latest start forward; the partial aggregates are
    then merged per session.  No step holds a whole key in one task.
    """
    k = _keys(keys)
    per_time = df.groupBy(*k, F.col(time).alias("__t")).agg(
        F.max(until or time).alias("__last"),
        *[_agg(kind, c).alias(name) for name, (kind, c) in aggs.items()]
    )
    buckets = buckets or choose_buckets(per_time, "__t")
    prev = prefix_aggregate(per_time, k, "__t", {"__prev": ("max", F.col("__last"))}, inclusive=False,
                            buckets=buckets)
    flagged = prev.withColumn(
        "__start",
        F.when(F.col("__prev").isNull() | (F.col("__t") - F.col("__prev") > F.lit(gap)), F.col("__t")),
    )
    started = prefix_aggregate(flagged.drop("__prev"), k, "__t", {"session_start": ("max", F.col("__start"))},
                               buckets=buckets)
    out = started.groupBy(*k, "session_start").agg(
        (F.max("__last") + F.lit(gap)).alias("session_end"),
        *[_MERGE[kind](F.col(name)).alias(name) for name, (kind, _) in aggs.items()],
    )
    return out.select(*k, "session_start", "session_end", *aggs.keys())


# --------------------------------------------------------------------- eviction


def evict_count(
    df: DataFrame,
    keys,
    time: str,
    size: _dt.timedelta,
    n: int,
    aggs: AggSpec,
    *,
    order: str = "seq",
) -> DataFrame:
    """Aggregate only the last ``n`` rows to arrive in each key and window.

    ``row_number() <= n`` over the window lets Spark keep a partial top-n per
    group before the shuffle, so a hot window sends at most ``n`` rows per
    map task.
    """
    k = _keys(keys)
    staged = df.withColumn("window_start", window_start_of(F.col(time), size))
    newest = Window.partitionBy(*k, "window_start").orderBy(F.col(order).desc())
    kept = staged.withColumn("__rn", F.row_number().over(newest)).filter(F.col("__rn") <= n)
    out = kept.groupBy(*k, "window_start").agg(*[_agg(kind, c).alias(name) for name, (kind, c) in aggs.items()])
    return out.select(
        *k, "window_start", max_ts_of(F.col("window_start") + F.lit(size)).alias("max_ts"), *aggs.keys()
    )


def evict_time(
    df: DataFrame,
    keys,
    time: str,
    size: _dt.timedelta,
    keep: _dt.timedelta,
    aggs: AggSpec,
) -> DataFrame:
    """Aggregate only rows newer than (newest time in the window - ``keep``).

    The newest time per key and window is a partial aggregate; it is joined
    back on null-safe key columns and the rows are filtered strictly.
    """
    k = _keys(keys)
    staged = df.withColumn("window_start", window_start_of(F.col(time), size))
    staged, kc = null_safe_key_columns(staged, [*k, "window_start"], "__ev")
    newest = staged.groupBy(*kc).agg(F.max(time).alias("__newest"))
    kept = staged.join(newest, on=kc, how="inner").filter(F.col(time) > F.col("__newest") - F.lit(keep))
    out = kept.groupBy(*k, "window_start").agg(*[_agg(kind, c).alias(name) for name, (kind, c) in aggs.items()])
    return out.select(
        *k, "window_start", max_ts_of(F.col("window_start") + F.lit(size)).alias("max_ts"), *aggs.keys()
    )
