"""Late data: accepting, refiring and diverting rows by their watermark.

A row carries the watermark in force when it arrived.  For a window with
result time ``max_ts`` and allowed lateness ``L``:

* the row is **on time** when the watermark is NULL or ``< max_ts``;
* it is **late but accepted** when ``max_ts <= watermark < max_ts + L``,
  and each such row fires the window again with the total so far;
* it is **discarded** (sent to the side output) when
  ``watermark >= max_ts + L``.

A row behind the watermark still counts while its window is open.  All of
these are stateless filters and ordinary aggregates once the watermark is a
column; only the refiring totals need a running sum per window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Buckets, null_safe_key_columns, prefix_aggregate
from eventide.operators.windows import max_ts_of, window_start_of

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
DISCARDED = "discarded"

NO_LATENESS = _dt.timedelta(0)


def lateness_class(wm: Column, max_ts: Column, lateness: _dt.timedelta = NO_LATENESS) -> Column:
    """``on_time``, ``late_accepted`` or ``discarded`` for a row and window."""
    return (
        F.when(wm.isNull() | (wm < max_ts), F.lit(ON_TIME))
        .when(wm < max_ts + F.lit(lateness), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(DISCARDED))
    )


def with_tumbling_window(df: DataFrame, time: str, size: _dt.timedelta) -> DataFrame:
    """Add ``window_start`` and ``max_ts`` of the tumbling window of each row."""
    start = window_start_of(F.col(time), size)
    return df.withColumn("window_start", start).withColumn("max_ts", max_ts_of(start + F.lit(size)))


def classify(df: DataFrame, time: str, size: _dt.timedelta, lateness: _dt.timedelta = NO_LATENESS, *,
             wm: str = "watermark", out: str = "lateness") -> DataFrame:
    """Tumbling window columns plus the row's lateness class."""
    w = with_tumbling_window(df, time, size)
    return w.withColumn(out, lateness_class(F.col(wm), F.col("max_ts"), lateness))


def side_output(df: DataFrame, time: str, size: _dt.timedelta, lateness: _dt.timedelta = NO_LATENESS, *,
                wm: str = "watermark") -> DataFrame:
    """The rows a tumbling window rejects, unchanged."""
    cls = lateness_class(F.col(wm), max_ts_of(window_start_of(F.col(time), size) + F.lit(size)), lateness)
    return df.filter(cls == DISCARDED)


def accepted(df: DataFrame, time: str, size: _dt.timedelta, lateness: _dt.timedelta = NO_LATENESS, *,
             wm: str = "watermark") -> DataFrame:
    """The rows a tumbling window accepts, unchanged."""
    cls = lateness_class(F.col(wm), max_ts_of(window_start_of(F.col(time), size) + F.lit(size)), lateness)
    return df.filter(cls != DISCARDED)


def sliding_side_output(df: DataFrame, time: str, size: _dt.timedelta, slide: _dt.timedelta, *,
                        wm: str = "watermark") -> DataFrame:
    """Rows rejected by every sliding window holding them.

    Only the latest of a row's windows needs testing, since it closes last;
    the test is a per-row filter with no shuffle.
    """
    last_start = window_start_of(F.col(time), slide)
    last_max_ts = max_ts_of(last_start + F.lit(size))
    return df.filter(F.col(wm).isNotNull() & (F.col(wm) >= last_max_ts))


def refire_totals(
    df: DataFrame,
    keys,
    time: str,
    size: _dt.timedelta,
    lateness: _dt.timedelta,
    value: str,
    *,
    wm: str = "watermark",
    seq: str = "seq",
    buckets: Buckets | None = None,
) -> DataFrame:
    """Every firing of every window: on time once, then once per late row.

    Per (key, window): one row with ``late_seq`` NULL and the total of the
    on-time rows, if there are any; and for each accepted late row one row
    with ``late_seq`` = its ``seq`` and the total of the on-time rows plus the
    accepted late rows up to it.  Sums skip NULLs (NULL if all are NULL).
    The late totals are a running sum per window, computed as a bucketed
    prefix scan so that a window with many late rows is still spread out.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    c = classify(df, time, size, lateness, wm=wm)
    on_time = (
        c.filter(F.col("lateness") == ON_TIME)
        .groupBy(*k, "window_start", "max_ts")
        .agg(F.sum(value).alias("total"))
    )
    late = c.filter(F.col("lateness") == LATE_ACCEPTED).select(*k, "window_start", "max_ts", seq, value)
    return firings(on_time, late, k, value, seq=seq, buckets=buckets)


def firings(on_time: DataFrame, late: DataFrame, keys, value: str, *, seq: str = "seq",
            buckets: Buckets | None = None) -> DataFrame:
    """The firings of ``refire_totals`` from the on-time ``total`` of each window and the accepted late rows."""
    k = [keys] if isinstance(keys, str) else list(keys)
    late = prefix_aggregate(late, [*k, "window_start"], seq, {"__late_sum": ("sum", F.col(value))}, buckets=buckets)
    late, lk = null_safe_key_columns(late, [*k, "window_start"], "__rf")
    base, bk = null_safe_key_columns(on_time.withColumnRenamed("total", "__on_time"), [*k, "window_start"], "__rf")
    base = base.select(*bk, "__on_time")
    joined = late.join(base, on=lk, how="left")
    late_rows = joined.select(
        *k,
        "window_start",
        "max_ts",
        F.col(seq).alias("late_seq"),
        F.when(F.col("__on_time").isNull() & F.col("__late_sum").isNull(), F.lit(None).cast("long"))
        .otherwise(F.coalesce("__on_time", F.lit(0)) + F.coalesce("__late_sum", F.lit(0)))
        .alias("total"),
    )
    on_rows = on_time.select(*k, "window_start", "max_ts", F.lit(None).cast("long").alias("late_seq"), "total")
    return on_rows.unionByName(late_rows)


def firing_summary(
    df: DataFrame,
    keys,
    time: str,
    size: _dt.timedelta,
    lateness: _dt.timedelta,
    value: str,
    *,
    wm: str = "watermark",
    seq: str = "seq",
) -> DataFrame:
    """The last state of every window after all its firings.

    Per (key, window) with an accepted row: ``total`` over accepted rows,
    ``on_time_total`` over on-time rows (NULL if none), ``firings`` (1 if
    any row was on time, plus one per accepted late row) and ``last_seq``
    (the latest accepted arrival).  One ordinary aggregate.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    c = classify(df, time, size, lateness, wm=wm).filter(F.col("lateness") != DISCARDED)
    on = F.col("lateness") == ON_TIME
    return c.groupBy(*k, "window_start", "max_ts").agg(
        F.sum(value).alias("total"),
        F.sum(F.when(on, F.col(value))).alias("on_time_total"),
        (F.max(F.when(on, 1).otherwise(0)) + F.sum(F.when(~on, 1).otherwise(0))).cast("long").alias("firings"),
        F.max(seq).alias("last_seq"),
    )
