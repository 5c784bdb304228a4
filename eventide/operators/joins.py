"""Joins of event tables by key and event time.

The first three are equi-joins on a key (a NULL key never matches) restricted
in event time, so every plan has a plain equi-join key that spreads the work:
the window for the window join and co-group, and a time bucket for the
interval join.  The as-of join has no limit in time and is a prefix scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import prefix_aggregate
from eventide.operators.windows import max_ts_of, micros, window_start_of


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    size: _dt.timedelta,
) -> DataFrame:
    """Every pair of rows with the same key in the same tumbling window.

    ``left`` and ``right`` must have distinct column names apart from
    ``key`` and ``time``; ``time`` is renamed ``left_time``/``right_time``.
    Returns ``key``, ``window_start``, ``max_ts`` and both sides' columns.
    Bag semantics: repeated rows give repeated pairs.
    """
    lw = left.withColumnRenamed(time, "left_time").withColumn("window_start", window_start_of(F.col("left_time"), size))
    rw = right.withColumnRenamed(time, "right_time").withColumn("window_start", window_start_of(F.col("right_time"), size))
    pairs = lw.join(rw, on=[key, "window_start"], how="inner")
    return pairs.withColumn("max_ts", max_ts_of(F.col("window_start") + F.lit(size)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    lower: _dt.timedelta,
    upper: _dt.timedelta,
) -> DataFrame:
    """Pairs with equal key and ``l.time + lower <= r.time <= l.time + upper``.

    Both bounds are inclusive.  Right rows are put in time buckets of width
    ``upper - lower``; each left row is copied to the one or two buckets its
    range touches, so the equi-join key is (key, bucket) and a hot key is
    spread over many buckets instead of comparing all its pairs in one task.
    Returns ``key``, ``left_time``, ``right_time``, ``pair_time`` (the later
    time) and both sides' other columns.
    """
    width = max(1, micros(upper - lower))
    lo, hi = micros(lower), micros(upper)
    lw = left.withColumnRenamed(time, "left_time")
    rw = right.withColumnRenamed(time, "right_time")
    lus = F.unix_micros(F.col("left_time"))
    lw = lw.withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor((lus + lo) / width).cast("long"), F.floor((lus + hi) / width).cast("long"))),
    )
    rw = rw.withColumn("__bucket", F.floor(F.unix_micros(F.col("right_time")) / width).cast("long"))
    cond = (
        (F.col("right_time") >= F.col("left_time") + F.lit(lower))
        & (F.col("right_time") <= F.col("left_time") + F.lit(upper))
    )
    pairs = lw.join(rw, on=[key, "__bucket"], how="inner").filter(cond).drop("__bucket")
    return pairs.withColumn("pair_time", F.greatest("left_time", "right_time"))


def cogroup_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    size: _dt.timedelta,
    value: str,
    *,
    order: str = "seq",
    out: str | None = None,
) -> DataFrame:
    """Each left row with the latest-arrived right ``value`` of its group.

    A group is the rows with the same key in the same tumbling window.
    Left rows with no right rows get NULL; right-only groups give nothing.
    The right side is reduced to one row per group (a partial aggregate)
    before the left outer join.
    """
    out = out or value
    lw = left.withColumn("window_start", window_start_of(F.col(time), size))
    latest = (
        right.withColumn("window_start", window_start_of(F.col(time), size))
        .groupBy(key, "window_start")
        .agg(F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("__latest"))
        .filter(F.col(key).isNotNull())
    )
    joined = lw.join(latest, on=[key, "window_start"], how="left")
    return joined.withColumn(out, F.col("__latest.v")).drop("__latest").withColumn(
        "max_ts", max_ts_of(F.col("window_start") + F.lit(size))
    )


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, *, order: str, out: str) -> DataFrame:
    """Each left row with the right row of its key that was in force at its time.

    That is the right row with the latest ``time`` not after the left row's,
    and of several such rows the one with the greatest ``order``.  It becomes
    the struct ``out``, NULL when there is none.  A NULL key matches a NULL
    key; filter the right side where it must not.  Both sides form one order
    in time, scanned in buckets, so neither a hot key nor a long wait for the
    next right row puts all rows in one task.
    """
    # At equal times right rows come first, so that they are already in force.
    moment = F.unix_micros(F.col(time)) * 2
    found = F.struct(F.col(time).alias("at"), F.col(order).alias("order"), F.struct(*right.columns).alias("row"))
    rows = left.select(F.col(key).alias("key"), (moment + 1).alias("moment"), F.struct(*left.columns).alias("left")).unionByName(
        right.select(F.col(key).alias("key"), moment.alias("moment"), found.alias("right")), allowMissingColumns=True)
    latest = prefix_aggregate(rows, ["key"], "moment", {"latest": ("max", F.col("right"))})
    return latest.filter(F.col("left").isNotNull()).select("left.*", F.col("latest.row").alias(out))
