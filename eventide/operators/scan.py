"""Keyed prefix aggregates over an arrival order, without one hot task.

A running value per key (a running sum, the watermark a source has set so
far, the row number of an event within its person) is an analytic window
``partitionBy(key).orderBy(seq)``.  Spark evaluates such a window in one task
per key, so a key that holds a third of the rows puts a third of the work in
one task, and a keyless order puts all of it there.

``prefix_aggregate`` computes the same values in two levels:

1. the order column is cut into *buckets* of similar row counts; each (key, bucket)
   is totalled with a normal partial + final aggregate;
2. the small (key, bucket) table is scanned per key to get the *carry*, the
   total of all earlier buckets;
3. each (key, bucket) is finished with a window bounded by one bucket, and
   the carry is joined in on the same partitioning.

Every aggregate is a monoid (sum, count, max, min; max over a struct gives
"the latest of"), so combining carry and bucket-local value is exact.  The
bucket width is chosen from the data so that a bucket holds a bounded number
of rows, whatever the key skew.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Rows one bucket should hold at most; the bucket-local windows sort at most
# this many rows of one key in one task.
DEFAULT_ROWS_PER_BUCKET = 1 << 20

KINDS = ("sum", "count", "max", "min")
# How the bucket totals of each kind combine into a carry.
_MERGE = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}

_ORD = "__scan_ord"
_BUCKET = "__scan_bucket"


# Shares of the rows at which the bucket width may change.  They are dense at
# both ends, where a few outlying values can take up most of the range.
WIDTH_CHANGES = (0.001, 0.01, 0.1, 0.5, 0.9, 0.99, 0.999)


@dataclass(frozen=True)
class Buckets:
    """Buckets over an integral order value.

    They are ``width`` wide from ``low`` on, and each (start, width) of
    ``changes`` sets another width from its start on.
    """

    low: int
    width: int
    changes: tuple[tuple[int, int], ...] = ()

    def expr(self, ord_col: str) -> Column:
        """The number of a value's bucket, which never falls as the value grows."""
        start, width, first = self.low, self.width, 0
        bucket = _numbered(ord_col, start, width, first)
        for change, next_width in self.changes:
            first += (change - 1 - start) // width + 1
            start, width = change, next_width
            bucket = F.when(F.col(ord_col) >= start, _numbered(ord_col, start, width, first)).otherwise(bucket)
        return bucket


def _numbered(ord_col: str, start: int, width: int, first: int) -> Column:
    return F.expr(f"({ord_col} - CAST({start} AS BIGINT)) div CAST({width} AS BIGINT) + CAST({first} AS BIGINT)")


def order_value(c: Column, dtype: T.DataType) -> Column:
    """An integral value that orders like ``c`` (micros for timestamps)."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


def choose_buckets(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
    width_changes: Sequence[float] = WIDTH_CHANGES,
) -> Buckets:
    """Pick bucket widths from the order column's range, quantiles and row count.

    One aggregate over the order column runs here.  There are at least
    ``min_buckets`` buckets (default: the cluster's default parallelism) and
    enough that a bucket holds about ``rows_per_bucket`` rows when the order
    values are spread evenly between the quantiles ``width_changes``.
    """
    dtype = df.schema[order_col].dataType
    v = order_value(F.col(order_col), dtype)
    cuts = [F.percentile_approx(v, list(width_changes)).alias("cuts")] if width_changes else []
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n"), *cuts).first()
    if row is None or row["n"] == 0:
        return Buckets(0, 1)
    if min_buckets is None:
        min_buckets = max(1, df.sparkSession.sparkContext.defaultParallelism)
    n_buckets = max(min_buckets, math.ceil(row["n"] / rows_per_bucket))
    # Where each width begins, and the share of the rows before it.
    starts = {row["lo"]: 0.0}
    for share, cut in zip(width_changes, row["cuts"] if cuts else (), strict=True):
        starts.setdefault(cut, share)
    ends = [*list(starts.items())[1:], (row["hi"] + 1, 1.0)]
    widths = [
        (start, -(-(end - start) // math.ceil(n_buckets * (end_share - share))))
        for (start, share), (end, end_share) in zip(starts.items(), ends, strict=True)
    ]
    return Buckets(*widths[0], tuple(widths[1:]))


def null_safe_key_columns(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add two non-null columns per key (is-null flag, value or a default).

    Joining and partitioning on these columns treats NULL as an ordinary key
    value while keeping plain equi-join keys, so a join after a window on the
    same columns needs no further shuffle.
    """
    names: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        flag, val = f"{prefix}{i}_null", f"{prefix}{i}_val"
        df = df.withColumn(flag, F.col(k).isNull()).withColumn(val, F.coalesce(F.col(k), _default(dtype)))
        names += [flag, val]
    return df, names


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(_dt.datetime(1970, 1, 1)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(_dt.date(1970, 1, 1))
    if isinstance(dtype, T.StructType):
        return F.struct(*[_default(f.dataType).alias(f.name) for f in dtype.fields])
    return F.lit(0).cast(dtype)


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    specs: Mapping[str, tuple[str, Column]],
    *,
    inclusive: bool = True,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add one running aggregate column per entry of ``specs``.

    ``specs`` maps an output name to ``(kind, value)``; ``kind`` is one of
    ``sum``, ``count``, ``max``, ``min``.  For each row the value is
    aggregated over the rows with the same ``keys`` (NULL is a key of its
    own) whose ``order_col`` is smaller, and also the row itself when
    ``inclusive``.  ``count`` counts non-null values.  Rows with equal order
    values must be interchangeable copies for the result to be
    deterministic.  ``keys`` may be empty for one order over all rows.
    """
    for kind, _ in specs.values():
        if kind not in KINDS:
            raise ValueError(f"unknown prefix aggregate {kind!r}")
    if buckets is None:
        buckets = choose_buckets(df, order_col)
    out_cols = list(df.columns)
    dtype = df.schema[order_col].dataType

    staged = df.withColumn(_ORD, order_value(F.col(order_col), dtype))
    staged = staged.withColumn(_BUCKET, buckets.expr(_ORD))
    staged, kcols = null_safe_key_columns(staged, keys, "__scan_k")
    vals = {}
    for i, (name, (kind, value)) in enumerate(specs.items()):
        vname = f"__scan_v{i}"
        staged = staged.withColumn(vname, value)
        vals[name] = (kind, vname)

    # Level 1 and 2: totals per (key, bucket), then per key the total of all
    # earlier buckets.  This table has at most one row per (key, bucket).
    summary = staged.groupBy(*kcols, _BUCKET).agg(
        *[_agg(kind, F.col(v)).alias(f"{v}_b") for kind, v in vals.values()]
    )
    earlier = Window.partitionBy(*kcols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *kcols,
        _BUCKET,
        *[_agg(_MERGE[kind], F.col(f"{v}_b")).over(earlier).alias(f"{v}_c") for kind, v in vals.values()],
    )

    # Level 3: bucket-local running values, then the carry joined in on the
    # same (key, bucket) partitioning.
    upto = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*kcols, _BUCKET).orderBy(_ORD).rowsBetween(Window.unboundedPreceding, upto)
    local = staged.select(
        *out_cols,
        *kcols,
        _BUCKET,
        *[_agg(kind, F.col(v)).over(local_w).alias(f"{v}_l") for kind, v in vals.values()],
    )
    joined = local.join(carry, on=[*kcols, _BUCKET], how="left")
    return joined.select(
        *out_cols,
        *[_combine(kind, F.col(f"{v}_c"), F.col(f"{v}_l")).alias(name) for name, (kind, v) in vals.items()],
    )


def latest_of(order: Column, value: Column) -> Column:
    """A struct whose maximum is the ``value`` with the greatest ``order``.

    Use with kind ``max`` and read ``.value`` from the result; NULL when
    ``value`` is NULL, so rows without a value never win.
    """
    return F.when(value.isNotNull(), F.struct(order.alias("order"), value.alias("value")))
