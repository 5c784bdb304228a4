"""Event tables: rows of one merged collector stream.

An event table has ``seq`` (arrival order), ``source`` (the collector),
``kind`` (``event`` or ``watermark``), ``event_time`` and payload columns.
A ``watermark`` row is a marker: its ``event_time`` is the watermark its
source announces for the rows that arrive after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Buckets, prefix_aggregate

EVENT = "event"
MARKER = "watermark"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_rows(df: DataFrame) -> DataFrame:
    """Only the event rows (markers removed)."""
    return df.filter(F.col("kind") == EVENT)


def with_marker_watermark(
    df: DataFrame,
    *,
    source: str = "source",
    seq: str = "seq",
    kind: str = "kind",
    time: str = "event_time",
    out: str = "watermark",
    buckets: Buckets | None = None,
) -> DataFrame:
    """Stamp every row with the watermark its source had set before it.

    The watermark is the greatest non-null ``time`` among the same source's
    marker rows with a smaller ``seq``; NULL when there is none.  A marker
    that goes backwards does not lower it, and a marker with a NULL time is
    ignored.  Markers must be present: stamp before removing them.
    """
    marker_time = F.when(F.col(kind) == MARKER, F.col(time))
    return prefix_aggregate(
        df, [source], seq, {out: ("max", marker_time)}, inclusive=False, buckets=buckets
    )


def stamped_events(df: DataFrame, *, buckets: Buckets | None = None) -> DataFrame:
    """Event rows with non-null event time, each with its marker watermark."""
    return event_rows(with_marker_watermark(df, buckets=buckets)).filter(F.col("event_time").isNotNull())
