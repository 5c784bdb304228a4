"""Sequence sources: counters and timed records as partitioned ranges.

Each row is a pure function of its position ``i`` in ``spark.range``, so
the sources are parallel, reproducible and restartable; ``seq`` is ``i``.
Rows are 100 ms apart in event time from ``start``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the person source cycles through, in order.
PERSON_NAMES = ["Tom", "John", "Alice", "Mary"]

STEP_MS = 100


def counter(spark: SparkSession, n: int) -> DataFrame:
    """1, 2, ..., 99, 0, 1, ... (``seq``, ``value``)."""
    return spark.range(n).select(F.col("id").alias("seq"), ((F.col("id") + 1) % 100).cast("int").alias("value"))


def timed_counter(spark: SparkSession, n: int, start: _dt.datetime) -> DataFrame:
    """``(seq, event_time, value)`` with value 0, 1, ..., 99, 0, ... every 100 ms."""
    start_ms = int(start.timestamp() * 1000)
    return spark.range(n).select(
        F.col("id").alias("seq"),
        F.timestamp_millis(F.lit(start_ms) + F.col("id") * STEP_MS).alias("event_time"),
        (F.col("id") % 100).cast("int").alias("value"),
    )


def person_records(spark: SparkSession, n: int, start: _dt.datetime) -> DataFrame:
    """Timed ``(person, incoming)`` records; the name cycles, incoming counts."""
    names = F.array(*[F.lit(p) for p in PERSON_NAMES])
    tc = timed_counter(spark, n, start)
    return tc.select("seq", "event_time", F.element_at(names, (F.col("value") % len(PERSON_NAMES) + 1).cast("int"))
                     .alias("person"), F.col("value").alias("incoming"))
