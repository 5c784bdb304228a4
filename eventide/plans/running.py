"""Keyed running aggregates and count windows over incoming events.

Keys are persons compared exactly (NULL is one key); the order is arrival
(``seq``).  Every job is a bucketed prefix scan, so the person holding a
large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import running as rn
from eventide.operators.windows import count_windows
from eventide.sources.events import event_rows, read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return event_rows(read_table(spark, folder, "incoming_events"))


def person_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """For every event, the sum of incoming so far for its person."""
    return rn.running_sum(_events(spark, folder), "person", "incoming").select("seq", "person", "running_sum")


def person_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """For every event, the largest incoming so far for its person."""
    return rn.running_max(_events(spark, folder), "person", "incoming").select("seq", "person", "running_max")


def person_running_min(spark: SparkSession, folder: str) -> DataFrame:
    """For every event, the smallest incoming so far for its person."""
    return rn.running_min(_events(spark, folder), "person", "incoming").select("seq", "person", "running_min")


def person_running_max_record(spark: SparkSession, folder: str) -> DataFrame:
    """For every event, the earlier-or-current record with the largest incoming."""
    out = rn.running_max_by(_events(spark, folder), "person", "incoming", ["event_time"])
    return out.select("seq", "person", "best_seq", "best_incoming", "best_event_time")


def person_running_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's events folded left to right with addition."""
    return rn.running_reduce(_events(spark, folder), "person", "incoming", "add").select("seq", "person", "folded")


def _running_sql(fn: str, out: str, cast: bool = False) -> str:
    agg = f"""{fn}(incoming) OVER (PARTITION BY person ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    if cast:
        agg = f"CAST({agg} AS BIGINT)"
    return f"""
SELECT seq, person, {agg} AS {out}
FROM incoming_events WHERE kind = 'event'
"""


PERSON_RUNNING_SUM_SQL = _running_sql("sum", "running_sum", cast=True)
PERSON_RUNNING_MAX_SQL = _running_sql("max", "running_max")
PERSON_RUNNING_MIN_SQL = _running_sql("min", "running_min")
PERSON_RUNNING_FOLD_SQL = _running_sql("sum", "folded", cast=True)

PERSON_RUNNING_MAX_RECORD_SQL = """
SELECT seq, person, best.s AS best_seq, best.v AS best_incoming, best.t AS best_event_time
FROM (
  SELECT seq, person,
         arg_max(CASE WHEN incoming IS NOT NULL THEN {'s': seq, 'v': incoming, 't': event_time} END,
                 CASE WHEN incoming IS NOT NULL THEN (incoming, -seq) END)
           OVER (PARTITION BY person ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM incoming_events WHERE kind = 'event'
)
"""

BLOCK = 100
SLIDE = 10


def person_count_block_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, the sum of every complete block of 100 consecutive events."""
    out = count_windows(_events(spark, folder), "person", BLOCK, {"total": ("sum", F.col("incoming"))})
    return out.select("person", "fire_seq", "fire_event_time", "total")


def person_count_sliding_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, every 10 events, the sum of the last (up to) 100 events."""
    out = count_windows(_events(spark, folder), "person", BLOCK, {"total": ("sum", F.col("incoming"))}, slide=SLIDE)
    return out.select("person", "fire_seq", "fire_event_time", "rows", "total")


PERSON_COUNT_BLOCK_SUMS_SQL = f"""
SELECT person, seq AS fire_seq, event_time AS fire_event_time, total FROM (
  SELECT person, seq, event_time,
         row_number() OVER (PARTITION BY person ORDER BY seq) AS k,
         CAST(sum(incoming) OVER (PARTITION BY person ORDER BY seq ROWS BETWEEN {BLOCK - 1} PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM incoming_events WHERE kind = 'event'
) WHERE k % {BLOCK} = 0
"""

PERSON_COUNT_SLIDING_SUMS_SQL = f"""
SELECT person, seq AS fire_seq, event_time AS fire_event_time, CAST(least(k, {BLOCK}) AS BIGINT) AS rows, total FROM (
  SELECT person, seq, event_time,
         row_number() OVER (PARTITION BY person ORDER BY seq) AS k,
         CAST(sum(incoming) OVER (PARTITION BY person ORDER BY seq ROWS BETWEEN {BLOCK - 1} PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM incoming_events WHERE kind = 'event'
) WHERE k % {SLIDE} = 0
"""
