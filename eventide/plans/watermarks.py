"""Event-time assignment and watermark jobs over the event tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import EPOCH_START
from eventide.operators import watermarks as wmk
from eventide.operators.lateness import with_tumbling_window
from eventide.sources.events import event_rows, read_table, with_marker_watermark

HOUR = _dt.timedelta(hours=1)


def repaired_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's time, a missing one repaired from its source's clock."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return wmk.assign_event_time(ev, EPOCH_START).select("seq", "source", "assigned", "repaired")


REPAIRED_EVENT_TIMES_SQL = """
SELECT seq, source,
       coalesce(event_time, make_timestamp((coalesce(last.b, epoch_ms(TIMESTAMPTZ '2024-03-01 00:00:00+00')) + i) * 1000)) AS assigned,
       event_time IS NULL AS repaired
FROM (
  SELECT *, max(CASE WHEN event_time IS NOT NULL THEN {'i': i, 'b': epoch_ms(event_time) - i} END)
            OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last
  FROM (SELECT seq, source, event_time, row_number() OVER (PARTITION BY source ORDER BY seq) AS i
        FROM incoming_events WHERE kind = 'event')
)
"""


def marker_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every event stamped with the watermark its source's markers had set."""
    raw = read_table(spark, folder, "incoming_events")
    return event_rows(with_marker_watermark(raw)).select("seq", "source", "watermark")


MARKER_WATERMARKS_SQL = """
SELECT seq, source, watermark FROM (
  SELECT seq, source, kind, max(CASE WHEN kind = 'watermark' THEN event_time END)
         OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM incoming_events
) WHERE kind = 'event'
"""


def every_tenth_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """A watermark after every tenth event of each source: its time - 1 ms."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return wmk.watermark_every_n(ev, 10).select("seq", "source", "watermark")


EVERY_TENTH_WATERMARKS_SQL = """
SELECT seq, source, max(cand) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
FROM (
  SELECT seq, source, CASE WHEN (row_number() OVER (PARTITION BY source ORDER BY seq) - 1) % 10 = 0
                          THEN event_time - INTERVAL 1 MILLISECOND END AS cand
  FROM incoming_events WHERE kind = 'event'
)
"""


def per_event_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """A watermark after every event: its time - 1 ms, never moving back."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return wmk.watermark_per_event(ev).select("seq", "source", "watermark")


PER_EVENT_WATERMARKS_SQL = """
SELECT seq, source, max(event_time - INTERVAL 1 MILLISECOND)
       OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
FROM incoming_events WHERE kind = 'event'
"""


def merged_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark of the incoming and grade inputs merged: the lesser one.

    An input's watermark is the least of its sources', so the merged one is
    the least over all sources of both.
    """
    inputs = {origin: read_table(spark, folder, f"{origin}_events").select("seq", F.struct(F.lit(origin).alias("input"), "source").alias(
        "source"), "kind", "event_time", F.lit(origin).alias("origin")) for origin in ("incoming", "grade")}
    both = inputs["incoming"].unionByName(inputs["grade"])
    return wmk.with_least_watermark(event_rows(both).select("origin", "seq"), wmk.watermark_steps(both), out="merged")


def _input_wm_sql(table: str) -> str:
    return f"""
  SELECT m.seq, CASE WHEN count(r.wm) = (SELECT count(DISTINCT source) FROM {table}) THEN min(r.wm) END AS w
  FROM (SELECT DISTINCT seq FROM {table} WHERE kind = 'watermark') m
  JOIN (SELECT DISTINCT source FROM {table}) s ON TRUE
  LEFT JOIN LATERAL (SELECT max(event_time) AS wm FROM {table} x
                     WHERE x.kind = 'watermark' AND x.source = s.source AND x.seq <= m.seq) r ON TRUE
  GROUP BY m.seq"""


MERGED_WATERMARKS_SQL = f"""
WITH wi AS ({_input_wm_sql('incoming_events')}), wg AS ({_input_wm_sql('grade_events')}),
ev AS (
  SELECT 'incoming' AS origin, seq FROM incoming_events WHERE kind = 'event'
  UNION ALL SELECT 'grade', seq FROM grade_events WHERE kind = 'event'
)
SELECT origin, seq,
  CASE WHEN mi IS NOT NULL AND mg IS NOT NULL THEN least(mi, mg) END AS merged
FROM (
  SELECT ev.origin, ev.seq,
         (SELECT max(w) FROM wi WHERE wi.seq < ev.seq) AS mi,
         (SELECT max(w) FROM wg WHERE wg.seq < ev.seq) AS mg
  FROM ev
)
"""


def hourly_window_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: the collector whose marker closed the window last, and the events after that.

    All collectors count as one stream, whose watermark is the least of
    theirs.  A window closes when that reaches its last millisecond.
    """
    table = read_table(spark, folder, "incoming_events").select("seq", "source", "kind", "event_time")
    steps = wmk.watermark_steps(table).persist()
    events = with_tumbling_window(event_rows(table).filter(F.col("event_time").isNotNull()), "event_time", HOUR)
    stamped = wmk.with_least_watermark(events.select("seq", "window_start", "max_ts"), steps)
    windows = stamped.groupBy("window_start", "max_ts").agg(
        F.count("*").alias("events"), F.count_if(F.col("watermark") >= F.col("max_ts")).alias("late"))
    return wmk.with_closing_marker(windows, steps, "max_ts").select(
        "window_start", "events", "closed_seq", "closing_source", "late")


HOURLY_WINDOW_CLOSINGS_SQL = """
WITH w AS (
  SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS window_start, list(seq) AS seqs
  FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL GROUP BY 1
), reached AS (
  SELECT w.window_start, s.source, min(m.seq) AS seq
  FROM w CROSS JOIN (SELECT DISTINCT source FROM incoming_events) s
  LEFT JOIN incoming_events m ON m.source = s.source AND m.kind = 'watermark'
    AND epoch_us(m.event_time) >= epoch_us(w.window_start) + 3599999000
  GROUP BY ALL
), closed AS (
  SELECT window_start, CASE WHEN count(seq) = count(*) THEN max(seq) END AS closed_seq, max_by(source, seq) AS source
  FROM reached GROUP BY window_start
)
SELECT window_start, len(seqs) AS events, closed_seq, CASE WHEN closed_seq IS NOT NULL THEN source END AS closing_source,
       coalesce(len(list_filter(seqs, lambda x: x > closed_seq)), 0) AS late
FROM w JOIN closed USING (window_start)
"""
