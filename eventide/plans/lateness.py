"""Late-data jobs: totals without late rows, refirings, side outputs and
lateness reports, over incoming events stamped with marker watermarks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import utc_date
from eventide.operators import lateness as lt
from eventide.operators.windows import duration_text, max_ts_of, window_aggregate
from eventide.sources.eventlog import good_rows, parse_marked_lines
from eventide.sources.events import read_table, stamped_events
from eventide.sources.sinks import write_outputs

HOUR = _dt.timedelta(hours=1)
HALF_HOUR = _dt.timedelta(minutes=30)
LATENESS = _dt.timedelta(minutes=30)

EVENT_COLUMNS = ["seq", "source", "event_time", "person", "incoming"]


def _stamped(spark: SparkSession, folder: str) -> DataFrame:
    return stamped_events(read_table(spark, folder, "incoming_events"))


def _hourly_totals(stamped: DataFrame, lateness: _dt.timedelta = _dt.timedelta(0)) -> DataFrame:
    kept = lt.accepted(stamped, "event_time", HOUR, lateness)
    out = window_aggregate(kept, "person", "event_time", HOUR,
                           {"events": ("count", F.lit(1)), "total": ("sum", F.col("incoming"))})
    return out.select("person", "window_start", "max_ts", "events", "total")


def hourly_totals_without_late(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals per person without rows that came after the window closed."""
    return _hourly_totals(_stamped(spark, folder))


def hourly_refirings(spark: SparkSession, folder: str) -> DataFrame:
    """On-time firing plus one cumulative refiring per accepted late row."""
    return lt.refire_totals(_stamped(spark, folder), "person", "event_time", HOUR, LATENESS, "incoming")


def rows_after_window_closed(spark: SparkSession, folder: str) -> DataFrame:
    """The side output: rows that arrived after their hourly window closed.

    The window totals of all other rows are written beside it.
    """
    rows = _stamped(spark, folder)
    late = lt.side_output(rows, "event_time", HOUR).select(*EVENT_COLUMNS)
    return write_outputs("late-rows", window_totals=_hourly_totals(rows), late=late)["late"]


def rows_after_grace(spark: SparkSession, folder: str) -> DataFrame:
    """The same two outputs with 30 minutes of allowed lateness."""
    rows = _stamped(spark, folder)
    late = lt.side_output(rows, "event_time", HOUR, LATENESS).select(*EVENT_COLUMNS)
    return write_outputs("late-rows", window_totals=_hourly_totals(rows, LATENESS), late=late)["late"]


def sliding_totals_open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding hourly totals (every 30 minutes) counting each row only in
    those of its windows still open when it arrived.  Rows all of whose
    windows had closed are written beside them."""
    ev = _stamped(spark, folder)
    pairs = ev.select("*", F.window("event_time", duration_text(HOUR), duration_text(HALF_HOUR)).alias("__w"))
    pairs = pairs.withColumn("max_ts", max_ts_of(F.col("__w.end"))).filter(
        F.col("watermark").isNull() | (F.col("watermark") < F.col("max_ts")))
    out = pairs.groupBy("person", F.col("__w.start").alias("window_start"), "max_ts").agg(
        F.count(F.lit(1)).alias("events"), F.sum("incoming").alias("total"))
    late = rows_closed_in_all_sliding_windows(spark, folder)
    return write_outputs("sliding-totals", window_totals=out, late=late)["window_totals"]


def rows_closed_in_all_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the sliding windows: rows all of whose windows had closed."""
    return lt.sliding_side_output(_stamped(spark, folder), "event_time", HOUR, HALF_HOUR).select(*EVENT_COLUMNS)


def hourly_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final content of an hourly results table that each firing overwrites."""
    out = lt.firing_summary(_stamped(spark, folder), "person", "event_time", HOUR, LATENESS, "incoming")
    return out.select("person", "window_start", "max_ts", "total", "firings", "last_seq")


def late_share_by_source_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and UTC day: events, late events and the late share."""
    c = lt.classify(_stamped(spark, folder), "event_time", HOUR)
    out = c.groupBy("source", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lateness") != lt.ON_TIME, 1)).alias("late"),
    )
    return out.withColumn("late_share", F.col("late") / F.col("events"))


def hourly_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour over all persons: on-time, late-accepted and discarded counts."""
    c = lt.classify(_stamped(spark, folder), "event_time", HOUR, LATENESS)
    return c.groupBy("window_start").agg(
        *[F.count(F.when(F.col("lateness") == cls, 1)).alias(cls)
          for cls in (lt.ON_TIME, lt.LATE_ACCEPTED, lt.DISCARDED)]
    )


def log_hourly_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals from raw event-log lines, with firings; rows that come too late are written beside them."""
    parsed = good_rows(parse_marked_lines(read_table(spark, folder, "incoming_log")))
    out = lt.firing_summary(parsed, "person", "event_time", HOUR, LATENESS, "incoming", seq="line_no")
    totals = out.select(
        "person", "window_start", (F.col("window_start") + F.lit(HOUR)).alias("window_end"),
        F.col("total").cast("long").alias("total"), F.col("on_time_total").cast("long").alias("on_time_total"),
        "firings")
    late = lt.side_output(parsed, "event_time", HOUR, LATENESS)
    return write_outputs("log-windows", window_totals=totals, late=late)["window_totals"]


def log_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log rows rejected by their hourly window's grace period."""
    parsed = good_rows(parse_marked_lines(read_table(spark, folder, "incoming_log")))
    return lt.side_output(parsed, "event_time", HOUR, LATENESS)


# ------------------------------------------------------------------ reference SQL

STAMPED_SQL = """
SELECT * FROM (
  SELECT *, max(CASE WHEN kind = 'watermark' THEN event_time END)
         OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS ws,
         make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS mt
  FROM incoming_events
) WHERE kind = 'event' AND event_time IS NOT NULL
"""

HOURLY_TOTALS_WITHOUT_LATE_SQL = f"""
SELECT person, ws AS window_start, mt AS max_ts, count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total
FROM ({STAMPED_SQL}) WHERE wm IS NULL OR wm < mt GROUP BY ALL
"""

HOURLY_REFIRINGS_SQL = f"""
WITH s AS ({STAMPED_SQL}),
on_time AS (
  SELECT person, ws, mt, CAST(sum(incoming) AS BIGINT) AS total FROM s WHERE wm IS NULL OR wm < mt GROUP BY ALL
),
late AS (
  SELECT person, ws, mt, seq,
         sum(incoming) OVER (PARTITION BY person, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls
  FROM s WHERE wm >= mt AND wm < mt + INTERVAL 30 MINUTE
)
SELECT person, ws AS window_start, mt AS max_ts, CAST(NULL AS BIGINT) AS late_seq, total FROM on_time
UNION ALL
SELECT l.person, l.ws, l.mt, l.seq,
       CASE WHEN o.total IS NULL AND l.ls IS NULL THEN NULL ELSE CAST(coalesce(o.total, 0) + coalesce(l.ls, 0) AS BIGINT) END
FROM late l LEFT JOIN on_time o ON o.person IS NOT DISTINCT FROM l.person AND o.ws = l.ws
"""

ROWS_AFTER_WINDOW_CLOSED_SQL = f"""
SELECT seq, source, event_time, person, incoming FROM ({STAMPED_SQL}) WHERE wm >= mt
"""

ROWS_AFTER_GRACE_SQL = f"""
SELECT seq, source, event_time, person, incoming FROM ({STAMPED_SQL}) WHERE wm >= mt + INTERVAL 30 MINUTE
"""

SLIDING_TOTALS_OPEN_WINDOWS_SQL = f"""
SELECT person, window_start, window_start + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS max_ts,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total
FROM (
  SELECT person, incoming, wm, make_timestamp(epoch_us(event_time) // 1800000000 * 1800000000 - k * 1800000000) AS window_start
  FROM ({STAMPED_SQL}), range(2) r(k)
) WHERE wm IS NULL OR wm < window_start + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND
GROUP BY ALL
"""

ROWS_CLOSED_IN_ALL_SLIDING_WINDOWS_SQL = f"""
SELECT seq, source, event_time, person, incoming FROM ({STAMPED_SQL})
WHERE wm >= make_timestamp(epoch_us(event_time) // 1800000000 * 1800000000) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND
"""

HOURLY_RESULTS_TABLE_SQL = f"""
SELECT person, ws AS window_start, mt AS max_ts, CAST(sum(incoming) AS BIGINT) AS total,
       CAST(max(CASE WHEN wm IS NULL OR wm < mt THEN 1 ELSE 0 END) + sum(CASE WHEN wm >= mt THEN 1 ELSE 0 END) AS BIGINT) AS firings,
       max(seq) AS last_seq
FROM ({STAMPED_SQL}) WHERE wm IS NULL OR wm < mt + INTERVAL 30 MINUTE GROUP BY ALL
"""

LATE_SHARE_BY_SOURCE_DAY_SQL = f"""
SELECT source, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(CASE WHEN wm >= mt THEN 1 END) AS late,
       count(CASE WHEN wm >= mt THEN 1 END) / count(*) AS late_share
FROM ({STAMPED_SQL}) GROUP BY ALL
"""

HOURLY_LATENESS_PROFILE_SQL = f"""
SELECT ws AS window_start,
       count(CASE WHEN wm IS NULL OR wm < mt THEN 1 END) AS on_time,
       count(CASE WHEN wm >= mt AND wm < mt + INTERVAL 30 MINUTE THEN 1 END) AS late_accepted,
       count(CASE WHEN wm >= mt + INTERVAL 30 MINUTE THEN 1 END) AS discarded
FROM ({STAMPED_SQL}) GROUP BY ALL
"""
