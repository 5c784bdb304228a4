"""Event-time window jobs over incoming events.

Input is the event rows with an event time, however late they arrived
(window contents do not depend on lateness here).  Keys are persons
compared exactly, NULL being one key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows as wn
from eventide.operators.aggregates import aggregate_windows, mean_of
from eventide.sources.events import event_rows, read_table

HOUR = _dt.timedelta(hours=1)
QUARTER = _dt.timedelta(minutes=15)
MINUTE = _dt.timedelta(minutes=1)
HALF_MINUTE = _dt.timedelta(seconds=30)
TEN_MINUTES = _dt.timedelta(minutes=10)


def timed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows of incoming_events that have an event time."""
    return event_rows(read_table(spark, folder, "incoming_events")).filter(F.col("event_time").isNotNull())


def count_and_total() -> dict:
    """Aggregates ``events`` (row count) and ``total`` (sum of incoming)."""
    return {"events": ("count", F.lit(1)), "total": ("sum", F.col("incoming"))}


def person_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming per person in fixed one-hour windows."""
    out = wn.window_aggregate(timed_events(spark, folder), "person", "event_time", HOUR, count_and_total())
    return out.select("person", "window_start", "window_end", "max_ts", "events", "total")


def person_sliding_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming per person in one-hour windows starting every 15 minutes."""
    out = wn.window_aggregate(timed_events(spark, folder), "person", "event_time", HOUR, count_and_total(), slide=QUARTER)
    return out.select("person", "window_start", "window_end", "events", "total")


def person_session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, sessions split by more than 10 minutes of inactivity."""
    return wn.session_windows(timed_events(spark, folder), "person", "event_time", TEN_MINUTES, count_and_total())


def arrival() -> Column:
    """The place of a row in the order of arrival; one without a ``seq`` comes first."""
    return F.coalesce(F.col("seq"), F.lit(-(1 << 63)))


def first_arrival() -> dict:
    """Aggregate ``__first``: the place of the earliest arrival."""
    return {"__first": ("min", arrival())}


def with_first_person(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Replace ``__first`` by ``first_person``, the person of the row that arrived first.

    The first two columns say where a window starts and ends.  Persons are
    looked up afterwards because an aggregate that carries texts has to sort
    all rows, and one of numbers does not.  Windows over all persons are at
    least a fixed time apart, so there are few of them however many events
    they hold, and they go to every task.
    """
    start, end, *_ = windows.columns
    rows = events.select(arrival().alias("__arrival"), F.col("event_time").alias("__time"), F.col("person").alias("__person"))
    inside = (F.col("__time") >= F.col(start)) & (F.col("__time") < F.col(end))
    found = rows.join(F.broadcast(windows), (F.col("__arrival") == F.col("__first")) & inside)
    return found.groupBy(*windows.columns).agg(F.min(F.struct("__person")).alias("__found")).select(
        *[c for c in windows.columns if c != "__first"], F.col("__found.__person").alias("first_person"))


def _all_windows(df: DataFrame, size: _dt.timedelta, slide: _dt.timedelta | None) -> DataFrame:
    out = wn.window_aggregate(df, None, "event_time", size, {**count_and_total(), **first_arrival()}, slide=slide)
    return with_first_person(out.drop("max_ts"), df)


def all_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming over all persons per one-minute window, with the first arrival's person."""
    return _all_windows(timed_events(spark, folder), MINUTE, None)


def all_sliding_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming over all persons in one-minute windows sliding every 30 seconds."""
    return _all_windows(timed_events(spark, folder), MINUTE, HALF_MINUTE)


def all_session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over all events, split where event time pauses over a minute."""
    events = timed_events(spark, folder)
    return with_first_person(wn.session_windows(events, None, "event_time", MINUTE, {**count_and_total(), **first_arrival()}), events)


def person_hourly_min(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest incoming per person and hour."""
    out = wn.window_aggregate(timed_events(spark, folder), "person", "event_time", HOUR,
                              {"min_incoming": ("min", F.col("incoming"))})
    return out.select("person", "window_start", "max_ts", "min_incoming")


def person_hourly_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's hour folded with addition (NULL operands skipped)."""
    out = wn.window_aggregate(timed_events(spark, folder), "person", "event_time", HOUR,
                              {"folded": ("sum", F.col("incoming"))})
    return out.select("person", "window_start", "max_ts", "folded")


def person_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incoming per person and hour, by a user aggregate."""
    out = aggregate_windows(timed_events(spark, folder), "person", "event_time", HOUR, mean_of(F.col("incoming")), "mean")
    return out.select("person", "window_start", "max_ts", "mean")


def person_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A window function of key, window and rows: count, total, latest arrival.

    The function is mergeable, so it runs as a partial aggregate instead of
    holding each window's rows in one task.
    """
    out = wn.window_aggregate(timed_events(spark, folder), "person", "event_time", HOUR,
                              {**count_and_total(), "last_seq": ("max", F.col("seq"))})
    return out.select("person", "window_start", "window_end", "events", "total", "last_seq")


def person_hourly_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest incoming per person and hour; no rows for a NULL or empty person."""
    ev = timed_events(spark, folder).filter(F.col("person").isNotNull() & (F.col("person") != ""))
    out = wn.window_aggregate(ev, "person", "event_time", HOUR, {"max_incoming": ("max", F.col("incoming"))})
    return out.select("person", "window_start", "max_ts", "max_incoming")


def person_hourly_max_with_start(spark: SparkSession, folder: str) -> DataFrame:
    """Largest incoming per person and hour, with the window start in epoch ms."""
    out = wn.window_aggregate(timed_events(spark, folder), "person", "event_time", HOUR,
                              {"max_incoming": ("max", F.col("incoming"))})
    return out.select(F.unix_millis("window_start").alias("start_ms"), "person", "max_incoming")


def kept_and_total() -> dict:
    """Aggregates ``kept`` (row count) and ``total`` (sum of incoming)."""
    return {"kept": ("count", F.lit(1)), "total": ("sum", F.col("incoming"))}


def person_hourly_last_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and hour, the total of only the last 10 arrivals."""
    return wn.evict_count(timed_events(spark, folder), "person", "event_time", HOUR, 10, kept_and_total())


def person_hourly_last_ten_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and hour, the total of rows within 10 minutes of the newest."""
    return wn.evict_time(timed_events(spark, folder), "person", "event_time", HOUR, TEN_MINUTES, kept_and_total())


# ------------------------------------------------------------------ reference SQL

_TIMED = "(SELECT * FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL)"
_HOUR_US = 3_600_000_000


def _start(us: int) -> str:
    return f"make_timestamp(epoch_us(event_time) // {us} * {us})"


PERSON_HOURLY_TOTALS_SQL = f"""
SELECT person, {_start(_HOUR_US)} AS window_start, {_start(_HOUR_US)} + INTERVAL 1 HOUR AS window_end,
       {_start(_HOUR_US)} + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS max_ts,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total
FROM {_TIMED} GROUP BY ALL
"""

PERSON_SLIDING_HOURLY_TOTALS_SQL = f"""
SELECT person, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total
FROM (
  SELECT person, incoming,
         make_timestamp(epoch_us(event_time) // 900000000 * 900000000 - k * 900000000) AS window_start
  FROM {_TIMED}, range(4) r(k)
) GROUP BY ALL
"""


def _session_sql(keys: str, gap_us: int, extra: str = "") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    key_sel = f"{keys}, " if keys else ""
    return f"""
SELECT {key_sel}min(event_time) AS session_start, max(event_time) + to_microseconds({gap_us}) AS session_end,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total{extra}
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > {gap_us} THEN 1 ELSE 0 END)
           OVER ({part} ORDER BY event_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM (SELECT *, lag(event_time) OVER ({part} ORDER BY event_time, seq) AS prev FROM {_TIMED})
) GROUP BY {key_sel}sid
"""


PERSON_SESSION_TOTALS_SQL = _session_sql("person", 600_000_000)

ALL_SESSION_TOTALS_SQL = _session_sql("", 60_000_000, ", min({'s': seq, 'p': person}).p AS first_person")

ALL_MINUTE_TOTALS_SQL = f"""
SELECT {_start(60_000_000)} AS window_start, {_start(60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total, min({{'s': seq, 'p': person}}).p AS first_person
FROM {_TIMED} GROUP BY ALL
"""

ALL_SLIDING_MINUTE_TOTALS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total, min({{'s': seq, 'p': person}}).p AS first_person
FROM (
  SELECT person, incoming, seq,
         make_timestamp(epoch_us(event_time) // 30000000 * 30000000 - k * 30000000) AS window_start
  FROM {_TIMED}, range(2) r(k)
) GROUP BY ALL
"""

_MAX_TS = f"{_start(_HOUR_US)} + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND"

PERSON_HOURLY_MIN_SQL = f"""
SELECT person, {_start(_HOUR_US)} AS window_start, {_MAX_TS} AS max_ts, min(incoming) AS min_incoming
FROM {_TIMED} GROUP BY ALL
"""

PERSON_HOURLY_FOLD_SQL = f"""
SELECT person, {_start(_HOUR_US)} AS window_start, {_MAX_TS} AS max_ts, CAST(sum(incoming) AS BIGINT) AS folded
FROM {_TIMED} GROUP BY ALL
"""

PERSON_HOURLY_MEAN_SQL = f"""
SELECT person, {_start(_HOUR_US)} AS window_start, {_MAX_TS} AS max_ts, avg(incoming) AS mean
FROM {_TIMED} GROUP BY ALL
"""

PERSON_HOURLY_SUMMARY_SQL = f"""
SELECT person, {_start(_HOUR_US)} AS window_start, {_start(_HOUR_US)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, CAST(sum(incoming) AS BIGINT) AS total, max(seq) AS last_seq
FROM {_TIMED} GROUP BY ALL
"""

PERSON_HOURLY_MAX_SQL = f"""
SELECT person, {_start(_HOUR_US)} AS window_start, {_MAX_TS} AS max_ts, max(incoming) AS max_incoming
FROM {_TIMED} WHERE person IS NOT NULL AND person <> '' GROUP BY ALL
"""

PERSON_HOURLY_MAX_WITH_START_SQL = f"""
SELECT epoch_us(event_time) // {_HOUR_US} * {_HOUR_US // 1000} AS start_ms, person, max(incoming) AS max_incoming
FROM {_TIMED} GROUP BY ALL
"""

PERSON_HOURLY_LAST_TEN_SQL = f"""
SELECT person, window_start, window_start + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS max_ts,
       count(*) AS kept, CAST(sum(incoming) AS BIGINT) AS total
FROM (
  SELECT person, incoming, {_start(_HOUR_US)} AS window_start,
         row_number() OVER (PARTITION BY person, {_start(_HOUR_US)} ORDER BY seq DESC) AS rn
  FROM {_TIMED}
) WHERE rn <= 10 GROUP BY ALL
"""

PERSON_HOURLY_LAST_TEN_MINUTES_SQL = f"""
SELECT person, window_start, window_start + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS max_ts,
       count(*) AS kept, CAST(sum(incoming) AS BIGINT) AS total
FROM (
  SELECT person, incoming, event_time, {_start(_HOUR_US)} AS window_start,
         max(event_time) OVER (PARTITION BY person, {_start(_HOUR_US)}) AS newest
  FROM {_TIMED}
) WHERE event_time > newest - INTERVAL 10 MINUTE GROUP BY ALL
"""
