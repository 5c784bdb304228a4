"""Jobs that take their rule as a function: announcements, outliers and matching.

Each rule depends on the rows before the one at hand, so it cannot be split
into partial results.  It sees the rows of its group one by one, in order.
"""

from __future__ import annotations

import datetime as _dt
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered_groups import LEFT, GroupFunction, announce, cogroup_apply, window_apply
from eventide.sources.events import event_rows, read_table

HOUR = _dt.timedelta(hours=1)
DAY = _dt.timedelta(days=1)


def _timed(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return event_rows(read_table(spark, folder, name)).filter(F.col("event_time").isNotNull()).select(
        "seq", "person", "event_time", *columns)


def an_hour_later(last: Any, row: Any) -> bool:
    """Whether ``row`` lies an hour or more after the last announced one."""
    return row.event_time - last.event_time >= HOUR


def announced_events(spark: SparkSession, folder: str, rule: Callable[[Any, Any], bool] = an_hour_later) -> DataFrame:
    """Events worth a notification: after each, its person is left alone until ``rule`` allows the next.

    ``held_back`` counts the events in between.
    """
    return announce(_timed(spark, folder, "incoming_events", "incoming"), "person", rule)


def far_above_median(times: int) -> GroupFunction:
    """Finds rows whose ``incoming`` is over ``times`` the lower median, reading them in ascending order.

    The median so far never falls, so a row that it rules out stays ruled out.
    """

    def outliers(key: tuple, rows: Iterator[Any]) -> Iterator[tuple]:
        values, high = array("q"), deque()
        for row in rows:
            if row.incoming is None:
                continue
            values.append(row.incoming)
            high.append(row)
            limit = times * values[(len(values) - 1) // 2]
            while high and high[0].incoming <= limit:
                high.popleft()
        median = values[(len(values) - 1) // 2] if values else 0
        if median > 0:
            for row in high:
                yield row.seq, row.person, row.event_time.date(), row.event_time, row.incoming, median

    return outliers


def daily_outliers(spark: SparkSession, folder: str, rule: GroupFunction = far_above_median(50)) -> DataFrame:
    """Events whose amount is far above their person's median of the day."""
    return window_apply(
        _timed(spark, folder, "incoming_events", "incoming"), "person", "event_time", DAY, rule,
        "seq bigint, person string, day date, event_time timestamp, incoming bigint, median bigint", order="incoming")


DAILY_OUTLIERS_SQL = """
WITH ranked AS (
  SELECT seq, person, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, event_time, incoming,
         row_number() OVER (PARTITION BY person, CAST(event_time AT TIME ZONE 'UTC' AS DATE) ORDER BY incoming, seq) AS place,
         count(*) OVER (PARTITION BY person, CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS n
  FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL AND incoming IS NOT NULL
)
SELECT r.seq, r.person, r.day, r.event_time, r.incoming, m.incoming AS median
FROM ranked r JOIN ranked m ON r.person IS NOT DISTINCT FROM m.person AND r.day = m.day AND m.place = (m.n + 1) // 2
WHERE m.incoming > 0 AND r.incoming > 50 * m.incoming
"""


def next_free_grade(key: tuple, rows: Iterator[Any]) -> Iterator[tuple]:
    """Give each incoming event the first grade at or after it that no earlier event has taken.

    As both sides come in order of time, a grade belongs to the event that
    has waited longest.  Without a person nothing matches.
    """
    person, start = key
    day, waiting = start.date(), deque()
    for row in rows:
        if row.side == LEFT and person is not None:
            waiting.append(row)
        elif row.side == LEFT:
            yield person, day, row.seq, row.incoming, None, None, None
        elif waiting:
            first = waiting.popleft()
            wait = (row.event_time - first.event_time) // _dt.timedelta(milliseconds=1)
            yield person, day, first.seq, first.incoming, row.seq, row.grade, wait
        else:
            yield person, day, None, None, row.seq, row.grade, None
    for row in waiting:
        yield person, day, row.seq, row.incoming, None, None, None


def incoming_matched_with_grades(spark: SparkSession, folder: str, rule: GroupFunction = next_free_grade) -> DataFrame:
    """Incoming and grade events of a person and day, matched one to one, with what stays unmatched.

    Grades that were delivered twice count once.
    """
    return cogroup_apply(
        _timed(spark, folder, "incoming_events", "incoming"), _timed(spark, folder, "grade_events", "grade").distinct(),
        "person", "event_time", DAY, rule,
        "person string, day date, incoming_seq bigint, incoming bigint, grade_seq bigint, grade string, wait_ms bigint")
