"""Joins of incoming events with grade events of the same person."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins as jn
from eventide.sources.events import event_rows, read_table, stamped_events

TEN_SECONDS = _dt.timedelta(seconds=10)
TWO_SECONDS = _dt.timedelta(seconds=2)


def _sides(spark: SparkSession, folder: str, drop_late: bool = False) -> tuple[DataFrame, DataFrame]:
    inc = read_table(spark, folder, "incoming_events")
    gr = read_table(spark, folder, "grade_events")
    if drop_late:
        inc, gr = stamped_events(inc), stamped_events(gr)
        inc = inc.filter(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
        gr = gr.filter(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
    else:
        inc = event_rows(inc).filter(F.col("event_time").isNotNull())
        gr = event_rows(gr).filter(F.col("event_time").isNotNull())
    left = inc.select("person", "event_time", F.col("seq").alias("incoming_seq"), "incoming")
    right = gr.select("person", "event_time", F.col("seq").alias("grade_seq"), "grade")
    return left, right


def person_window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and grade events of one person in one 10-second window."""
    left, right = _sides(spark, folder)
    pairs = jn.window_join(left, right, "person", "event_time", TEN_SECONDS)
    return pairs.select("person", "max_ts", "incoming_seq", "grade_seq", "incoming", "grade")


def person_interval_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and grade events of one person within 2 seconds, late rows dropped."""
    left, right = _sides(spark, folder, drop_late=True)
    pairs = jn.interval_join(left, right, "person", "event_time", -TWO_SECONDS, TWO_SECONDS)
    return pairs.select("person", "incoming_seq", "grade_seq", "incoming", "grade", "pair_time")


def incoming_with_last_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming event with the last-arrived grade of its person and window."""
    left, right = _sides(spark, folder)
    right = right.withColumnRenamed("grade_seq", "seq")
    out = jn.cogroup_latest(left, right, "person", "event_time", TEN_SECONDS, "grade")
    return out.select("incoming_seq", "person", "max_ts", "incoming", "grade")


def grade_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming event with the grade that its person held at that moment, however old."""
    left, right = _sides(spark, folder)
    out = jn.as_of_join(left, right.filter(F.col("person").isNotNull()), "person", "event_time", order="grade_seq", out="held")
    return out.select("incoming_seq", "person", "event_time", "incoming", "held.grade", F.col("held.event_time").alias("grade_time"))


_SIDES_SQL = """
inc AS (SELECT person, event_time, seq AS incoming_seq, incoming FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL),
gr AS (SELECT person, event_time, seq AS grade_seq, grade FROM grade_events WHERE kind = 'event' AND event_time IS NOT NULL)
"""

PERSON_WINDOW_PAIRS_SQL = f"""
WITH {_SIDES_SQL}
SELECT inc.person, make_timestamp(epoch_us(inc.event_time) // 10000000 * 10000000 + 9999000) AS max_ts,
       incoming_seq, grade_seq, incoming, grade
FROM inc JOIN gr ON inc.person = gr.person
 AND epoch_us(inc.event_time) // 10000000 = epoch_us(gr.event_time) // 10000000
"""


def _stamped_sql(table: str) -> str:
    return f"""(SELECT * FROM (
  SELECT *, max(CASE WHEN kind = 'watermark' THEN event_time END)
         OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM {table}) WHERE kind = 'event' AND event_time IS NOT NULL AND (wm IS NULL OR event_time >= wm))"""


PERSON_INTERVAL_PAIRS_SQL = f"""
SELECT l.person, l.seq AS incoming_seq, r.seq AS grade_seq, l.incoming, r.grade,
       greatest(l.event_time, r.event_time) AS pair_time
FROM {_stamped_sql('incoming_events')} l JOIN {_stamped_sql('grade_events')} r
  ON l.person = r.person
 AND r.event_time >= l.event_time - INTERVAL 2 SECOND AND r.event_time <= l.event_time + INTERVAL 2 SECOND
"""

INCOMING_WITH_LAST_GRADE_SQL = f"""
WITH {_SIDES_SQL},
last AS (
  SELECT person, epoch_us(event_time) // 10000000 AS w, arg_max(grade, grade_seq) AS grade
  FROM gr WHERE person IS NOT NULL GROUP BY ALL
)
SELECT incoming_seq, inc.person, make_timestamp(epoch_us(inc.event_time) // 10000000 * 10000000 + 9999000) AS max_ts,
       incoming, last.grade
FROM inc LEFT JOIN last ON inc.person = last.person AND epoch_us(inc.event_time) // 10000000 = last.w
"""

GRADE_IN_FORCE_SQL = f"""
WITH {_SIDES_SQL}
SELECT i.incoming_seq, i.person, i.event_time, i.incoming, g.grade, g.event_time AS grade_time
FROM inc i LEFT JOIN gr g ON g.person = i.person AND g.event_time <= i.event_time
QUALIFY row_number() OVER (PARTITION BY i.incoming_seq ORDER BY g.event_time DESC NULLS LAST, g.grade_seq DESC) = 1
"""
