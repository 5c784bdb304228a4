"""Reports on the event inputs: lateness to plan for, lost messages, statements, late parts of sessions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.text import decode_utf8, plain_name
from eventide.functions.times import utc_date
from eventide.operators.joins import as_of_join
from eventide.operators.lateness import with_tumbling_window
from eventide.operators.scan import latest_of, prefix_aggregate
from eventide.operators.windows import ONE_MS, session_windows
from eventide.plans.ingest import PARSED_EVENT_LOG_SQL, parse_time_sql
from eventide.plans.lateness import STAMPED_SQL
from eventide.sources.eventlog import file_summaries
from eventide.sources.events import event_rows, read_table, stamped_events
from eventide.sources.sinks import write_outputs

HOUR = _dt.timedelta(hours=1)
SESSION_GAP = _dt.timedelta(minutes=10)
#: The counters of the counter topic run from 0 to one below this number, then start again.
COUNTER_CYCLE = 100


def lateness_to_allow(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector, the allowed lateness with which hourly windows keep 99%, 99.9% and all of its events.

    The events are first counted by the whole milliseconds that each needs,
    and a running count over these gives the shares.
    """
    rows = with_tumbling_window(stamped_events(read_table(spark, folder, "incoming_events")), "event_time", HOUR)
    behind = F.unix_micros("watermark") - F.unix_micros("max_ts")
    need = F.when(behind >= 0, F.floor(behind / 1000) + 1).otherwise(0).cast("bigint")
    counts = write_outputs("lateness-needed", counts=rows.groupBy("source", need.alias("need")).agg(
        F.count("*").alias("rows")))["counts"]
    kept = prefix_aggregate(counts, ["source"], "need", {"kept": ("sum", F.col("rows"))})
    shares = kept.join(counts.groupBy("source").agg(F.sum("rows").alias("events")), "source")
    return shares.groupBy("source", "events").agg(
        F.min(F.when(F.col("kept") * 100 >= F.col("events") * 99, F.col("need"))).alias("keep_99_ms"),
        F.min(F.when(F.col("kept") * 1000 >= F.col("events") * 999, F.col("need"))).alias("keep_99_9_ms"),
        F.max("need").alias("keep_all_ms"))


def counter_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the counter topic whose counter does not follow the one before it in their partition.

    Records whose value has no counter of one or two digits after its first
    comma are passed over.
    """
    records = read_table(spark, folder, "kafka_records").filter(F.col("topic") == "counter-ticks")
    digits = F.regexp_extract(decode_utf8("record_value"), r"\A[^,]*,([0-9]{1,2})\z", 1)
    counted = records.select("partition_id", "record_offset", F.when(digits != "", digits.cast("int")).alias("counter")).filter(
        F.col("counter").isNotNull())
    pairs = prefix_aggregate(counted, ["partition_id"], "record_offset", {
        "previous": ("max", latest_of(F.col("record_offset"), F.col("counter")))}, inclusive=False)
    previous, counter = F.col("previous.value"), F.col("counter")
    repeated = previous == counter
    return pairs.filter(counter != (previous + 1) % COUNTER_CYCLE).select(
        "partition_id", "record_offset", previous.alias("previous_counter"), "counter", repeated.alias("repeated"),
        F.when(repeated, 0).otherwise(F.pmod(counter - previous - 1, F.lit(COUNTER_CYCLE))).cast("int").alias("missing"))


def daily_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Events and their total per registered person and UTC day, each re-sent event counted once.

    Names match the directory apart from outer spaces, case and Unicode form.
    Of several entries with one name, the last updated takes the events.
    Events without an entry are written to a table of their own beside the
    statements.
    """
    events = event_rows(read_table(spark, folder, "incoming_events")).filter(F.col("event_time").isNotNull()).select(
        "source", "event_time", "person", "incoming").distinct()
    entry = F.struct("updated_at", "person_id", "person")
    entries = read_table(spark, folder, "person_directory").groupBy(plain_name("person").alias("name")).agg(
        F.max(entry).alias("entry")).filter(F.col("name") != "")
    known = events.select("person").distinct().withColumn("name", plain_name("person")).join(entries, "name").select("person", "entry")
    daily = events.groupBy("person", utc_date("event_time").alias("day")).agg(
        F.count("*").alias("events"), F.sum("incoming").alias("total"))
    statements = daily.join(known, "person").groupBy("entry.person_id", "entry.person", "day").agg(
        F.sum("events").alias("events"), F.sum("total").alias("total"))
    unknown = events.join(known, "person", "left_anti")
    return write_outputs("daily-statements", statements=statements, unknown=unknown)["statements"]


def sessions_with_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per person, with the number of events that came after the watermark had closed them.

    A session ends no sooner than one gap after any of its events.  So only
    events that are at least that far behind the watermark are looked up in
    the sessions.
    """
    table = read_table(spark, folder, "incoming_events")
    timed = event_rows(table).filter(F.col("event_time").isNotNull())
    closed = F.lit(SESSION_GAP - ONE_MS)
    tables = write_outputs(
        "session-lateness",
        sessions=session_windows(timed, "person", "event_time", SESSION_GAP, {"events": ("count", F.lit(1))}),
        behind=stamped_events(table).filter(F.col("watermark") >= F.col("event_time") + closed).select(
            "person", "event_time", "watermark"))
    sessions = tables["sessions"]
    found = as_of_join(tables["behind"], sessions.withColumn("event_time", F.col("session_start")),
                       "person", "event_time", order="session_start", out="session")
    late = found.filter(F.col("watermark") >= F.col("session.session_end") - F.lit(ONE_MS)).select(
        "person", "session.session_start", "session.session_end", F.lit(0).alias("events"), F.lit(1).alias("late"))
    return sessions.withColumn("late", F.lit(0)).unionByName(late).groupBy("person", "session_start", "session_end").agg(
        F.sum("events").alias("events"), F.sum("late").alias("late"))


LATENESS_TO_ALLOW_SQL = f"""
WITH needs AS (
  SELECT source, CASE WHEN wm >= mt THEN (epoch_us(wm) - epoch_us(mt)) // 1000 + 1 ELSE 0 END AS need FROM ({STAMPED_SQL})
)
SELECT source, count(*) AS events, list_sort(list(need))[(99 * count(*) + 99) // 100] AS keep_99_ms,
       list_sort(list(need))[(999 * count(*) + 999) // 1000] AS keep_99_9_ms, max(need) AS keep_all_ms
FROM needs GROUP BY source
"""

COUNTER_BREAKS_SQL = r"""
WITH counters AS (
  SELECT partition_id, record_offset, TRY_CAST(regexp_extract(CAST(record_value AS VARCHAR), '^[^,]*,([0-9]{1,2})$', 1) AS INT) AS counter
  FROM kafka_records WHERE topic = 'counter-ticks'
), pairs AS (
  SELECT *, lag(counter) OVER (PARTITION BY partition_id ORDER BY record_offset) AS previous_counter
  FROM counters WHERE counter IS NOT NULL
)
SELECT partition_id, record_offset, previous_counter, counter, counter = previous_counter AS repeated,
       CASE WHEN counter = previous_counter THEN 0 ELSE (counter - previous_counter + 99) % 100 END AS missing
FROM pairs WHERE counter <> (previous_counter + 1) % 100
"""

DAILY_STATEMENTS_SQL = """
WITH events AS (
  SELECT DISTINCT source, event_time, person, incoming FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL
), entries AS (
  SELECT person_id, person, nfc_normalize(lower(trim(person, ' ' || chr(9)))) AS name FROM person_directory
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, person_id DESC) = 1
)
SELECT d.person_id, d.person, CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       CAST(sum(e.incoming) AS BIGINT) AS total
FROM events e JOIN entries d ON nfc_normalize(lower(trim(e.person, ' ' || chr(9)))) = d.name AND d.name <> ''
GROUP BY ALL
"""

SESSIONS_WITH_LATE_EVENTS_SQL = f"""
WITH gaps AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY person ORDER BY event_time, seq) <= INTERVAL 10 MINUTE
                 THEN 0 ELSE 1 END AS opens FROM ({STAMPED_SQL})
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY person ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS session FROM gaps
), ends AS (
  SELECT *, min(event_time) OVER s AS session_start, max(event_time) OVER s + INTERVAL 10 MINUTE AS session_end
  FROM numbered WINDOW s AS (PARTITION BY person, session)
)
SELECT person, session_start, session_end, count(*) AS events,
       count(CASE WHEN wm >= session_end - INTERVAL 1 MILLISECOND THEN 1 END) AS late
FROM ends GROUP BY ALL
"""


def log_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-log file, how many lines are events, markers or of no use, and where the first bad one stands."""
    return file_summaries(read_table(spark, folder, "incoming_log"))


LOG_FILE_REPORT_SQL = f"""
WITH m AS (
  SELECT file_name, line_no, {parse_time_sql("split_part(substr(line, 11), ',', 1)")} AS moment
  FROM incoming_log WHERE starts_with(line, 'WATERMARK.')
), b AS (
  SELECT *, max(moment) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM m
), mm AS (
  SELECT file_name, count(moment) AS markers, count(*) - count(moment) AS bad_markers, count_if(moment < latest) AS backward_markers FROM b GROUP BY 1
), r AS (
  SELECT file_name, count_if(reason IS NULL) AS loaded, count(reason) AS failed, count_if(time_repaired) AS repaired,
         min(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_failed_line
  FROM ({PARSED_EVENT_LOG_SQL}) GROUP BY 1
), l AS (
  SELECT file_name, count(*) AS lines, count_if(NOT starts_with(line, 'WATERMARK.') AND strpos(line, ',') = 0) AS no_comma
  FROM incoming_log GROUP BY 1
)
SELECT file_name, lines, coalesce(markers, 0) AS markers, coalesce(backward_markers, 0) AS backward_markers,
       coalesce(bad_markers, 0) AS bad_markers, no_comma, coalesce(loaded, 0) AS loaded, coalesce(failed, 0) AS failed,
       coalesce(repaired, 0) AS repaired, first_failed_line
FROM l LEFT JOIN mm USING (file_name) LEFT JOIN r USING (file_name)
"""


def daily_top_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten persons with the highest income per region and day; equal totals share a place.

    The region comes from a person's latest directory entry.  Totals are
    formed first, so a busy person joins as one row a day, and Spark keeps
    ten places per region before it brings them together.
    """
    events = event_rows(read_table(spark, folder, "incoming_events")).filter(F.col("event_time").isNotNull() & F.col("person").isNotNull())
    totals = events.groupBy("person", utc_date("event_time").alias("day")).agg(F.sum("incoming").alias("total")).filter(F.col("total").isNotNull())
    entries = read_table(spark, folder, "person_directory")
    regions = entries.groupBy("person").agg(F.max_by("profile", F.struct("updated_at", "person_id")).alias("profile"))
    placed = totals.join(regions, "person", "left").select(F.col("profile.region").alias("region"), "day", "person", "total")
    place = F.rank().over(Window.partitionBy("region", "day").orderBy(F.col("total").desc()))
    return placed.withColumn("place", place).filter(F.col("place") <= 10).select("region", "day", "place", "person", "total")


DAILY_TOP_PERSONS_SQL = """
WITH t AS (
  SELECT person, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(incoming) AS BIGINT) AS total
  FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL AND person IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT person, profile.region AS region FROM person_directory
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY updated_at DESC, person_id DESC) = 1
)
SELECT region, day, rank() OVER (PARTITION BY region, day ORDER BY total DESC) AS place, person, total
FROM t LEFT JOIN d USING (person) WHERE total IS NOT NULL
QUALIFY place <= 10
"""


def grade_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each person held a grade, with the income received in each.

    A period starts where the grade changes and ends where the next one
    starts.  Both borders come from scans over time, and income is assigned
    by an as-of join, so a person with many grades or events is spread over many tasks.
    """
    grades, events = (event_rows(read_table(spark, folder, name)).filter(F.col("event_time").isNotNull() & F.col("person").isNotNull())
                      for name in ("grade_events", "incoming_events"))
    awarded = grades.groupBy("person", F.col("event_time").alias("valid_from")).agg(F.max_by("grade", "seq").alias("grade"))
    before = prefix_aggregate(awarded, ["person"], "valid_from", {
        "before": ("max", F.struct("valid_from", "grade"))}, inclusive=False)
    starts = before.filter(F.col("before").isNull() | ~F.col("before.grade").eqNullSafe(F.col("grade"))).drop("before")
    backwards = starts.withColumn("place", -F.unix_micros("valid_from"))
    periods = prefix_aggregate(backwards, ["person"], "place", {"valid_to": ("min", F.col("valid_from"))}, inclusive=False)
    held = as_of_join(events.select("person", "event_time", "incoming"), starts.select(
        "person", F.col("valid_from").alias("event_time"), F.lit(0).alias("seq")), "person", "event_time", order="seq", out="held")
    income = held.filter(F.col("held").isNotNull()).groupBy("person", F.col("held.event_time").alias("valid_from")).agg(
        F.count("*").alias("events"), F.sum("incoming").alias("total"))
    return periods.join(income, ["person", "valid_from"], "left").select(
        "person", "valid_from", "valid_to", "grade", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "total")


GRADE_PERIODS_SQL = """
WITH g AS (
  SELECT person, event_time AS moment, max_by(struct_pack(g := grade), seq).g AS grade
  FROM grade_events WHERE kind = 'event' AND event_time IS NOT NULL AND person IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT person, moment, grade FROM g
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY moment) = 1
       OR grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY person ORDER BY moment)
), p AS (
  SELECT person, moment AS valid_from, lead(moment) OVER (PARTITION BY person ORDER BY moment) AS valid_to, grade FROM s
)
SELECT p.person, valid_from, valid_to, grade, count(e.seq) AS events, CAST(sum(e.incoming) AS BIGINT) AS total
FROM p LEFT JOIN incoming_events e ON e.kind = 'event' AND e.person = p.person AND e.event_time >= valid_from
     AND (valid_to IS NULL OR e.event_time < valid_to)
GROUP BY ALL
"""
