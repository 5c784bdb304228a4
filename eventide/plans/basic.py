"""Row-level and table jobs over the event tables, sentences and word counts.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over tables registered under their names; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.times import epoch_millis, from_epoch_millis
from eventide.operators import transforms as tr
from eventide.operators.watermarks import with_marker_watermark
from eventide.sources.csv_table import register_csv_table, scan_filter
from eventide.sources.events import event_rows, read_table
from eventide.sources.kafka import encode_records
from eventide.sources.sinks import write_outputs
from eventide.streaming.replay import work_folder

PUBLISH_TOPIC = "person-incoming-out"


def incoming_doubled_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's incoming amount doubled, written as decimal text."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return tr.map_columns(ev, {"doubled": tr.double_as_text(F.col("incoming"))})


DOUBLED_AS_TEXT_SQL = """
SELECT seq, CAST(2 * incoming AS VARCHAR) AS doubled
FROM incoming_events WHERE kind = 'event'
"""


def sentence_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence split on single spaces into positioned words."""
    s = read_table(spark, folder, "sentences")
    return tr.flat_map_words(s, "body", keep=["sentence_id"])


SENTENCE_WORDS_SQL = """
SELECT sentence_id, CAST(row_number() OVER (PARTITION BY sentence_id ORDER BY i) - 1 AS INTEGER) AS position, word
FROM (
  SELECT sentence_id, unnest(string_split(body, ' ')) AS word,
         generate_subscripts(string_split(body, ' '), 1) AS i
  FROM sentences WHERE body IS NOT NULL
) WHERE word <> ''
"""


def even_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose incoming amount is even."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return tr.keep_even(ev, "incoming").select("seq", "source", "event_time", "person", "incoming")


EVEN_INCOMING_SQL = """
SELECT seq, source, event_time, person, incoming FROM incoming_events
WHERE kind = 'event' AND incoming % 2 = 0
"""


def incoming_then_person(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields picked by position (1, 0), with arrival order and time."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return tr.project_by_position(ev, ["person", "incoming"], [1, 0])


INCOMING_THEN_PERSON_SQL = """
SELECT incoming, person, seq, event_time FROM incoming_events WHERE kind = 'event'
"""

SELECTED_PERSON = "Tavrin"


def split_by_person(ev: DataFrame) -> DataFrame:
    """The split stream: every event row labelled with its exact person."""
    return tr.split_labels(ev, tr.label_of(F.col("person")))


def selected_person_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One output per person, and of these the events of ``Tavrin``."""
    ev = event_rows(read_table(spark, folder, "incoming_events")).select("seq", "event_time", "person", "incoming")
    path = work_folder(spark, "events-by-person")
    tr.write_by_label(split_by_person(ev), path)
    return tr.read_label(spark, path, SELECTED_PERSON)


SELECTED_PERSON_SQL = """
SELECT seq, event_time, person, incoming FROM incoming_events
WHERE kind = 'event' AND person = 'Tavrin'
"""


def events_with_time_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's payload with its own event time in epoch milliseconds."""
    ev = event_rows(read_table(spark, folder, "incoming_events"))
    return tr.with_event_time_millis(ev).select("seq", "person", "incoming", "event_time_ms")


EVENTS_WITH_TIME_MILLIS_SQL = """
SELECT seq, person, incoming, CAST(floor(epoch_us(event_time) / 1000) AS BIGINT) AS event_time_ms
FROM incoming_events WHERE kind = 'event'
"""


def record_time_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Broker record times to epoch milliseconds and back."""
    k = read_table(spark, folder, "kafka_records")
    ms = epoch_millis("record_time")
    return k.select("topic", "partition_id", "record_offset", ms.alias("time_ms"), from_epoch_millis(ms).alias("time_back"))


RECORD_TIME_MILLIS_SQL = """
SELECT topic, partition_id, record_offset,
       CAST(floor(epoch_us(record_time) / 1000) AS BIGINT) AS time_ms,
       make_timestamp(CAST(floor(epoch_us(record_time) / 1000) AS BIGINT) * 1000) AS time_back
FROM kafka_records
"""


def _common(df: DataFrame, origin: str) -> DataFrame:
    return event_rows(df).select(F.lit(origin).alias("origin"), "seq", "source", "event_time", "person")


def union_of_event_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of incoming and grade events on their common columns."""
    return tr.union_all(
        _common(read_table(spark, folder, "incoming_events"), "incoming"),
        _common(read_table(spark, folder, "grade_events"), "grade"),
    )


UNION_OF_EVENT_STREAMS_SQL = """
SELECT 'incoming' AS origin, seq, source, event_time, person FROM incoming_events WHERE kind = 'event'
UNION ALL
SELECT 'grade' AS origin, seq, source, event_time, person FROM grade_events WHERE kind = 'event'
"""


def connected_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and grade events mapped to ``person,value`` text and merged."""
    inc = event_rows(read_table(spark, folder, "incoming_events"))
    gr = event_rows(read_table(spark, folder, "grade_events"))
    return tr.connect_map(
        inc,
        gr,
        lambda d: d.select(F.lit("incoming").alias("origin"), "seq", tr.as_text(F.col("person"), F.col("incoming")).alias("text")),
        lambda d: d.select(F.lit("grade").alias("origin"), "seq", tr.as_text(F.col("person"), F.col("grade")).alias("text")),
    )


CONNECTED_AS_TEXT_SQL = """
SELECT 'incoming' AS origin, seq, coalesce(person, '') || ',' || coalesce(CAST(incoming AS VARCHAR), '') AS text
FROM incoming_events WHERE kind = 'event'
UNION ALL
SELECT 'grade' AS origin, seq, coalesce(person, '') || ',' || coalesce(grade, '') AS text
FROM grade_events WHERE kind = 'event'
"""

TABLE_SCHEMA = T.StructType([T.StructField("person", T.StringType()), T.StructField("incoming", T.LongType())])


def table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The event stream viewed as a named table and emitted as typed rows.

    ``toDF`` names the payload columns, the view registers them, and
    ``to(schema)`` emits exactly the declared columns: event time, arrival
    order and watermark are not passed on.
    """
    ev = event_rows(read_table(spark, folder, "incoming_events")).select("person", "incoming")
    ev.toDF("person", "incoming").createOrReplaceTempView("person_incoming_events")
    return spark.table("person_incoming_events").to(TABLE_SCHEMA)


TABLE_ROUND_TRIP_SQL = """
SELECT person, incoming FROM incoming_events WHERE kind = 'event'
"""


def words_with_frequency_two(spark: SparkSession, folder: str) -> DataFrame:
    """Words whose total reported frequency is exactly 2."""
    wc = read_table(spark, folder, "word_counts")
    return wc.groupBy("word").agg(F.sum("frequency").alias("frequency")).filter(F.col("frequency") == 2)


WORDS_WITH_FREQUENCY_TWO_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_counts GROUP BY word HAVING sum(frequency) = 2
"""


def sentence_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact word occurs over all sentences."""
    words = sentence_words(spark, folder)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


SENTENCE_WORD_COUNTS_SQL = """
SELECT word, count(*) AS frequency FROM (
  SELECT unnest(string_split(body, ' ')) AS word FROM sentences WHERE body IS NOT NULL
) WHERE word <> '' GROUP BY word
"""

# The declared schema of the person-incoming CSV table.
PERSON_INCOMING_FIELDS = [("Timestamp", "string"), ("Person", "string"), ("Incoming", "int")]


def csv_scan_without_person(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log lines as a typed CSV table, scanned by name and filtered.

    Marker lines are comments; the scan keeps persons other than ``Tavrin``
    (exact comparison).
    """
    lines = read_table(spark, folder, "incoming_log")
    register_csv_table(spark, "person_incoming_csv", lines, PERSON_INCOMING_FIELDS, comment_prefix="WATERMARK")
    return scan_filter(spark, "person_incoming_csv", "Person <> 'Tavrin'")


CSV_SCAN_WITHOUT_PERSON_SQL = r"""
WITH parts AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM incoming_log
  WHERE line <> '' AND NOT starts_with(line, 'WATERMARK')
), typed AS (
  SELECT file_name, line_no, f[1] AS "Timestamp", f[2] AS "Person", f[3] AS inc
  FROM parts WHERE len(f) = 3
)
SELECT file_name, line_no, "Timestamp", "Person",
       CASE WHEN inc = '' THEN NULL ELSE TRY_CAST(inc AS INTEGER) END AS "Incoming"
FROM typed
WHERE (inc = '' OR (regexp_matches(inc, '^[+-]?[0-9]+$') AND TRY_CAST(inc AS INTEGER) IS NOT NULL))
  AND "Person" <> 'Tavrin'
"""


def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """An audit record per event: label, time, watermark in force, payload.

    The watermark is NULL when the event has no time.  The payload is a
    JSON object of the event's person and incoming.
    """
    raw = read_table(spark, folder, "incoming_events")
    ev = event_rows(with_marker_watermark(raw))
    records = ev.select(
        F.lit("incoming").alias("label"),
        "seq",
        "event_time",
        F.when(F.col("event_time").isNotNull(), F.col("watermark")).alias("watermark"),
        F.to_json(F.struct("person", "incoming"), {"ignoreNullFields": "false"}).alias("value"),
    )
    return write_outputs("audit", records=records)["records"]


AUDIT_RECORDS_SQL = """
SELECT 'incoming' AS label, seq, event_time,
       CASE WHEN event_time IS NOT NULL THEN wm END AS watermark,
       CAST(json_object('person', person, 'incoming', incoming) AS VARCHAR) AS value
FROM (
  SELECT *, max(CASE WHEN kind = 'watermark' THEN event_time END)
         OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM incoming_events
) WHERE kind = 'event'
"""


def published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Timed events encoded as broker records keyed by person."""
    ev = event_rows(read_table(spark, folder, "incoming_events")).filter(F.col("event_time").isNotNull())
    return encode_records(ev, PUBLISH_TOPIC)


PUBLISHED_RECORDS_SQL = """
SELECT seq, 'person-incoming-out' AS topic, encode(person) AS record_key,
       encode(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || ',' || coalesce(person, '') || ','
              || coalesce(CAST(incoming AS VARCHAR), '')) AS record_value,
       event_time AS record_time
FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL
"""
