"""Streaming jobs: the event tables replayed as streams in arrival order.

Each job starts a Structured Streaming query over a watched folder, feeds
the table into it chunk by chunk (see ``eventide.streaming.replay``), each
resuming from the checkpoint, and returns what the sink holds at the end.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.text import decode_utf8
from eventide.functions.times import parse_local_datetime_utc
from eventide.operators.joins import interval_join, window_join
from eventide.operators.lateness import DISCARDED, classify, lateness_class
from eventide.operators.windows import duration_text, max_ts_of, window_start_of
from eventide.sources.eventlog import parse_marked_lines
from eventide.sources.events import event_rows, read_table
from eventide.sources.kafka import encode_records, first_field
from eventide.sources.sinks import write_batch
from eventide.streaming import carried
from eventide.streaming.replay import replay, work_folder

HOUR = _dt.timedelta(hours=1)
LATENESS = _dt.timedelta(minutes=30)
SESSION_GAP = _dt.timedelta(minutes=10)
CHUNKS = 4
MARKER_COLUMNS = "seq bigint, source string, kind string, event_time timestamp"


def _sink(stream: DataFrame, folder: str, name: str, mode: str = "append"):
    return (stream.writeStream.format("parquet").outputMode(mode)
            .option("path", os.path.join(folder, name))
            .option("checkpointLocation", os.path.join(folder, f"{name}-checkpoint")))


def _each_batch(run: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame], DataStreamWriter]:
    """A stream writer that hands every micro-batch and its id to ``write``."""
    return lambda stream: stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(run, "checkpoint"))


def streamed_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running incoming sum per person, carried across micro-batches."""
    run = work_folder(spark, "running-totals")
    out = os.path.join(run, "out")
    totals = carried.CarriedRows(spark, os.path.join(run, "totals"), "person string, seq bigint, incoming bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(carried.running_totals(totals, batch, batch_id), out, batch_id)

    replay(spark, read_table(spark, folder, "incoming_events"), "seq", _each_batch(run, write), run, chunks=CHUNKS)
    return spark.read.parquet(out).select("seq", "person", "running_sum")


def streamed_count_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, each complete block of 100 events as it completes."""
    run = work_folder(spark, "count-blocks")
    out = os.path.join(run, "out")
    rest = carried.CarriedRows(spark, os.path.join(run, "rest"), "seq bigint, person string, event_time timestamp, incoming bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(carried.full_blocks(rest, batch, batch_id, 100), out, batch_id)

    replay(spark, read_table(spark, folder, "incoming_events"), "seq", _each_batch(run, write), run, chunks=CHUNKS)
    return spark.read.parquet(out).select("person", "fire_seq", "fire_event_time", "total")


def streamed_native_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals per person with Spark's own watermark (10 minutes delay).

    Windows are appended once the engine's watermark passes their end;
    which late rows count depends on micro-batch boundaries.
    """
    run = work_folder(spark, "native-windows")
    table = read_table(spark, folder, "incoming_events")

    def start(stream: DataFrame):
        events = stream.filter((F.col("kind") == "event") & F.col("event_time").isNotNull())
        agg = (events.withWatermark("event_time", "10 minutes")
               .groupBy("person", F.window("event_time", duration_text(HOUR)).alias("w"))
               .agg(F.count(F.lit(1)).alias("events"), F.sum("incoming").alias("total")))
        out = agg.select("person", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "events", "total")
        return _sink(out, run, "out")

    replay(spark, table, "seq", start, run, chunks=CHUNKS)
    return spark.read.parquet(os.path.join(run, "out"))


def streamed_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows arriving after their hourly window closed, routed to a late sink.

    Every micro-batch writes its late rows, and the partial window totals of
    the other rows, under its id.  At the end of the input the parts become
    one total per person and window in the second sink, ``window-totals``.
    """
    run = work_folder(spark, "late-rows")
    late_path, parts_path = os.path.join(run, "late"), os.path.join(run, "window-parts")
    markers = carried.CarriedRows(spark, os.path.join(run, "markers"), MARKER_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = carried.stamped(markers, batch, batch_id)
        start = window_start_of(F.col("event_time"), HOUR)
        late = lateness_class(F.col("watermark"), max_ts_of(start + F.lit(HOUR))) == DISCARDED
        timed = timed.withColumn("__late", late).persist()
        write_batch(timed.filter("__late").drop("__late", "watermark"), late_path, batch_id)
        parts = timed.filter(~F.col("__late")).groupBy("person", start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("events"), F.sum("incoming").alias("total"))
        write_batch(parts, parts_path, batch_id)
        timed.unpersist()

    replay(spark, read_table(spark, folder, "incoming_events"), "seq", _each_batch(run, write), run, chunks=CHUNKS)
    totals = spark.read.parquet(parts_path).groupBy("person", "window_start").agg(
        F.sum("events").alias("events"), F.sum("total").alias("total"))
    totals.write.mode("overwrite").parquet(os.path.join(run, "window-totals"))
    return spark.read.parquet(late_path).select("seq", "source", "event_time", "person", "incoming")


def streamed_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log files ingested as they arrive, each file exactly once.

    A file arrives whole, so each micro-batch parses its files with the
    batch parser and writes parsed rows and quarantined rows under its batch
    id (a retried batch overwrites its own output).
    """
    run = work_folder(spark, "log-ingest")
    # Files may arrive in any order, so a hash of the name deals them out.
    lines = read_table(spark, folder, "incoming_log").withColumn("__turn", F.pmod(F.xxhash64("file_name"), F.lit(CHUNKS)))
    out_path, bad_path = os.path.join(run, "events"), os.path.join(run, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_marked_lines(batch.drop("__turn")).persist()
        write_batch(parsed.filter(F.col("reason").isNull()), out_path, batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull()), bad_path, batch_id)
        parsed.unpersist()

    replay(spark, lines, "__turn", _each_batch(run, write), run, chunks=CHUNKS)
    cols = ["file_name", "line_no", "event_time", "time_repaired", "person", "incoming", "watermark", "reason"]
    return spark.read.parquet(out_path).select(*cols).unionByName(spark.read.parquet(bad_path).select(*cols))


def fanned_out_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One event stream delivered to a files sink and a topic sink.

    Each micro-batch is read once (persisted) and written to both sinks
    under its batch id, so a retried or replayed batch replaces its own
    output instead of adding rows.  Rows without an event time are not
    published.  Returns what both sinks hold, as (sink, seq).
    """
    run = work_folder(spark, "fanout")
    table = read_table(spark, folder, "incoming_events")
    files_path, topic_path = os.path.join(run, "files"), os.path.join(run, "topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.filter(F.col("kind") == "event").persist()
        write_batch(events, files_path, batch_id)
        records = encode_records(events.filter(F.col("event_time").isNotNull()), "person-incoming-out")
        write_batch(records, topic_path, batch_id)
        events.unpersist()

    replay(spark, table, "seq", _each_batch(run, write), run, chunks=CHUNKS)
    files = spark.read.parquet(files_path).select(F.lit("files").alias("sink"), "seq")
    topic = spark.read.parquet(topic_path).select(F.lit("topic").alias("sink"), "seq")
    return files.unionByName(topic)


def _collectors(table: DataFrame) -> int:
    """How many collectors deliver to a stream; the least watermark waits for all of them."""
    return table.select("source").distinct().count()


def streamed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per person with a gap of 10 minutes, however late their events come.

    A session is written once it is complete, when no collector can add to it
    on time; the end of the input completes the rest.  An event from behind
    the watermark is written as a session of its own, and readers see it
    merged with its neighbours.
    """
    run = work_folder(spark, "sessions")
    out = os.path.join(run, "out")
    table = read_table(spark, folder, "incoming_events")
    collectors, last = _collectors(table), 0
    markers = carried.CarriedRows(spark, os.path.join(run, "markers"), MARKER_COLUMNS)
    sessions = carried.CarriedRows(spark, os.path.join(run, "open"), carried.OPEN_SESSIONS)

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        timed = carried.stamped(markers, batch, batch_id)
        least = carried.least_watermark(markers, batch_id, collectors)
        carried.close_sessions(sessions, timed, batch_id, least, SESSION_GAP, out)
        last = batch_id

    replay(spark, table, "seq", _each_batch(run, write), run, chunks=CHUNKS)
    carried.close_sessions(sessions, event_rows(table.limit(0)), last + 1, None, SESSION_GAP, out)
    return carried.merged_sessions(spark.read.parquet(out), SESSION_GAP)


def _streamed_firings(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every firing of hourly windows per person, with 30 minutes of allowed lateness, as a stream wrote them."""
    run = work_folder(spark, name)
    out = os.path.join(run, "out")
    table = read_table(spark, folder, "incoming_events")
    collectors, last = _collectors(table), 0
    markers = carried.CarriedRows(spark, os.path.join(run, "markers"), MARKER_COLUMNS)
    windows = carried.CarriedRows(spark, os.path.join(run, "open"), carried.OPEN_WINDOWS)

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        rows = classify(carried.stamped(markers, batch, batch_id), "event_time", HOUR, LATENESS).filter(F.col("lateness") != DISCARDED)
        least = carried.least_watermark(markers, batch_id, collectors)
        carried.fire_windows(windows, rows, batch_id, least, LATENESS, out)
        last = batch_id

    replay(spark, table, "seq", _each_batch(run, write), run, chunks=CHUNKS)
    carried.fire_windows(windows, spark.createDataFrame([], carried.OPEN_WINDOWS), last + 1, None, LATENESS, out)
    return spark.read.parquet(out)


def streamed_refirings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals per person: a firing on time, then one for each late row within 30 minutes.

    Firings are written while the stream runs, and the state of a window goes
    with its grace period.
    """
    return _streamed_firings(spark, folder, "refirings").select("person", "window_start", "max_ts", "late_seq", "total")


def streamed_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """A table of hourly totals per person that every firing within 30 minutes of lateness updates.

    Each micro-batch adds its firings under its id, so one that runs again
    replaces them.  A reader sees the latest firing of each window.
    """
    fired = _streamed_firings(spark, folder, "results")
    latest = F.struct(F.col("late_seq").isNotNull(), "late_seq")
    return fired.groupBy("person", "window_start", "max_ts").agg(
        F.max_by("total", latest).alias("total"), F.count("*").alias("firings"), F.max("last_seq").alias("last_seq"))


def streamed_history(spark: SparkSession, folder: str) -> DataFrame:
    """A history table with each event once, however often and late it is sent again.

    Copies agree in source, time, person and amount.  A row without a time
    cannot be recognised again and is an event of its own.  Each micro-batch
    writes its events under its id, and a reader sees them merged.
    """
    run = work_folder(spark, "history")
    out, event = os.path.join(run, "out"), ["source", "event_time", "person", "incoming", "untimed"]

    def write(batch: DataFrame, batch_id: int) -> None:
        untimed = F.when(F.col("event_time").isNull(), F.col("seq")).alias("untimed")
        write_batch(event_rows(batch).groupBy(*event[:4], untimed).agg(
            F.min("seq").alias("seq"), F.count("*").alias("arrivals"), F.max("seq").alias("last_seq")), out, batch_id)

    replay(spark, read_table(spark, folder, "incoming_events"), "seq", _each_batch(run, write), run, chunks=CHUNKS)
    merged = spark.read.parquet(out).groupBy(*event).agg(
        F.min("seq").alias("seq"), F.sum("arrivals").alias("arrivals"), F.max("last_seq").alias("last_seq"))
    return merged.select("seq", "source", "event_time", "person", "incoming", "arrivals", "last_seq")


STREAMED_HISTORY_SQL = """
SELECT min(seq) AS seq, source, event_time, person, incoming, count(*) AS arrivals, max(seq) AS last_seq
FROM incoming_events WHERE kind = 'event'
GROUP BY source, event_time, person, incoming, CASE WHEN event_time IS NULL THEN seq END
"""

STREAMED_RUNNING_TOTALS_SQL = """
SELECT seq, person, CAST(sum(incoming) OVER (PARTITION BY person ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM incoming_events WHERE kind = 'event'
"""

STREAMED_COUNT_BLOCKS_SQL = """
SELECT person, seq AS fire_seq, event_time AS fire_event_time, total FROM (
  SELECT person, seq, event_time, row_number() OVER (PARTITION BY person ORDER BY seq) AS k,
         CAST(sum(incoming) OVER (PARTITION BY person ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM incoming_events WHERE kind = 'event'
) WHERE k % 100 = 0
"""

STREAMED_LATE_ROWS_SQL = """
SELECT seq, source, event_time, person, incoming FROM (
  SELECT *, max(CASE WHEN kind = 'watermark' THEN event_time END)
         OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM incoming_events
) WHERE kind = 'event' AND event_time IS NOT NULL
  AND wm >= make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND
"""

FANNED_OUT_DELIVERIES_SQL = """
SELECT 'files' AS sink, seq FROM incoming_events WHERE kind = 'event'
UNION ALL
SELECT 'topic' AS sink, seq FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL
"""


def streamed_broker_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records consumed continuously, stamped per partition.

    The time-repair clock and the watermark of each partition carry across
    micro-batches and restarts.
    """
    run = work_folder(spark, "broker-ingest")
    out = os.path.join(run, "out")
    clocks = carried.CarriedRows(
        spark, os.path.join(run, "clocks"), "topic string, partition_id int, record_offset bigint, record_value binary")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(carried.stamped_records(clocks, batch, batch_id), out, batch_id)

    replay(spark, read_table(spark, folder, "kafka_records"), "record_offset", _each_batch(run, write), run, chunks=CHUNKS)
    return spark.read.parquet(out).select(
        "topic", "partition_id", "record_offset", "value", "event_time", "time_repaired", "watermark")


LATEST_RECORDS = "topic string, partition_id int, record_key binary, record_offset bigint, record_value binary, record_time timestamp"


def streamed_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """A table of the latest record of each key in the broker topics, where a record without a value deletes its key.

    Every micro-batch writes a new version of the table from the one before
    it, and deleted keys are in it no more: records of a partition arrive in
    order, so no older one can follow.
    """
    run = work_folder(spark, "latest-records")
    table, last = carried.CarriedRows(spark, os.path.join(run, "table"), LATEST_RECORDS), 0
    key = ["topic", "partition_id", "record_key"]

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        rows = table.before(batch_id).unionByName(batch.filter(F.col("record_key").isNotNull()).select(*key, "record_offset", "record_value", "record_time"))
        latest = rows.groupBy(*key).agg(F.max_by(F.struct("record_offset", "record_value", "record_time"), "record_offset").alias("latest"))
        table.keep(latest.select(*key, "latest.*").filter(F.col("record_value").isNotNull()), batch_id)
        last = batch_id

    replay(spark, read_table(spark, folder, "kafka_records"), "record_offset", _each_batch(run, write), run, chunks=CHUNKS)
    return table.before(last + 1)


STREAMED_LATEST_RECORDS_SQL = """
SELECT topic, partition_id, record_key, record_offset, record_value, record_time FROM (
  SELECT * FROM kafka_records WHERE record_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, partition_id, record_key ORDER BY record_offset DESC) = 1
) WHERE record_value IS NOT NULL
"""


def round_trip_through_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Events published to a topic by one job and consumed by a second one.

    The publisher writes records in the broker layout, with event time as
    the record time and the source row's ``seq`` in a header, into a topic
    log folder; the consumer is a separate streaming query with its own
    checkpoint that reads the time back from the value's first field.
    """
    run = work_folder(spark, "round-trip")
    topic_log = os.path.join(run, "topic")
    events = read_table(spark, folder, "incoming_events")

    def publish(stream: DataFrame):
        timed = stream.filter((F.col("kind") == "event") & F.col("event_time").isNotNull())
        records = encode_records(timed, "person-incoming-out").select(
            "topic", F.col("record_key").alias("key"), F.col("record_value").alias("value"),
            F.col("record_time").alias("timestamp"),
            F.array(F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value")))
            .alias("headers"))
        return _sink(records, run, "topic")

    replay(spark, events, "seq", publish, run, chunks=CHUNKS)
    consumed = os.path.join(run, "consumed")

    log = spark.readStream.schema(spark.read.parquet(topic_log).schema).parquet(topic_log)
    value = decode_utf8("value")
    back = log.select(
        F.get(F.col("headers"), 0).value.cast("string").cast("long").alias("seq"),
        parse_local_datetime_utc(first_field(value)).alias("event_time_back"),
        value.alias("value"),
    )
    query = (back.writeStream.format("parquet").option("path", consumed)
             .option("checkpointLocation", os.path.join(run, "consumer-checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(consumed)


ROUND_TRIP_THROUGH_TOPIC_SQL = """
SELECT seq, make_timestamp(epoch_ms(event_time) * 1000) AS event_time_back,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || ',' || coalesce(person, '') || ','
         || coalesce(CAST(incoming AS VARCHAR), '') AS value
FROM incoming_events WHERE kind = 'event' AND event_time IS NOT NULL
"""


TEN_SECONDS = _dt.timedelta(seconds=10)
TWO_SECONDS = _dt.timedelta(seconds=2)


EARLIER_ROWS = "side string, person string, event_time timestamp, seq bigint, incoming bigint, grade string"


def _joined_streams(
    spark: SparkSession, folder: str, name: str, on_time: Column, until: Column, pairs_of: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Pairs of incoming and grade rows, each found when its later row arrives.

    Both tables arrive as one stream in ``seq`` order.  ``on_time`` selects
    the rows that their source's watermark lets in.  A micro-batch pairs its
    new rows with each other and with the earlier rows that it carries.  A
    row is carried until the other side's least watermark has passed
    ``until``, the latest watermark at which it can still find a partner.
    """
    run = work_folder(spark, name)
    out = os.path.join(run, "pairs")
    sides = {"incoming": "incoming_seq", "grade": "grade_seq"}
    markers = carried.CarriedRows(spark, os.path.join(run, "markers"), MARKER_COLUMNS)
    earlier = carried.CarriedRows(spark, os.path.join(run, "earlier"), EARLIER_ROWS)
    tables = {side: read_table(spark, folder, f"{side}_events").withColumn("source", F.concat(F.lit(f"{side} "), "source"))
              .withColumn("side", F.lit(side)) for side in sides}
    collectors = {side: _collectors(table) for side, table in tables.items()}

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = carried.stamped(markers, batch, batch_id).filter(on_time & F.col("person").isNotNull())
        rows = earlier.joined(rows.select("side", "person", "event_time", "seq", "incoming", "grade"), batch_id).persist()
        least = {side: carried.least_watermark(markers, batch_id, collectors[side], F.col("source").startswith(f"{side} ")) for side in sides}
        others = F.when(F.col("side") == "incoming", least["grade"]).otherwise(least["incoming"])
        earlier.keep(rows.filter(F.coalesce(until >= others, F.lit(True))).drop(carried.CARRIED), batch_id)

        def part(side: str) -> DataFrame:
            return rows.filter(F.col("side") == side).select(
                "person", "event_time", F.col("seq").alias(sides[side]), side, F.col(carried.CARRIED).alias(f"{side}_carried"))

        # Two carried rows were paired when the later one was new.
        both = F.col("incoming_carried") & F.col("grade_carried")
        pairs = pairs_of(part("incoming"), part("grade")).filter(~both).drop("incoming_carried", "grade_carried")
        write_batch(pairs, out, batch_id)
        rows.unpersist()

    replay(spark, tables["incoming"].unionByName(tables["grade"], allowMissingColumns=True), "seq", _each_batch(run, write), run, chunks=CHUNKS)
    return spark.read.parquet(out)


def streamed_window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Window join of the incoming and grade streams per person and 10 s.

    A row is dropped when its own marker watermark had already closed its window.
    """
    window_end = max_ts_of(window_start_of(F.col("event_time"), TEN_SECONDS) + F.lit(TEN_SECONDS))
    on_time = F.col("watermark").isNull() | (F.col("watermark") < window_end)
    pairs = _joined_streams(spark, folder, "window-join", on_time, window_end,
                            lambda left, right: window_join(left, right, "person", "event_time", TEN_SECONDS))
    return pairs.select("person", "max_ts", "incoming_seq", "grade_seq", "incoming", "grade")


def streamed_interval_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Interval join (±2 s) of the incoming and grade streams per person.

    A row is dropped when its time is behind its own side's marker watermark.
    Grades are the fewer rows, so they are the side that the join copies.
    """
    on_time = F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark"))
    pairs = _joined_streams(spark, folder, "interval-join", on_time, F.col("event_time") + F.lit(TWO_SECONDS),
                            lambda incoming, grades: interval_join(grades, incoming, "person", "event_time", -TWO_SECONDS, TWO_SECONDS))
    return pairs.select("person", "incoming_seq", "grade_seq", "incoming", "grade", "pair_time")


STREAMED_WINDOW_PAIRS_SQL = """
WITH s AS (
  SELECT *, 'i' AS side FROM (
    SELECT seq, person, event_time, incoming, NULL AS grade, max(CASE WHEN kind = 'watermark' THEN event_time END)
           OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm, kind
    FROM incoming_events) WHERE kind = 'event'
  UNION ALL
  SELECT *, 'g' FROM (
    SELECT seq, person, event_time, NULL, grade, max(CASE WHEN kind = 'watermark' THEN event_time END)
           OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm, kind
    FROM grade_events) WHERE kind = 'event'
), k AS (
  SELECT *, epoch_us(event_time) // 10000000 AS w FROM s
  WHERE event_time IS NOT NULL AND (wm IS NULL OR wm < make_timestamp((epoch_us(event_time) // 10000000) * 10000000 + 9999000))
)
SELECT l.person, make_timestamp(l.w * 10000000 + 9999000) AS max_ts, l.seq AS incoming_seq, r.seq AS grade_seq,
       l.incoming, r.grade
FROM k l JOIN k r ON l.side = 'i' AND r.side = 'g' AND l.person = r.person AND l.w = r.w
"""
