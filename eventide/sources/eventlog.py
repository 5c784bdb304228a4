"""Marked CSV event logs: ``<time>,<payload>`` lines and watermark markers.

Each log file is one source, read in line order.  A line starting with
``WATERMARK.`` is a marker; the text after the prefix (up to a comma, if
any), when it is a valid time, raises the file's watermark for the lines
after it.  Every other line's first comma-separated field is its event
time.  An unparsable time is repaired from a clock: the previous non-marker
line's time + 1 ms, starting from a given instant.  A line with no comma
moves the clock but gives no row.  The payload is split into a person (kept
exactly) and an incoming amount (a strict 32-bit integer).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.numbers import parse_integer
from eventide.functions.times import EPOCH_START, parse_local_datetime_utc
from eventide.operators.scan import Buckets, prefix_aggregate
from eventide.operators.watermarks import assign_event_time

MARKER_PREFIX = "WATERMARK."

# Reason a line with a comma gives no typed event: its incoming field is
# not a 32-bit integer (missing, empty, decimal, letters, out of range).
BAD_INCOMING = "invalid incoming"

LOG_COLUMNS = [
    "file_name",
    "line_no",
    "event_time",
    "time_repaired",
    "person",
    "incoming",
    "watermark",
    "reason",
]


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text log files as ``(file_name, line_no, line)``."""
    return numbered_lines(with_positions(spark.read.text(path)))


def with_positions(texts: DataFrame) -> DataFrame:
    """Lines of ``spark.read.text`` or ``spark.readStream.text`` with the file and the split they come from."""
    return texts.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Give every line its 1-based number in its file.

    ``lines`` come from ``with_positions``, directly or as a micro-batch of a
    stream, which holds whole files.  Each split is counted once, the counts
    are summed over earlier splits of the file (a table with one row per
    split), and the lines are numbered within their split.  No task ever
    holds a whole file.
    """
    raw = lines.withColumn("__pos", F.monotonically_increasing_id())
    per_split = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file_name", "block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    within = Window.partitionBy("file_name", "block").orderBy("__pos")
    numbered = raw.withColumn("__i", F.row_number().over(within)).join(offsets, on=["file_name", "block"])
    return numbered.select("file_name", (F.col("__off") + F.col("__i")).cast("long").alias("line_no"), "line")


def _line_parts(lines: DataFrame, file: str, line_no: str, line: str) -> DataFrame:
    """What each line says by itself: whether it is a marker and has a comma, and its time if that is valid."""
    text = F.col(line)
    is_marker = text.startswith(MARKER_PREFIX)
    marker_time = F.when(is_marker, parse_local_datetime_utc(F.substring(text, len(MARKER_PREFIX) + 1, 1 << 30)))
    return lines.select(
        file,
        line_no,
        line,
        is_marker.alias("__marker"),
        (F.instr(text, ",") > 0).alias("__comma"),
        F.when(~is_marker, parse_local_datetime_utc(F.get(F.split(text, ",", 2), 0))).alias("__time"),
        marker_time.alias("__marker_time"),
    )


def _payload(line: str) -> tuple[Column, Column]:
    """Person and incoming of a line; incoming is NULL where it is no integer."""
    rest = F.get(F.split(F.col(line), ",", 2), 1)
    return F.get(F.split(rest, ",", 2), 0), parse_integer(F.get(F.split(rest, ",", 2), 1), 32)


def parse_marked_lines(
    lines: DataFrame,
    *,
    start: _dt.datetime = EPOCH_START,
    file: str = "file_name",
    line_no: str = "line_no",
    line: str = "line",
    buckets: Buckets | None = None,
) -> DataFrame:
    """Typed, timed and watermarked rows from marked log lines.

    Returns one row per line with a comma that is not a marker, with
    ``file_name, line_no, event_time, time_repaired, person, incoming,
    watermark, reason``.  A line whose time is repaired still counts; it
    fails only when its incoming field is not an integer, and then person
    and incoming are NULL and ``reason`` says why.
    """
    staged = _line_parts(lines, file, line_no, line)
    timed = assign_event_time(
        staged, start, keys=[file], order=line_no, time="__time", counts=~F.col("__marker"), out="event_time",
        repaired="time_repaired", watermark="watermark", marker=F.col("__marker_time"), buckets=buckets,
    )
    rows = timed.filter(~F.col("__marker") & F.col("__comma"))
    person, incoming = _payload(line)
    reason = F.when(incoming.isNull(), F.lit(BAD_INCOMING))
    return rows.select(
        file,
        line_no,
        "event_time",
        "time_repaired",
        F.when(reason.isNull(), person).alias("person"),
        F.when(reason.isNull(), incoming).alias("incoming"),
        "watermark",
        reason.alias("reason"),
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows without a failure reason."""
    return parsed.filter(F.col("reason").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Parsed rows that failed, with their reason."""
    return parsed.filter(F.col("reason").isNotNull())


def file_summaries(lines: DataFrame) -> DataFrame:
    """Per log file, how many of its lines are of use, judged as by ``parse_marked_lines``.

    Every line is one of ``markers``, ``bad_markers``, ``no_comma``,
    ``loaded`` and ``failed``.  ``backward_markers`` are behind a marker
    before them, and ``repaired`` lines have no valid time of their own.
    """
    parts = _line_parts(lines, "file_name", "line_no", "line")
    latest = prefix_aggregate(
        parts.filter(F.col("__marker_time").isNotNull()).select("file_name", "line_no", "__marker_time"), ["file_name"], "line_no",
        {"__latest": ("max", F.col("__marker_time"))}, inclusive=False)
    backward = latest.groupBy("file_name").agg(F.count_if(F.col("__marker_time") < F.col("__latest")).alias("backward_markers"))
    marker, row = F.col("__marker"), ~F.col("__marker") & F.col("__comma")
    failed = row & _payload("line")[1].isNull()
    counts = parts.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("__marker_time").isNotNull()).alias("markers"),
        F.count_if(marker & F.col("__marker_time").isNull()).alias("bad_markers"),
        F.count_if(~marker & ~F.col("__comma")).alias("no_comma"),
        F.count_if(row & ~failed).alias("loaded"),
        F.count_if(failed).alias("failed"),
        F.count_if(row & F.col("__time").isNull()).alias("repaired"),
        F.min(F.when(failed, F.col("line_no"))).alias("first_failed_line"),
    )
    return counts.join(backward, "file_name", "left").select(
        "file_name", "lines", "markers", F.coalesce("backward_markers", F.lit(0)).cast("bigint").alias("backward_markers"), "bad_markers",
        "no_comma", "loaded", "failed", "repaired", "first_failed_line")
