"""Concurrent lookups, outputs per label, and count windows with gaps."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.transforms import async_map_ordered, call_concurrently, flat_map, label_of, read_label, split_labels, write_by_label
from eventide.operators.windows import count_windows
from eventide.sources.eventlog import parse_marked_lines
from eventide.sources.sinks import write_outputs

NAMED = T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.LongType())])


def test_answers_keep_the_order_of_rows(spark):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 3) for i in range(50)], "seq bigint, key bigint").coalesce(1)
    found = async_map_ordered(rows, lambda key: {"name": None if key is None else f"n{key}", "size": key}, ["key"], "found", NAMED)
    assert [(row.seq, row.found.name, row.found["size"]) for row in found.collect()] == [
        (i, None if i % 5 == 0 else f"n{i % 3}", None if i % 5 == 0 else i % 3) for i in range(50)]


@pytest.mark.parametrize("seconds", [1.5, 30])
def test_a_slow_or_hung_call_fails_at_once(seconds):
    began = time.monotonic()
    with pytest.raises(TimeoutError):
        call_concurrently(lambda x: time.sleep(seconds if x == 7 else 0), [(i,) for i in range(20)], timeout=1.0, concurrency=4)
    assert time.monotonic() - began < 2


def test_a_hung_lookup_fails_the_job(spark):
    began = time.monotonic()
    slow = async_map_ordered(spark.range(3), lambda key: time.sleep(60), ["id"], "found", NAMED)
    with pytest.raises(Exception, match="took more than 1.0 s"):
        slow.collect()
    assert time.monotonic() - began < 20


def test_calls_run_side_by_side_and_errors_pass_through():
    began = time.monotonic()
    assert call_concurrently(lambda x: time.sleep(0.2) or x, [(i,) for i in range(16)], timeout=1.0, concurrency=16) == list(range(16))
    assert time.monotonic() - began < 1
    assert call_concurrently(None, [], timeout=1.0, concurrency=4) == []
    with pytest.raises(ZeroDivisionError):
        call_concurrently(lambda x: 1 / x, [(0,)], timeout=1.0, concurrency=4)


def test_one_output_per_label(spark, tmp_path):
    persons = ["Ann", "ann", "", None, "x" * 5000, "Ann"]
    rows = spark.createDataFrame(list(enumerate(persons)), "seq bigint, person string")
    for _ in range(2):
        write_by_label(split_labels(rows, label_of(F.col("person"))), str(tmp_path / "labels"))
    for person in {*persons, "nobody"} - {None}:
        got = sorted(row.seq for row in read_label(spark, str(tmp_path / "labels"), person).collect())
        assert got == [i for i, other in enumerate(persons) if other == person]


def test_count_windows_with_gaps_between_them(spark):
    rows = spark.createDataFrame([(i, "a", i) for i in range(1, 8)], "seq bigint, person string, incoming bigint")
    out = count_windows(rows, "person", 2, {"total": ("sum", F.col("incoming"))}, slide=3)
    assert sorted((row.fire_seq, row.total) for row in out.collect()) == [(3, 5), (6, 11)]


def test_a_marker_with_more_than_a_time_is_ignored(spark):
    lines = ["WATERMARK.2024-03-01T00:00:05", "WATERMARK.2024-03-01T09:00:00,x", "2024-03-01T00:00:06,Ann,1"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    (row,) = parse_marked_lines(table).collect()
    assert row.watermark.isoformat() == "2024-03-01T00:00:05"


def test_outputs_are_written_and_read_back(spark):
    tables = write_outputs("two", a=spark.range(3), b=spark.range(0))
    assert [tables[name].count() for name in "ab"] == [3, 0]


def test_function_that_gives_none_one_or_many_rows(spark):
    table = spark.createDataFrame([(1, "a1b22"), (2, ""), (3, None), (4, "7")], "id int, text string")

    def numbers(text):
        for found in re.finditer("[0-9]+", text or ""):
            yield found.start(), int(found.group())

    rows = flat_map(table, numbers, "place int, number int", "text").collect()
    assert sorted(map(tuple, rows)) == [(1, "a1b22", 1, 1), (1, "a1b22", 3, 22), (4, "7", 0, 7)]
