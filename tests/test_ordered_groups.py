"""User functions over ordered rows against plain Python, and on groups larger than they hold."""

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest

from eventide.operators.ordered_groups import apply_in_order, cogroup_apply, running_fold, window_apply
from eventide.plans import rules
from tests.conftest import data_dir

ROWS = [("a", 3, 1.0), ("a", 1, 4.0), (None, 2, 5.0), ("a", 2, None), (None, 1, 1.0), ("b", 9, 7.0)]
SCHEMA = "person string, seq bigint, amount double"


def events(spark, folder, name):
    table = spark.read.parquet(f"{folder}/{name}.parquet").filter("kind = 'event' AND event_time IS NOT NULL")
    return table.dropDuplicates(["seq"]).orderBy("seq").collect()


def test_fold_that_depends_on_the_order(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    folded = running_fold(table, "person", lambda state, row: state / 2 + (row.amount or 0), "level double", start=0.0)
    assert folded.columns == ["person", "seq", "amount", "level"]
    assert {(row.person, row.seq): row.level for row in folded.collect()} == {
        ("a", 1): 4.0, ("a", 2): 2.0, ("a", 3): 2.0, (None, 1): 1.0, (None, 2): 5.5, ("b", 9): 7.0}
    assert running_fold(table.limit(0), "person", lambda state, row: state, "level double").count() == 0


def test_function_may_stop_early_and_sees_one_row_at_a_time(spark):
    """A million rows of one key pass as a stream; the next key still starts at its first row."""
    table = spark.range(1_000_001).selectExpr("id DIV 1000000 AS key", "id AS seq", "repeat('x', 100) AS payload")

    def ends(key, rows):
        first = next(rows)
        if key[0] == 0:
            for last in rows:
                pass
            yield key[0], first.seq, last.seq
        else:
            yield key[0], first.seq, None

    out = apply_in_order(table, "key", "seq", ends, "key bigint, first bigint, last bigint")
    assert sorted(map(tuple, out.collect())) == [(0, 0, 999_999), (1, 1_000_000, None)]


def test_whole_windows_and_both_sides(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    left = spark.createDataFrame([("a", 1, noon, 5), ("a", 2, noon + dt.timedelta(minutes=70), 6)], "person string, seq bigint, at timestamp, x int")
    right = spark.createDataFrame([("a", 7, noon, "r"), ("b", 8, noon, "s")], "person string, seq bigint, at timestamp, y string")
    hour = dt.timedelta(hours=1)
    spans = window_apply(left, "person", "at", hour, lambda key, rows: [(*key, sum(row.x for row in rows))], "person string, start timestamp, x int")
    assert sorted(map(tuple, spans.collect())) == [("a", noon, 5), ("a", noon + hour, 6)]

    def sides(key, rows):
        yield key[0], "".join(f"{row.side[0]}{row.x or row.y}" for row in rows)

    assert sorted(map(tuple, cogroup_apply(left, right, "person", "at", hour, sides, "person string, seen string").collect())) == [
        ("a", "l5rr"), ("a", "l6"), ("b", "rs")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_announced_events(spark, scale):
    folder = data_dir(scale)
    expected, last = {}, {}
    for row in events(spark, folder, "incoming_events"):
        before = last.get(row.person)
        if before is None or row.event_time - before.event_time >= dt.timedelta(hours=1):
            last[row.person] = row
            expected[row.seq] = [row.person, row.event_time, row.incoming, 0]
        else:
            expected[before.seq][3] += 1
    found = {row.seq: list(row)[1:] for row in rules.announced_events(spark, folder).collect()}
    assert found == expected
    never = rules.announced_events(spark, folder, lambda last, row: False)
    assert never.count() == len({row[0] for row in expected.values()})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matching_equals_searching_for_each_event(spark, scale):
    folder = data_dir(scale)
    groups = defaultdict(lambda: ([], []))
    for side, name in enumerate(("incoming_events", "grade_events")):
        for row in events(spark, folder, name):
            groups[row.person, row.event_time.date()][side].append(row)
    expected = []
    for (person, day), (incoming, grades) in groups.items():
        free = sorted(grades, key=lambda row: (row.event_time, row.seq))
        for row in sorted(incoming, key=lambda row: (row.event_time, row.seq)):
            grade = next((g for g in free if g.event_time >= row.event_time), None) if person is not None else None
            if grade:
                free.remove(grade)
                wait = (grade.event_time - row.event_time) // dt.timedelta(milliseconds=1)
                expected.append((person, day, row.seq, row.incoming, grade.seq, grade.grade, wait))
            else:
                expected.append((person, day, row.seq, row.incoming, None, None, None))
        expected += [(person, day, None, None, g.seq, g.grade, None) for g in free]
    found = [tuple(row) for row in rules.incoming_matched_with_grades(spark, folder).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert len(list(groupby(sorted(map(str, found))))) == len(found)
