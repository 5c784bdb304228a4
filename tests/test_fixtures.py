"""Operators on small hand-made streams with known results.

Streams are written ``100:John:20`` for an event at 100 ms and ``W120`` for a
watermark marker at 120 ms; times are milliseconds after 2018-11-08T13:00 UTC
and rows are in arrival order.
"""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import joins, lateness, running, windows
from eventide.operators.aggregates import aggregate_windows, mean_of
from eventide.operators.scan import Buckets
from eventide.sources.eventlog import parse_marked_lines
from eventide.sources.events import stamped_events

BASE = dt.datetime(2018, 11, 8, 13, 0, tzinfo=dt.timezone.utc)
MS = dt.timedelta(milliseconds=1)
SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("person", T.StringType()), T.StructField("incoming", T.LongType()),
])

F3 = "0:Mike:10 100:John:20 W120 200:Mike:30 300:Mike:25 W300 400:John:12 500:John:50 W500"
SMALL = Buckets(0, 3)  # several buckets over a handful of rows, to exercise the carry


def stream(spark, text, person="Mike"):
    rows = []
    for i, tok in enumerate(text.split()):
        if tok.startswith("W"):
            rows.append((i, "s", "watermark", BASE + int(tok[1:]) * MS, None, None))
        else:
            parts = tok.split(":")
            if len(parts) == 2:
                parts = [parts[0], person, parts[1]]
            rows.append((i, "s", "event", BASE + int(parts[0]) * MS, parts[1], int(parts[2])))
    return spark.createDataFrame(rows, SCHEMA)


def ms(ts):
    return round((ts.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds() * 1000)


def results(df, time_col, key, value):
    return sorted((ms(r[time_col]), r[key], r[value]) for r in df.collect())


def test_running_aggregates(spark):
    rows = [(i, p, v) for i, (p, v) in enumerate([("Tom", 10), ("Mary", 20), ("Tom", 15), ("Mary", 1), ("Mary", 2)])]
    df = spark.createDataFrame(rows, "seq long, person string, incoming long")

    def col(out, c):
        return [r[c] for r in out.orderBy("seq").collect()]

    assert col(running.running_sum(df, "person", "incoming", buckets=SMALL), "running_sum") == [10, 20, 25, 21, 23]
    assert col(running.running_max(df, "person", "incoming", buckets=SMALL), "running_max") == [10, 20, 15, 20, 20]
    assert col(running.running_min(df, "person", "incoming", buckets=SMALL), "running_min") == [10, 20, 10, 1, 1]
    assert col(running.running_reduce(df, "person", "incoming", buckets=SMALL), "folded") == [10, 20, 25, 21, 23]
    best = running.running_max_by(df, "person", "incoming", [], buckets=SMALL)
    assert col(best, "best_incoming") == [10, 20, 15, 20, 20]


def test_max_by_keeps_earliest_on_tie(spark):
    df = spark.createDataFrame([(0, "k", 5, "a"), (1, "k", 5, "b"), (2, "k", None, "c"), (3, "k", 7, "d")],
                               "seq long, person string, incoming long, grade string")
    out = running.running_max_by(df, "person", "incoming", ["grade"], buckets=SMALL).orderBy("seq").collect()
    assert [r.best_grade for r in out] == ["a", "a", "a", "d"]


def test_tumbling_sum(spark):
    ev = stream(spark, F3).filter("kind = 'event'")
    out = windows.window_aggregate(ev, "person", "event_time", 300 * MS, {"total": ("sum", F.col("incoming"))})
    assert results(out, "max_ts", "person", "total") == sorted(
        [(299, "Mike", 40), (299, "John", 20), (599, "Mike", 25), (599, "John", 62)])


def test_sliding_sum(spark):
    ev = stream(spark, F3).filter("kind = 'event'")
    out = windows.window_aggregate(ev, "person", "event_time", 300 * MS, {"total": ("sum", F.col("incoming"))},
                                   slide=100 * MS)
    got = results(out, "max_ts", "person", "total")
    assert [v for t, p, v in got if p == "Mike"] == [10, 10, 40, 55, 55, 25]
    assert [v for t, p, v in got if p == "John"] == [20, 20, 20, 12, 62, 62, 50]


def test_sessions(spark):
    ev = stream(spark, F3).filter("kind = 'event'")
    out = windows.session_windows(ev, "person", "event_time", 110 * MS, {"total": ("sum", F.col("incoming"))},
                                  buckets=Buckets(0, 50_000))
    got = sorted((ms(r.session_end) - 1, r.person, r.total) for r in out.collect())
    assert got == sorted([(209, "John", 20), (609, "John", 62), (109, "Mike", 10), (409, "Mike", 55)])


def test_sessions_exactly_one_gap_apart_merge(spark):
    ev = stream(spark, "0:Mike:1 110:Mike:2 300:Mike:4").filter("kind = 'event'")
    out = windows.session_windows(ev, "person", "event_time", 110 * MS, {"total": ("sum", F.col("incoming"))})
    assert sorted(r.total for r in out.collect()) == [3, 4]


def test_count_windows(spark):
    ev = stream(spark, F3).filter("kind = 'event'")
    agg = {"total": ("sum", F.col("incoming"))}
    out = windows.count_windows(ev, "person", 2, agg, buckets=SMALL)
    assert sorted((r.person, r.total) for r in out.collect()) == [("John", 32), ("Mike", 40)]
    slid = windows.count_windows(ev, "person", 2, agg, slide=1, buckets=SMALL)
    got = sorted((r.person, r.fire_seq, r.total) for r in slid.collect())
    assert [t for p, s, t in got if p == "John"] == [20, 32, 62]
    assert [t for p, s, t in got if p == "Mike"] == [10, 40, 55]


def test_all_key_windows(spark):
    ev = stream(spark, F3).filter("kind = 'event'")
    aggs = {"total": ("sum", F.col("incoming")), "first": ("min", F.struct("seq", "person"))}
    tum = windows.window_aggregate(ev, None, "event_time", 300 * MS, aggs)
    assert sorted((ms(r.max_ts), r.first.person, r.total) for r in tum.collect()) == [(299, "Mike", 60), (599, "Mike", 87)]
    sl = windows.window_aggregate(ev, None, "event_time", 300 * MS, aggs, slide=100 * MS)
    assert sorted((ms(r.max_ts), r.first.person, r.total) for r in sl.collect()) == [
        (99, "Mike", 10), (199, "Mike", 30), (299, "Mike", 60), (399, "John", 75),
        (499, "Mike", 67), (599, "Mike", 87), (699, "John", 62), (799, "John", 50)]
    ses = windows.session_windows(ev, None, "event_time", 110 * MS, aggs)
    assert [(ms(r.session_end) - 1, r.first.person, r.total) for r in ses.collect()] == [(609, "Mike", 147)]


def test_min_mean_max(spark):
    ev = stream(spark, F3).filter("kind = 'event'")
    mn = windows.window_aggregate(ev, "person", "event_time", 300 * MS, {"v": ("min", F.col("incoming"))})
    assert results(mn, "max_ts", "person", "v") == sorted([(299, "Mike", 10), (299, "John", 20), (599, "Mike", 25), (599, "John", 12)])
    mean = aggregate_windows(ev, "person", "event_time", 300 * MS, mean_of(F.col("incoming")), "v")
    assert results(mean, "max_ts", "person", "v") == sorted([(299, "Mike", 20.0), (299, "John", 20.0), (599, "Mike", 25.0), (599, "John", 31.0)])
    mx = windows.window_aggregate(ev, "person", "event_time", 300 * MS, {"v": ("max", F.col("incoming"))})
    assert results(mx, "max_ts", "person", "v") == sorted([(299, "Mike", 30), (299, "John", 20), (599, "Mike", 25), (599, "John", 50)])


RAMP = " ".join(f"{t}:{t}" + (f" W{t + 1}" if t in (100, 200, 300) else "") for t in range(0, 301, 10))


def test_evictors(spark):
    ev = stream(spark, RAMP).filter("kind = 'event'")
    agg = {"total": ("sum", F.col("incoming"))}
    cnt = windows.evict_count(ev, "person", "event_time", 100 * MS, 3, agg)
    tim = windows.evict_time(ev, "person", "event_time", 100 * MS, 30 * MS, agg)
    expected = [(99, "Mike", 240), (199, "Mike", 540), (299, "Mike", 840), (399, "Mike", 300)]
    assert results(cnt, "max_ts", "person", "total") == expected
    assert results(tim, "max_ts", "person", "total") == expected


def test_evictors_differ_on_out_of_order_rows(spark):
    ev = stream(spark, "90:9 10:1 50:5").filter("kind = 'event'")
    agg = {"total": ("sum", F.col("incoming"))}
    assert windows.evict_count(ev, "person", "event_time", 100 * MS, 2, agg).first().total == 6
    assert windows.evict_time(ev, "person", "event_time", 100 * MS, 50 * MS, agg).first().total == 14


F6 = ("0:0 10:10 90:9000000000 100:10000000000 W99 20:200 30:3000 W108 40:40000 W109 50:500000 60:6000000 "
      "70:70000000 80:800000000 110:10000000010 200:200000000000 190:19000000000 W199 120:10000000200 "
      "130:10000003000 W208 140:10000040000 W209 150:10000500000 160:10006000000 170:10070000000 180:10800000000")

F7 = ("0:0 10:10 W49 20:200 W50 90:9000000000 100:10000000000 W99 30:3000 W108 40:40000 W109 60:6000000 W149 "
      "70:70000000 W150 80:800000000 W158 110:10000000010 W159 50:500000 200:200000000000 190:19000000000 W199 "
      "120:10000000200 130:10000003000 W208 140:10000040000 W209 150:10000500000 160:10006000000 "
      "170:10070000000 180:10800000000")


def test_allowed_lateness(spark):
    ev = stamped_events(stream(spark, F6), buckets=SMALL)
    kept = lateness.accepted(ev, "event_time", 100 * MS)
    out0 = windows.window_aggregate(kept, "person", "event_time", 100 * MS, {"t": ("sum", F.col("incoming"))})
    assert sorted((ms(r.max_ts), r.t) for r in out0.collect()) == [(99, 9000000010), (199, 39000000010), (299, 200000000000)]
    fired = lateness.refire_totals(ev, "person", "event_time", 100 * MS, 10 * MS, "incoming", buckets=SMALL)
    assert sorted((ms(r.max_ts), r.total) for r in fired.collect()) == sorted([
        (99, 9000000010), (99, 9000000210), (99, 9000003210), (99, 9000043210), (199, 39000000010),
        (199, 49000000210), (199, 59000003210), (199, 69000043210), (299, 200000000000)])


def test_side_outputs(spark):
    ev = stamped_events(stream(spark, F7), buckets=SMALL)
    late = lateness.side_output(ev, "event_time", 100 * MS)
    assert sorted(ms(r.event_time) for r in late.collect()) == sorted([30, 40, 60, 70, 80, 50, 120, 130, 140, 150, 160, 170, 180])
    grace = lateness.side_output(ev, "event_time", 100 * MS, 10 * MS)
    assert sorted(ms(r.event_time) for r in grace.collect()) == sorted([60, 70, 80, 50, 150, 160, 170, 180])
    slid = lateness.sliding_side_output(ev, "event_time", 100 * MS, 50 * MS)
    assert sorted(ms(r.event_time) for r in slid.collect()) == sorted([30, 40, 70, 80, 50, 120, 130, 140])
    main = lateness.refire_totals(ev, "person", "event_time", 100 * MS, 10 * MS, "incoming", buckets=SMALL)
    assert sorted((ms(r.max_ts), r.total) for r in main.collect()) == sorted([
        (99, 9000000210), (99, 9000003210), (99, 9000043210), (199, 39000000010), (199, 49000000210),
        (199, 59000003210), (199, 69000043210), (299, 200000000000)])


def _two(spark, left, right):
    lft = stream(spark, left)
    rgt = []
    for i, tok in enumerate(right.split()):
        if tok.startswith("W"):
            rgt.append((i, "r", "watermark", BASE + int(tok[1:]) * MS, None, None))
        else:
            t, p, g = tok.split(":")
            rgt.append((i, "r", "event", BASE + int(t) * MS, p, g))
    rdf = spark.createDataFrame(rgt, "seq long, source string, kind string, event_time timestamp, person string, grade string")
    return lft, rdf


def test_window_join(spark):
    lft, rgt = _two(spark, F3, "50:Mike:A 150:John:B W170 250:Mike:C 350:Mike:D W350 450:John:E 550:John:F W550")
    left = lft.filter("kind = 'event'").select("person", "event_time", "incoming")
    right = rgt.filter("kind = 'event'").select("person", "event_time", "grade")
    out = joins.window_join(left, right, "person", "event_time", 200 * MS)
    got = sorted((ms(r.max_ts), r.person, r.incoming, r.grade) for r in out.collect())
    assert got == sorted([(199, "Mike", 10, "A"), (199, "John", 20, "B"), (399, "Mike", 30, "C"), (399, "Mike", 30, "D"),
                          (399, "Mike", 25, "C"), (399, "Mike", 25, "D"), (599, "John", 12, "E"), (599, "John", 12, "F"),
                          (599, "John", 50, "E"), (599, "John", 50, "F")])


def test_interval_join_drops_late_rows(spark):
    lft, rgt = _two(spark, F3, "20:Mike:A 90:John:B W170 110:John:C 290:Mike:D W350 379:John:E 510:John:F W550")

    def keep(df, cols):
        s = stamped_events(df, buckets=SMALL)
        return s.filter(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark"))).select(*cols)

    out = joins.interval_join(keep(lft, ["person", "event_time", "incoming"]), keep(rgt, ["person", "event_time", "grade"]),
                              "person", "event_time", -20 * MS, 20 * MS)
    got = sorted((ms(r.pair_time), r.person, r.incoming, r.grade) for r in out.collect())
    assert got == sorted([(20, "Mike", 10, "A"), (100, "John", 20, "B"), (300, "Mike", 25, "D"), (510, "John", 50, "F")])


def test_interval_join_bounds_inclusive(spark):
    lft, rgt = _two(spark, "100:Mike:1", "80:Mike:A 120:Mike:B 79:Mike:C 121:Mike:D")
    out = joins.interval_join(lft.select("person", "event_time", "incoming"), rgt.select("person", "event_time", "grade"),
                              "person", "event_time", -20 * MS, 20 * MS)
    assert sorted(r.grade for r in out.collect()) == ["A", "B"]


def test_cogroup_latest(spark):
    left = "0:Mike:10 100:John:20 W120 200:Mike:30 300:Mike:25 W300 400:Mike:12 500:John:50 W500"
    lft, rgt = _two(spark, left, "50:Mike:A 150:John:B W170 250:Mike:C 350:Mike:D W350 450:Alice:E 550:John:F W550")
    out = joins.cogroup_latest(lft.filter("kind = 'event'"), rgt.filter("kind = 'event'"), "person", "event_time", 200 * MS, "grade")
    got = sorted((ms(r.max_ts), r.person, r.incoming, r.grade) for r in out.collect())
    assert got == sorted([(199, "Mike", 10, "A"), (199, "John", 20, "B"), (399, "Mike", 30, "D"), (399, "Mike", 25, "D"),
                          (599, "Mike", 12, None), (599, "John", 50, "F")])


def test_marked_csv_file(spark):
    lines = ["2018-11-08T13:00:00.000,Mike,10", "2018-11-08T13:00:00.100,John,20", "WATERMARK.2018-11-08T13:00:00.120",
             "2018-11-08T13:00:00.200,Mary,30", "2018-11-08T13:00:00.300,Mike,25", "WATERMARK.2018-11-08T13:00:00.300",
             "2018-11-08T13:00:00.400,Mary,12", "2018-11-08T13:00:00.500,Jane,50", "WATERMARK.2018-11-08T13:00:00.500"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    out = parse_marked_lines(df, buckets=SMALL).orderBy("line_no").collect()
    assert [r.person for r in out] == ["Mike", "John", "Mary", "Mike", "Mary", "Jane"]
    assert [None if r.watermark is None else ms(r.watermark) for r in out] == [None, None, 120, 120, 300, 300]


def test_marked_csv_repairs_bad_times(spark):
    # Deliberately broken log lines, made up for the test.
    lines = ["bad,Ann,1", "also bad,Ann,2", "2024-03-01T00:00:10,Bob,3", "no comma here", "2024-02-30T00:00,Cy,4",
             "WATERMARK.garbage", "WATERMARK.2024-03-01T00:00:05", "2024-03-01T00:00:20.5,Di, 7 ", "2024-03-01T00:00:21,Ed,1.5",
             "WATERMARK.2024-03-01T00:00:01", "2024-03-01T00:00:22,Fa,9,extra"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    out = {r.line_no: r for r in parse_marked_lines(df, buckets=SMALL).collect()}
    start = dt.datetime(2024, 3, 1)
    assert out[1].event_time == start + MS and out[1].time_repaired
    assert out[2].event_time == start + 2 * MS
    assert out[3].event_time == start + dt.timedelta(seconds=10) and not out[3].time_repaired
    assert 4 not in out
    assert out[5].event_time == start + dt.timedelta(seconds=10) + 2 * MS
    assert out[8].incoming == 7 and out[8].event_time == start + dt.timedelta(seconds=20, milliseconds=500)
    assert out[8].watermark == start + dt.timedelta(seconds=5)
    assert out[9].reason is not None and out[9].person is None
    assert out[11].reason is not None
    assert out[11].watermark == start + dt.timedelta(seconds=5)


def test_prefix_scan_ignores_partitioning(spark):
    rows = [(i, f"k{i % 3}" if i % 7 else None, i % 5 or None) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, person string, incoming long")
    expected = running.running_sum(df, "person", "incoming", buckets=Buckets(0, 1000)).collect()
    shuffled = df.repartition(7).orderBy(F.rand(1))
    got = running.running_sum(shuffled, "person", "incoming", buckets=Buckets(0, 9)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
