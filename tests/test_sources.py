"""Generator sources and sinks."""

import datetime as dt
import os
import tempfile

from eventide.plans import basic
from eventide.sources import eventlog, generators, sinks
from tests.conftest import data_dir

START = dt.datetime(2018, 11, 8, 13, 0, tzinfo=dt.timezone.utc)


def test_counter_wraps_at_100(spark):
    vals = [r.value for r in generators.counter(spark, 205).orderBy("seq").collect()]
    assert vals[:3] == [1, 2, 3] and vals[98:101] == [99, 0, 1] and len(vals) == 205


def test_timed_counter_and_people(spark):
    tc = generators.timed_counter(spark, 102, START).orderBy("seq").collect()
    assert [r.value for r in tc[:2]] == [0, 1] and tc[100].value == 0
    assert (tc[1].event_time - tc[0].event_time) == dt.timedelta(milliseconds=100)
    people = generators.person_records(spark, 5, START).orderBy("seq").collect()
    assert [(r.person, r.incoming) for r in people] == [("Tom", 0), ("John", 1), ("Alice", 2), ("Mary", 3), ("Tom", 4)]


def test_audit_sink_round_trips(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="audit-"), "audit")
    audit = basic.audit_records(spark, data_dir("sf0.001"))
    sinks.append_audit(audit, out)
    assert spark.read.json(out).count() == audit.count()


def test_line_numbers_of_files_in_several_splits(spark, tmp_path):
    """Numbers are right whether files are read at once or arrive on a stream."""
    expected = {}
    for name, lines in (("a.log", 5000), ("b.log", 1), ("c.log", 3000)):
        texts = [f"{i} {'x' * (i % 70)}" for i in range(lines)]
        (tmp_path / name).write_text("\n".join(texts))
        expected |= {(name, i + 1): text for i, text in enumerate(texts)}

    def found(lines):
        return {(os.path.basename(row.file_name), row.line_no): row.line for row in lines.collect()}

    batches = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        assert found(eventlog.read_log_lines(spark, str(tmp_path))) == expected
        stream = eventlog.with_positions(spark.readStream.text(str(tmp_path)))
        stream.writeStream.foreachBatch(lambda batch, _: batches.append(found(eventlog.numbered_lines(batch)))).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert batches == [expected]
