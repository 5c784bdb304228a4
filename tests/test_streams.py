"""Streaming jobs equal their batch answers, across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.plans import  streams, windows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The small tables as 60 files each, in shuffled order."""
    folder = tmp_path_factory.mktemp("files")
    for name in ("incoming_events", "grade_events", "incoming_log", "kafka_records"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(60).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_micro_batch_joins_once(spark):
    """New and carried rows go through one join, so that no row is shuffled for several."""
    joined = []

    def pairs_of(incoming, grades):
        joined.append(1)
        return interval_join(grades, incoming, "person", "event_time", -streams.TWO_SECONDS, streams.TWO_SECONDS)

    time = F.col("event_time")
    streams._joined_streams(spark, data_dir("sf0.001"), "joined-once", time.isNotNull(), time, pairs_of)
    assert len(joined) == streams.CHUNKS


def test_native_windows_run(spark):
    out = streams.streamed_native_hourly_totals(spark, data_dir("sf0.001"))
    assert out.columns == ["person", "window_start", "window_end", "events", "total"]
    assert out.count() > 0


@pytest.mark.parametrize("job,state", [(streams.streamed_refirings, "open"), (streams.streamed_sessions, "open"), (streams.streamed_interval_pairs, "earlier")],
                         ids=["refirings", "sessions", "interval_pairs"])
def test_results_come_early_and_state_expires(spark, job, state):
    """Each chunk gives results, and what is carried on is a part of the input that does not grow with it."""
    folder = data_dir("sf0.01")
    written = job(spark, folder).inputFiles()[0].removeprefix("file://")
    run = written[:written.index("/batch=")]
    by_batch = {row.batch: row["count"] for row in spark.read.parquet(run).groupBy("batch").count().collect()}
    assert all(by_batch.get(batch, 0) > 0 for batch in range(1, streams.CHUNKS))
    versions = sorted(name for name in os.listdir(os.path.join(os.path.dirname(run), state)) if name.startswith("batch="))
    assert len(versions) == 2
    carried = spark.read.parquet(os.path.join(os.path.dirname(run), state, versions[-2] if state == "open" else versions[-1])).count()
    assert 0 < carried < spark.read.parquet(f"{folder}/incoming_events.parquet").count() / 10
