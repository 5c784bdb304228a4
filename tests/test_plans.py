"""Plan checks: Column-only jobs stay in the JVM, ordered scans stay split."""

import re

import pytest

from eventide.plans import basic, joins, lateness, running, watermarks, windows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

COLUMN_ONLY = [
    running.person_running_sum, running.person_count_block_sums, watermarks.marker_watermarks,
    watermarks.repaired_event_times, windows.person_session_totals, windows.all_session_totals,
    lateness.hourly_refirings, joins.person_interval_pairs, basic.csv_scan_without_person,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", COLUMN_ONLY, ids=[j.__name__ for j in COLUMN_ONLY])
def test_no_python_in_column_jobs(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(n in text for n in PYTHON_NODES)


@pytest.mark.parametrize("job", [running.person_running_sum, watermarks.marker_watermarks, windows.all_session_totals],
                         ids=lambda j: j.__name__)
def test_ordered_windows_are_bucketed(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    nodes = re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", text)
    row_level = [(part, order) for part, order in nodes if "__scan_ord" in order]
    assert row_level, "expected row-level analytic windows in the plan"
    # Row-level windows are bounded by one bucket; only the small bucket
    # summary is scanned per key, ordered by bucket.
    for part, order in row_level:
        assert "__scan_bucket" in part, part
    for part, order in nodes:
        assert "__scan_ord" in order or "__scan_bucket" in order, (part, order)


def test_scan_filters_reach_parquet(spark):
    text = plan(basic.even_incoming(spark, data_dir("sf0.001")))
    pushed = re.search(r"PushedFilters: \[(.*?)\]", text).group(1)
    assert "EqualTo(kind,event)" in pushed
    assert "ReadSchema: struct<seq:bigint,source:string,kind:string,event_time:timestamp,person:string,incoming:bigint>" in text


@pytest.mark.parametrize("job", [windows.all_minute_totals, windows.all_sliding_minute_totals, windows.all_session_totals],
                         ids=lambda j: j.__name__)
def test_windows_over_all_persons_are_totalled_without_a_sort(spark, job):
    """Only the few rows that arrived first in a window may be sorted, after the join that finds them."""
    text = plan(job(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in text[text.index("BroadcastHashJoin"):]


def test_first_person_of_equal_or_missing_arrivals(spark, tmp_path):
    """Made-up rows: two share the least ``seq`` of a window, and in another window a row has none."""
    rows = [(2, 5, "b"), (1, 6, "c"), (1, 7, "a"), (3, 70, "d"), (None, 80, "e"), (4, 200, None), (5, 201, "f")]
    events = spark.createDataFrame(rows, "seq bigint, second bigint, person string").selectExpr(
        "seq", "'s' AS source", "'event' AS kind", "timestamp_seconds(second) AS event_time", "person", "1L AS incoming")
    events.write.parquet(f"{tmp_path}/incoming_events.parquet")
    for job in (windows.all_minute_totals, windows.all_session_totals):
        assert sorted(row.first_person or "-" for row in job(spark, str(tmp_path)).collect()) == ["-", "a", "e"]
