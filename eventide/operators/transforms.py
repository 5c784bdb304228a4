"""Row-level transforms: map, flat-map, filter, project, split/select,
union, connect/co-map, process-with-time and ordered async enrichment.

These keep the arrival order (``seq``) and event time columns of the rows
they pass through, so later keyed or windowed operators still work.
"""

from __future__ import annotations

import queue
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventide.functions.text import join_nullable_text, split_on_spaces


def map_columns(df: DataFrame, exprs: dict[str, Column], keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row out per row in: ``keep`` columns plus the mapped columns."""
    return df.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def double_as_text(value: Column) -> Column:
    """``2 * value`` written as a base-10 integer (NULL stays NULL)."""
    return (value * F.lit(2)).cast("string")


def flat_map_words(df: DataFrame, text: str, *, keep: Sequence[str] = (), word: str = "word",
                   position: str = "position") -> DataFrame:
    """One row per space-separated token, with its 0-based position.

    Empty tokens are skipped, so runs of spaces give no words; NULL text
    gives no rows.
    """
    return df.select(*keep, F.posexplode(split_on_spaces(text)).alias(position, word))


def flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, *arguments: str) -> DataFrame:
    """Every row once for each tuple that ``fn`` gives for its ``arguments``, with the tuple's values added.

    For code that Spark's own functions cannot express; ``fn`` runs in Python, and a row for which it gives nothing is left out.
    """

    class Rows:
        def eval(self, *values: Any) -> Iterable[tuple]:
            yield from fn(*values)

    return df.lateralJoin(F.udtf(Rows, returnType=schema)(*[F.col(name).outer() for name in arguments]))


def keep_even(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is an even integer (NULL is not kept)."""
    return df.filter(F.col(value) % 2 == 0)


def project_by_position(df: DataFrame, payload: Sequence[str], positions: Sequence[int],
                        carry: Sequence[str] = ("seq", "event_time")) -> DataFrame:
    """Pick payload fields by 0-based position; arrival order and time survive."""
    return df.select(*[payload[i] for i in positions], *carry)


def split_labels(df: DataFrame, labels: Column, out: str = "labels") -> DataFrame:
    """Give every row a list of labels (the split stream keeps every row)."""
    return df.withColumn(out, labels)


def select_label(split: DataFrame, label: str, labels: str = "labels") -> DataFrame:
    """The sub-stream of rows carrying ``label``."""
    return split.filter(F.array_contains(F.col(labels), F.lit(label))).drop(labels)


def label_of(value: Column) -> Column:
    """A single-label list from a column; a NULL value gets no label."""
    return F.when(value.isNotNull(), F.array(value)).otherwise(F.array().cast("array<string>"))


#: Folders that the outputs of all labels share.
LABEL_FOLDERS = 64


def _label_folder(label: Column) -> Column:
    return F.pmod(F.xxhash64(label), F.lit(LABEL_FOLDERS)).cast("int")


def write_by_label(split: DataFrame, path: str, labels: str = "labels") -> None:
    """Write the output of every label in a single pass; rows without a label are in none.

    However many labels there are, they share a fixed number of folders.
    Files are sorted by ``label``, so reading one label skips most of its folder.
    """
    labelled = split.withColumn("label", F.explode(labels)).drop(labels).withColumn("label_folder", _label_folder(F.col("label")))
    # Folders with much data get several files.
    labelled.hint("rebalance", "label_folder").sortWithinPartitions("label_folder", "label").write.mode("overwrite").partitionBy(
        "label_folder").parquet(path)


def read_label(spark: SparkSession, path: str, label: str) -> DataFrame:
    """The output of one label."""
    written = spark.read.parquet(path)
    return written.filter((F.col("label_folder") == _label_folder(F.lit(label))) & (F.col("label") == label)).drop("label", "label_folder")


def union_all(*inputs: DataFrame) -> DataFrame:
    """Bag union by column name: nothing is removed."""
    out = inputs[0]
    for df in inputs[1:]:
        out = out.unionByName(df)
    return out


def connect_map(first: DataFrame, second: DataFrame, map_first: Callable[[DataFrame], DataFrame],
                map_second: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently typed inputs to one type and merge them."""
    return map_first(first).unionByName(map_second(second))


def as_text(*parts: Column) -> Column:
    """Parts joined by commas, NULL parts written as empty text."""
    return join_nullable_text(*parts)


def with_event_time_millis(df: DataFrame, time: str = "event_time", out: str = "event_time_ms") -> DataFrame:
    """A row function that reads the row's event time (as epoch ms)."""
    return df.withColumn(out, F.unix_millis(F.col(time)))


def call_concurrently(fn: Callable[..., Any], calls: Sequence[tuple], *, timeout: float, concurrency: int) -> list[Any]:
    """Results of ``fn(*call)`` for every call, in order, with at most ``concurrency`` running at once.

    Raises what a call raises, and ``TimeoutError`` as soon as one call has
    run for ``timeout`` seconds.  Calls that still run are then left behind
    in their daemon threads.
    """
    waiting = iter(range(len(calls)))
    results: list[Any] = [None] * len(calls)
    running: dict[int, float] = {}
    done: queue.SimpleQueue[Exception | None] = queue.SimpleQueue()
    lock = threading.Lock()

    def work() -> None:
        while True:
            with lock:
                i = next(waiting, None)
                if i is None:
                    return
                running[i] = time.monotonic()
            failure = None
            try:
                results[i] = fn(*calls[i])
            except Exception as error:
                failure = error
            with lock:
                if time.monotonic() - running.pop(i) > timeout:
                    failure = TimeoutError(f"a call took more than {timeout} s")
            done.put(failure)

    for _ in range(min(concurrency, len(calls))):
        threading.Thread(target=work, daemon=True).start()
    left = len(calls)
    while left:
        try:
            failure = done.get(timeout=timeout / 10)
        except queue.Empty:
            with lock:
                if any(time.monotonic() - began > timeout for began in running.values()):
                    raise TimeoutError(f"a call took more than {timeout} s") from None
            continue
        if failure:
            waiting = iter(())
            raise failure
        left -= 1
    return results


def async_map_ordered(
    df: DataFrame,
    fn: Callable[..., dict[str, Any]],
    arguments: Sequence[str],
    out: str,
    result: T.StructType,
    *,
    timeout: float = 1.0,
    concurrency: int = 16,
) -> DataFrame:
    """Add a struct column ``out`` with the answers of concurrent calls; rows keep their order.

    ``fn`` takes the values of the ``arguments`` columns and returns a dict
    with the fields of ``result``.  It is called once for each distinct
    combination in a batch of rows, up to ``concurrency`` at a time.  A call
    that takes longer than ``timeout`` seconds fails the task at once and,
    after Spark's retries, the job.  Use it for lookups against an outside
    service; for anything Spark can compute itself, a join is faster.
    """
    answer_type = to_arrow_type(result)

    def call(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in columns), strict=True))
        distinct = list(dict.fromkeys(rows))
        answers = dict(zip(distinct, call_concurrently(fn, distinct, timeout=timeout, concurrency=concurrency), strict=True))
        return pa.array([answers[row] for row in rows], answer_type)

    return df.withColumn(out, F.arrow_udf(call, result, F.ArrowUDFType.SCALAR).asNondeterministic()(*arguments))
