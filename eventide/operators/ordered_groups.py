"""User functions over the ordered rows of a group, handed over one by one.

An aggregate with mergeable partial results is faster and spreads a hot key
over many tasks; see ``eventide.operators.windows`` and ``running``.  The
functions here are for code that cannot be merged, where what happens to a
row depends on those before it.  Spark sorts the rows by group and order, and
spills them to disk where they do not fit; a task then reads them as a
stream.  So memory holds one batch of rows and whatever the function keeps,
however large a group is.
"""

from __future__ import annotations

import datetime as _dt
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.operators.windows import window_start_of

#: Rows that a function gives before they are handed back to Spark.
OUTPUT_ROWS = 10_000

LEFT, RIGHT = "left", "right"

#: Takes the group's key and its rows in order; gives output rows as tuples.
GroupFunction = Callable[[tuple, Iterator[Any]], Iterable[tuple]]


def apply_in_order(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str], fn: GroupFunction, schema: str) -> DataFrame:
    """Call ``fn(key, rows)`` for each group of equal ``keys``, with its rows sorted by ``order``.

    Rows are named tuples, and NULL is a key like any other.  ``fn`` may give
    any number of rows and need not read all of its input.  NULLs in
    ``order`` come first; rows that are equal in it come in any order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    row_type = tuple(df.columns)
    key_of = itemgetter(*[df.columns.index(k) for k in keys])
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = namedtuple("Row", row_type, rename=True)._make
        rows = (make(row) for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        given = (out for key, group in groupby(rows, key_of) for out in fn(key if len(keys) > 1 else (key,), group))
        while some := list(islice(given, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def running_fold(df: DataFrame, keys: str | Sequence[str], fold: Callable[[Any, Any], Any], out: str, *, start: Any = None,
                 order: str = "seq") -> DataFrame:
    """Each row with the state after it: ``fold(state, row)`` over the rows of its key so far.

    ``out`` names the new column and its type, as in ``"level double"``.
    Before a key's first row the state is ``start``.
    """
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)

    def states(key: tuple, rows: Iterator[Any]) -> Iterator[tuple]:
        state = start
        for row in rows:
            state = fold(state, row)
            yield *row, state

    return apply_in_order(df, keys, order, states, f"{columns}, {out}")


def announce(df: DataFrame, keys: str | Sequence[str], rule: Callable[[Any, Any], bool], *, order: str = "seq",
             held_back: str = "held_back") -> DataFrame:
    """The rows that ``rule(last announced row, row)`` lets through.

    A key's first row is always announced.  ``held_back`` counts the rows
    between an announced row and the key's next one, or its end.
    """
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)

    def announced(key: tuple, rows: Iterator[Any]) -> Iterator[tuple]:
        last, held = next(rows), 0
        for row in rows:
            if rule(last, row):
                yield *last, held
                last, held = row, 0
            else:
                held += 1
        yield *last, held

    return apply_in_order(df, keys, order, announced, f"{columns}, `{held_back}` bigint")


def window_apply(df: DataFrame, keys: str | Sequence[str], time: str, size: _dt.timedelta, fn: GroupFunction, schema: str, *,
                 order: str | Sequence[str] = "seq") -> DataFrame:
    """Hand each key's whole tumbling window to ``fn(key, rows)``.

    The last part of ``key`` is the window's start, which is also the rows'
    last column, ``window_start``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return apply_in_order(df.withColumn("window_start", window_start_of(F.col(time), size)), [*keys, "window_start"], order, fn, schema)


def cogroup_apply(left: DataFrame, right: DataFrame, keys: str | Sequence[str], time: str, size: _dt.timedelta, fn: GroupFunction,
                  schema: str, *, order: str = "seq") -> DataFrame:
    """Hand both sides' rows of a key and tumbling window to ``fn(key, rows)``, as one stream in time.

    Each row has the columns of both sides, NULL where the other side's are
    missing, and ``side`` (``left`` or ``right``).  Rows of equal time come
    left side first, then by ``order``.  A group with rows of one side only
    is handed over too.
    """
    rows = left.withColumn("side", F.lit(LEFT)).unionByName(right.withColumn("side", F.lit(RIGHT)), allowMissingColumns=True)
    return window_apply(rows, keys, time, size, fn, schema, order=[time, "side", order])
