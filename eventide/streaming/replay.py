"""Replaying a table as a stream, and the folders streaming jobs use.

A bounded table is fed to a streaming query in arrival order: the table is
cut into ranges of its order column, each range is appended to a watched
folder, and the query drains all available input before the next range
arrives.  Every micro-batch therefore holds a later range than the one
before, which is what operators that carry values in arrival order need.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators.scan import choose_buckets

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: Rows that one micro-batch of a replayed table holds.
ROWS_PER_CHUNK = 50_000_000


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a streaming job.

    It lies under the shared folder named by ``spark.checkpoint.dir``.  When
    that is unset on a local master, a folder under the local temporary
    directory is created and set; on a cluster the setting is required.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder for streaming jobs")
        base = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set(CHECKPOINT_DIR_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def replay(
    spark: SparkSession,
    table: DataFrame,
    order: str,
    start: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    *,
    chunks: int = 4,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> None:
    """Feed ``table`` to a streaming query in ``order``, chunk by chunk.

    ``start`` receives the streaming DataFrame over the watched folder and
    returns a configured writer (with its own checkpoint location).  A chunk
    is written completely before the query runs, and the query ends when it
    has read the chunk.  So however many files a chunk has, no micro-batch
    sees a part of it, and every chunk resumes from the checkpoint.  There
    are at least ``chunks`` of them, and enough to hold ``rows_per_chunk``
    rows each when the order values are spread evenly.
    """
    source = os.path.join(folder, "source")
    buckets = choose_buckets(table, order, rows_per_chunk, chunks, width_changes=())
    last = table.agg(F.max(order)).first()[0]
    for begin in range(buckets.low, (buckets.low if last is None else int(last)) + 1, buckets.width):
        part = table.filter((F.col(order) >= begin) & (F.col(order) < begin + buckets.width))
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(table.schema).parquet(source)
        start(stream).trigger(availableNow=True).start().awaitTermination()
