"""File sinks: audit records and idempotent per-batch writes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from eventide.streaming.replay import work_folder


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch under ``path/batch=<id>``, replacing a retried batch."""
    df.write.mode("overwrite").format(fmt).save(os.path.join(path, f"batch={batch_id}"))


def append_audit(df: DataFrame, path: str) -> None:
    """Append audit records (label, seq, event_time, watermark, value) as JSON lines."""
    df.select("label", "seq", "event_time", "watermark", "value").write.mode("append").json(path)


def write_outputs(job: str, **outputs: DataFrame) -> dict[str, DataFrame]:
    """Write the outputs of one job as tables in a new folder, and read them back.

    The folder lies in the one that the session's ``spark.checkpoint.dir``
    names.  A run that is repeated writes a folder of its own, so no row is
    ever added twice.
    """
    written = {}
    base = work_folder(next(iter(outputs.values())).sparkSession, job)
    for name, rows in outputs.items():
        folder = os.path.join(base, name)
        rows.write.parquet(folder)
        written[name] = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return written
