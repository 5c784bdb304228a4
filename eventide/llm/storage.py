"""Tables written part-way through a job, in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.streaming.replay import work_folder


def written(table: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new Parquet table.

    Later steps then start from that table, also after a lost executor.
    """
    folder = work_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
