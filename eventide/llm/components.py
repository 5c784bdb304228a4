"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written


def _checksum(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("hash")).first()
    return row.n, row.hash


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as rows (node, root) without the roots themselves.

    ``links`` has two bigint columns.  Every pass hangs the neighbours of a
    node below the smallest of them, by ordinary joins and minima, so no task
    holds a whole neighbourhood.  The number of passes grows with the
    logarithm of the longest chain.  Links to oneself and NULLs are ignored.
    """
    one, other = (F.col(name) for name in links.columns)
    links = links.filter(one != other).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("root")).distinct()
    links = written(links, "links")
    before = _checksum(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("smallest"))
        larger = both.join(smallest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        smallest = larger.groupBy("node").agg(F.min("root").alias("smallest"))
        below = larger.join(smallest, "node").select(
            F.explode(F.array(F.col("root"), F.col("node"))).alias("node"), F.col("smallest").alias("root"))
        links = written(below.filter("node <> root").distinct(), "links")
        after = _checksum(links)
        if after == before:
            break
        before = after
    return links
