"""Event analytics on Spark DataFrames and Structured Streaming.

Arrival order and watermarks are ordinary columns (``seq`` and ``watermark``),
so keyed running aggregates, count windows, eviction and late-data handling
give the same answer on one machine and on a cluster, whatever the
partitioning.  Every operator is a plain function ``DataFrame -> DataFrame``.
"""

__version__ = "0.1.0"
