"""Expressions over long arrays and texts that take time in proportion to their length.

Reading a text from a place on takes time in proportion to that place.  So
texts with many ranges are cut into passages of some hundred ranges first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items of an array that are worked on together, so that a text with many findings takes little more than its share of time.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often and deeply it is used."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """An array as an array of parts of up to ``BLOCK`` items."""
    return once(items, lambda every: F.transform(
        F.filter(F.sequence(F.lit(0), F.floor(F.size(every) / BLOCK).cast("int")), lambda at: at * BLOCK < F.size(every)),
        lambda at: F.slice(every, at * BLOCK + 1, F.lit(BLOCK))))


def without_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """The text with a line break in place of each range; the ranges are in order and do not overlap."""
    zero, length = F.array(F.lit(0).cast("bigint")), F.array(F.length(text).cast("bigint"))
    gaps = F.zip_with(F.concat(zero, ends), F.concat(starts, length), lambda start, end: F.struct(
        start.cast("int").alias("start"), end.cast("int").alias("end")))

    def pieces(block: Column) -> Column:
        first = block[0].start
        return once(F.substring(text, first + 1, F.element_at(block, -1).end - first), lambda passage: F.transform(
            block, lambda gap: F.substring(passage, gap.start - first + 1, gap.end - gap.start)))

    return F.array_join(F.flatten(F.transform(in_blocks(gaps), pieces)), "\n")
