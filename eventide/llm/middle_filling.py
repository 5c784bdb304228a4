"""Fill-in-the-middle transformation: the middle of a text moves behind its end.

A text is cut into units, lines unless told otherwise, and two unit borders
part it into prefix, middle and suffix.  One pattern match over the whole
text captures every unit, so the captures' ends give the number of units and
the offsets of both borders.  A model that reads the result in order learns
to write a middle from what stands before and after it.

The borders and the form of a text come from a digest of its id, so any run
on any cluster makes the same choice.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A line with its line break, or the rest of a text after the last one.
LINE = r"[^\n]*+\n|[^\n]++"

CUTS = "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>"


def unit_cuts(unit: str = LINE) -> Callable[..., Column]:
    """A function of a text and two numbers: how many units the text has, and its two cuts.

    With ``n`` units there are ``n + 1`` borders; each number picks one by
    its remainder.  Lengths are in code points.
    """
    units = regex.compile(f"({unit})*+")

    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        counts, prefixes, middles = [], [], []
        for text, one, other in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
            found = units.fullmatch(text.as_py())
            if found is None:
                raise ValueError(f"a text is not a sequence of units {unit!r}")
            ends = found.ends(1)
            n = len(ends)
            begin, end = (ends[border - 1] if border else 0 for border in sorted((one % (n + 1), other % (n + 1))))
            counts.append(n)
            prefixes.append(begin)
            middles.append(end - begin)
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (counts, prefixes, middles)], ["n", "prefix_chars", "middle_chars"])

    return F.arrow_udf(cut, CUTS).asNondeterministic()


def draw(key: Column, seed: int, place: int) -> Column:
    """A number below 2**32 from a digest of seed and key; up to eight independent places."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")


def move_middles(
    docs: DataFrame, out: str = "moved", *, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, unit: str = LINE,
) -> DataFrame:
    """Add a struct of ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are transformed, and of these
    ``suffix_first_percent`` begin with the suffix (form ``spm``), the others
    with the prefix (``psm``).  The rest stay as they are (``plain``), as do
    empty texts and those that hold one of the three marks; their lengths are
    NULL.  A NULL text reads as empty, a NULL id as an empty one, and rows
    that repeat an id and text get the same result.
    """
    text, cuts = free_name(docs, "whole_text"), free_name(docs, "cuts")
    key = F.col("doc_id")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.col(text).contains(mark)
    plain = (F.col(text) == "") | marked | (draw(key, seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(key, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    before, within = F.col(f"{cuts}.prefix_chars"), F.col(f"{cuts}.middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substr(F.col(text), F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substr(F.col(text), before + 1, within))
    suffix = F.concat(F.lit(SUFFIX), F.substr(F.col(text), before + within + 1))
    moved = (
        docs.withColumn(text, F.coalesce("text", F.lit("")))
        .withColumn(cuts, unit_cuts(unit)(text, draw(key, seed, 0), draw(key, seed, 1)))
    )
    named = free_name(moved, "form")
    output = F.when(F.col(named) == "plain", F.col(text)).when(
        F.col(named) == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    transformed = F.col(named) != "plain"
    return moved.withColumn(named, form).select(*docs.columns, F.struct(
        F.col(f"{cuts}.n").alias("n"), F.col(named).alias("form"), F.when(transformed, before).alias("prefix_chars"),
        F.when(transformed, within).alias("middle_chars"), output.alias("output")).alias(out))


def restored(output: Column, form: Column) -> Column:
    """The text that was transformed.  No mark stands in it, so splitting at the marks parts it exactly."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
