"""Typed CSV tables over text lines, registered by name and scanned.

Lines starting with a comment prefix, and empty lines, are skipped; every
other line is split on every delimiter (no quoting).  A line must have
exactly as many fields as the schema, and each typed field must parse;
otherwise the line is dropped.  An empty integer field is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A field that is an integer: optional sign and ASCII digits, nothing else.
STRICT_INTEGER = r"^[+-]?[0-9]+$"

_INT_TYPES = {"int": "int", "bigint": "bigint", "long": "bigint"}


def _typed(field: Column, dtype: str) -> tuple[Column, Column]:
    """The typed value and whether the field parsed."""
    if dtype == "string":
        return field, F.lit(True)
    if dtype in _INT_TYPES:
        value = F.when(field.rlike(STRICT_INTEGER), field.try_cast(_INT_TYPES[dtype]))
        return value, (field == "") | value.isNotNull()
    raise ValueError(f"unsupported CSV field type {dtype!r}")


def csv_table(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    *,
    line: str = "line",
    delimiter: str = ",",
    comment_prefix: str | None = None,
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Parse text lines into a typed table with the declared ``fields``.

    ``fields`` is a list of ``(name, type)`` with types ``string``, ``int``
    or ``bigint``.  Columns in ``keep`` (such as the file and line number)
    are carried through.
    """
    text = F.col(line)
    skip = text == ""
    if comment_prefix:
        skip = skip | text.startswith(comment_prefix)
    parts = F.split(text, _regex_literal(delimiter), -1)
    staged = lines.filter(~skip).withColumn("__parts", parts)
    cols, oks = [], [F.size("__parts") == len(fields)]
    for i, (name, dtype) in enumerate(fields):
        value, ok = _typed(F.get(F.col("__parts"), i), dtype)
        cols.append(value.alias(name))
        oks.append(ok)
    good = oks[0]
    for ok in oks[1:]:
        good = good & ok
    return staged.filter(good).select(*keep, *cols)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def register_csv_table(spark: SparkSession, name: str, lines: DataFrame, fields, **options) -> DataFrame:
    """Register the typed table under ``name`` and return it."""
    table = csv_table(lines, fields, **options)
    table.createOrReplaceTempView(name)
    return table


def scan_filter(spark: SparkSession, name: str, predicate: str) -> DataFrame:
    """Scan a registered table by name and filter it by a SQL expression."""
    return spark.table(name).filter(F.expr(predicate))
