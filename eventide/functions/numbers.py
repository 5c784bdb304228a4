"""Strict integer parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, with leading and trailing characters up to
# U+0020 (spaces, tabs, control characters) trimmed away.
INTEGER_TEXT_PATTERN = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$"


def parse_integer(text: Column | str, bits: int = 32) -> Column:
    """Parse ``text`` as a 32- or 64-bit integer, or NULL.

    Accepts an optional sign and digits once trimmed; decimals, letters,
    empty text and values out of range give NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    target = {32: "int", 64: "bigint"}[bits]
    digits = F.regexp_extract(t, INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(target))
