"""Event-time expressions.

Event time is a Spark ``timestamp`` cut to whole milliseconds.  Every helper
here is independent of the session time zone: parsing appends an explicit
``Z``, and formatting and day extraction work from epoch milliseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock that repairs missing or unparsable event times starts here
# (UTC); the first repaired time is one millisecond later.
EPOCH_START = _dt.datetime(2024, 3, 1, tzinfo=_dt.timezone.utc)

# ISO local date-time accepted as event time: YYYY-MM-DDTHH:MM with optional
# :SS and optional .F of 1 to 9 fraction digits.  Groups: date, hour:minute,
# seconds, fraction.
LOCAL_DATETIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_datetime_utc(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM[:SS[.F]]`` as a UTC instant cut to ms.

    Returns NULL for anything else, including impossible dates and times
    (30 February, hour 24, second 60) and NULL input.
    """
    t = _col(text)
    ok = t.rlike(LOCAL_DATETIME_PATTERN)
    date = F.regexp_extract(t, LOCAL_DATETIME_PATTERN, 1)
    hm = F.regexp_extract(t, LOCAL_DATETIME_PATTERN, 2)
    sec = F.regexp_extract(t, LOCAL_DATETIME_PATTERN, 3)
    frac = F.regexp_extract(t, LOCAL_DATETIME_PATTERN, 4)
    canonical = F.concat(
        date,
        F.lit("T"),
        hm,
        F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec),
        F.lit("."),
        F.rpad(F.substring(frac, 1, 3), 3, "0"),
        F.lit("Z"),
    )
    return F.when(ok, canonical.try_cast("timestamp"))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01T00:00:00Z, rounded down."""
    return F.unix_millis(_col(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after the epoch."""
    return F.timestamp_millis(_col(ms))


def truncate_to_millis(ts: Column | str) -> Column:
    """Cut a timestamp down to whole milliseconds."""
    return from_epoch_millis(epoch_millis(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(epoch_millis(ts) / F.lit(86_400_000)).cast("int"))


def utc_iso_millis(ts: Column | str) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS.mmm`` in UTC."""
    ms = epoch_millis(ts)
    day_ms = F.pmod(ms, F.lit(86_400_000))
    day = F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))

    def two(v: Column, width: int = 2) -> Column:
        return F.lpad(v.cast("string"), width, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(day_ms / 3_600_000)),
        F.lit(":"),
        two(F.floor(F.pmod(day_ms, F.lit(3_600_000)) / 60_000)),
        F.lit(":"),
        two(F.floor(F.pmod(day_ms, F.lit(60_000)) / 1000)),
        F.lit("."),
        two(F.pmod(day_ms, F.lit(1000)), 3),
    )
