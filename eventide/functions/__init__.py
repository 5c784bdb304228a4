"""Column expressions shared by the operators: time parsing and formatting,
strict integer parsing and text decoding.  All of them run inside the JVM."""

from eventide.functions.times import (
    EPOCH_START,
    epoch_millis,
    from_epoch_millis,
    parse_local_datetime_utc,
    truncate_to_millis,
    utc_date,
    utc_iso_millis,
)
from eventide.functions.numbers import parse_integer

__all__ = [
    "EPOCH_START",
    "epoch_millis",
    "from_epoch_millis",
    "parse_local_datetime_utc",
    "truncate_to_millis",
    "utc_date",
    "utc_iso_millis",
    "parse_integer",
]
