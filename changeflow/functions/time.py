"""Calendar buckets of instants in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE


def utc_minute(ts: Column) -> Column:
    """The instant truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_MINUTE)) * F.lit(_MICROS_PER_MINUTE))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
