"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS)
    return F.timestamp_micros(micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (delta / F.lit(1_000_000)).cast("bigint")
