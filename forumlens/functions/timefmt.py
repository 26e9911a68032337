"""Time helpers that do not depend on the session time zone.

Clock hours and days are taken in UTC by epoch arithmetic, so a job gives the same buckets
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 3600 * 1_000_000
MICROS_PER_DAY = 86400 * 1_000_000


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_minute(ts: Column) -> Column:
    """``ts`` cut to the minute."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def http_date(ts: Column) -> Column:
    """HTTP-date text of a timestamp, e.g. ``Sat, 21 Apr 2018 20:34:06 GMT`` (UTC)."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(utc, "EEE, dd MMM yyyy HH:mm:ss 'GMT'")
