"""Time conversions that never depend on the session time zone.

Spark renders ``TIMESTAMP`` values in ``spark.sql.session.timeZone``, so a
plain ``to_date(ts)`` gives different dates in different sessions.  These
helpers work on epoch microseconds instead and are exact in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000

# Fetch times in snapshot names and documents: yyyyMMdd_HHmmss.
FETCH_TIME_PATTERN = r"^[0-9]{8}_[0-9]{6}$"


def epoch_seconds_utc_date(t: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(t / F.lit(86400)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP (instant)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_minute(ts: Column) -> Column:
    """A TIMESTAMP truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_MINUTE)) * F.lit(_MICROS_PER_MINUTE))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def epoch_seconds_utc_ntz(t: Column) -> Column:
    """Epoch seconds as the UTC wall-clock TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", t, epoch)


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of an instant in the IANA zone ``tz`` (a column)."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), tz, utc_wall_clock(ts)))


def parse_fetch_time(s: Column) -> Column:
    """``yyyyMMdd_HHmmss`` text to TIMESTAMP_NTZ; NULL when malformed."""
    ok = s.rlike(FETCH_TIME_PATTERN)
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"),
        F.substring(s, 10, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 14, 2).cast("int"),
    )
    return F.when(ok, parsed)


def format_utc_fetch_time(ts: Column) -> Column:
    """An instant formatted as ``yyyyMMdd_HHmmss`` in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss")
