"""Local wall-clock parts of UTC instants, independent of the session zone.

The feed's local time is a fixed offset from UTC.  Hours and dates are
computed arithmetically from epoch seconds, so the result does not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (truncated toward minus infinity)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def local_hour(ts: Column, offset_s: int) -> Column:
    """Local hour 0..23 of an instant, for a fixed UTC offset in seconds."""
    return F.pmod(F.floor((epoch_seconds(ts) + F.lit(offset_s)) / F.lit(3600)), F.lit(24)).cast("int")


def local_date(ts: Column, offset_s: int) -> Column:
    """Local calendar date of an instant."""
    days = F.floor((epoch_seconds(ts) + F.lit(offset_s)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def local_stamp_to_utc(stamp: Column, offset_s: int) -> Column:
    """'YYYY-MM-DD_HH' read as local time, returned as the UTC instant."""
    day = F.unix_date(F.try_to_date(F.substring(stamp, 1, 10), "yyyy-MM-dd"))
    hour = F.substring(stamp, 12, 2).try_cast("int")
    secs = day.cast("bigint") * 86400 + hour * 3600 - F.lit(offset_s)
    return F.timestamp_seconds(secs)


def local_midnight_utc(date_text: str, offset_s: int) -> Column:
    """UTC instant of local midnight of a date written 'YYYY-MM-DD'."""
    return local_stamp_to_utc(F.lit(date_text + "_00"), offset_s)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
