"""Nanosecond epoch integers to UTC timestamps and dates.

Raw times are ``long`` epoch nanoseconds.  A double holds only 53 bits, so a
float division would move a last-nanosecond value into the next microsecond
or day; every conversion here floors with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampNTZType, TimestampType, DateType

NS_PER_MICRO = 1_000
NS_PER_SECOND = 1_000_000_000
NS_PER_DAY = 86_400 * NS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward negative infinity, exact for longs."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def ns_to_timestamp(c: Column | str) -> Column:
    """Epoch nanoseconds -> UTC timestamp, floored to whole microseconds."""
    return F.timestamp_micros(floor_div(c, NS_PER_MICRO))


def ns_to_date(c: Column | str) -> Column:
    """Epoch nanoseconds -> UTC calendar date (independent of the session zone)."""
    return F.date_from_unix_date(floor_div(c, NS_PER_DAY).cast("int"))


def to_instant(c: Column | str, data_type: DataType) -> Column:
    """A raw time column of any supported physical type -> timestamp.

    Nanosecond longs are floored to microseconds; true timestamps pass through
    (a zone-less timestamp is read as UTC); dates become midnight UTC.
    """
    c = _col(c)
    if isinstance(data_type, LongType):
        return ns_to_timestamp(c)
    if isinstance(data_type, TimestampType):
        return c
    if isinstance(data_type, TimestampNTZType):
        return F.to_utc_timestamp(c.cast("timestamp"), "UTC")
    if isinstance(data_type, DateType):
        return F.to_utc_timestamp(c.cast("timestamp"), "UTC")
    raise ValueError(f"unsupported time column type {data_type.simpleString()}")


def instant_to_date(c: Column | str, data_type: DataType) -> Column:
    """UTC calendar date of a raw time column of any supported physical type."""
    c = _col(c)
    if isinstance(data_type, LongType):
        return ns_to_date(c)
    if isinstance(data_type, DateType):
        return c
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_from_unix_date(
            floor_div(F.unix_micros(to_instant(c, data_type)), 86_400_000_000).cast("int")
        )
    raise ValueError(f"unsupported time column type {data_type.simpleString()}")
