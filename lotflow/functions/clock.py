"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

`date_trunc`, `timestampdiff`, `unix_timestamp` and `date_format` convert a TIMESTAMP_NTZ using the
session time zone and give incorrect results around DST transitions. The expressions here use only
intervals and date parts, which are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    extract,
    lit,
    make_dt_interval,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

from lotflow.functions.arithmetic import integer_divide

# Minimum and maximum timestamps accepted by the event table, inclusive.
_STORABLE_TIME_RANGE = ("1753-01-01 00:00:00", "9999-12-31 23:59:59.999999")

_DAYS_BEFORE_1970 = (date(1970, 1, 1) - date.min).days


def interval_since_year_one(timestamp: Column | str) -> Column:
    """Return the interval since 0001-01-01. It is never negative, so truncation always rounds down."""
    column = col(timestamp) if isinstance(timestamp, str) else timestamp
    return column - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def _to_epoch_units(timestamp: Column | str, unit: str, units_per_day: int) -> Column:
    return (
        interval_since_year_one(timestamp).cast(f"interval {unit}").cast("long")
        - _DAYS_BEFORE_1970 * units_per_day
    )


def to_epoch_seconds(timestamp: Column | str) -> Column:
    return _to_epoch_units(timestamp, "second", 24 * 60 * 60)


def to_epoch_minutes(timestamp: Column | str) -> Column:
    return _to_epoch_units(timestamp, "minute", 24 * 60)


def to_epoch_hours(timestamp: Column | str) -> Column:
    return _to_epoch_units(timestamp, "hour", 24)


def ceil_to_epoch_hours(timestamp_col: str) -> Column:
    """Convert a timestamp to hours since the epoch, rounding up."""
    return to_epoch_hours(col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")) + 1


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert hours since the epoch to a timestamp. Inverse of `to_epoch_hours`."""
    return timestamp_add("HOUR", epoch_hours, expr("TIMESTAMP_NTZ '1970-01-01'"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries crossed rather than elapsed minutes: 08:10:59 to 08:11:00 gives 1."""
    return to_epoch_minutes(end) - to_epoch_minutes(start)


def minutes(count: int) -> Column:
    """Return an interval literal of `count` minutes."""
    return make_dt_interval(mins=lit(count))


def at_hour(day: Column, hour: Column) -> Column:
    return timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def hour_start(timestamp: Column) -> Column:
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert a TIMESTAMP instant to wall-clock time in `zone`."""
    utc = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return convert_timezone(lit("UTC"), lit(zone), utc)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the year, month, date and hour expressions, keyed by column name."""
    return {
        "event_year": year(timestamp),
        "event_month": month(timestamp),
        "event_date": timestamp.cast("date"),
        "event_hour": F.hour(timestamp),
    }


def round_to_storage_precision(timestamp: Column) -> Column:
    """Round to the event table's precision: the nearest 1/300 second, then the nearest millisecond.

    Rounding is half-up, and the result can roll over to the next day.
    """
    micros = (extract(lit("SECOND"), timestamp) * 1_000_000).cast("long")
    ticks = integer_divide(micros * 3 + 5_000, 10_000)
    millis = integer_divide(ticks * 10 + 1, 3)
    return timestamp_add("MICROSECOND", millis * 1_000 - micros, timestamp)


def is_storable(timestamp: Column) -> Column:
    """Check whether a timestamp is within the range accepted by the event table."""
    min_timestamp, max_timestamp = (
        expr(f"TIMESTAMP_NTZ '{bound}'") for bound in _STORABLE_TIME_RANGE
    )
    return timestamp.between(min_timestamp, max_timestamp)
