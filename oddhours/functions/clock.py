"""Expressions for wall-clock timestamps, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, weekday, weekofyear

from oddhours.config import WORKING_HOURS

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# 2,000 years before the Unix epoch: precedes any valid date and is at the same point in the Gregorian cycle.
_ORIGIN = "TIMESTAMP_NTZ '-0030-01-01 00:00:00'"


def is_off_hours(hour: Column) -> Column:
    """Return 1 for an hour outside working hours, otherwise 0."""
    return (~hour.between(*WORKING_HOURS)).cast("int")


def is_weekend(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= DAY_NAMES.index("Saturday")).cast("int")


def calendar_columns(timestamp_col: str) -> dict[str, Column]:
    """Derive the event log's six calendar columns from the event timestamp."""
    day = col(timestamp_col).cast("date")
    hour = F.hour(timestamp_col)
    return {
        "date": day,
        "hour_of_day": hour,
        "day_of_week": get(lit(list(DAY_NAMES)), weekday(day)),
        "week_number": weekofyear(day),
        "is_off_hours": is_off_hours(hour),
        "is_weekend": is_weekend(day),
    }


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `F.lit`, this avoids the JVM's calendar and time zone conversion."""
    return expr(f"DATE '{day.isoformat()}'")


def minutes_interval(minutes: int | str) -> Column:
    """Build an interval from a number of minutes, given as a constant or a column name."""
    return expr(f"make_dt_interval(0, 0, {minutes})")


def to_second_index(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since `_ORIGIN`."""
    return expr(f"CAST({timestamp_col} - {_ORIGIN} AS BIGINT)")


def interval_to_microseconds(interval: Column) -> Column:
    """Convert an interval between wall-clock timestamps to microseconds without losing precision."""
    return (interval.cast("decimal(20, 6)") * 1_000_000).cast("long")


def to_time_bucket(timestamp_col: str, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return expr(
        f"CAST({timestamp_col} - {_ORIGIN} AS BIGINT) div {60 * bucket_minutes}"
    )


def as_instant(timestamp_col: str) -> Column:
    """Convert a wall-clock timestamp to an instant for watermarking: treat it as UTC and add 2,000 years.

    UTC has no daylight saving transitions. The offset is needed because watermarks start at 1970-01-01
    and would drop events from a collector whose clock was never set.
    """
    return expr(
        f"timestamp_seconds(CAST({timestamp_col} - {_ORIGIN} AS DECIMAL(18, 6)))"
    )


def as_wall_clock(instant_col: str) -> Column:
    """Convert an `as_instant` value back to a wall-clock timestamp, truncated to whole seconds."""
    return expr(f"{_ORIGIN} + INTERVAL '1' SECOND * unix_seconds({instant_col})")
