"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    window,
)

from cardsieve.schemas import TIMESTAMP_TYPE

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

# Message timestamps use the format yyyy-MM-dd HH:mm:ss, with either a space or T as the separator.
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_DATETIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def moment(value: date | datetime) -> Column:
    """Return a timezone-naive timestamp literal. A date is interpreted as midnight."""
    return expr(f"{TIMESTAMP_TYPE} '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {format_duration(duration)}")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def count_whole_units(elapsed: Column, unit: timedelta) -> Column:
    """Return the integer quotient of the ``elapsed`` interval divided by ``unit``."""
    return call_function("div", elapsed, interval(unit))


def seconds(elapsed: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return count_whole_units(elapsed, MICROSECOND) / 1e6


def epoch_micros(timestamp: Column) -> Column:
    return count_whole_units(timestamp - moment(EPOCH), MICROSECOND)


def to_instant(timestamp: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    return moment(EPOCH) + interval(MICROSECOND) * unix_micros(instant)


def window_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time_col``. Use only once per ``select``.

    Unlike ``F.window``, which drops rows with a null timestamp, this keeps them and returns null.
    """
    start = window(coalesce(time_col, moment(EPOCH)), format_duration(duration))[
        "start"
    ]
    return when(isnotnull(time_col), start)


def to_day(time_col: str) -> Column:
    return col(time_col).cast("date")


def week_start(time_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_day(time_col), "week")


def format_time(time_col: str) -> Column:
    """Format a timestamp in the message format, dropping fractional seconds."""
    return substring(col(time_col).cast("string"), 1, _DATETIME_LENGTH)


def parse_time(text: Column) -> Column:
    """Parse a timestamp with up to six fractional digits, returning null for invalid input."""
    return when(
        text.rlike(rf"\A{_DATETIME_PATTERN}(\.\d{{1,6}})?\z"),
        text.try_cast(TIMESTAMP_TYPE),
    )


def parse_time_to_seconds(text: Column, ignored_tail: str) -> Column:
    """Parse a timestamp to whole seconds, ignoring a suffix matching ``ignored_tail``. Return null if invalid."""
    is_well_formed = text.rlike(rf"(?s)\A{_DATETIME_PATTERN}({ignored_tail})?\z")
    return when(
        is_well_formed, substring(text, 1, _DATETIME_LENGTH).try_cast(TIMESTAMP_TYPE)
    )
