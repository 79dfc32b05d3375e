"""Conversions between epoch seconds and strings, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.domain import DAY, HOUR, TIMEFRAMES
from wickline.functions import ColumnOrName, to_column
from wickline.functions.numbers import floor_to_multiple, parse_number, integer_divide

MICROS = 1_000_000

# Larger values are either millisecond timestamps or invalid.
EPOCH_LIMIT = 10_000_000_000

_IST_OFFSET = 5 * HOUR + 30 * 60

_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d)([-/])(\d\d)\2(\d{4})"
_NO_SECONDS_PATTERN = r"( \d\d:\d\d)\z"


def explode_timeframes() -> Column:
    """Explode each row into one row per ``timeframe``: hourly and daily."""
    return F.explode(F.lit(list(TIMEFRAMES))).alias("timeframe")


def candle_seconds(timeframe: ColumnOrName) -> Column:
    """Return the candle duration in seconds: an hour for hourly series, otherwise a day."""
    return F.when(to_column(timeframe) == "hourly", HOUR).otherwise(DAY)


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether a number is in the valid range for epoch seconds."""
    return (to_column(seconds) >= 0) & (to_column(seconds) < EPOCH_LIMIT)


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse a decimal string as whole epoch seconds; return null if it is non-numeric or out of range."""
    seconds = parse_number(text)
    return F.when(is_valid_epoch(seconds), seconds.cast("long"))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return null if it is invalid."""
    text = to_column(text)
    zoned = F.concat(text, F.when(F.length(text) == 10, " 00:00:00Z").otherwise("Z"))
    return F.when(text.rlike(_ISO_PATTERN), zoned.try_cast("timestamp"))


def parse_zoned_iso(text: ColumnOrName) -> Column:
    """Like :func:`parse_iso`, but also accept a ``T``, missing or fractional seconds, and ``Z`` or a UTC offset."""
    text = to_column(text)
    datetime_pattern = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    zoned = F.when(
        text.rlike(rf"{datetime_pattern}\z"), F.concat(with_seconds, F.lit("Z"))
    )
    zoned = zoned.when(
        text.rlike(rf"{datetime_pattern}(Z|[+-]\d\d(:?\d\d)?)\z"), with_seconds
    )
    return F.coalesce(zoned.try_cast("timestamp"), parse_iso(text))


def parse_day_first(text: ColumnOrName) -> Column:
    """Like :func:`parse_iso`, but also accept ``dd-MM-yyyy``, ``dd/MM/yyyy`` and times without seconds."""
    year_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1")
    return parse_iso(F.regexp_replace(year_first, _NO_SECONDS_PATTERN, "$1:00"))


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        integer_divide(floor_to_multiple(seconds, DAY), DAY).cast("int")
    )


def format_utc(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add(
        "SECOND", to_column(seconds), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def utc_offset_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss+00:00``."""
    return F.concat(format_utc(seconds), F.lit("+00:00"))


def ist_offset_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds in Indian Standard Time, as ``yyyy-MM-dd HH:mm:ss+05:30``."""
    return F.concat(format_utc(to_column(seconds) + _IST_OFFSET), F.lit("+05:30"))


def span_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days between two timestamps, rounded half-even to two decimals."""
    return F.bround((F.unix_micros(end) - F.unix_micros(start)) / (DAY * MICROS), 2)


def relative_age(timestamp: ColumnOrName, as_of: int) -> Column:
    """Format a timestamp's age relative to ``as_of``: ``Just now``, ``5m ago``, ``3h ago`` or ``12d ago``."""
    seconds = integer_divide(as_of * MICROS - F.unix_micros(timestamp), MICROS)
    return (
        F.when(seconds < 60, "Just now")
        .when(seconds < HOUR, F.concat(integer_divide(seconds, 60), F.lit("m ago")))
        .when(seconds < DAY, F.concat(integer_divide(seconds, HOUR), F.lit("h ago")))
        .otherwise(F.concat(integer_divide(seconds, DAY), F.lit("d ago")))
    )
