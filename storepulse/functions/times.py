"""Timestamp parsing and bucketing in the session time zone (see `session.configure_session`)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.columns import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_CASTABLE_PATTERN = (
    rf"^{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?{_ZONE_PATTERN}?)?)?\z"
)
_ZONE_WITHOUT_SECONDS_PATTERN = rf"^{_DATE_PATTERN}[ T]\d\d:\d\d{_ZONE_PATTERN}\z"
_SECONDS_POSITION = len("yyyy-MM-dd HH:mm") + 1
_STANDARD_SEPARATORS = {5: b"-", 8: b"-", 11: b" ", 14: b":", 17: b":"}


def parse_timestamp(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse an ISO date with optional time, fractional seconds and zone, after trimming spaces.

    Invalid input returns null, or raises if `strict`. A plain cast is not enough: it parses `12:30`
    as a time today and `2024` as January 1, but rejects a zone offset directly after the minutes.
    """
    text = as_column(text)
    trimmed = F.trim(text)
    with_seconds = F.overlay(trimmed, F.lit(":00"), _SECONDS_POSITION, 0)
    parsed = (
        F.when(_has_standard_format(text), text)
        .when(trimmed.rlike(_CASTABLE_PATTERN), trimmed)
        .when(trimmed.rlike(_ZONE_WITHOUT_SECONDS_PATTERN), with_seconds)
        .try_cast("timestamp")
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not a valid time: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def _has_standard_format(text: Column) -> Column:
    """Whether the separators sit where `2024-01-31 18:05:09` has them, and a digit comes last.

    The cast checks the rest. Looking at a few bytes costs a fraction of matching a pattern.
    """
    text_bytes = text.cast("binary")
    is_standard = (F.length(text_bytes) == 19) & F.substring(text_bytes, 19, 1).between(
        b"0", b"9"
    )
    for position, separator in _STANDARD_SEPARATORS.items():
        is_standard &= F.substring(text_bytes, position, 1) == separator
    return is_standard


def month_bucket(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its month, keeping the timestamp type."""
    return F.date_trunc("month", as_column(timestamp))


def day_bucket(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def is_before(timestamp: ColumnOrName, day: date) -> Column:
    """Return whether a timestamp precedes `day`, as a plain comparison that allows data skipping."""
    return as_column(timestamp) < F.lit(day).cast("timestamp")


def is_in_date_range(
    timestamp: ColumnOrName, start_date: date, end_date: date
) -> Column:
    """Return whether a timestamp falls between `start_date` and `end_date`, inclusive."""
    return ~is_before(timestamp, start_date) & is_before(
        timestamp, end_date + timedelta(days=1)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`; compare with `SECOND`, `MINUTE` or `HOUR`."""
    return F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))


def micros_to_seconds(micros: Column) -> Column:
    """Floor microseconds to whole seconds using only integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(SECOND)), F.lit(SECOND))
