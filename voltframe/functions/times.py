"""Expressions for timestamps, market days and calendar dates."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from voltframe.functions.literals import literal
from voltframe.functions.numbers import snap_to_zero

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def local_date(timestamp: str, time_zone: str) -> str:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(f"from_utc_timestamp({timestamp}, {literal(time_zone)})")


def local_midnight(day: str, time_zone: str) -> str:
    """Return the timestamp at which a date starts in the given time zone."""
    return f"to_utc_timestamp(timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L), {literal(time_zone)})"


def is_in_date_range(timestamp: str, first: date, last: date, time_zone: str) -> str:
    """Check that a timestamp is in an inclusive local date range. Unlike a `local_date` filter, this allows predicate pushdown."""
    start, end = (
        datetime.combine(day, time(), ZoneInfo(time_zone))
        for day in (first, last + timedelta(days=1))
    )
    return f"{timestamp} >= {literal(start)} AND {timestamp} < {literal(end)}"


def grid_timestamp(start: str, position: str, step_seconds: str) -> str:
    """Return the timestamp at a 1-based position on a regular time grid, or null on overflow."""
    offset = f"try_multiply({position} - 1L, {step_seconds} * 1000000L)"
    return f"timestamp_micros(try_add(unix_micros({start}), {offset}))"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with optional seconds, or return null. Assumes UTC if there is no offset."""
    trimmed = f"btrim({text}, ' \\t\\r\\n')"
    with_offset = (
        rf"IF({trimmed} RLIKE r'Z|[+-]\d\d:', {trimmed}, concat({trimmed}, 'Z'))"
    )
    pattern = literal("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX")
    return f"try_to_timestamp({with_offset}, {pattern})"


def parse_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, or return null."""
    return rf"try_cast(regexp_substr({text}, r'^\d{{4}}-\d\d-\d\d\z') AS DATE)"


def parse_lenient_date(text: str) -> str:
    """Parse a year-month-day date with optional zero padding and surrounding whitespace, or return null."""
    return rf"try_cast(regexp_extract({text}, r'^\s*(\d{{4}}-\d\d?-\d\d?)\s*\z', 1) AS DATE)"


def cyclical_encoding(value: str, period: int) -> tuple[str, str]:
    """Encode a periodic value as sine and cosine, so that the end of the cycle is adjacent to its start."""
    angle = f"2 * pi() * {value} / {period}"
    return snap_to_zero(f"sin({angle})"), snap_to_zero(f"cos({angle})")


def easter_sunday(year: str) -> str:
    """Return Easter Sunday, the first Sunday after the Paschal full moon. Valid for the years 1900 to 2199."""
    metonic_index = f"pmod({year}, 19)"
    full_moon_offset = f"pmod(19 * {metonic_index} + 24, 30)"
    corrected_offset = f"{full_moon_offset} - IF({full_moon_offset} = 29 OR ({full_moon_offset} = 28 AND {metonic_index} > 10), 1, 0)"
    return f"next_day(date_add(make_date({year}, 3, 21), int({corrected_offset})), 'Sunday')"
