"""Parsing and arithmetic for timestamps without a time zone.

``date_trunc``, ``timestamp_diff`` and ``to_timestamp`` convert through the session time zone, which
shifts wall-clock times near daylight-saving transitions. These functions stay in ``timestamp_ntz``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    hour,
    lit,
    pmod,
    regexp_extract,
    timestamp_add,
    to_date,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
)

from forecourt.functions.text import drop_separators

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# English month names, hard-coded because the calendar module depends on the system locale.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
SHORT_MONTH_NAMES = tuple(name[:3] for name in MONTH_NAMES)

# Day-first date formats with an optional time component.
DAY_FIRST_FORMATS = (
    "dd/MM/yyyy[ HH:mm:ss]",
    "dd/MM/yyyy'T'HH:mm:ss",
    "dd/MM/yyyy H:mm",
)

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_SERIAL_DATE_PATTERN = r"^\d{5}(?:\.\d+)?\z"
_MONTH_LABEL_PATTERN = rf"(?i)^(?:{'|'.join(SHORT_MONTH_NAMES)}) (?!0000)\d{{4}}\z"
_EARLIEST_MONTH_PATTERN = (
    rf"(?is)^(?:{'|'.join(f'.*{name}' for name in SHORT_MONTH_NAMES)})(?<=(...))"
)


def parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional ``HH:mm:ss``, or return null if invalid.

    ``fallback_formats`` are Spark datetime patterns, tried in order after ISO. Formats are never
    inferred, so ``01/02/2024`` is parsed only if the caller supplies a matching pattern.
    """
    iso = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return coalesce(
        iso, *[_parse_with_format(text, pattern) for pattern in fallback_formats]
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    is_valid = F.year(try_to_timestamp(text, lit(pattern))).between(1, 9999)
    return to_timestamp_ntz(when(is_valid, text), lit(pattern))


def parse_serial_date(text: Column) -> Column:
    """Parse a five-digit Excel serial date (days since 1899-12-30), or return null if invalid.

    The result is rounded to the nearest second.
    """
    days = when(text.rlike(_SERIAL_DATE_PATTERN), text).try_cast("decimal(30,25)")
    seconds = F.round(days * lit(SECONDS_PER_DAY).cast("decimal(5,0)")).cast("long")
    return timestamp_add("SECOND", seconds, lit("1899-12-30").cast("timestamp_ntz"))


def parse_month(label: Column) -> Column:
    """Parse a label like ``Jan 2024`` to the first day of the month, or return null if invalid.

    The label must match this format exactly, ignoring case.
    """
    return to_date(when(label.rlike(_MONTH_LABEL_PATTERN), label), "MMM yyyy")


def parse_month_from_filename(
    filename: Column, year_lookup: Mapping[str, int]
) -> Column:
    """Return the first day of the month found in a filename, or null if there is no match.

    Month and year are matched as substrings, ignoring case, ``-`` and ``_``. If several match, use
    the earliest calendar month and the first matching key of ``year_lookup`` (substring to year).
    """
    text = drop_separators(filename)
    month = regexp_extract(text, _EARLIEST_MONTH_PATTERN, 1)
    years = [when(text.contains(key), f" {year}") for key, year in year_lookup.items()]
    return parse_month(concat(month, coalesce(*years)))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def jitter_time(day: Column, row_hash: Column) -> Column:
    """Return a uniformly distributed timestamp on ``day``, hash-based for deterministic retries."""
    return timestamp_add(
        "SECOND", pmod(row_hash, SECONDS_PER_DAY), day.cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``, treating every day as 24 hours."""
    return (end - start).cast("decimal(18,6)").cast("double")


def period_number(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from 0001-01-01."""
    elapsed = timestamp - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("bigint") / window_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
