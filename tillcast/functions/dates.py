"""Column expressions for dates. Timestamps are ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import strip, extract_full_match

MONTHS_PER_YEAR = 12

_ISO_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?+"
_EPOCH_MILLIS_PATTERN = r"[0-9]{13}"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MILLISECOND", millis, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss``, or 13-digit epoch milliseconds.

    Fall back to the first Spark datetime pattern in ``formats`` that matches the whole string.
    Return null if nothing matches.
    """
    iso = extract_full_match(text, _ISO_PATTERN)
    millis = extract_full_match(text, _EPOCH_MILLIS_PATTERN)
    built_in = iso.try_cast("timestamp_ntz"), from_epoch_millis(millis.cast("bigint"))
    return F.coalesce(*built_in, *[_parse_format(text, pattern) for pattern in formats])


def detect_format_index(text: Column, formats: Sequence[str]) -> Column:
    """Return the format ``parse_timestamp`` uses: 0 if built in, a 1-based index into ``formats``, or null if none."""
    candidates = [
        parse_timestamp(text),
        *[_parse_format(text, pattern) for pattern in formats],
    ]
    return F.coalesce(
        *[F.when(parsed.isNotNull(), index) for index, parsed in enumerate(candidates)]
    )


def _parse_format(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern``, treating it as UTC to avoid daylight saving gaps."""
    parsed = F.try_to_timestamp(
        F.concat(strip(text), F.lit("|Z")), F.lit(f"{pattern}|X")
    )
    parsed_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(parsed), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.when(F.year(parsed_ntz).between(1, 9999), parsed_ntz)


def month_start(timestamp: Column) -> Column:
    """Truncate to the first day of the month, the period key of every monthly table."""
    return F.trunc(timestamp.cast("date"), "month")


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return calendar attributes keyed by column name.

    ``dow`` starts at Monday = 0 and ``weekday_num`` at Sunday = 1. ``is_wend`` is 1 on Saturday and Sunday
    and 0 otherwise, including for null dates.
    """
    date = timestamp.cast("date")
    return {
        "year": F.year(date),
        "month_num": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "dow": F.weekday(date),
        "weekday_num": F.dayofweek(date),
        "is_wend": F.when(F.weekday(date) >= 5, 1).otherwise(0),
    }


def cyclic_month_features(timestamp: Column) -> dict[str, Column]:
    """Encode the month cyclically as ``month_sin`` and ``month_cos``, so December is adjacent to January.

    Values are rounded to 12 decimals so that mathematically equal values also compare equal as floats.
    """
    angles = [
        2 * math.pi * month / MONTHS_PER_YEAR for month in range(1, MONTHS_PER_YEAR + 1)
    ]
    return {
        name: F.element_at(
            F.lit([round(trig_fn(angle), 12) + 0.0 for angle in angles]),
            F.month(timestamp),
        )
        for name, trig_fn in (("month_sin", math.sin), ("month_cos", math.cos))
    }
