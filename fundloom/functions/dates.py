"""Date parsers for each feed's format, and timestamp helpers independent of the session time zone.

The exchange mostly uses the ROC calendar (years offset by 1911), so ``114/10/08`` is 2025-10-08.
Invalid dates parse to null.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    get,
    hour,
    lit,
    make_timestamp_ntz,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    try_make_timestamp_ntz,
    when,
)

from fundloom.functions.numbers import ASCII_DIGITS, FULL_WIDTH_DIGITS

# The ROC-to-Gregorian year offset, the largest price or quote year interpreted as an ROC year, and
# the valid year range for dividend dates.
ROC_YEAR_OFFSET = 1911
MAX_ROC_YEAR = 300
DIVIDEND_YEAR_RANGE = (1990, 2100)


def price_date(text: Column) -> Column:
    """Parse a slash- or hyphen-separated price date, ignoring any other non-digit characters."""
    return _parse_slashed_date(_normalize_date_text(text, "／－-"), MAX_ROC_YEAR)


def dividend_date(text: Column) -> Column:
    """Parse like :func:`price_date`, but also accept ``114年10月08日`` and require a year in ``DIVIDEND_YEAR_RANGE``."""
    return _parse_slashed_date(
        _normalize_date_text(text, "／－-年月"),
        ROC_YEAR_OFFSET - 1,
        DIVIDEND_YEAR_RANGE,
    )


def quote_date(text: Column) -> Column:
    """Strictly parse ``114/10/08`` or ``114年10月08日``, allowing only whitespace around each part."""
    slashed_text = when(text.contains("年"), translate(text, "年月日", "//")).otherwise(
        text
    )
    normalized = translate(slashed_text, FULL_WIDTH_DIGITS, ASCII_DIGITS)
    trimmed = regexp_replace(normalized, r"(?U)(?<![^/])\s++|(?<!\s)\s++(?![^/])", "")
    return _parse_slashed_date(trimmed, MAX_ROC_YEAR)


def in_date_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check whether a date is in ``[start, end]``. A ``None`` bound is unbounded; a reversed range matches nothing."""
    return date_col.between(str(start or date.min), str(end or date.max))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        dayofmonth(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def _normalize_date_text(text: Column, separators: str) -> Column:
    normalized = translate(
        text, FULL_WIDTH_DIGITS + separators, ASCII_DIGITS + "/" * len(separators)
    )
    return regexp_replace(normalized, "[^0-9/]", "")


def _parse_slashed_date(
    slashed_text: Column, max_roc_year: int, year_range: tuple[int, int] = (1, 9999)
) -> Column:
    parts = split(regexp_extract(slashed_text, r"^[0-9]++/[0-9]++/[0-9]++\z", 0), "/")
    raw_year, month, day = (get(parts, index).try_cast("int") for index in range(3))
    year = raw_year + when(raw_year <= max_roc_year, ROC_YEAR_OFFSET).otherwise(0)
    midnight = (lit(0),) * 3
    return try_make_timestamp_ntz(
        when(year.between(*year_range), year), month, day, *midnight
    ).cast("date")
