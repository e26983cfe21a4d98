"""Date and ISO-8601 timestamp parsing. Days and hours are always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"T\d\d:\d\d:\d\d(?:\.\d++)?"
_ISO_DATETIME_PATTERN = (
    r"^(?!0000)(\d{4})(?:-(\d\d)-|(\d\d))(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)


def real_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date, ignoring the rest of the string."""
    return real_date(regexp_extract(text, f"^{_DATE}", 0))


def year_month(text: Column) -> Column:
    """Extract yyyy-MM from a yyyy-MM-dd date, returning null if the date is invalid."""
    return when(real_date(text).isNotNull(), substring_index(text, "-", 2))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The two common formats are cast directly. Truncated and compact formats, such as '2024-02-25'
    or '20240225T0930+01', are first expanded to the full format.
    """
    expanded = regexp_replace(
        text, _ISO_DATETIME_PATTERN, "$1-$2$3-$4T$5:$6:$7.$8UTC$9"
    )
    zero_filled = regexp_replace(expanded, r"(?<=[T:.])(?=[:.U])", "00")
    return (
        when(text.rlike(rf"^{_DATE_AND_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"^{_DATE_AND_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(_ISO_DATETIME_PATTERN), zero_filled)
        .try_cast("timestamp")
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def period_start(instant: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window of the given length."""
    return timestamp_seconds(floor(unix_seconds(instant) / seconds) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def day_columns(date_col: Column, *, monday: int) -> dict[str, Column]:
    """Build the three calendar features. Monday is 1 in training data and 0 in messages."""
    return {
        "day_of_month": dayofmonth(date_col),
        "day_of_week": weekday(date_col) + monday,
        "day_of_year": dayofyear(date_col),
    }
