"""Numeric parsing. Invalid input returns null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, substring_index, trim, when

_PLAIN_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def _trim_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"^ *+{pattern} *+\z"), trim(text))


def whole_part(text: Column) -> Column:
    """Parse the integer part of a plain decimal number: '03', ' 3' and '3.7' all return 3."""
    digits = substring_index(_trim_if_matches(text, _PLAIN_DECIMAL), ".", 1)
    return when(digits.isin("", "+", "-"), 0).otherwise(digits.try_cast("int"))


def whole_number(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Decimals such as '5.0' return null."""
    return _trim_if_matches(text, r"[+-]?\d++").try_cast("int")


def decimal_number(text: Column) -> Column:
    """Parse a finite double with an optional sign and exponent. 'nan' and '5 min' return null."""
    return finite_or_null(
        _trim_if_matches(text, _PLAIN_DECIMAL + r"(?:[eE][+-]?\d++)?").try_cast(
            "double"
        )
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    return integer_divide(count * 20_000 + total, total * 2) / 100
