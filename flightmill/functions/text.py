"""String helpers for tokenization, labels and URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

# Fast path: most values are alphanumeric codes, which are much cheaper to match than to split.
_PLAIN_CODE = r"^[0-9A-Za-z]++\z"


def plain_words(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces."""
    normalized = trim(regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    return lower(when(text.rlike(_PLAIN_CODE), text).otherwise(normalized))


def tokens(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order and duplicates."""
    words = array_remove(split(plain_words(text), " "), "")
    return when(text.rlike(_PLAIN_CODE), array(lower(text))).otherwise(words)


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty."""
    text = col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def truncate_label(text: Column, max_length: int) -> Column:
    """Truncate an axis label to ``max_length`` characters, appending '...' if it was longer."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)


def strip_pagination_params(url: Column, separator: str) -> Column:
    """Truncate the URL before its last ``<separator>start=..&end=..``, if present."""
    before_end = regexp_extract(url, r"(?s)^(.+)&end=.", 1)
    base_url = regexp_extract(before_end, rf"(?s)^(.+){re.escape(separator)}start=.", 1)
    return coalesce(nullif(base_url, lit("")), url)
