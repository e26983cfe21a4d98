"""Helpers for combining conditions and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def null_safe_isin(col_name: str, values: Sequence) -> Column:
    """Check whether the column is in ``values``, which may include None. Never returns null."""
    non_null_values = [value for value in values if value is not None]
    return coalesce(col(col_name).isin(non_null_values), lit(False)) | (
        isnull(col_name) & (None in values)
    )


def all_not_null(*col_names: str) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in col_names)


def sum_where(value: Column | str, condition: Column) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if there is none."""
    return coalesce(*[when(failed, reason) for reason, failed in checks.items()])


def all_failure_reasons(checks: Mapping[str, Column]) -> Column:
    """Return the names of all failure conditions that are true, in the order given."""
    return array_compact(
        array(*[when(failed, reason) for reason, failed in checks.items()])
    )


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a single-row generator, to be selected as a top-level column.

    Catalyst inlines ordinary expressions into every filter that uses them, but not generators.
    """
    return explode(array(value))
