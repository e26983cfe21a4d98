"""Route keys and delay classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, isnan, lit, when

# Inclusive lower bounds of classes 1, 2 and 3, in minutes of arrival delay.
DELAY_EDGES = (-15.0, 0.0, 30.0)

# User-facing labels for classes 0 to 3, and the fallback for any other stored prediction.
DELAY_LABELS = (
    "Early (15+ Minutes Early)",
    "Slightly Early (0-15 Minute Early)",
    "Slightly Late (0-30 Minute Delay)",
    "Very Late (30+ Minutes Late)",
)
UNKNOWN_DELAY_LABEL = "No entra"

DELAY_CLASSES = tuple(range(len(DELAY_LABELS)))


def route_key(origin: Column | str = "origin", dest: Column | str = "dest") -> Column:
    """Return the route key 'ORIGIN-DEST', or null if either airport is null."""
    return concat(origin, lit("-"), dest)


def delay_class(minutes: Column, edges: Sequence[float] = DELAY_EDGES) -> Column:
    """Bucket a delay by counting the edges at or below it. Return null for null and NaN."""
    return when(~isnan(minutes), sum((minutes >= edge).cast("int") for edge in edges))


def delay_label(prediction: Column) -> Column:
    """Map a predicted class to its display label."""
    cases = [
        when(prediction == class_id, label)
        for class_id, label in enumerate(DELAY_LABELS)
    ]
    return coalesce(*cases, lit(UNKNOWN_DELAY_LABEL))
