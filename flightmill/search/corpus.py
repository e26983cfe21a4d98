"""Searchable fields and result sort orders for the flight and airplane corpora."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when

from flightmill.functions.text import tokens
from flightmill.operators.paging import AIRPLANES_PER_PAGE, FLIGHTS_PER_PAGE

RELEVANCE = "relevance"


@dataclass(frozen=True)
class Corpus:
    """Search configuration for a document type.

    ``fields`` lists the searchable columns, most selective first. An ``exact`` field is indexed
    verbatim as a single token and does not contribute to the relevance score.
    """

    document_id: str
    fields: tuple[str, ...]
    page_size: int
    exact: tuple[str, ...] = ()

    def tokens(self, field: str, value: Column) -> Column:
        """Tokenize a field value, preserving order and duplicates. Null input returns null."""
        if field in self.exact:
            return when(value.isNotNull(), array_remove(array(value), ""))
        return tokens(value)

    def check_fields(self, names: Iterable[str]) -> None:
        """Raise ``ValueError`` if any name is not a searchable field."""
        if unknown_fields := set(names) - set(self.fields):
            raise ValueError(
                f"not searchable: {sorted(unknown_fields)}; use {self.fields}"
            )


FLIGHTS = Corpus(
    document_id="flight_id",
    fields=("tail_num", "flight_num", "flight_date", "origin", "dest", "carrier"),
    page_size=FLIGHTS_PER_PAGE,
    exact=("flight_date",),
)
AIRPLANES = Corpus(
    document_id="airplane_id",
    fields=(
        "tail_num",
        "serial_number",
        "owner_name",
        "model",
        "engine_model",
        "manufacturer_year",
        "owner_state",
        "manufacturer",
        "engine_manufacturer",
    ),
    page_size=AIRPLANES_PER_PAGE,
)

# Result sort orders. Columns sort ascending with nulls last; RELEVANCE sorts by score descending.
_WITHIN_DAY_ORDER = ("dep_time", "carrier", "flight_num", "origin", "dest", "tail_num")
BY_TIMETABLE = ("flight_date", *_WITHIN_DAY_ORDER)
BY_DATE_THEN_RELEVANCE = ("flight_date", RELEVANCE, *_WITHIN_DAY_ORDER)
BY_RELEVANCE = (RELEVANCE, "airplane_id")
BY_OWNER_THEN_RELEVANCE = ("owner_name", RELEVANCE, "airplane_id")
