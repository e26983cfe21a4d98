"""Parse aircraft records from stored HTML pages of the aircraft registry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    forall,
    get,
    isnotnull,
    lit,
    nullifzero,
    transform,
    when,
)

from flightmill.functions import html_tables as html
from flightmill.functions.conditions import evaluate_once
from flightmill.functions.text import is_filled

INQUIRY_URL = "https://registry.example/inquiry?mark="

# The 0-based (table, cell) position of each field in the standard page layout.
FIELD_CELLS = {
    "serial_number": (3, 1),
    "manufacturer": (3, 5),
    "model": (3, 9),
    "manufacturer_year": (3, 25),
    "owner_name": (4, 1),
    "owner_state": (4, 9),
    "engine_manufacturer": (5, 1),
    "engine_model": (5, 5),
}

# The label text in the cell preceding each field.
FIELD_LABELS = {
    "serial_number": "Serial Number",
    "manufacturer": "Manufacturer",
    "model": "Model",
    "manufacturer_year": "Year Built",
    "owner_name": "Name",
    "owner_state": "State",
    "engine_manufacturer": "Engine Manufacturer",
    "engine_model": "Engine Model",
}


def records_by_position(
    pages: DataFrame, cells: Mapping[str, tuple[int, int]] = FIELD_CELLS
) -> DataFrame:
    """Extract one column per field by table and cell position, and add a ``parsed`` flag.

    If any of the cells is missing from a page, ``parsed`` is false and all its fields are null.
    """
    tags, texts = col("_tags"), col("_texts")
    table_cells = {
        f"_table_{index}": html.find_cell_positions(
            tags, col("_tables"), col("_cells"), index
        )
        for index, _ in cells.values()
    }
    positions = array(*[get(f"_table_{table}", cell) for table, cell in cells.values()])
    raw_values = transform("_places", lambda pos: html.get_cell_text(tags, texts, pos))
    return (
        pages.withColumn("_outline", html.simplify_html(col("html")))
        .withColumn("_tags", html.extract_tags(col("_outline")))
        .withColumn("_texts", html.extract_text_segments(col("_outline")))
        .withColumn("_tables", html.find_tag_positions(tags, "table", "/table"))
        .withColumn("_cells", html.find_tag_positions(tags, "td"))
        .withColumns(table_cells)
        .withColumn("_places", evaluate_once(positions))
        .withColumn("parsed", forall("_places", isnotnull))
        .withColumn(
            "_values", when(col("parsed"), transform(raw_values, html.readable_text))
        )
        .select(
            *pages.columns,
            "parsed",
            *[get("_values", index).alias(name) for index, name in enumerate(cells)],
        )
    )


def records_by_label(
    pages: DataFrame, labels: Mapping[str, str] = FIELD_LABELS
) -> DataFrame:
    """Extract one column per field from the cell after its label, and add a ``found`` count.

    This also handles truncated pages and pages whose table layout has shifted.
    """
    cells = transform(
        html.extract_closed_cells(html.simplify_html(col("html"))), html.readable_text
    )

    def get_cell_after(label: str) -> Column:
        return get("_cells", nullifzero(array_position("_cells", label)).cast("int"))

    extracted = pages.withColumn("_cells", evaluate_once(cells)).select(
        *pages.columns,
        *[get_cell_after(label).alias(name) for name, label in labels.items()],
    )
    found_count = sum(isnotnull(name).cast("int") for name in labels)
    return extracted.select(*pages.columns, found_count.alias("found"), *labels)


def build_fetch_list(
    flights: DataFrame,
    airplanes: DataFrame,
    pages: DataFrame,
    inquiry_url: str = INQUIRY_URL,
) -> DataFrame:
    """Return flight tail numbers missing from the catalog, with inquiry URL and fetch history."""
    flight_counts = flights.where(is_filled("tail_num")).groupBy("tail_num").count()
    fetch_stats = pages.groupBy("tail_num").agg(
        count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        flight_counts.join(
            airplanes.select("tail_num").distinct(), "tail_num", "left_anti"
        )
        .join(fetch_stats, "tail_num", "left")
        .select(
            "tail_num",
            concat(lit(inquiry_url), "tail_num").alias("url"),
            col("count").alias("flights"),
            coalesce("fetches", lit(0)).alias("fetches"),
            "last_fetched_at",
        )
    )
