"""Test registry page parsing against Python's HTMLParser. The malformed pages are synthetic."""

import json
from dataclasses import dataclass
from html.parser import HTMLParser

import pytest

from flightmill.jobs import catalog
from flightmill.operators import registry
from flightmill.plans import upkeep
from flightmill.plans.common_sql import RECORD_PER_TAIL_SQL
from flightmill.sources.schemas import AIRPLANE_DETAILS
from flightmill.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    query_duckdb_rows,
    table,
    tuples_of,
)


@dataclass
class Cell:
    text: str = ""
    closed: bool = False
    holds_table: bool = False


class Page(HTMLParser):
    """Reference parser that collects a page's cells, both as a flat list and by table."""

    def __init__(self, html: str | None):
        super().__init__()
        self.tables = []
        self.cells = []
        self._open_tables = []
        self._open_cells = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self._open_tables.append(self.tables[-1])
            for cell in self._open_cells:
                cell.holds_table = True
        if tag == "td":
            cell = Cell()
            for cells in (self.cells, self._open_cells, *self._open_tables):
                cells.append(cell)

    def handle_endtag(self, tag):
        if tag == "table":
            self._open_tables.pop()
        if tag == "td":
            self._open_cells.pop().closed = True

    def handle_data(self, data):
        for cell in self._open_cells:
            cell.text += data

    def by_position(self) -> dict | None:
        try:
            positions = registry.FIELD_CELLS.items()
            return {
                name: self.tables[table_idx][cell_idx].text.strip()
                for name, (table_idx, cell_idx) in positions
            }
        except IndexError:
            return None

    def by_label(self) -> dict:
        texts = [
            cell.text.strip()
            for cell in self.cells
            if cell.closed and not cell.holds_table
        ]
        values_by_label = dict(reversed(list(zip(texts, [*texts[1:], None]))))
        return {
            name: values_by_label.get(label)
            for name, label in registry.FIELD_LABELS.items()
        }


def make_page_html(owner: str = "SKY AIR", before: str = "") -> str:
    def render_table(cells: list[str]) -> str:
        return (
            "<table><tr>"
            + "".join(f"<td>{cell}</td>" for cell in cells)
            + "</tr></table>"
        )

    aircraft_cells = ["Serial Number", *[f"a{i}" for i in range(1, 26)]]
    tables = [
        [render_table(["menu"])],
        ["title"],
        aircraft_cells,
        ["Name", owner, *"23456789"],
        list("012345"),
    ]
    return before + "".join(map(render_table, tables))


SYNTHETIC_PAGES = [
    make_page_html(),
    make_page_html().upper(),
    make_page_html(
        "&nbsp; A &amp;amp;  <b>B</b>&#233;&#x20AC;&#150;&eacute; &nope; &lt;td&gt;\n"
    ),
    make_page_html("AT&T &amp Sons &#0; &#x110000; 1 < 2"),
    make_page_html(""),
    make_page_html("outer <table><tr><td>inner</td></tr></table> rest"),
    make_page_html('<a title="1 > 0" href=x>linked</a><!-- </td><td>hidden -->'),
    make_page_html(before="<!-- <table><td>Name</td><td>old</td></table> -->"),
    make_page_html(before="<table><tr><td>notice</td></tr></table>"),
    make_page_html().replace("<td>", "<td class='v'\n>"),
    make_page_html()[:500],
    "<table><td>Name</td></table>",
    "<p>not found</p>",
    "",
    None,
]


def make_pages_df(spark, *pages: str | None):
    rows = [
        {
            "fetch_id": fetch_id,
            "tail_num": "Q1",
            "fetched_at": at("2024-12-20"),
            "html": html,
        }
        for fetch_id, html in enumerate(pages)
    ]
    return table(spark, "registry_pages", rows)


@pytest.fixture(scope="module")
def stored_pages(training_dir):
    return query_duckdb_rows(
        training_dir, "FROM registry_pages ORDER BY fetched_at, fetch_id"
    )


@pytest.mark.parametrize(
    "read, parse",
    [
        (registry.records_by_position, Page.by_position),
        (registry.records_by_label, Page.by_label),
    ],
)
def test_markup_edge_cases_match_reference_parser(spark, read, parse):
    actual_df = (
        read(make_pages_df(spark, *SYNTHETIC_PAGES))
        .orderBy("fetch_id")
        .select(*AIRPLANE_DETAILS)
    )
    null_record = dict.fromkeys(AIRPLANE_DETAILS)
    assert collect_rows(actual_df) == [
        parse(Page(html)) or null_record for html in SYNTHETIC_PAGES
    ]


def test_parses_stored_pages_by_position(spark, training_dir, stored_pages):
    expected = []
    for row in stored_pages:
        values = Page(row["html"]).by_position()
        metadata = {
            "fetch_id": row["fetch_id"],
            "parsed": bool(values),
            "tail_num": row["tail_num"],
        }
        expected.append(metadata | (values or dict.fromkeys(AIRPLANE_DETAILS)))
    assert_same_rows(
        collect_rows(upkeep.extract_registry_records(spark, training_dir)), expected
    )


def test_parses_stored_pages_by_label(spark, training_dir, stored_pages):
    expected = []
    for row in stored_pages:
        values = Page(row["html"]).by_label()
        non_null_count = sum(value is not None for value in values.values())
        metadata = {
            "fetch_id": row["fetch_id"],
            "found": non_null_count,
            "tail_num": row["tail_num"],
        }
        expected.append(metadata | values)
    assert_same_rows(
        collect_rows(upkeep.registry_values_by_label(spark, training_dir)), expected
    )


def test_upserts_registry_records_into_catalog(spark, training_dir, stored_pages):
    existing = {
        row["tail_num"]: {name: row[name] for name in AIRPLANE_DETAILS}
        for row in query_duckdb_rows(training_dir, RECORD_PER_TAIL_SQL)
    }
    incoming = {
        row["tail_num"]: values
        for row in stored_pages
        if row["tail_num"] and (values := Page(row["html"]).by_position())
    }
    expected = []
    for tail_num, values in (existing | incoming).items():
        changed_fields = sorted(
            name
            for name in values
            if values[name] != existing.get(tail_num, values)[name]
        )
        action = "updated" if changed_fields else "confirmed"
        action = (
            "inserted"
            if tail_num not in existing
            else "kept" if tail_num not in incoming else action
        )
        expected.append(
            {
                "tail_num": tail_num,
                **values,
                "action": action,
                "changed_fields": changed_fields,
            }
        )
    assert_same_rows(
        collect_rows(upkeep.merge_registry_records(spark, training_dir)), expected
    )


def test_failed_pages_are_counted_and_quarantined(spark, tmp_path):
    result = catalog.extract_registry_records(
        make_pages_df(spark, make_page_html(), "oops", None), tmp_path
    )
    files = tmp_path.glob("registry_records/*/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert (result.parsed, result.failed) == (1, 2)
    assert [record["owner_name"] for record in records] == ["SKY AIR"]
    assert tuples_of(Store(spark, tmp_path).read("failed_pages"), "html") == [
        (None,),
        ("oops",),
    ]


def test_older_record_does_not_overwrite_newer_record(spark, tmp_path):
    records_df = registry.records_by_position(
        make_pages_df(spark, make_page_html("OLD"), make_page_html("NEW"))
    )
    airplanes_df = table(spark, "airplanes", [{"airplane_id": 1, "tail_num": "Q1"}])
    for fetch_id in (1, 1, 0):
        batch_df = records_df.where(records_df["fetch_id"] == fetch_id)
        merged_df = catalog.merge_registry_records(batch_df, airplanes_df, tmp_path)
        assert tuples_of(merged_df, "owner_name", "action") == [("NEW", "updated")]
