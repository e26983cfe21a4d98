"""Edge-case rows for every input table. All data, including the corrupt JSON, is synthetic.

Each column is sampled from a short list of edge-case values. The first value in a list is chosen
about half the time, which produces duplicate keys and data skew.
"""

from __future__ import annotations

import json
import random
from datetime import date
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from flightmill.sources.schemas import TABLES
from tests.support import at, make_request_json

NAN, INF = float("nan"), float("inf")
FIRST_ID = 5_000_000_000
ROW_COUNTS = {"on_time_performance": 2000, "delay_features": 400, "page_requests": 500}

_AIRPORTS = ["AAA", "BBB", "aaa", " AAA", "AAA BBB", "", None]
_DATES = [
    "2024-02-29",
    "2024-03-01",
    "2023-02-29",
    "2024/03/01",
    "2024-03-01 08:00",
    "",
    None,
]
_NUMBERS = [
    "3",
    "03",
    " 3 ",
    "3.7",
    "+3",
    "-3.9",
    ".5",
    "1e1",
    "NA",
    "99999999999",
    "",
    None,
]
_MINUTES = [
    45.0,
    31.0,
    30.0,
    29.9,
    0.0,
    -0.1,
    -15.0,
    -15.01,
    120.0,
    NAN,
    INF,
    -INF,
    None,
]
_CLOCK_TIMES = ["0900", "1000", "1100", "1200", "900", "2400", "", None]
_TIMESTAMP_STRINGS = [
    "2024-02-24T16:00:00.000-08:00",
    "2024-02-25T09:30:00",
    "2024-02-25",
    "unknown",
    "",
    None,
]
_UUIDS = ["u-1", "u-2", "u-3", "U-1", "", None]
_WORDS = [
    "SKY AIR",
    "sky sky air",
    "Sky-Air, Inc.",
    "Été 747",
    "｡",
    "\U0001f6e9",
    "!!",
    "",
    None,
]
_MANUFACTURERS = [
    "AEROMILL",
    "Aeromill Co",
    "AEROMIL",
    "AEROMYL",
    "ACME",
    "ACNE",
    "A VERY LONG MAKER",
]
_TIMESTAMPS = [
    at("2024-12-20T12:00:00"),
    at("2024-12-20T23:59:59.999999"),
    at("2024-12-21T00:00:00"),
    at("1969-12-31T23:59:55.5"),
]

_VALUES_BY_COLUMN = {
    **dict.fromkeys(["carrier", "carrier_code"], ["XA", "XB", "xa", "X|A", "", None]),
    **dict.fromkeys(["origin", "dest"], _AIRPORTS),
    **dict.fromkeys(["flight_date", "iso_date"], _DATES),
    **dict.fromkeys(["flight_year", "flight_month"], _NUMBERS),
    **dict.fromkeys(["dep_time", "arr_time"], _CLOCK_TIMES),
    **dict.fromkeys(["crs_dep_time", "crs_arr_time"], _TIMESTAMP_STRINGS),
    "flight_num": ["9", "10", "009", "9 10", "", None],
    "tail_num": ["Q1", "Q2", "q1", "Q1 ", "Q-3", "", None],
    "manufacturer": _MANUFACTURERS + _WORDS,
    "request_uuid": _UUIDS,
    "prediction": [3.0, 0.0, 1.0, 2.0, 1.5, 7.0, NAN, None],
    "distance": [500.0, 520.0, 0.0, -4.0, NAN, INF, None],
    "loaded_on": [date(2024, 4, 1), date(2024, 5, 1), date(2031, 1, 1)],
    "airplane_id": [FIRST_ID, FIRST_ID + 1, 1, -7],
    "images": [["a", "a", None, ""], [None, ""], [], None],
    "endpoint": ["realtime", "batch", "regress"],
    "page_start": [None, 0, 1, 5, 15, 30, 1020, -15, 2**31 - 1],
    "page_end": [None, 0, 15, 20, 45, 1100, -1, 2**31 - 1],
    "url": [
        "/a?start=1&end=2",
        "/a?x=1&start=1&end=2&y",
        "?start=1&end=2",
        "/a?start=&end=2",
    ],
}
_VALUES_BY_TYPE = {
    "string": _WORDS,
    "double": _MINUTES,
    "int": [9, 10, 0, -1, 400, None],
    "timestamp": _TIMESTAMPS,
}
_PAGE_KINDS = [
    "flight",
    "route_day",
    "flight_search",
    "airplane_search",
    "poll",
    "day_results",
]
_TRAINING_RECORD = {
    "ArrDelay": 5,
    "Carrier": "XA",
    "DayOfWeek": 4,
    "FlightDate": _TIMESTAMP_STRINGS[0],
}
_JSON_VALUES = [
    None,
    "5",
    5,
    5.0,
    True,
    "",
    "NaN",
    [1],
    {"a": 1},
    2**40,
    *_TIMESTAMP_STRINGS[:3],
    "2023-02-29",
]


def _sample_value(rng: random.Random, choices: list) -> Any:
    return choices[0] if rng.random() < 0.4 else rng.choice(choices)


def _maybe_corrupt_json(rng: random.Random, text: str) -> str:
    record = json.loads(text)
    key = rng.choice(list(record))
    mutated_records = [
        {**record, key: rng.choice(_JSON_VALUES)},
        {**record, key: rng.choice(_JSON_VALUES)},
        {
            name.lower() if name == key else name: value
            for name, value in record.items()
        },
        {"Extra": {"Carrier": 5}, **dict(reversed(record.items()))},
    ]
    invalid_payloads = [
        text[:-1],
        text[:30],
        text + " x",
        f"{text},{text}",
        f"[{text}]",
        "null",
        "5",
        " ",
    ]
    return _sample_value(
        rng, [text, *map(json.dumps, mutated_records), rng.choice(invalid_payloads)]
    )


def _generate_row(rng: random.Random, table: str, row_index: int) -> dict[str, Any]:
    row = {}
    for field in TABLES[table]:
        data_type = field.dataType.simpleString()
        is_numeric_string = data_type == "string" and field.name in (
            "day_of_week",
            "dep_delay",
        )
        choices = (
            _NUMBERS
            if is_numeric_string
            else _VALUES_BY_COLUMN.get(field.name, _VALUES_BY_TYPE.get(data_type))
        )
        row[field.name] = _sample_value(rng, choices) if choices else None
    if TABLES[table][0].dataType.simpleString() == "bigint":
        row[TABLES[table][0].name] = FIRST_ID + row_index
    if table == "request_messages":
        payload = make_request_json(
            UUID=_sample_value(rng, [*_UUIDS, f"u-{row_index}"]), DepDelay=row_index
        )
        row["payload"] = _maybe_corrupt_json(rng, payload) if row_index else None
    if table == "feature_lines":
        row["line_text"] = _maybe_corrupt_json(rng, json.dumps(_TRAINING_RECORD))
    if table == "page_requests":
        row["page_kind"] = rng.choice(_PAGE_KINDS)
        if row["page_kind"].endswith("search"):
            search_columns = TABLES[table].names[TABLES[table].names.index("carrier") :]
            row.update(
                dict.fromkeys(rng.sample(search_columns, len(search_columns) - 5))
            )
    return row


def copy_with_edge_case_rows(source_dir: str, target_dir: str, seed: int = 1) -> None:
    """Copy the tables in a data directory, appending edge-case rows to each."""
    rng = random.Random(seed)
    for table in TABLES:
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        edge_case_rows = [
            _generate_row(rng, table, i) for i in range(ROW_COUNTS.get(table, 200))
        ]
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
        )
        pq.write_table(combined_table, f"{target_dir}/{table}.parquet")
