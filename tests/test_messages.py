"""Tests for parsing JSON messages and training lines. The corrupt payloads are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from flightmill.functions import json_text
from flightmill.operators import messages
from flightmill.sources.schemas import REQUEST_COLUMNS, REQUEST_MESSAGE
from tests.support import at, make_request_json, collect_rows, table


def parsed(spark, payloads):
    rows = [{"message_id": i, "payload": payload} for i, payload in enumerate(payloads)]
    return messages.parse_messages(table(spark, "request_messages", rows)).orderBy(
        "message_id"
    )


def test_invalid_messages_report_rejection_reason(spark):
    valid_json = make_request_json()
    expected_reasons = {
        valid_json: None,
        f" {valid_json}\n": None,
        make_request_json(
            Carrier="", FlightNum=None, DepDelay=5, Extra=[{"Origin": 1}]
        ): None,
        make_request_json(UUID=17): "bad_request_uuid",
        make_request_json(Timestamp=20241220): "bad_requested_at",
        make_request_json(Carrier=None): "bad_carrier",
        make_request_json(FlightDate="2023-02-29"): "bad_flight_date",
        make_request_json(Origin=["AAA"]): "bad_origin",
        make_request_json(DepDelay="5"): "bad_dep_delay",
        make_request_json(DepDelay={"minutes": 5}): "bad_dep_delay",
        make_request_json(Distance="NaN"): "bad_distance",
        make_request_json(DayOfMonth=29.0): "bad_day_of_month",
        make_request_json(DayOfWeek=True): "bad_day_of_week",
        make_request_json(DayOfYear=2**31): "bad_day_of_year",
        valid_json.replace("500.0", "1e999"): "bad_distance",
        valid_json.replace('"Dest"', '"dest"'): "bad_dest",
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "7",
                valid_json[:-1],
                f"[{valid_json}]",
                valid_json * 2,
                f"{valid_json},{valid_json}",
            ]
            + [
                valid_json + "x",
                valid_json.replace('"', "'"),
                make_request_json(Extra=float("nan")),
            ]
            + [
                valid_json + suffix
                for suffix in (
                    "]}",
                    "]} junk",
                    '],"x":[1',
                    f'],"objects":[{{}},{valid_json}',
                )
            ],
            "not_a_json_object",
        ),
    }
    rows = collect_rows(parsed(spark, expected_reasons))
    assert {row["payload"]: row["reason"] for row in rows} == expected_reasons
    for row in rows:
        assert row["valid"] == (row["reason"] is None)
        assert row["valid"] or not any(
            row[name] is not None for name in REQUEST_COLUMNS
        )


def test_simple_messages_use_parser_fast_path(spark, monkeypatch):
    monkeypatch.setattr(F, "sha1", lambda text: raise_error(text).cast("string"))
    request = json.loads(make_request_json(Carrier="é", FlightNum=None, Extra=1.5))
    reordered_json = json.dumps(
        dict(reversed(request.items())), indent=1, ensure_ascii=False
    )
    assert all(
        row["valid"]
        for row in collect_rows(parsed(spark, [make_request_json(), reordered_json]))
    )


def test_parser_fast_path_matches_slow_path(spark, monkeypatch):
    valid_json = make_request_json(Extra="x", ArrDelay=None)
    payloads = [
        valid_json[:pos] + char + valid_json[pos + num_replaced :]
        for pos in range(len(valid_json) + 1)
        for char in ["", *'"\\,:{}[ \t\x0b0-.e\x85']
        for num_replaced in (0, 1)
    ]
    values = ["null", "7", '"7"', "-0", "1.0", "true", "9" * 10, "9" * 400, "9" * 1100]
    keys = [*REQUEST_MESSAGE, "_seal", "_unreadable"]
    payloads += [
        f'{valid_json[:-1]}, "{key}": {value}}}' for key in keys for value in values
    ]
    rows = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(payloads)
    ]

    def parse_all() -> list:
        lines_df = messages.parse_training_lines(table(spark, "feature_lines", rows))
        return collect_rows(parsed(spark, payloads)) + collect_rows(
            lines_df.orderBy("line_no")
        )

    fast_path_rows = parse_all()
    monkeypatch.setattr(json_text, "_MOST_PLAIN_BYTES", -1)
    assert fast_path_rows == parse_all()


def test_request_serialization_round_trip(spark):
    payloads = [
        make_request_json(FlightNum=1519, Timestamp="2024-12-20T01:00:00.000001+02:00"),
        make_request_json(FlightNum=None, Carrier='X"\\\n é', Distance=1 / 3),
    ]
    requests_df = messages.filter_valid_requests(parsed(spark, payloads))
    encoded_df = messages.encode_requests(requests_df, "message_id")
    typed_rows = collect_rows(requests_df.select(*REQUEST_COLUMNS))
    assert typed_rows[0]["flight_num"] == "1519"
    assert typed_rows[0]["requested_at"] == at("2024-12-19T23:00:00.000001")
    assert (
        collect_rows(messages.parse_messages(encoded_df).select(*REQUEST_COLUMNS))
        == typed_rows
    )
    for message in collect_rows(encoded_df):
        assert json.loads(message["payload"]).keys() == REQUEST_MESSAGE.keys()


def test_line_with_trailing_content_is_rejected(spark):
    lines_df = table(spark, "feature_lines", [{"line_text": '{"ArrDelay":5}]} junk'}])
    assert (
        messages.parse_training_lines(lines_df).first()["reason"] == "not_a_json_object"
    )


def test_training_line_is_accepted_or_rejected_in_full(spark):
    payloads = [
        '{"FlightDate": "2024-02-24T16:00:00.000-08:00"}',
        "{}",
        " ",
        '{"FlightNum": 7}',
        "{",
    ]
    rows = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(payloads)
    ]
    lines_df = messages.parse_training_lines(
        table(spark, "feature_lines", rows)
    ).orderBy("line_no")
    accepted_df = messages.filter_accepted_lines(lines_df)
    rejected_df = messages.rejected_lines(lines_df)
    assert [row["flight_date"] for row in collect_rows(accepted_df)] == [
        date(2024, 2, 25),
        None,
    ]
    assert [row["reason"] for row in collect_rows(rejected_df)] == [
        "bad_flight_num",
        "not_a_json_object",
    ]
