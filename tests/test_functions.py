"""Edge case tests for column functions."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import lit

from flightmill.functions import dates, delays, hashing, numbers, text
from tests.support import at, evaluate_column_function, tuples_of

NAN, INF = float("nan"), float("inf")

TEXT_CASES = {
    numbers.whole_part: {
        "03": 3,
        " 3 ": 3,
        "3.7": 3,
        "-3.7": -3,
        ".5": 0,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "1e1": None,
        "3\n": None,
        "NA": None,
        "": None,
        None: None,
    },
    numbers.whole_number: {
        "+5": 5,
        " -5 ": -5,
        "5.0": None,
        "3000000000": None,
        "": None,
    },
    numbers.decimal_number: {
        " 5 ": 5.0,
        "+5": 5.0,
        "1e1": 10.0,
        "-.5": -0.5,
        "7,5": None,
        "5 min": None,
        "5d": None,
        "nan": None,
        "1e999": None,
    },
    dates.real_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024/02/29": None,
        "2024-02-29T10:00": None,
        " 2024-02-29": None,
    },
    dates.leading_date: {
        "2024-02-29T10:00": date(2024, 2, 29),
        "2024-13-01": None,
        "": None,
    },
    dates.year_month: {"2024-02-29": "2024-02", "2024-02-30": None},
    dates.iso_timestamp: {
        "2024-02-24T16:00:00.000-08:00": at("2024-02-25T00:00"),
        "2024-02-25T09:30:00.123456": at("2024-02-25T09:30:00.123456"),
        "2024-02-25T09:30:00Z": at("2024-02-25T09:30"),
        "2024-02-25 09:30": at("2024-02-25T09:30"),
        "20240225T0930+01": at("2024-02-25T08:30"),
        "2024-02-25": at("2024-02-25T00:00"),
        "2024-02-30T09:30:00Z": None,
        "2024-02-25T25:00:00": None,
        "unknown": None,
        "now": None,
        "": None,
    },
    text.tokens: {
        "Q12": ["q12"],
        " Sky-Air, sky_2 ": ["sky", "air", "sky", "2"],
        "ÉTÉ 東京": ["été", "東京"],
        "Q1\n": ["q1"],
        "!!": [],
        "": [],
        None: None,
    },
    text.plain_words: {"Q12": "q12", " Sky--Air. ": "sky air", "!!": ""},
    text.strip_white_space: {"\xa0 a  b\n\t": "a  b", " ": ""},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_strictly(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_delay_class_lower_bounds_are_inclusive(spark):
    minutes = [-INF, -15.01, -15, -0.1, 0, 29.9, 30, INF, NAN, None]
    classes = evaluate_column_function(spark, delays.delay_class, minutes, "double")
    assert classes == [0, 0, 1, 1, 2, 2, 3, 3, None, None]


def test_delay_label_falls_back_to_unknown_for_invalid_classes(spark):
    labels = evaluate_column_function(
        spark, delays.delay_label, [0, 1, 2, 3, 4, 1.5, NAN, None], "double"
    )
    assert labels == [*delays.DELAY_LABELS, *[delays.UNKNOWN_DELAY_LABEL] * 4]


def test_route_key_propagates_nulls(spark):
    routes = evaluate_column_function(
        spark, lambda origin: delays.route_key(origin, lit("B")), ["A", "", None]
    )
    assert routes == ["A-B", "-B", None]


@pytest.mark.parametrize("monday, thursday", [(0, 3), (1, 4)])
def test_day_columns(spark, monday, thursday):
    columns = dates.day_columns(lit(date(2015, 12, 31)), monday=monday)
    assert tuples_of(spark.range(1).withColumns(columns), *columns) == [
        (31, thursday, 365)
    ]


def test_day_and_period_boundaries_use_utc(spark):
    timestamps = ["2024-12-20T23:59:59.999999Z", "1969-12-31T23:59:55.5Z"]
    days = evaluate_column_function(spark, dates.utc_day, timestamps, "timestamp")
    starts = evaluate_column_function(
        spark, lambda ts: dates.period_start(ts, 10), timestamps, "timestamp"
    )
    assert days == [date(2024, 12, 20), date(1969, 12, 31)]
    assert starts == [at("2024-12-20T23:59:50"), at("1969-12-31T23:59:50")]


def test_percentage_rounds_half_up_to_two_decimals(spark):
    total = lit(800)
    percentages = evaluate_column_function(
        spark, lambda count: numbers.percentage(count, total), [1, 23, 800], "long"
    )
    assert percentages == [0.13, 2.88, 100.0]


def test_labels_are_truncated_by_code_points(spark):
    names = ["abc", "ab 🛩", "🛩🛩🛩", None]
    labels = evaluate_column_function(
        spark, lambda name: text.truncate_label(name, 3), names
    )
    assert labels == ["abc", "ab ...", "🛩🛩🛩", None]


def test_only_complete_pagination_params_are_stripped(spark):
    cases = {
        "/a?start=15&end=30&x=1": "/a",
        "/a?start=1&end=2?start=3&end=4": "/a?start=1&end=2",
        "/a?x=1&start=15&end=30": "/a?x=1&start=15&end=30",
        "/a?start=15": "/a?start=15",
        "?start=1&end=2": "?start=1&end=2",
    }
    stripped = evaluate_column_function(
        spark, lambda url: text.strip_pagination_params(url, "?"), list(cases)
    )
    assert stripped == list(cases.values())


def test_name_based_uuids_are_well_formed_and_deterministic(spark):
    first, repeated, other = evaluate_column_function(
        spark, hashing.name_based_uuid, ["a", "a", "b"]
    )
    assert first == repeated != other
    assert str(uuid.UUID(first)) == first and uuid.UUID(first).version == 8
