"""Test that sketch estimates stay within their error bounds of the exact results."""

import math

from flightmill.jobs.flights import summarize_fleets
from flightmill.operators import sketches
from flightmill.plans import reports
from tests.support import collect_rows, query_duckdb_rows, tuples_of


def test_approx_fleet_sizes_are_within_error_bounds(spark, data_dir):
    exact_counts = query_duckdb_rows(
        data_dir,
        """SELECT carrier, loaded_on, count(*) AS flights, count(DISTINCT tail_num) AS tails
        FROM on_time_performance WHERE tail_num <> '' GROUP BY carrier, ROLLUP (loaded_on)""",
    )
    estimates = collect_rows(reports.approx_fleet_sizes(spark, data_dir))
    estimates_by_key = {(row["carrier"], row["loaded_on"]): row for row in estimates}
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates_by_key[row["carrier"], row["loaded_on"]]
        assert estimate["flights"] == row["flights"]
        assert abs(estimate["approx_tails"] - row["tails"]) <= max(
            2, 0.05 * row["tails"]
        )


def test_stored_fleet_sketches_merge_across_batches(spark, tmp_path):
    def make_batch_df(load_date: str, first_tail: int):
        return spark.range(first_tail, first_tail + 60_000).selectExpr(
            "'XA' AS carrier",
            f"DATE '{load_date}' AS loaded_on",
            "concat('Q', id) AS tail_num",
        )

    for load_date, first_tail in [
        ("2024-01-01", 0),
        ("2024-02-01", 30_000),
        ("2024-02-01", 30_000),
    ]:
        fleet_sizes_df = summarize_fleets(
            make_batch_df(load_date, first_tail), str(tmp_path)
        )
    [(flight_count, approx_tails)] = tuples_of(
        fleet_sizes_df.where("loaded_on IS NULL"), "flights", "approx_tails"
    )
    assert flight_count == 120_000 and abs(approx_tails - 90_000) <= 0.05 * 90_000


def test_approx_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    routes = query_duckdb_rows(
        data_dir,
        """SELECT origin, dest, list(arr_delay ORDER BY arr_delay) AS delays
        FROM on_time_performance WHERE isfinite(arr_delay) AND origin || dest IS NOT NULL
        GROUP BY ALL""",
    )
    delays_by_route = {
        (route["origin"], route["dest"]): route["delays"] for route in routes
    }
    estimates = collect_rows(reports.approx_route_delay_quantiles(spark, data_dir))
    assert len(estimates) == len(routes)
    for row in estimates:
        delays = delays_by_route[row["origin"], row["dest"]]
        assert row["flights"] == len(delays)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(delays)), len(delays))
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]


def test_route_day_heavy_hitters_are_within_error_bounds(spark, data_dir):
    route_days = query_duckdb_rows(
        data_dir,
        """SELECT origin, dest, flight_date, count(*) AS flights FROM on_time_performance
        WHERE origin || dest || flight_date IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = {
        (row["origin"], row["dest"], row["flight_date"]): row["flights"]
        for row in route_days
    }
    total = sum(exact_counts.values())
    heavy_hitters = tuples_of(reports.approx_crowded_route_days(spark, data_dir))
    assert {key for key in exact_counts if exact_counts[key] >= 0.001 * total} <= {
        row[:3] for row in heavy_hitters
    }
    for *route_day, estimate, reported_total in heavy_hitters:
        assert (
            reported_total == total and exact_counts[tuple(route_day)] >= 0.0005 * total
        )
        assert abs(estimate - exact_counts[tuple(route_day)]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    flights_df = spark.range(300_000).selectExpr(
        "'AAA' AS origin",
        "'BBB' AS dest",
        """CASE WHEN id % 1000 = 0 THEN 'crowded' WHEN id % 2100 = 1 THEN 'busy'
            ELSE string(id) END AS flight_date""",
    )
    [(_, _, day, estimate, total)] = tuples_of(
        sketches.approx_crowded_route_days(flights_df)
    )
    assert (day, total) == ("crowded", 300_000) and abs(estimate - 300) <= 150
