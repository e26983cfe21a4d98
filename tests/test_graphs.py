"""Tests for connected components and shortest paths against brute-force results."""

import math
import random
from itertools import pairwise, product

from flightmill.operators.graphs import connected_components
from flightmill.operators.manufacturers import resolve_manufacturers
from flightmill.plans import reports
from tests.support import assert_same_rows, collect_rows, table, tuples_of


def test_long_randomly_ordered_path_is_one_component(spark):
    path_nodes = random.Random(3).sample(range(100), 100)
    star_edges = [(200, leaf) for leaf in range(150, 200)]
    edges_df = spark.createDataFrame(
        [*pairwise(path_nodes), *star_edges, *star_edges], "node int, other int"
    )
    expected = dict.fromkeys(range(100), 0) | dict.fromkeys(range(150, 201), 150)
    assert tuples_of(connected_components(edges_df)) == sorted(expected.items())


def test_manufacturers_are_resolved_by_first_word_and_edit_distance(spark):
    expected = {
        "AEROMILL": "AEROMILL",
        "Aeromill  Co.": "AEROMILL",
        "AEROMIL": "AEROMILL",
        "AEROMYL": "AEROMILL",
        "AEROMILLER": "AEROMILLER",
        "ACME": "ACME",
        "ACNE": "ACNE",
        "BRISTOL": "BRISTOL",
        "BRSITOL": "BRSITOL",
        "ACME " + "pasted text " * 20_000: "ACME",
        "--": None,
        None: None,
    }
    spellings = enumerate(["AEROMILL", *expected])
    rows = [
        {"airplane_id": airplane_id, "manufacturer": name}
        for airplane_id, name in spellings
    ]
    resolved_df = resolve_manufacturers(table(spark, "airplanes", rows))
    assert (
        dict(tuples_of(resolved_df, "manufacturer", "resolved_manufacturer"))
        == expected
    )


def test_shortest_distances_match_floyd_warshall(spark, tmp_path):
    rng, airports = random.Random(4), "ABCDEFGHIJ"
    direct_routes = {
        tuple(rng.sample(airports, 2)): float(rng.randrange(1, 900)) for _ in range(22)
    }
    invalid_routes = [
        ("A", "A", 5.0),
        (None, "B", 5.0),
        ("Y", "A", 0.0),
        ("A", "Z", math.nan),
    ]
    flights = [
        {"origin": origin, "dest": dest, "distance": miles}
        for origin, dest, miles in invalid_routes
        + [(*route, direct_routes[route]) for route in direct_routes] * 2
    ]
    path = f"{tmp_path}/on_time_performance.parquet"
    table(spark, "on_time_performance", flights).write.parquet(path)

    def floyd_warshall(edge_weights: dict) -> dict:
        dist = {
            pair: edge_weights.get(pair, math.inf)
            for pair in product(airports, repeat=2)
        }
        for via, origin, dest in product(airports, repeat=3):
            dist[origin, dest] = min(
                dist[origin, dest], dist[origin, via] + dist[via, dest]
            )
        return dist

    miles = floyd_warshall(direct_routes)
    legs = floyd_warshall(dict.fromkeys(direct_routes, 1))
    expected = [
        {
            "origin": origin,
            "dest": dest,
            "distance": miles[origin, dest],
            "fewest_legs": legs[origin, dest],
            "direct_distance": direct_routes.get((origin, dest)),
        }
        for origin, dest in miles
        if origin != dest and miles[origin, dest] < math.inf
    ]
    assert_same_rows(
        collect_rows(reports.shortest_route_distances(spark, str(tmp_path))), expected
    )
