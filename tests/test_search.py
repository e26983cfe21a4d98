"""Test individual search queries and the persisted search index."""

import math
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from flightmill.search import corpus, matching
from flightmill.search.answers import folded, paginate_hits
from flightmill.search.index import SearchIndex, build_postings
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    table,
    tuples_of,
)

AIRPLANES = [
    {"airplane_id": 1, "owner_name": "SKY AIR INC", "owner_state": "NEW YORK"},
    {"airplane_id": 2, "owner_name": "Sky-sky", "owner_state": "OHIO"},
    {"airplane_id": 3, "owner_name": "AIR BANK", "owner_state": "New Mexico"},
    {"airplane_id": 4, "owner_name": "--", "owner_state": ""},
    {"airplane_id": 5},
]


@pytest.fixture(scope="module")
def airplanes(spark):
    return table(spark, "airplanes", AIRPLANES)


@pytest.fixture(scope="module")
def index(spark, airplanes, tmp_path_factory):
    return SearchIndex(
        spark, tmp_path_factory.mktemp("index"), corpus.AIRPLANES
    ).rebuild(airplanes)


def test_hits_are_scored_by_bm25(spark, airplanes, index):
    def compute_bm25(doc_freq: int, term_freq: int, field_length: int) -> float:
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * field_length / (7 / 3)))
        )

    expected = [
        (1, 2, pytest.approx(compute_bm25(2, 1, 3) + compute_bm25(1, 1, 3))),
        (2, 2, pytest.approx(compute_bm25(2, 2, 2))),
    ]
    index_hits_df = index.search(corpus.BY_RELEVANCE, owner_name="inc SKY sky")
    requests_df = table(
        spark, "page_requests", [{"request_id": 1, "owner_name": "inc SKY sky"}]
    )
    batch_hits_df = paginate_hits(
        requests_df, airplanes, corpus.AIRPLANES, corpus.BY_RELEVANCE, ["airplane_id"]
    )
    assert (
        index_hits_df.select("airplane_id", "listing_size", "score").collect()
        == expected
    )
    assert tuples_of(batch_hits_df, "airplane_id", "total", "score") == expected


def test_paginates_large_and_small_offsets_in_one_batch(spark):
    owners = [{"airplane_id": i, "owner_name": f"SKY {i % 2}"} for i in range(3000)]
    queries = [("sky", 2998), ("1", 1200), ("0", 0), ("0", 1500)]
    requests = [
        {"request_id": request_id, "owner_name": terms, "page_start": offset}
        for request_id, (terms, offset) in enumerate(queries)
    ]
    input_dfs = table(spark, "page_requests", requests), table(
        spark, "airplanes", owners
    )
    hits_df = paginate_hits(
        *input_dfs, corpus.AIRPLANES, corpus.BY_RELEVANCE, ["airplane_id"]
    )
    assert tuples_of(hits_df, "request_id", "position", "total", "airplane_id") == [
        *[(0, position, 3000, position) for position in (2998, 2999)],
        *[(1, position, 1500, 2 * position + 1) for position in range(1200, 1205)],
        *[(2, position, 1500, 2 * position) for position in range(5)],
    ]


def join_searches_to_cells(spark, requests: list[dict]):
    """Join searches to candidate cells built from 600 distinct owner names that all contain 'inc'."""
    owners = [{"owner_name": f"O{i} INC", "model": f"M{i}"} for i in range(600)]
    owners = [
        {**owner, "engine_model": "E", "owner_state": owner["model"]}
        for owner in owners
    ]
    input_dfs = table(spark, "page_requests", requests), table(
        spark, "airplanes", owners
    )
    _, searches_df, members_df = folded(*input_dfs, corpus.AIRPLANES, scored=True)
    assert "regexp" not in get_physical_plan(members_df).lower()
    return matching.find_candidate_cells(
        searches_df, members_df.select("shape", "cell").distinct()
    )


def test_owners_matching_only_a_common_token_are_grouped_into_one_cell(spark):
    requests = [{"owner_name": f"unknown{i} inc"} for i in range(200)]
    assert (
        tuples_of(join_searches_to_cells(spark, requests), "cell")
        == [("||inc -||||||",)] * 200
    )


def test_search_joins_on_most_selective_field(spark):
    common_filters = {"owner_name": "inc", "engine_model": "e"}
    requests = [{**common_filters, "owner_state": f"m{i}"} for i in range(200)]
    assert join_searches_to_cells(spark, requests).count() == 200


def test_skewed_join_key_is_distributed_across_partitions(spark, without_broadcasts):
    candidates_df = join_searches_to_cells(
        spark, [{"owner_name": f"o{i} inc"} for i in range(100)]
    )
    partition_sizes = [
        size
        for _, size in tuples_of(candidates_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 100 * 102 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    "arguments, found",
    [
        ({"owner_name": "sky bank"}, [1, 2, 3]),
        ({"owner_name": "sky", "owner_state": "new"}, [1]),
        ({"owner_name": "ohio"}, []),
        ({"owner_name": "--"}, []),
        ({"owner_name": "", "model": None}, [1, 2, 3, 4, 5]),
    ],
)
def test_every_queried_field_must_match_a_token(index, arguments, found):
    assert tuples_of(index.find(**arguments), "airplane_id") == [
        (airplane_id,) for airplane_id in found
    ]


def test_long_value_is_indexed_without_truncation(spark):
    owner = " ".join(f"w{i % 50_000}" for i in range(150_001))
    airplane_df = table(spark, "airplanes", [{"airplane_id": 1, "owner_name": owner}])
    counts_df = (
        build_postings(airplane_df, corpus.AIRPLANES)
        .groupBy("frequency", "field_length")
        .count()
    )
    assert tuples_of(counts_df) == [(3, 150_001, 49_999), (4, 150_001, 1)]


@pytest.mark.parametrize("count", [300, 1200])
def test_sort_size_stays_constant_as_input_grows(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr("flightmill.search.index._VALUES_PER_SORT", 600, raising=False)
    columns = dict.fromkeys(corpus.FLIGHTS.fields, col("id").cast("string"))
    flights_df = spark.range(count, numPartitions=1).withColumns(
        {**columns, "carrier": lit("XA")}
    )
    index = SearchIndex(spark, tmp_path, corpus.FLIGHTS).rebuild(flights_df)
    files = (tmp_path / "postings").rglob("*.parquet")
    hashes_per_file = [
        pq.ParquetFile(file).read()["token_hash"].to_pylist() for file in files
    ]
    assert list(map(len, hashes_per_file)) == [600] * (count // 100)
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
    assert tuples_of(index.find(carrier="xa", origin="7 299"), "id") == [(7,), (299,)]


def test_index_handles_nulls_duplicates_and_empty_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flightmill.search.index._VALUES_PER_SORT", 6, raising=False)
    rows = [{"carrier": " XA-xa ", "flight_date": "2024/3/1"}] * 2 + [
        {"flight_date": ""},
        {},
    ]
    flights_df = table(spark, "on_time_performance", rows).coalesce(1)
    index = SearchIndex(spark, tmp_path, corpus.FLIGHTS).rebuild(flights_df)
    expected = [("carrier", "xa", 2, 4), ("flight_date", "2024/3/1", 2, 2)]
    assert tuples_of(index.vocabulary()) == expected and index.documents().count() == 4
    assert index.rebuild(flights_df.limit(0)).vocabulary().isEmpty()


def test_token_filter_is_pushed_down_to_postings_scan(index):
    assert "In(token_hash" in get_physical_plan(
        index.scores({"owner_name": ["sky", "bank"]})
    )


def test_rejects_unknown_field(index):
    with pytest.raises(ValueError, match="not searchable.*colour"):
        index.find(colour="red")


def test_date_search_requires_exact_string_match(spark, tmp_path):
    days = ["2024-03-01", "2024-03-01", "2024/03/01", "2024-03-02"]
    flights_df = table(
        spark, "on_time_performance", [{"flight_date": day} for day in days]
    )
    index = SearchIndex(spark, tmp_path, corpus.FLIGHTS).rebuild(flights_df)
    assert tuples_of(index.find(flight_date="2024-03-01"), "score") == [(0.0,), (0.0,)]


def test_incremental_update_matches_full_rebuild(spark, airplanes, tmp_path):
    upserts = [
        {"airplane_id": 1, "owner_name": "sky air", "owner_state": "new york"},
        {"airplane_id": 6, "model": "X"},
    ]
    index = SearchIndex(spark, tmp_path / "updated", corpus.AIRPLANES).rebuild(
        airplanes
    )
    changes_df = index.put(table(spark, "airplanes", upserts))
    assert tuples_of(changes_df) == [
        (1, "owner_name", "inc", 1, 0),
        (6, "model", "x", 0, 1),
    ]
    assert index.put(table(spark, "airplanes", upserts)).isEmpty()

    current_df = table(spark, "airplanes", upserts + AIRPLANES[1:])
    rebuilt_index = SearchIndex(spark, tmp_path / "fresh", corpus.AIRPLANES).rebuild(
        current_df
    )
    find_by_owner = partial(SearchIndex.find, owner_name="inc bank sky")
    for read in (
        SearchIndex.documents,
        SearchIndex.postings,
        SearchIndex.vocabulary,
        find_by_owner,
    ):
        assert_same_rows(collect_rows(read(index)), collect_rows(read(rebuilt_index)))
