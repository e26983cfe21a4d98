"""Hit counts and paginated results for a batch of search requests.

Searches are matched to groups of documents called *cells* (see :mod:`flightmill.search.matching`),
so a hit count is a sum of cell sizes. Within a cell, hits have the same order for every search.

Each cell's documents are counted per *band*, a range bucket of the sort order. A search's hits are
then grouped by band and score into *tiers*, whose sizes are known without reading individual hits.
Only tiers that overlap a requested page are ranked, and each of their cells contributes only as
many documents as that page needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from flightmill.operators import paging
from flightmill.operators.joins import salted_join
from flightmill.operators.ranking import top_n_by_depth, compute_sort_bands
from flightmill.search import matching
from flightmill.search.corpus import RELEVANCE, Corpus
from flightmill.search.relevance import (
    SCORE_DECIMALS,
    bm25,
    build_sort_keys,
    compute_token_weights,
)
from flightmill.session import run_concurrently
from flightmill.sources.scratch import materialize

_NUM_BANDS = 6
_TIER_KEY = ["search", "lead", "band"]


def count_hits(requests: DataFrame, documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Count each request's ``arguments``, ``total`` hits and ``pages``, and set ``has_next``."""
    keyed_requests, searches, cell_documents = folded(
        requests, documents, corpus, scored=False
    )
    matches = matching.find_matching_cells(searches, _aggregate_cells(cell_documents))
    total = coalesce("total", lit(0))
    return salted_join(
        keyed_requests,
        _count_hits_per_search(matches),
        ["search"],
        "request_id",
        "left",
    ).select(
        "request_id",
        bit_count("shape").alias("arguments"),
        total.alias("total"),
        paging.page_count(total, corpus.page_size).alias("pages"),
        (total > col("end")).alias("has_next"),
    )


def paginate_hits(
    requests: DataFrame,
    documents: DataFrame,
    corpus: Corpus,
    order: Sequence[str],
    shown: Sequence[str],
) -> DataFrame:
    """Return the page of hits for each request, one row per hit.

    Each request has a ``request_id``, a ``page_start`` and one argument column per field. The
    output contains ``request_id``, ``position``, ``total``, ``score`` (if ``order`` includes
    relevance) and the document columns listed in ``shown``.
    """
    cell_order = [name for name in order if name != RELEVANCE]
    required_columns = list(dict.fromkeys([*cell_order, *shown]))
    score_columns = (
        {"score": bm25(col("weights"), col("held"))} if RELEVANCE in order else {}
    )
    (keyed_requests, searches, cell_documents), (band, leading_key) = run_concurrently(
        requests.sparkSession,
        [
            partial(folded, requests, documents, corpus, bool(score_columns)),
            partial(_get_tier_columns, documents, corpus, order),
        ],
    )
    cell_documents = cell_documents.withColumn("band", band)
    band_sizes = array(
        *[count_if(col("band") == band_index) for band_index in range(_NUM_BANDS)]
    )
    matches = matching.find_matching_cells(
        searches, _aggregate_cells(cell_documents, band_sizes.alias("band_sizes"))
    )
    matches = (
        matches.withColumns(score_columns)
        .withColumn("lead", leading_key)
        .drop("weights", "held")
    )
    matches = materialize(matches)

    pages = paging.get_non_empty_pages(
        keyed_requests, _count_hits_per_search(matches), ["search"]
    )
    cell_bands = matches.select(
        "*", posexplode("band_sizes").alias("band", "hits")
    ).where("hits > 0")
    tiers = materialize(_get_tiers_for_pages(cell_bands, pages))
    candidates = _join_top_members(
        cell_bands.join(tiers, _TIER_KEY),
        cell_documents.select("cell", "band", *required_columns),
        cell_order,
    )
    ranked = top_n_by_depth(
        candidates.select(*_TIER_KEY, *score_columns, *required_columns),
        tiers,
        _TIER_KEY,
        build_sort_keys(order),
    )
    ranked = ranked.withColumn("position", col("earlier") + col("position"))
    hits = paging.join_page_rows(pages, ranked, ["search"])
    return hits.select("request_id", "position", "total", *score_columns, *shown)


def folded(
    requests: DataFrame, documents: DataFrame, corpus: Corpus, scored: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return keyed requests, distinct searches that may match, and documents assigned to cells."""
    spark = requests.sparkSession
    start = coalesce("page_start", lit(0)).cast("long")

    def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(spark, [partial(materialize, df) for df in dfs])

    keyed_requests = requests.select(
        "request_id",
        matching.search_key(corpus).alias("search"),
        matching.search_shape(corpus).alias("shape"),
        start.alias("start"),
        (start + corpus.page_size).alias("end"),
    )
    keyed_requests, value_counts = materialize_all(
        keyed_requests, matching.count_field_values(documents, corpus)
    )
    searches = keyed_requests.select("search", "shape").distinct()
    matched_tokens = materialize(matching.match_query_tokens(value_counts, searches))
    searches, value_signatures = materialize_all(
        _with_anchors_and_weights(
            searches, compute_token_weights(matched_tokens, value_counts), corpus
        ),
        matching.build_value_signatures(matched_tokens, with_lengths=scored),
    )
    searches = searches if scored else searches.drop("weights")
    return (
        keyed_requests,
        searches,
        matching.assign_cells(documents, value_signatures, searches, corpus),
    )


def _with_anchors_and_weights(
    searches: DataFrame, weights: DataFrame, corpus: Corpus
) -> DataFrame:
    """Add ``anchor_fields`` and BM25 ``weights``, dropping searches with an unmatched argument."""
    is_exact = col("field").isin([corpus.fields.index(name) for name in corpus.exact])
    weight = when(~is_exact, struct("field", "token", "idf", "mean_length"))
    field_stats = (
        matching.explode_search_tokens(searches)
        .join(weights, ["field", "token"])
        .groupBy("search", "shape", "field")
        .agg(
            F.sum("documents").alias("documents"), collect_list(weight).alias("weights")
        )
    )
    # A search without arguments has no fields but still needs a row in the output.
    field_stats = field_stats.unionByName(
        searches.where("shape = 0"), allowMissingColumns=True
    )
    document_counts = collect_list(
        when(isnotnull("field"), struct("documents", "field"))
    )
    search_stats = field_stats.groupBy("search", "shape").agg(
        count("field").alias("fields"),
        matching.rarest_fields(document_counts).alias("anchor_fields"),
        sort_array(flatten(collect_list("weights"))).alias("weights"),
    )
    return search_stats.where(col("fields") == bit_count("shape")).drop("fields")


def _get_tier_columns(
    documents: DataFrame, corpus: Corpus, order: Sequence[str]
) -> tuple[Column, Column]:
    """Return expressions for a document's band and the sort key that precedes the band.

    Bands use the first sort column, or the second if the search has an exact-match filter on the
    first. The leading key is the negated score if relevance sorts before that column, and a
    constant otherwise.
    """
    band_columns = [name for name in order if name != RELEVANCE][:2]
    bands = compute_sort_bands(documents, band_columns, _NUM_BANDS)
    score_key = -F.round("score", SCORE_DECIMALS)
    constant_key = lit(0.0)
    sort_prefixes = [order[: order.index(name)] for name in band_columns]
    leading_keys = [
        score_key if RELEVANCE in prefix else constant_key for prefix in sort_prefixes
    ]
    has_exact_filter = (
        matching.in_shape(corpus, band_columns[0])
        if band_columns[0] in corpus.exact
        else lit(False)
    )
    band, leading_key = (
        when(has_exact_filter, exprs[-1]).otherwise(exprs[0])
        for exprs in (bands, leading_keys)
    )
    return band, leading_key


def _aggregate_cells(cell_documents: DataFrame, *aggregations: Column) -> DataFrame:
    return cell_documents.groupBy("shape", "cell").agg(
        count("*").alias("size"), *aggregations
    )


def _get_tiers_for_pages(cell_bands: DataFrame, pages: DataFrame) -> DataFrame:
    """Return tiers overlapping a page, with their offset (``earlier``) and limit (``depth``)."""
    cumulative_hits = F.sum("hits").over(
        Window.partitionBy("search").orderBy("lead", "band")
    )
    return (
        cell_bands.groupBy(*_TIER_KEY)
        .agg(F.sum("hits").alias("hits"))
        .withColumn("earlier", cumulative_hits - col("hits"))
        .join(pages.select("search", "start", "end").distinct(), "search")
        .where("start < earlier + hits AND earlier < end")
        .groupBy(*_TIER_KEY, "earlier")
        .agg(F.max(least("hits", col("end") - col("earlier"))).alias("depth"))
    )


def _join_top_members(
    cell_bands: DataFrame, cell_documents: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Join each (cell, band) pair in a tier to its top ``depth`` documents.

    Each pair gets a numeric surrogate key, because sorting the many documents by it is much
    faster than sorting by the composite key.
    """
    join_keys = ["cell", "band"]
    depths = cell_bands.groupBy(*join_keys).agg(F.max("depth").alias("depth"))
    depths = materialize(depths.withColumn("number", monotonically_increasing_id()))
    top_documents = top_n_by_depth(
        cell_documents, depths, join_keys, build_sort_keys(order), group=["number"]
    )
    return (
        top_documents.drop("depth")
        .join(cell_bands, join_keys)
        .where("position < depth")
    )


def _count_hits_per_search(matches: DataFrame) -> DataFrame:
    return matches.groupBy("search").agg(F.sum("size").alias("total"))
