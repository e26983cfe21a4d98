"""Batch matching of searches to documents without enumerating each search's hits.

Joining searches to their hits costs O(searches * documents), because each broad search matches a
large fraction of the corpus. Both sides are therefore deduplicated first:

* Requests with the same tokens are grouped into one *search*.
* A search depends only on the fields it specifies, its *shape*, and within those only on tokens
  that some search queries. Documents that agree on these form a *cell*: they match the same
  searches with the same score. For example, a million owners that share only "inc" with the
  searches reduce to a few cells.

Searches and cells use the same key format: tokens are space-separated, fields are pipe-separated,
and fields outside the shape are empty. The search ``|||ord|atl sfo|`` matches the cell
``|||ord|sfo|``. When scoring needs a value's length, a dash replaces each unqueried token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flightmill.functions.conditions import all_of, evaluate_once, all_not_null
from flightmill.functions.text import is_filled, tokens
from flightmill.operators import joins
from flightmill.search.corpus import Corpus

# Placeholders for an unqueried token and for an argument with no tokens. Neither ever matches.
_UNASKED, _EMPTY_ARGUMENT = "-", "?"

# Anchors are the search-to-cell join keys: a shared token in each of the search's two rarest fields.
_ANCHORS = ("anchor_0", "anchor_1")
_ALWAYS_KEPT = 0


def search_key(corpus: Corpus) -> Column:
    """Build the normalized search key for a request's arguments, ignoring case and token order."""

    def normalize(argument: Column) -> Column:
        text = array_join(sort_array(array_distinct(tokens(argument))), " ")
        text = coalesce(nullif(text, lit("")), lit(_EMPTY_ARGUMENT))
        return when(is_filled(argument), text).otherwise("")

    arguments = [
        _encode_exact_token(name) if name in corpus.exact else name
        for name in corpus.fields
    ]
    return array_join(transform(array(*arguments), normalize), "|")


def search_shape(corpus: Corpus) -> Column:
    """Return a bitmask of the fields that a request specifies, with one bit per field index."""
    return sum(
        is_filled(name).cast("int") * 2**index
        for index, name in enumerate(corpus.fields)
    )


def in_shape(corpus: Corpus, field: str) -> Column:
    """Return whether the row's ``shape`` bitmask includes ``field``."""
    return bit_get("shape", lit(corpus.fields.index(field))) == 1


def explode_search_tokens(searches: DataFrame) -> DataFrame:
    """Explode searches into one row per ``field`` index and ``token``, with '' for omitted fields."""
    fields = searches.select(
        "*", posexplode(_tokens_by_field("search")).alias("field", "tokens")
    )
    return fields.withColumn("token", explode("tokens")).drop("tokens")


def count_field_values(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Return ``field, value, tokens, count`` per distinct value, tokenizing each only once."""
    is_exact = col("field").isin([corpus.fields.index(name) for name in corpus.exact])
    value_tokens = tokens(
        when(is_exact, _encode_exact_token("value")).otherwise(col("value"))
    )
    return (
        documents.select(posexplode(array(*corpus.fields)).alias("field", "value"))
        .groupBy("field", "value")
        .count()
        .withColumn("tokens", evaluate_once(value_tokens))
        .where(size("tokens") > 0)
    )


def match_query_tokens(value_counts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``field, value, count, length, token, frequency`` for each value's queried tokens."""
    value_tokens = value_counts.withColumn("length", size("tokens")).withColumn(
        "token", explode("tokens")
    )
    return (
        value_tokens.drop("tokens")
        .join(
            explode_search_tokens(searches).where("token != ''"),
            ["field", "token"],
            "left_semi",
        )
        .groupBy("field", "value", "count", "length", "token")
        .agg(count("*").cast("int").alias("frequency"))
    )


def build_value_signatures(matched_tokens: DataFrame, with_lengths: bool) -> DataFrame:
    """Return ``field, value, words, only_token``, where ``words`` is the value's cell key part."""
    runs = sort_array(collect_list(array_join(array_repeat("token", "frequency"), " ")))
    unqueried_count = (
        (col("length") - F.sum("frequency")).cast("int") if with_lengths else 0
    )
    signature = concat_ws(
        " ", runs, array_repeat(lit(_UNASKED), unqueried_count)
    ).alias("words")
    single_token_hash = when(count("*") == 1, F.hash(F.min("token"))).alias(
        "only_token"
    )
    return (
        matched_tokens.groupBy("field", "value", "length")
        .agg(signature, single_token_hash)
        .drop("length")
    )


def rarest_fields(documents_by_field: Column) -> Column:
    """Pick a search's most selective fields as anchors, from an array of ``(documents, field)``."""
    return sort_array(
        F.slice(sort_array(documents_by_field), 1, len(_ANCHORS))["field"]
    )


def assign_cells(
    documents: DataFrame, signatures: DataFrame, searches: DataFrame, corpus: Corpus
) -> DataFrame:
    """Return one row per document and ``shape`` in which it may match, with its ``cell`` key.

    A document is excluded from a shape if one of the shape's fields has no queried token, and
    usually also if its probe key shows that no search combines its tokens. Shapes are collected to
    the driver; there are at most 2^n for n fields.
    """
    shapes = sorted(
        row.shape for row in searches.select("shape").distinct().collect()
    ) or [0]
    field_indices = range(len(corpus.fields))
    probe_keys = array(*[_document_probe_key(shape, field_indices) for shape in shapes])
    document_shapes = (
        _with_value_signatures(documents, signatures, corpus)
        .select("*", posexplode(probe_keys).alias("_copy", "_probe"))
        .where(isnotnull("_probe"))
        .withColumn("shape", get(lit(shapes), "_copy"))
    )
    key_parts = [
        when(in_shape(corpus, field), col(f"_words_{index}")).otherwise("")
        for index, field in enumerate(corpus.fields)
    ]
    candidates = joins.prefilter(
        document_shapes, _search_probe_keys(searches), ["_probe"]
    )
    return candidates.select(
        *documents.columns, "shape", concat_ws("|", *key_parts).alias("cell")
    )


def find_candidate_cells(searches: DataFrame, cells: DataFrame) -> DataFrame:
    """Join ``searches(search, shape, anchor_fields)`` to the cells that share their anchors.

    To avoid skew from hot anchors, either the searches are broadcast or the cells are salted. The
    combinations of shape and anchor fields are broadcast, as the field count bounds their number.
    """
    anchor_combinations = broadcast(
        searches.select("shape", "anchor_fields").distinct()
    )
    cell_anchors = _explode_anchors(
        cells.join(anchor_combinations, "shape"), "cell", "held"
    )
    search_anchors = _explode_anchors(searches, "search", "terms")
    join_keys = ["shape", "anchor_fields", *_ANCHORS]
    if joins.fits_broadcast(search_anchors):
        return cell_anchors.join(broadcast(search_anchors), join_keys)
    return joins.salted_join(cell_anchors, search_anchors, join_keys, "cell")


def find_matching_cells(searches: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter :func:`find_candidate_cells` to the pairs that match on every field.

    ``held`` contains the cell's tokens by field. A pair that shares several anchors is joined
    several times, so it is deduplicated by keeping the row with the smallest anchors.
    """
    min_shared_expr = zip_with(
        "terms", "held", lambda a, b: array_min(array_intersect(a, b))
    )
    min_shared = col("_least_shared")
    has_min_anchors = all_of(
        col(anchor)
        == coalesce(get(min_shared, get("anchor_fields", position)), lit(""))
        for position, anchor in enumerate(_ANCHORS)
    )
    return (
        find_candidate_cells(searches, cells)
        .withColumn("_least_shared", evaluate_once(min_shared_expr))
        .where(forall(min_shared, isnotnull) & has_min_anchors)
        .drop("terms", "_least_shared", "anchor_fields", *_ANCHORS)
    )


def _with_value_signatures(
    documents: DataFrame, signatures: DataFrame, corpus: Corpus
) -> DataFrame:
    """Join each field to its signatures, shuffling only if they are too large to broadcast."""
    can_broadcast_all = joins.fits_broadcast(signatures)
    for index, field in enumerate(corpus.fields):
        lookup = signatures.where(col("field") == index).drop("field")
        lookup = lookup.toDF(field, f"_words_{index}", f"_only_{index}")
        lookup = (
            broadcast(lookup) if can_broadcast_all else joins.broadcast_if_small(lookup)
        )
        documents = documents.join(lookup, field, "left")
    return documents


def _document_probe_key(shape: int, field_indices: Sequence[int]) -> Column:
    """Hash the shape with the single queried token in each of its first two fields.

    The key is null if any field of the shape has no queried token. Otherwise it is
    ``_ALWAYS_KEPT`` if either of the first two has several.
    """
    shape_indices = [index for index in field_indices if shape >> index & 1]
    hashes = [col(f"_only_{index}") for index in shape_indices] + [
        F.hash(lit(""))
    ] * len(_ANCHORS)
    hashes = hashes[: len(_ANCHORS)]
    has_single_tokens = all_of(token_hash.isNotNull() for token_hash in hashes)
    probe_key = when(has_single_tokens, xxhash64(lit(shape), *hashes)).otherwise(
        _ALWAYS_KEPT
    )
    return when(
        all_not_null(*[f"_words_{index}" for index in shape_indices]), probe_key
    )


def _search_probe_keys(searches: DataFrame) -> DataFrame:
    """Return every probe key that a document matching one of the searches could have."""
    shape_indices = transform(
        split("search", r"\|"), lambda key_part, index: when(key_part != "", index)
    )
    by_first_fields = searches.withColumn("anchor_fields", array_compact(shape_indices))
    probe_key = xxhash64("shape", *map(F.hash, _ANCHORS))
    probe_keys = explode(array(probe_key, lit(_ALWAYS_KEPT))).alias("_probe")
    return _explode_anchors(by_first_fields, "search", "terms").select(probe_keys)


def _encode_exact_token(column: str) -> Column:
    """Hex-encode an exact-match field so that its value is one token, whatever it contains."""
    return lower(F.hex(column))


def _tokens_by_field(key_column: str) -> Column:
    return transform(split(key_column, r"\|"), lambda key_part: split(key_part, " "))


def _explode_anchors(df: DataFrame, key_column: str, tokens_column: str) -> DataFrame:
    """Add the key's tokens by field as ``tokens_column`` and explode to one row per anchor pair."""
    df = df.withColumn(tokens_column, evaluate_once(_tokens_by_field(key_column)))
    for position, anchor in enumerate(_ANCHORS):
        anchor_tokens = coalesce(
            get(tokens_column, get("anchor_fields", position)), lit([""])
        )
        df = df.withColumn(
            anchor, explode(array_except(anchor_tokens, lit([_UNASKED])))
        )
    return df
