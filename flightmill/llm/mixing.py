"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in plain SQL.

A source whose target is 1.4 times its size gives one certain copy of every document, and a sample
that holds 0.4 of its words. As if single words were drawn, a document's chance to be in that
sample is in proportion to its size, among the documents of its *stratum*: those of one source
whose sizes lie within half an octave. Each stratum is allotted a fixed number of documents, and
those with the least ratio of random odds to inclusion odds are chosen. The strata keep long and
short documents in their natural shares, and the words taken close to the target.

No text is shuffled. The ranks of a stratum of n documents are counted in √n bands, and only the
band in which the sample ends is sorted, so a source may hold any share of the corpus. The targets
are worked out by one task, from one row for each source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flightmill.functions.hashing import hash_to_uniform
from flightmill.operators.joins import broadcast_if_small, join_with_nulls
from flightmill.sources.scratch import materialize_as_parquet, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STRATUM_KEYS = ["source", "size_class"]


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``volume`` times the corpus's words, and ``max_copies`` of a document at most."""

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Decide how often the mix takes each row of ``docs(doc_id, source, text)``.

    ``weights(source, weight)`` says how the sources share the words; one without a positive weight
    gives none. Returns ``doc_id, size, source_size, target, taken, source, copies`` for each row.

    Null is a source like any other. A null or blank text has size 0 and gets only the certain
    copies. The draw is a hash of the id and size, so reruns and other file layouts agree, and rows
    that repeat an id and a size within a source tie and are taken equally often.
    """
    sizes = materialize_as_parquet(_with_size_class(docs))
    decided = _with_copies(
        sizes, _compute_rank_cutoffs(sizes, weights, settings), settings
    )
    taken = (col("copies") * col("size")).alias("taken")
    return decided.select(
        "doc_id", "size", "source_size", "target", taken, "source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """The mix itself: every row, unchanged, as many times as ``plan_mix`` takes it."""
    strata = _compute_rank_cutoffs(
        materialize_as_parquet(_with_size_class(docs)), weights, settings
    )
    decided = _with_copies(
        _with_size_class(docs, struct("*").alias("row")), strata, settings
    )
    return decided.select(inline(array_repeat("row", col("copies"))))


def with_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    What a source cannot give is shared among the others by weight, until all can. That fills them
    to one level of words per weight: with the sources in the order in which they run dry, it is
    the highest level reached when those before give all they have and the others share the rest.
    """
    weight = when(col("weight") > 0, col("weight").cast("double"))
    most = when(weight.isNotNull(), col("source_size") * settings.max_copies).otherwise(
        0
    )
    in_turn = Window.orderBy(most / weight, "source")
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = in_turn.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words = settings.volume * F.sum("source_size").over(everywhere)
    words_left = words - zeroifnull(F.sum(most).over(before))
    weight_left = F.sum(weight).over(everywhere) - zeroifnull(
        F.sum(weight).over(before)
    )
    level = when(weight.isNotNull(), try_divide(words_left, weight_left))
    target = least(most, weight * F.max("level").over(everywhere))
    return sources.withColumn("level", level).select(
        *sources.columns, target.alias("target")
    )


def _with_size_class(docs: DataFrame, *carried: Column) -> DataFrame:
    sized = docs.select(
        "doc_id", "source", word_count(col("text")).alias("size"), *carried
    )
    return sized.withColumn("size_class", floor(2 * log2(col("size") + 1)))


def _compute_rank_cutoffs(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """A row for each stratum, with the ``cut`` in rank up to which documents are chosen."""
    strata = broadcast_if_small(
        materialize(_allocate_samples(sizes, weights, settings))
    )
    ranked = join_with_nulls(sizes, strata, _STRATUM_KEYS).where("sample_size > 0")
    ranked = ranked.withColumn("rank", _pareto_rank(settings))
    # Ranks are odds. Turned back into chances at the stratum's sampling rate, they are near even.
    odds = (
        col("rank") * col("sample_size") / (col("documents") - col("sample_size") + 1)
    )
    band = floor(odds / (1 + odds) * sqrt("documents")).alias("band")
    ranked = ranked.select(*_STRATUM_KEYS, "sample_size", "rank", band)

    reached = F.sum("count").over(Window.partitionBy(*_STRATUM_KEYS).orderBy("band"))
    last_bands = (
        ranked.groupBy(*_STRATUM_KEYS, "sample_size", "band")
        .count()
        .withColumn("places_left", col("sample_size") - reached + col("count"))
        .where("places_left between 1 and count")
        .select(*_STRATUM_KEYS, "band", "places_left")
    )
    cuts = (
        join_with_nulls(
            ranked,
            broadcast_if_small(materialize(last_bands)),
            [*_STRATUM_KEYS, "band"],
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*_STRATUM_KEYS).orderBy("rank")),
        )
        .where("place = places_left")
        .select(*_STRATUM_KEYS, col("rank").alias("cut"))
    )
    return materialize(join_with_nulls(strata, cuts, _STRATUM_KEYS, "left"))


def _allocate_samples(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Fix each stratum's ``sample_size``, and the ``certain`` copies of its source."""
    strata = sizes.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum(col("size").cast("decimal(18)") * col("size"))
        .cast("double")
        .alias("squares"),
    )
    stratum = struct("size_class", "documents", "words", "squares")
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        sort_array(collect_list(stratum), asc=False).alias("strata"),
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = with_source_targets(
        join_with_nulls(sources, weights, ["source"], "left"), settings
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    allotted = _round_sample_sizes(col("strata"), rate - floor(rate))
    certain = floor(rate).cast("int").alias("certain")
    return sources.select("source", "source_size", "target", certain, inline(allotted))


def _round_sample_sizes(strata: Column, share: Column) -> Column:
    """Round each stratum's share to whole documents; the next shorter makes up the difference."""
    kind = "array<struct<size_class: long, documents: long, words: long, sample_size: long>>"

    def allot(so_far: Column, stratum: Column) -> Column:
        owed = so_far["owed"] + share * stratum["words"]
        words_per_pick = zeroifnull(try_divide(stratum["squares"], stratum["words"]))
        picks = greatest(F.round(try_divide(owed, words_per_pick)).cast("long"), lit(0))
        picks = least(picks, stratum["documents"])
        done = array(stratum.dropFields("squares").withField("sample_size", picks))
        return struct(
            (owed - picks * words_per_pick).alias("owed"),
            concat(so_far["done"], done).alias("done"),
        )

    start = struct(lit(0.0).alias("owed"), array().cast(kind).alias("done"))
    return aggregate(strata, start, allot, lambda result: result["done"])


def _pareto_rank(settings: MixSettings) -> Column:
    """Random odds over inclusion odds; all but 0 for a document whose chance reaches 1."""
    chance = least(try_divide(col("sample_size") * col("size"), "words"), lit(1 - 1e-9))
    draw = hash_to_uniform(struct("doc_id", "size"), settings.seed)
    return try_divide(draw / (1 - draw), chance / (1 - chance))


def _with_copies(
    sized: DataFrame, strata: DataFrame, settings: MixSettings
) -> DataFrame:
    chosen = coalesce(_pareto_rank(settings) <= col("cut"), lit(False))
    joined = join_with_nulls(sized, broadcast_if_small(strata), _STRATUM_KEYS)
    return joined.withColumn("copies", col("certain") + chosen.cast("int"))
