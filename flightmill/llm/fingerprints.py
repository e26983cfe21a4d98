"""A homomorphic multiset hash of a text's paragraphs (Bellare and Micciancio, 1997), in plain SQL.

Each paragraph hashes to a vector of 64 lanes, and a fingerprint is the lane-wise sum modulo 2**32.
Fingerprints are therefore independent of paragraph order and can be updated incrementally when
paragraphs are inserted or deleted, without reading the rest of the text.

The high 16 bits of a paragraph's lane are uniform, so the risk of accidental collision is
negligible. The low half is +1 or -1, so the low halves of the sums form a random projection of the
paragraph counts, used by ``estimate_cosine_similarity``. The hash is not cryptographically secure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sha2,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

LANES = 64
_LANE_MASK = 2**32 - 1
_HIGH_16_BITS_MASK = 0xFFFF0000
_WHITE_SPACE = " \t\v\f\r"


def split_paragraphs(text: Column) -> Column:
    """Split text into trimmed, non-blank lines. Null text gives an empty array."""
    lines = split(coalesce(text, lit("")), "\n")
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(_WHITE_SPACE))), ""
    )


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint. All lanes are 0 for null or blank text.

    Duplicate paragraphs count once per occurrence.
    """
    digests = transform(
        split_paragraphs(text), lambda paragraph: unhex(sha2(paragraph, 256))
    )

    def add_digest(sums: Column, digest: Column) -> Column:
        return transform(
            sums, lambda total, lane_idx: total + _lane_value(digest, lane_idx)
        )

    zeros = array_repeat(lit(0).cast("long"), LANES)
    return aggregate(
        digests, zeros, add_digest, lambda sums: transform(sums, _wrap_uint32)
    )


def _lane_value(digest: Column, lane_idx: Column) -> Column:
    """Hash a digest to a lane value: 16 uniform high bits, plus or minus one."""
    return xxhash64(lane_idx, digest).bitwiseAND(_HIGH_16_BITS_MASK | 2) - 1


def _wrap_uint32(total: Column) -> Column:
    return total.bitwiseAND(_LANE_MASK)


def add_to_fingerprint(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return zip_with(
        lanes, fingerprint(text), lambda old, added: _wrap_uint32(old + added)
    )


def remove_from_fingerprint(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text``."""
    return zip_with(
        lanes, fingerprint(text), lambda old, removed: _wrap_uint32(old - removed)
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    Equal fingerprints give 1; otherwise the standard error is at most 1/8.
    """

    def to_int16(lane: Column) -> Column:
        return (lane + 0x8000).bitwiseAND(0xFFFF) - 0x8000

    def dot(first: Column, second: Column) -> Column:
        products = zip_with(first, second, lambda x, y: to_int16(x) * to_int16(y))
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def fingerprint_to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    return lower(
        array_join(transform(lanes, lambda lane: lpad(F.hex(lane), 8, "0")), "")
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Duplicate rows are kept with equal values."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def aggregate_fingerprints(lanes: Column) -> Column:
    """Aggregate the fingerprints of a group, such as a shard or a whole corpus, into one.

    Uses map-side aggregation, so groups can be of any size. Empty input gives all zeros.
    """
    sums = [zeroifnull(F.sum(lanes[i].cast("decimal(10)"))) for i in range(LANES)]
    return array(*[(total % (_LANE_MASK + 1)).cast("long") for total in sums])
