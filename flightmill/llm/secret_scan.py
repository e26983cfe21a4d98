"""Finding credentials in texts, with a random forest that removes false positives, in plain SQL.

Generous patterns pick the candidates. The forest, trained on findings that people have labelled,
then tells real secrets from checksums, identifiers and placeholders by their length, character
transitions, dictionary coverage, path and neighbouring words. Only candidates are shuffled.
"""

from __future__ import annotations

import string
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    transform,
    translate,
    try_divide,
    xxhash64,
    zeroifnull,
)

from flightmill.functions.conditions import evaluate_once
from flightmill.llm.forest import SqlForest, train_forest
from flightmill.llm.learning import balanced_sample
from flightmill.sources.scratch import materialize

CONTEXT_CHARS = 48

# Words that identifiers and placeholders are made of, and random keys are not.
DICTIONARY = """
    access account admin api app application array auth base buffer build cache change class
    client code config connection content context controller count create data default demo dummy
    enter error event example factory fake field file from get handler hash header here http index
    input insert item key list load local manager message method model module name none null number
    object output param parse pass password path placeholder private process public read redacted
    replace request response result sample secret server service session set size state stream
    string system table test text this time token type update user util value version write xxx your
""".split()
# Words beside a candidate that speak for a credential, and words that speak against one.
CREDENTIAL_WORDS = """
    apikey auth authorization bearer credential key login passphrase passwd password pwd secret
    token
"""
HARMLESS_WORDS = (
    "build checksum commit digest etag example hash md5 revision sha uuid version"
)
# Parts of the paths where credentials are kept, and of those where made-up ones are common.
CONFIG_PATH_KEYWORDS = "conf credential deploy env prod properties secret settings"
SAMPLE_PATH_KEYWORDS = "demo doc example fixture lock mock readme sample spec test"
# How the keys of some widely used services begin.
ISSUER_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ ghs_ github_pat_ glpat- rk_live_ sk_live_ xoxb- xoxp-"
)

_ISSUER_PREFIX_PATTERN = "|".join(ISSUER_PREFIXES.split())
_ASSIGNED_VALUE_PATTERN = (
    r"(?<=[:=\x22' ])(?<=[:=][ ]{0,2}[\x22']?)"
    r"(?<=(?i:key|passphrase|passwd|password|pwd|secret|token)[\x22']?[ ]{0,2}[:=][ ]{0,2}[\x22']?)"
    r"[^\s\x22',;]{6,}+"
)
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_HAS_LETTER_AND_DIGIT = "(?=[A-Za-z+/_-]*+[0-9])[0-9+/_-]*+[A-Za-z]"
_RANDOM_TOKEN_PATTERN = f"(?<!{_KEY_CHAR})(?={_HAS_LETTER_AND_DIGIT}|{_ISSUER_PREFIX_PATTERN}){_KEY_CHAR}{{16,}}+=*+(?!{_KEY_CHAR})"
CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_RANDOM_TOKEN_PATTERN}"


@dataclass(frozen=True)
class ScanSettings:
    """The forest's size. It learns from ``max_examples`` findings at most, half of them real."""

    max_examples: int = 10_000
    trees: int = 24
    depth: int = 7
    seed: int = 0


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, start, value, before, after`` of everything that could be a credential.

    That is a value of six characters or more assigned to a name like ``password``, or a run of 16
    or more key characters that has a letter and a digit or begins like a known kind of key.
    ``start`` counts code points from 0. A null or empty text has no candidates, and a repeated row
    gives its candidates once.
    """
    text = col("text")
    # Every candidate needs one of these, and so most prose is spared the costlier pattern.
    hints = [text.rlike("[0-9:=]"), *map(text.contains, ISSUER_PREFIXES.split())]
    scanned = docs.where(reduce(operator.or_, hints)).select(
        "doc_id",
        col(path).alias("path"),
        text,
        evaluate_once(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)).alias(
            "values"
        ),
    )
    split = scanned.where("size(values) > 0").select(
        "doc_id",
        "path",
        xxhash64(text).alias("text_hash"),
        "values",
        evaluate_once(F.split(text, CANDIDATE_PATTERN)).alias("gaps"),
    )

    def candidate(value: Column, number: Column) -> Column:
        gap = col("gaps")[number]
        next_gap = col("gaps")[number + 1]
        return struct(
            number.alias("number"),
            value.alias("value"),
            (F.length(gap) + F.length(value)).alias("stride"),
            right(gap, lit(CONTEXT_CHARS)).alias("before"),
            left(next_gap, lit(CONTEXT_CHARS)).alias("after"),
        )

    document = ["doc_id", "path", "text_hash"]
    candidates = split.select(
        *document, inline(transform("values", candidate))
    ).distinct()
    end = F.sum("stride").over(Window.partitionBy(*document).orderBy("number"))
    start = (end - F.length("value")).alias("start")
    return candidates.select("doc_id", "path", start, "value", "before", "after")


def build_feature_columns() -> dict[str, Column]:
    """What the forest sees of a finding's ``value``, ``path``, ``before`` and ``after``."""
    value, length = col("value"), F.length("value")
    alphanumerics = string.ascii_lowercase + string.ascii_uppercase + string.digits
    kinds = regexp_replace(value, "[^A-Za-z0-9]", "-")
    kinds = translate(kinds, alphanumerics, "a" * 26 + "A" * 26 + "0" * 10)
    uncovered = F.length(
        regexp_replace(lower(value), _regex_alternation(DICTIONARY), "")
    )
    last_words = regexp_extract("before", r"(\w+\W+)?\w+\W*$", 0)

    def share(text: Column, pattern: str) -> Column:
        return try_divide(regexp_count(text, lit(pattern)), length)

    def mentions(text: Column | str, words: str, ending: str = "s?(?![a-z])") -> Column:
        spaced = lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return regexp_count(
            spaced, lit(f"(?<![a-z])(?:{_regex_alternation(words.split())}){ending}")
        )

    measures = {
        "length": length,
        "kind_changes": share(kinds, r"(.)(?!\1|$)"),
        "letter_digit_changes": share(kinds, "[aA](?=0)|0(?=[aA])"),
        "case_changes": share(kinds, "a(?=A)|A(?=a)"),
        "repeats": share(value, r"(.)(?=\1)"),
        "digits": share(kinds, "0"),
        "capitals": share(kinds, "A"),
        "symbols": share(kinds, "-"),
        "hex_digits": share(value, "[0-9a-fA-F]"),
        "issued": value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        "dictionary_coverage": 1 - try_divide(uncovered, length),
        "settings_path": mentions("path", CONFIG_PATH_KEYWORDS, ending=""),
        "sample_path": mentions("path", SAMPLE_PATH_KEYWORDS, ending=""),
        "assigned": col("before").rlike(r"[:=]\s*[\x22']?$"),
        "credential_name": mentions(last_words, CREDENTIAL_WORDS),
        "harmless_name": mentions(last_words, HARMLESS_WORDS),
        "credential_words": mentions(
            concat_ws(" ", "before", "after"), CREDENTIAL_WORDS
        ),
        "harmless_words": mentions(concat_ws(" ", "before", "after"), HARMLESS_WORDS),
    }
    return {
        name: zeroifnull(measure.cast("double")) for name, measure in measures.items()
    }


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


def train_secret_filter(
    findings: DataFrame, settings: ScanSettings = ScanSettings()
) -> SqlForest:
    """Learn from ``findings(value, path, before, after, is_secret)``.

    Null texts count as empty, and rows without a label are ignored. Without any labelled row there
    is no ground for removing anything, so the filter then keeps every candidate.
    """
    parts = ["value", "path", "before", "after"]
    keyed = findings.select(*parts, "is_secret", xxhash64(*parts).alias("key"))
    sample = balanced_sample(
        keyed, "is_secret", "key", settings.max_examples, settings.seed
    )
    # In one fixed order, the bounded sample gives the same forest however the findings were stored.
    examples = sample.repartition(1).sortWithinPartitions("draw", "is_secret")
    examples = materialize(examples.withColumns(build_feature_columns()))
    if examples.isEmpty():
        return SqlForest(("1.0D",))
    shape = settings.trees, settings.depth, settings.seed
    return train_forest(examples, list(build_feature_columns()), "is_secret", *shape)


def score_findings(
    findings: DataFrame, forest: SqlForest, threshold: float = 0.5
) -> DataFrame:
    """Add the forest's probability as ``score``, and ``is_secret`` from the threshold on."""
    measures = [
        measure.alias(name) for name, measure in build_feature_columns().items()
    ]
    finding = struct("*").alias("finding")
    measured = findings.drop("score", "is_secret").select(finding, *measures)
    scored = measured.select(
        "finding.*", evaluate_once(forest.probability()).alias("score")
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def scan_secrets(docs: DataFrame, forest: SqlForest, path: str = "source") -> DataFrame:
    """``doc_id, start, length, preview, score, is_secret`` of every candidate in every whole text.

    ``path`` names the column that says where a document came from; it may be null. Other columns
    are ignored. The report shows only the first characters of a value, so it can be passed around.
    """
    length = F.length("value")
    preview = concat(left("value", least(length / 4, lit(4)).cast("int")), lit("…"))
    return score_findings(find_candidates(docs, path), forest).select(
        "doc_id",
        "start",
        length.alias("length"),
        preview.alias("preview"),
        "score",
        "is_secret",
    )
