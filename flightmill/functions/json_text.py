"""Strict parsing and compact serialization of JSON objects."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    octet_length,
    schema_of_variant,
    sha1,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_UNREADABLE, _SEAL = "_unreadable", "_seal"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _UNREADABLE,
}

# Java regex matches listed characters with a single table lookup, but checks ranges one by one.
_UNESCAPED = "".join(
    rf"\x{code:02x}" for code in range(0x20, 0x100) if chr(code) not in '"\\'
)
# Patterns for literals that are guaranteed to parse as each type.
_PLAIN_VALUES = {
    StringType(): f'"[{_UNESCAPED}]*"',
    IntegerType(): r"-?(?:0|[1-9]\d{0,8})",
    DoubleType(): r"-?(?:0|[1-9]\d*)(?:\.\d+)?",
}
_BLANKS = r"[ \t\r\n]*"
# Input up to this size cannot exceed the parser's length limits for field names or numbers.
_MOST_PLAIN_BYTES = 1000


@dataclass(frozen=True)
class JsonObject:
    """A parsed JSON object, with its fields as ``values`` and as type-preserving ``variants``.

    ``is_whole`` is true if the input was a single JSON object with no trailing content.
    ``is_plain`` marks fast-path input, which is known to have the right types and has no variants.
    """

    values: Column
    variants: Column
    is_whole: Column
    is_plain: Column

    def has(self, key: str) -> Column:
        """Return true if the key is present and its value is not a JSON null."""
        has_variant = self.variants[key].isNotNull() & ~is_variant_null(
            self.variants[key]
        )
        return when(self.is_plain, self.values[key].isNotNull()).otherwise(has_variant)

    def string(self, key: str) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        is_string = self.is_plain | (schema_of_variant(self.variants[key]) == "STRING")
        return when(is_string, self.values[key])

    def value(self, key: str) -> Column:
        """Return a numeric field's value (null on type mismatch), or any other field as text."""
        return self.values[key]


def read_json_object(
    text: Column,
    keys: Mapping[str, DataType],
    extract_columns: Callable[[JsonObject], Mapping[str, Column]],
) -> Column:
    """Parse ``keys`` from JSON text and return ``extract_columns`` output as a one-row generator.

    ``from_json`` alone is too lenient: it coerces numbers to strings and ignores trailing content.
    A second parse detects both by wrapping the text in an array and reading fields as variants.
    Two sentinels derived from the text's hash surround it, so it cannot close the array undetected.
    That parse is expensive, so it is skipped when a regex already rules out both problems.
    Using a generator stops Catalyst from inlining the parse into every filter that uses a column.
    """
    value_schema = StructType()
    variant_schema = StructType().add(_SEAL, StringType())
    for key, data_type in keys.items():
        value_schema.add(key, _get_parse_type(data_type))
        variant_schema.add(key, VariantType())
    wrapper_schema = StructType(
        [
            StructField("objects", ArrayType(variant_schema)),
            StructField(_UNREADABLE, StringType()),
        ]
    )

    def parse_json(digest: Column) -> Column:
        is_plain = digest.isNull() & text.isNotNull()
        sentinel = concat(lit(f'{{"{_SEAL}":"'), digest, lit('"}'))
        elements = concat_ws(",", sentinel, text, sentinel)
        wrapped_json = when(~is_plain, concat(lit('{"objects":['), elements, lit("]}")))
        return struct(
            from_json(text, value_schema, _READ_OPTIONS).alias("values"),
            from_json(wrapped_json, wrapper_schema, _READ_OPTIONS).alias("bracketed"),
            digest.alias("seal"),
            is_plain.alias("is_plain"),
        )

    def build_row(parsed: Column) -> Column:
        objects = parsed["bracketed"]["objects"]
        corrupt_record = parsed["bracketed"][_UNREADABLE]
        first, payload, last = (get(objects, i) for i in range(3))
        sentinels_match = first[_SEAL].eqNullSafe(parsed["seal"]) & last[
            _SEAL
        ].eqNullSafe(parsed["seal"])
        is_whole = parsed["is_plain"] | (
            sentinels_match & payload.isNotNull() & corrupt_record.isNull()
        )
        columns = extract_columns(
            JsonObject(parsed["values"], payload, is_whole, parsed["is_plain"])
        )
        return struct(*[value.alias(name) for name, value in columns.items()])

    digest_or_null = when(~_is_simple_json_object(text, keys), sha1(text))
    return inline(transform(transform(array(digest_or_null), parse_json), build_row))


def _get_parse_type(kind: DataType) -> DataType:
    return kind if isinstance(kind, NumericType) else StringType()


def _is_simple_json_object(text: Column, keys: Mapping[str, DataType]) -> Column:
    """Check for one short, flat JSON object in unescaped Latin-1 with correctly typed ``keys``.

    Keys may appear in any order and may be null or missing. Extra keys are allowed.
    """

    def build_member_pattern(key_pattern: str, *value_patterns: str) -> str:
        return f"{key_pattern}{_BLANKS}:{_BLANKS}(?:{'|'.join(value_patterns)}|null)"

    def build_key_pattern(names: list[str]) -> str:
        return f'"(?:{"|".join(map(re.escape, names))})"'

    member_patterns = [
        build_member_pattern(build_key_pattern(names), value_pattern)
        for data_type, value_pattern in _PLAIN_VALUES.items()
        if (names := [key for key in keys if _get_parse_type(keys[key]) == data_type])
    ]
    string = _PLAIN_VALUES[StringType()]
    number = _PLAIN_VALUES[DoubleType()]
    member_patterns.append(
        build_member_pattern(
            f"(?!{build_key_pattern(list(keys))}){string}", string, number
        )
    )
    body_pattern = (
        rf'(?:(?:{"|".join(member_patterns)}){_BLANKS}(?:,{_BLANKS}(?=")|(?=\}})))*+'
    )
    object_pattern = rf"\A{_BLANKS}\{{{_BLANKS}{body_pattern}\}}{_BLANKS}\z"
    return (octet_length(text) <= _MOST_PLAIN_BYTES) & text.rlike(object_pattern)


def json_text(value: Column) -> Column:
    """Serialize to compact JSON with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(value, WRITE_OPTIONS)
