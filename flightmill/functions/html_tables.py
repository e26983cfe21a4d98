"""Extract table cells from stored HTML pages.

A page is first simplified to its text and bare ``table``, ``tr``, ``th`` and ``td`` tags by
removing comments, attributes and all other tags. Cells are then read from the simplified HTML.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from flightmill.functions.text import strip_white_space

_TABLE_TAG_NAME = r"/?(?:table|tr|th|td)"
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|(<{_TABLE_TAG_NAME})(?=[\s/>]){_ATTRIBUTES}(>)"
    rf"|<[a-z/!?]{_ATTRIBUTES}>?"
)
_CLOSED_CELL = rf"(?i)<td>((?:[^<]++|<(?!{_TABLE_TAG_NAME}>))*+)</td>"
_CELL_END_TAGS = ("/td", "td", "th", "/tr", "tr", "/table")

_ENTITY = r"^&(#\d++;?|#[xX]\p{XDigit}++;?|\p{Alnum}++;?)"
# HTML decodes the numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def simplify_html(html: Column) -> Column:
    """Strip all markup except bare table tags, preserving the text."""
    return regexp_replace(html, _MARKUP, "$1$2")


def extract_closed_cells(simplified_html: Column) -> Column:
    """Extract the raw text of each closed td cell with no nested table, in document order."""
    return regexp_extract_all(simplified_html, lit(_CLOSED_CELL), 1)


def extract_tags(simplified_html: Column) -> Column:
    """Extract tag names, such as 'td' and '/td', in document order."""
    return regexp_extract_all(lower(simplified_html), lit(f"<({_TABLE_TAG_NAME})>"), 1)


def extract_text_segments(simplified_html: Column) -> Column:
    """Extract the raw text between tags. Segment n immediately precedes tag n."""
    return split(simplified_html, f"(?i)<{_TABLE_TAG_NAME}>")


def find_tag_positions(tags: Column, *names: str) -> Column:
    """Return the zero-based positions of the given names in ``tags``."""
    return array_compact(transform(tags, lambda tag, pos: when(tag.isin(*names), pos)))


def find_cell_positions(
    tags: Column, table_positions: Column, cell_positions: Column, table_index: int
) -> Column:
    """Return a table's cell positions, including nested tables; empty if the table is missing.

    Tables are indexed from 0 by opening tag. ``table_positions`` contains the positions of all
    'table' and '/table' tags, and ``cell_positions`` those of all 'td' tags.
    """
    start = get(
        F.filter(table_positions, lambda pos: get(tags, pos) == "table"), table_index
    )
    end = _find_end_position(tags, table_positions, start, ("/table",))
    return array_intersect(cell_positions, coalesce(sequence(start, end), array()))


def get_cell_text(tags: Column, segments: Column, start: Column) -> Column:
    """Return the raw text of the cell opening at position ``start``, or null if that is null."""
    end = when(get(tags, start + 1) == "/td", start + 1).otherwise(
        _find_end_position(tags, sequence(start, size(tags)), start, _CELL_END_TAGS)
    )
    return array_join(F.slice(segments, start + 2, end - start), "")


def _find_end_position(
    tags: Column, positions: Column, start: Column, end_tags: tuple[str, ...]
) -> Column:
    """Find the first of ``end_tags`` after ``start``, skipping nested tables.

    Return its position, or the number of tags if there is no match.
    """

    def step(state: Column, pos: Column) -> Column:
        tag = get(tags, pos)
        depth = state["depth"] + when(tag == "table", 1).when(
            tag == "/table", -1
        ).otherwise(0)
        found = when((state["depth"] == 0) & tag.isin(*end_tags), pos)
        is_searching = state["found"].isNull() & (pos > state["start"])
        next_state = struct(
            state["start"].alias("start"), depth.alias("depth"), found.alias("found")
        )
        return when(is_searching, next_state).otherwise(state)

    initial_state = struct(
        start.alias("start"),
        lit(0).alias("depth"),
        lit(None).cast("int").alias("found"),
    )
    return aggregate(
        positions,
        initial_state,
        step,
        lambda state: coalesce(state["found"], size(tags)),
    )


def readable_text(raw: Column) -> Column:
    """Decode HTML entities in raw cell text and strip surrounding whitespace."""
    decoded = array_join(transform(split(raw, "(?=&)"), _decode_leading_entity), "")
    return strip_white_space(when(raw.contains("&"), decoded).otherwise(raw))


def _decode_leading_entity(piece: Column) -> Column:
    entity = regexp_extract(piece, _ENTITY, 1)
    named_entities = from_json(lit(json.dumps(html5)), "map<string,string>")
    character = when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
        entity != "", try_element_at(named_entities, entity)
    )
    return coalesce(concat(character, regexp_replace(piece, _ENTITY, "")), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"^#(\d+)", 1).try_cast("int")
    hexadecimal = regexp_extract(entity, r"^#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code_point = coalesce(decimal, conv(hexadecimal, 16, 10).try_cast("int"))
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    character = translate(
        character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
