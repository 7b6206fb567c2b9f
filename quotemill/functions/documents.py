"""Expressions for parsing JSON, CSV and HTML stored in a string column.

Spark's readers expect files with a common schema. Each landed response is a single value with its own headers,
so its tables are parsed into a *grid*: an array of rows, each an array of cell strings.
"""

from __future__ import annotations

import html.entities
import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    lit,
    lower,
    lpad,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from quotemill.functions import ColumnOrName, as_column
from quotemill.functions.text import strip

# Key of the envelope that wraps a JSON document. Randomized so that input documents cannot spoof it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_CSV_CELL = r'(?:"(?:[^"]++|"")*+"?)?[^,\r\n]*+'
_CSV_RECORD = rf"({_CSV_CELL}(?:,{_CSV_CELL})*+)(?:\r?\n|\r|\z)"

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_NON_TABLE_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|(?!/?(?:table|tr|td|th)[\s/>])[a-z/!?]{_TAG_REST})"
)
_ENTITY = r"\A&(#[0-9]{1,8};?|#[xX][0-9a-fA-F]{1,7};?|[A-Za-z][A-Za-z0-9]*+;?)"
# Legacy entities need no semicolon, even when followed by letters. The longest match takes precedence.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html.entities.html5 if not name.endswith(";")),
    key=len,
    reverse=True,
)
_LEGACY_ENTITY = rf"\A&({'|'.join(_LEGACY_ENTITY_NAMES)})"
# HTML decodes numeric references 128 to 159 as Windows-1252 rather than Unicode.
_CONTROL_CODES = "".join(map(chr, range(128, 160)))
_CONTROL_CODE_REPLACEMENTS = "".join(
    html.unescape(f"&#{ord(code)};") for code in _CONTROL_CODES
)


def let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse ``fields`` from JSON, returning null unless the text is one complete object that matches their types.

    On its own, ``from_json`` returns partial results for truncated documents and ignores trailing content.
    To detect both, the text is wrapped in an envelope as the first element of an array, followed by a sentinel.
    If the text is truncated, has trailing content or closes the array itself, the sentinel is not the second element.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL}":['),
            text,
            lit(f',{{"{_SENTINEL}":{{"complete":true}}}}]}}'),
        ),
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: struct<complete: boolean>>>, unreadable string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "unreadable",
        },
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_complete = (size(parsed[_SENTINEL]) == 2) & get(parsed[_SENTINEL], 1)[
            _SENTINEL
        ]["complete"]
        return when(
            is_complete & parsed["unreadable"].isNull(),
            parsed[_SENTINEL][0].dropFields(_SENTINEL),
        )

    return let(envelope, unwrap_envelope)


def last_entries(mapping: Column) -> Column:
    """Return the entries of a map parsed from JSON, keeping only the last entry for each duplicate key."""
    keys = map_keys(mapping)
    entries = map_entries(mapping)
    has_unique_keys = size(array_distinct(keys)) == size(keys)
    deduplicated = F.filter(
        entries,
        lambda entry, i: array_position(reverse(keys), entry["key"]) == size(keys) - i,
    )
    return when(has_unique_keys, entries).otherwise(deduplicated)


def csv_grid(text: ColumnOrName) -> Column:
    """Parse CSV text into a grid. Quoted fields may contain commas, line breaks and escaped (doubled) quotes."""

    def unquote(cell: Column) -> Column:
        unescaped = regexp_replace(substr(cell, lit(2)), '"("?)', "$1")
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    def parse_cells(record: Column) -> Column:
        return transform(
            regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_CELL})")),
            unquote,
        )

    return transform(regexp_extract_all(text, lit(_CSV_RECORD)), parse_cells)


def parse_html_tables(page: ColumnOrName) -> Column:
    """Parse each HTML table into a grid, removing tags and comments, decoding entities and trimming cells."""
    markup = regexp_replace(page, _NON_TABLE_MARKUP, "")

    def parse_cells(row: Column) -> Column:
        return transform(
            transform(_extract_element_contents(row, "t[dh]"), decode_entities), strip
        )

    return transform(
        _extract_element_contents(markup, "table"),
        lambda table: transform(_extract_element_contents(table, "tr"), parse_cells),
    )


def _extract_element_contents(markup: Column, tag: str) -> Column:
    """Extract each ``tag`` element's contents. HTML may omit end tags, so the next start tag also ends an element."""
    return regexp_extract_all(
        markup, lit(rf"(?i)<{tag}\b{_TAG_REST}((?:[^<]++|<(?!/?{tag}\b))*+)")
    )


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named and numeric HTML entities. Unrecognized text after an ampersand is left unchanged."""
    text = as_column(text)
    # Spark map lookups are linear scans, so put low code points first: they are the most commonly escaped.
    sorted_entities = dict(
        sorted(html.entities.html5.items(), key=lambda entity: entity[1])
    )
    entity_map = from_json(lit(json.dumps(sorted_entities)), "map<string, string>")

    def resolve_entity(name: Column) -> Column:
        hex_digits = coalesce(
            conv(regexp_extract(name, "#([0-9]+)", 1), 10, 16),
            conv(regexp_extract(name, "#[xX]([0-9a-fA-F]+)", 1), 16, 16),
        )
        code_unit = lpad(hex_digits, 8, "0")
        is_valid_code_point = code_unit.rlike("^(?!0000D[89A-F]|00000000)00(?:0.|10)")
        decoded_char = translate(
            decode(unhex(code_unit), "UTF-32"),
            _CONTROL_CODES,
            _CONTROL_CODE_REPLACEMENTS,
        )
        return when(is_valid_code_point, decoded_char).otherwise(
            try_element_at(entity_map, name)
        )

    def decode_segment(segment: Column) -> Column:
        def try_decode(pattern: str) -> Column:
            return concat(
                let(regexp_extract(segment, pattern, 1), resolve_entity),
                regexp_replace(segment, pattern, ""),
            )

        return coalesce(try_decode(_ENTITY), try_decode(_LEGACY_ENTITY), segment)

    return when(
        text.contains("&"),
        array_join(transform(split(text, "(?=&)"), decode_segment), ""),
    ).otherwise(text)


def find_column(
    headers: ColumnOrName, candidates: ColumnOrName, exact: Column | bool = False
) -> Column:
    """Return the 1-based position of the best matching header, or null if none matches.

    Candidates are tried in order, and ties go to the leftmost header. A header matches if it contains the
    lowercase candidate, ignoring case. With ``exact``, it must equal the candidate.
    """

    def find_position(candidate: Column) -> Column:
        matches = transform(
            headers,
            lambda header: when(lit(exact), header == candidate).otherwise(
                lower(header).contains(candidate)
            ),
        )
        return array_position(matches, True).cast("int")

    return get(array_remove(transform(candidates, find_position), 0), 0)


def drop_header_row(grid: ColumnOrName) -> Column:
    """Return the grid without its first row."""
    return F.slice(grid, 2, array_size(grid))
