"""Strict, typed parsing of JSON documents of any size, in the JVM.

``from_json`` is lenient: it coerces the number 5 to the string '5' and accepts trailing garbage after the last
bracket. Spark's variant type is strict, but fails on large documents and on duplicate keys. This module therefore
prefixes every JSON string with a *marker* character, then parses the document one level at a time into
string-encoded *values*. A value's first character identifies its JSON type, and JSON null maps to SQL NULL.

The functions take and return SQL expressions.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

from shelfwatch.functions.arrays import let_sql

_MARKER = "s"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_WHITESPACE = r" \t\r\n"
_UNLIMITED = 2**31 - 1
_STRICT_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}', 'maxNestingDepth', '{_UNLIMITED}')"""
_JSON_TYPES = {
    _MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

_TOKEN = rf'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"|{_NUMBER}|true|false|null|[^{_WHITESPACE}]'
# LL(1) parse table for JSON: top-of-stack symbol -> next token -> symbols pushed in its place. The symbols are a
# value (v), a key (k), a colon, an array body (a) or its tail (A), and an object body (o) or its tail (O).
_VALUE_PRODUCTIONS = {"string": "", "scalar": "", "[": "a", "{": "o"}
_GRAMMAR = {
    "v": _VALUE_PRODUCTIONS,
    "k": {"string": ":vO"},
    ":": {":": ""},
    "a": {"]": ""}
    | {token: f"{symbols}A" for token, symbols in _VALUE_PRODUCTIONS.items()},
    "A": {"]": "", ",": "vA"},
    "o": {"}": "", "string": ":vO"},
    "O": {"}": "", ",": "k"},
}


def _add_markers(text: str, exact_numbers: bool) -> str:
    """Prefix every JSON string with the marker.

    The parser would reformat numbers as doubles, so ``exact_numbers`` turns them into strings with a trailing marker.
    """
    if not exact_numbers:
        return f"""regexp_replace({text}, r'"({_STRING_BODY}"?)', '"{_MARKER}$1')"""
    return f"""regexp_replace({text}, r'"({_STRING_BODY})"?|({_NUMBER})(?![{_WHITESPACE}]*+:)', '"$2{_MARKER}$1"')"""


def _parse_strict(
    text: str, schema: str, sentinel: str, exact_numbers: bool = False
) -> str:
    """Parse JSON text, returning null if it has trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an array with a sentinel as second element.
    The sentinel holds the only unmarked string, and the parser reaches it only if nothing else follows the first value.
    """
    pair = f"from_json(concat('[', {_add_markers(text, exact_numbers)}, ',{sentinel}]'), 'array<{schema}>', {_STRICT_OPTIONS})"
    return f"""transform(array({pair}), pair -> IF(
        array_size(pair) = 2 AND to_json(slice(pair, 2, 1)) = '[{sentinel}]', pair[0], NULL))[0]"""


def parse_value(text: str) -> str:
    """Parse text that is exactly one JSON value; return null for anything else."""
    return _parse_strict(text, "string", '"end"')


def parse_array(text: str, exact_numbers: bool = False) -> str:
    """Parse text that is exactly one JSON array into its elements; return null for anything else."""
    return _parse_strict(text, "array<string>", '["end"]', exact_numbers)


def is_json(text: str) -> str:
    return rf"({parse_value(text)} IS NOT NULL OR {text} RLIKE r'\A[ \t\r\n]*+null[ \t\r\n]*+\z') IS TRUE"


def is_well_formed(text: str) -> str:
    """Check token by token whether the text is exactly one JSON array or object.

    This is slow, but not subject to the parser's limits of 1,000 nesting levels and 50,000 characters per key.
    """
    transitions = (
        f"'{symbol} {token}', '{pushed}'"
        for symbol, productions in _GRAMMAR.items()
        for token, pushed in productions.items()
    )
    token_type = """CASE WHEN length(token) = 1 AND token NOT BETWEEN '0' AND '9' THEN token
                   WHEN startswith(token, '"') THEN 'string' ELSE 'scalar' END"""
    next_stack = f"try_element_at(map({', '.join(transitions)}), concat(left(expected, 1), ' ', {token_type})) || substring(expected, 2)"
    is_complete = f"aggregate(regexp_extract_all({text}, r'{_TOKEN}', 0), 'v', (expected, token) -> {next_stack}) = ''"
    return f"(right(btrim({text}, '{_WHITESPACE}'), 1) IN (']', '}}') AND {is_complete}) IS TRUE"


def is_object(value: str) -> str:
    return f"startswith({value}, '{{') IS TRUE"


def _parse_container(value: str, open_bracket: str, schema: str) -> str:
    return f"from_json(IF(startswith({value}, '{open_bracket}'), {value}, NULL), '{schema}', {_STRICT_OPTIONS})"


def elements(value: str) -> str:
    """Return the elements of an array, or null for any other JSON type."""
    return _parse_container(value, "[", "array<string>")


def extract_fields(value: str, keys: Sequence[str]) -> str:
    """Extract the given keys of an object as a struct; null for non-objects. Duplicate keys keep the last value."""
    marked_fields, unmarked_fields = (
        ", ".join(f"`{prefix}{key}`: string" for key in keys)
        for prefix in (_MARKER, "")
    )
    return f"CAST({_parse_container(value, '{', f'struct<{marked_fields}>')} AS struct<{unmarked_fields}>)"


def object_entries(value: str) -> str:
    """Return each ``key`` of an object with its ``value``; null for non-objects. Duplicate keys keep the last value."""
    indexed_entries = f"""transform(
        map_entries({_parse_container(value, "{", "map<string, string>")}),
        (entry, place) -> named_struct('key', substring(entry.key, 2), 'place', place, 'value', entry.value))"""
    last_per_key = (
        "filter(sorted, (entry, i) -> NOT entry.key <=> get(sorted, i + 1).key)"
    )
    return (
        f"transform(array(sort_array({indexed_entries})), sorted -> {last_per_key})[0]"
    )


def json_type_of(value: str) -> str:
    """Return a value's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    branches = " ".join(
        f"WHEN '{first_char}' THEN '{type_name}'"
        for first_char, type_name in _JSON_TYPES.items()
    )
    return f"IF({value} IS NULL, 'null', CASE left({value}, 1) {branches} ELSE 'number' END)"


def _strip_trailing_marker(value: str) -> str:
    return f"trim(TRAILING '{_MARKER}' FROM {value})"


def cast_value(value: str, data_type: str) -> str:
    """Cast a value to 'string', 'bigint' or 'double'; return null on a type mismatch or overflow."""
    if data_type == "string":
        return f"IF(startswith({value}, '{_MARKER}'), substring({value}, 2), NULL)"
    number = f"try_cast({_strip_trailing_marker(value)} AS {data_type})"
    return (
        f"IF(abs({number}) < double('inf'), {number}, NULL)"
        if data_type == "double"
        else number
    )


def quote_string(text: str) -> str:
    """Encode text as a JSON string with minimal escaping."""
    return f"btrim(to_json(array({text})), '[]')"


def _strip_markers(container: str) -> str:
    """Return an array or object as compact JSON with its markers removed."""
    decoded = f"IF(startswith(own, '{_MARKER}'), {quote_string('substring(own, 2)')}, {_strip_trailing_marker('own')})"
    unmarked = let_sql("own", elements("concat('[', piece, ']')") + "[0]", decoded)
    tokens = f"""regexp_extract_all({container}, r'"{_STRING_BODY}"|[^"{_WHITESPACE}]++', 0)"""
    return f"""array_join(transform({tokens}, piece -> IF(startswith(piece, '"'), {unmarked}, piece)), '')"""


def object_to_cells(value: str) -> str:
    """Convert an object's members, in order, to structs of ``name``, ``kind``, ``text`` and ``n_children``.

    ``text`` is the unquoted content for strings, null for null, and JSON otherwise. Duplicate keys keep the last value.
    """
    member_value = "member.value"
    text = f"""CASE WHEN left({member_value}, 1) = '{_MARKER}' THEN substring({member_value}, 2)
                    WHEN left({member_value}, 1) IN ('[', '{{') THEN {_strip_markers(member_value)}
                    ELSE {_strip_trailing_marker(member_value)} END"""
    keys = f"array_distinct(map_keys({_parse_container(member_value, '{', 'map<string, string>')}))"
    ordered_entries = f"sort_array(transform({object_entries(value)}, each -> struct(each.place AS place, each AS entry))).entry"
    return f"""transform({ordered_entries}, member -> named_struct(
        'name', member.key, 'kind', {json_type_of(member_value)}, 'text', {text},
        'n_children', array_size(coalesce({elements(member_value)}, {keys}))))"""


def cell_to_json(cell: str) -> str:
    """Serialize a cell from :func:`object_to_cells` as JSON."""
    return f"IF({cell}.kind = 'string', {quote_string(f'{cell}.text')}, coalesce({cell}.text, 'null'))"


def extract_extra_fields(value: str, known_keys: str) -> str:
    """Return an object's members whose keys aren't in the ``known_keys`` array as a map of variants, or null if none.

    A value that a variant can't represent, such as an object with duplicate keys, is stored as its JSON text.
    """
    actual_keys = f"transform(map_keys({_parse_container(value, '{', 'map<string, string>')}), key -> substring(key, 2))"
    extra_cells = f"filter({object_to_cells(value)}, cell -> NOT array_contains({known_keys}, cell.name))"
    variant = f"coalesce(try_parse_json({cell_to_json('cell')}), try_cast(cell.text AS variant))"
    extra_fields = (
        f"map_from_entries(transform({extra_cells}, cell -> (cell.name, {variant})))"
    )
    return f"IF(array_size(array_except({actual_keys}, {known_keys})) > 0, {extra_fields}, NULL)"


def parse_flat_object(line: str) -> str:
    """Parse an object with no whitespace or nested values into a string array of alternating keys and values.

    The object is parsed as an array, which avoids the parser's key length limit.
    """
    # Append a dummy element so that every string is followed by a colon or a comma.
    padded = f"concat('[', substring({line}, 2, length({line}) - 2), ',0]')"
    array_json = f"""regexp_replace({padded}, r'("{_STRING_BODY}")[:,]', '$1,')"""
    return let_sql(
        "items",
        f"from_json({array_json}, 'array<string>', {_STRICT_OPTIONS})",
        "slice(items, 1, size(items) - 1)",
    )


def typed_literal(value: object, schema: str) -> Column:
    """Convert a nested Python value to a single literal with the given schema."""
    return from_json(lit(json.dumps(value)), schema)
