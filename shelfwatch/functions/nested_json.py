"""Arrow UDFs that flatten arbitrarily nested JSON, which Spark expressions can't do. Flat values don't need them.

Traversal uses an explicit stack, so nesting depth is limited only by Python's JSON parser, at several thousand levels.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CELL_SCHEMA = "struct<name: string, kind: string, text: string, n_children: int>"

_ESCAPE = re.compile(
    r"\\(?:\\|u[dD][89abAB]..\\u[dD][c-fC-F]..|(u[dD][89a-fA-F][0-9a-fA-F]{2}))"
)


class _RawJson(str):
    """JSON text that is emitted verbatim: a number in its original form, or punctuation."""


_JSON_TYPES = {
    str: "string",
    _RawJson: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    return (
        members
        if len(members) == len(pairs)
        else {key: members[key] for key in reversed(dict(reversed(pairs)))}
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def _parse(text: str) -> object:
    """Parse JSON, replacing unpaired surrogates with '?' because they can't be encoded as UTF-8."""
    sanitized = _ESCAPE.sub(lambda match: "?" if match[1] else match[0], text)
    number_hooks = {
        "parse_int": _RawJson,
        "parse_float": _RawJson,
        "parse_constant": _reject_constant,
    }
    return json.loads(sanitized, object_pairs_hook=_deduplicate_keys, **number_hooks)


def _walk(
    roots: list[tuple], expand: Callable[[str, object], list[tuple] | None]
) -> Iterator[tuple[str, object]]:
    """Yield leaf (name, value) pairs depth-first. ``expand`` returns a node's children, or None for a leaf."""
    stack = roots[::-1]
    while stack:
        if (children := expand(*(node := stack.pop()))) is None:
            yield node
        else:
            stack += reversed(children)


def _serialize_json(root: object) -> str:
    def expand(prefix: str, value: object) -> list[tuple] | None:
        if type(value) is list:
            brackets, members = "[]", [("", child) for child in value]
        elif type(value) is dict:
            brackets, members = "{}", [
                (f"{encode_basestring(key)}:", child) for key, child in value.items()
            ]
        else:
            return None
        children = (
            ("," * bool(index) + key, child)
            for index, (key, child) in enumerate(members)
        )
        return [(prefix, _RawJson(brackets[0])), *children, ("", _RawJson(brackets[1]))]

    return "".join(
        prefix
        + (value if type(value) is _RawJson else json.dumps(value, ensure_ascii=False))
        for prefix, value in _walk([("", root)], expand)
    )


def _to_cell(name: str, value: object) -> tuple:
    text = value if value is None or isinstance(value, str) else _serialize_json(value)
    return (
        name,
        _JSON_TYPES[type(value)],
        text,
        len(value) if isinstance(value, list | dict) else None,
    )


def _expand_dotted_names(name: str, value: object) -> list[tuple] | None:
    return (
        [(f"{name}.{key}", child) for key, child in value.items()]
        if type(value) is dict
        else None
    )


def _parse_table(body: str) -> dict:
    try:
        document = _parse(body)
    except ValueError:
        return {"reason": "broken"}
    except RecursionError:
        return {"reason": "nested_too_deeply"}
    rows = (
        [dict(_walk(list(document.items()), _expand_dotted_names))]
        if type(document) is dict
        else document
    )
    if type(rows) is not list or any(type(row) is not dict for row in rows):
        return {"reason": "not_a_table"}
    return {"rows": [[_to_cell(*member) for member in row.items()] for row in rows]}


def _expand_json_pointers(path: str, value: object) -> list[tuple] | None:
    children = (
        value.items()
        if type(value) is dict
        else enumerate(value) if type(value) is list else ()
    )
    return [
        (f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child)
        for key, child in children
    ] or None


def _parse_leaves(text: str) -> list[tuple]:
    return [
        _to_cell(*leaf) for leaf in _walk([("", _parse(text))], _expand_json_pointers)
    ]


def _apply_arrow_udf(
    convert: Callable[[str], object], schema: str, text: Column
) -> Column:
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def convert_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if item is None else convert(item) for item in batch.to_pylist()],
            arrow_type,
        )

    # Pickle this module by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return arrow_udf(convert_batch, return_type)(text)


def json_to_table(body: Column) -> Column:
    """Parse JSON text into ``rows`` of cells, or a failure ``reason``. Null input returns null.

    A top-level object becomes one row, with nested objects flattened to dot-separated names.
    """
    return _apply_arrow_udf(
        _parse_table, f"struct<reason: string, rows: array<array<{CELL_SCHEMA}>>>", body
    )


def extract_leaves(text: Column) -> Column:
    """Extract the scalars and empty containers of valid JSON as cells named by JSON Pointer; null for null input."""
    return _apply_arrow_udf(_parse_leaves, f"array<{CELL_SCHEMA}>", text)
