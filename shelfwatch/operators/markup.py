"""Parse raw HTML into arrays of elements and text nodes. This is the only extraction step that needs Python.

Matching start and end tags in malformed markup requires a stack, and Spark's XML functions fail on such input.
All downstream steps, from selector matching to field extraction, are Spark expressions over these arrays.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence, Sized
from html import unescape
from html.entities import html5
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# An element's descendants are the elements after ``pos`` up to and including ``last``; its text is
# ``texts[text_from:text_to]``. Its start tag is ``openings[opening]``. Positions are zero-based.
_POSITION_FIELDS = ("pos", "last", "text_from", "text_to", "opening")
_PARSED_SCHEMA = f"""
    elements array<struct<{", ".join(f"{name}: int" for name in _POSITION_FIELDS)}>>, texts array<string>,
    openings array<struct<tag: string, attrs: map<string, string>, positions: array<int>>>"""

_PAGES_PER_BATCH = 200

# Elements treated as empty: HTML void elements, plus script and style, whose content is code.
EMPTY_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_SCRIPT_STYLE_PATTERN = "|".join(
    rf"{tag}(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?=</{tag}[\s/>]|\Z)"
    for tag in ("script", "style")
)
_MARKUP_RE = re.compile(
    rf"(<(?:!--.*?(?:-->|\Z)|[/!?][^>]*+>?|{_SCRIPT_STYLE_PATTERN}|[a-z]{_TAG_BODY_PATTERN}>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG_RE = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY_PATTERN})>", re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)")

_OTHER, _END, _START, _EMPTY = range(4)


def _decode_attribute(value: str) -> str:
    """Decode only complete HTML entities, so that '&regNumber=' in a URL doesn't become '®Number='."""
    return _ENTITY_RE.sub(
        lambda match: (
            unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]
        ),
        value,
    )


def _parse_tag(markup: str) -> tuple[int, str | None, list | None]:
    match = _TAG_RE.match(markup)
    if not match:
        return _OTHER, None, None
    closing_slash = match[1]
    tag = match[2].lower()
    attr_text = match[3]
    if closing_slash:
        return _END, tag, None
    attrs = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(
            attr_text
        )
    }
    if "&" in attr_text:
        attrs = {name: _decode_attribute(value) for name, value in attrs.items()}
    is_empty = tag in EMPTY_TAGS or (
        attr_text.endswith("/") and _ATTRIBUTE_RE.sub(" ", attr_text).endswith("/")
    )
    return _EMPTY if is_empty else _START, tag, list(attrs.items())


class _TagCache(dict):
    """Parse each distinct markup token once, caching its kind, tag name and index in ``start_tags``."""

    def __init__(self):
        self.start_tags = []

    def __missing__(self, markup: str) -> tuple[int, str | None, int]:
        kind, tag, attrs = _parse_tag(markup)
        self[markup] = entry = kind, tag, len(self.start_tags)
        self.start_tags.append((tag, attrs))
        return entry


def _parse_page(
    html: str, tag_cache: _TagCache
) -> tuple[list[list[int]], list[str], dict[int, list[int]]]:
    """Return a page's elements, its text nodes, and the element positions for each cached start tag it uses.

    An end tag closes the nearest open element with the same name and all elements nested in it. No other
    token closes an element.
    """
    elements = []
    texts = []
    positions_by_tag = defaultdict(list)
    stack = []
    open_counts = defaultdict(int)
    tokens = iter([*_MARKUP_RE.split(html), ""])
    for text, markup in zip(tokens, tokens, strict=True):
        if text:
            texts.append(unescape(text) if "&" in text else text)
        kind, tag, tag_index = tag_cache[markup]
        if kind >= _START:
            pos, text_pos = len(elements), len(texts)
            positions = positions_by_tag[tag_index]
            elements.append(
                element := [
                    pos,
                    pos,
                    text_pos,
                    text_pos,
                    (
                        elements[positions[0]][4]
                        if positions
                        else len(positions_by_tag) - 1
                    ),
                ]
            )
            positions.append(pos)
            if kind == _START:
                stack.append((tag, element))
                open_counts[tag] += 1
        elif kind == _END and open_counts[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, element = stack.pop()
                element[1], element[3] = len(elements) - 1, len(texts)
                open_counts[closed_tag] -= 1
    for _, element in stack:
        element[1], element[3] = len(elements) - 1, len(texts)
    return elements, texts, positions_by_tag


def _to_struct_list_array(
    pages: Sequence[Sized], fields: list, names: Sequence[str]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        [0, *accumulate(map(len, pages))],
        pa.StructArray.from_arrays(fields, list(names)),
    )


def _parse_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    tag_cache = _TagCache()
    flatten = chain.from_iterable
    elements, texts, positions_by_tag = zip(
        *(_parse_page(html or "", tag_cache) for html in pages["html"].to_pylist())
    )
    element_fields = (
        np.fromiter(flatten(flatten(elements)), np.int32)
        .reshape(-1, len(_POSITION_FIELDS))
        .T
    )
    start_tag_type = pa.struct(
        {"tag": pa.string(), "attrs": pa.map_(pa.string(), pa.string())}
    )
    tag_fields = (
        pa.array(tag_cache.start_tags, start_tag_type)
        .take(np.fromiter(flatten(positions_by_tag), np.int32))
        .flatten()
    )
    tag_positions = pa.array(
        flatten(page.values() for page in positions_by_tag), pa.list_(pa.int32())
    )
    return (
        pages.drop_columns("html")
        .append_column(
            "elements",
            _to_struct_list_array(elements, list(element_fields), _POSITION_FIELDS),
        )
        .append_column("texts", pa.array(texts, pa.list_(pa.string())))
        .append_column(
            "openings",
            _to_struct_list_array(
                positions_by_tag,
                [*tag_fields, tag_positions],
                ["tag", "attrs", "positions"],
            ),
        )
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            yield _parse_pages(batch.slice(start, _PAGES_PER_BATCH))


def parse_html(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``elements``, in document order, and ``texts``, the decoded text nodes.

    Also adds ``openings``, the distinct start tags, each with the positions of its elements.
    """
    # Pickle this module by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    parsed_schema = StructType.fromDDL(_PARSED_SCHEMA)
    return pages.mapInArrow(
        _parse_batches,
        StructType([*(f for f in pages.schema if f.name != "html"), *parsed_schema]),
    )
