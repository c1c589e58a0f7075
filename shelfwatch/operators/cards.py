"""Extract cards and their fields from pages using each site's prioritized selectors.

Selectors are treated as data: a single literal holds every site's profile, and a single expression applies any
profile to a page's element array. Pages from all sites are therefore processed in one stage without a shuffle,
in batch or streaming mode, and the query plan doesn't grow with the number of sites.

Each selector is evaluated once per page, producing the sorted positions of its matches. Each card then finds its
first match by binary search, so the work stays near-linear even when unclosed cards are all nested in each other.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, try_element_at

from shelfwatch.config.selectors import CARD, Selector
from shelfwatch.functions.arrays import count_at_most_sql, let_sql
from shelfwatch.functions.json_values import typed_literal
from shelfwatch.functions.text import SPACE, WHITE_SPACE
from shelfwatch.operators.markup import parse_html

_SELECTOR_SCHEMA = """struct<
    field_name: string, priority: bigint, tag_name: string, attr: string, test: string,
    patterns: array<string>, inside: string, in_turn: boolean>"""
_PROFILES_SCHEMA = f"map<string, struct<cards: array<{_SELECTOR_SCHEMA}>, levels: array<array<{_SELECTOR_SCHEMA}>>>>"

# (site, field name) pairs.
SiteFields = Collection[tuple[str, str]]


def _text_nodes_sql(element: str) -> str:
    return f"slice(texts, {element}.text_from + 1, {element}.text_to - {element}.text_from)"


def plain_text_sql(element: str) -> str:
    """Build SQL that concatenates an element's text nodes and trims the result."""
    return f"btrim(array_join({_text_nodes_sql(element)}, ''), '{WHITE_SPACE}')"


def _tight_text_sql(element: str) -> str:
    return f"array_join(transform({_text_nodes_sql(element)}, stretch -> btrim(stretch, '{WHITE_SPACE}')), '')"


def split_words_sql(value: str) -> str:
    """Build SQL that splits an attribute value on whitespace."""
    return f"regexp_extract_all({value}, r'[^{SPACE}]+', 0)"


def _first_greater_sql(sorted_array: str, value: str) -> str:
    return f"get({sorted_array}, {count_at_most_sql(sorted_array, value)})"


_HAS_PATTERN_SQL = (
    "exists(s.patterns, pattern -> contains(opening.attrs[s.attr], pattern) IS TRUE)"
)

# Whether the start tag ``opening`` matches selector ``s``.
_SELECTOR_PREDICATE_SQL = f"""(s.tag_name IS NULL OR s.tag_name = opening.tag) AND CASE
    WHEN s.test = 'token' THEN {_HAS_PATTERN_SQL} AND arrays_overlap({split_words_sql("opening.attrs[s.attr]")}, s.patterns)
    WHEN s.test IN ('contains', 'price_parent') THEN {_HAS_PATTERN_SQL}
    WHEN s.test = 'equals' THEN array_contains(s.patterns, opening.attrs[s.attr])
    WHEN s.test = 'present' THEN opening.attrs[s.attr] IS NOT NULL
    WHEN s.test = 'rouble_text' THEN array_contains(s.patterns, opening.tag)
    ELSE s.test = 'any' END"""


def _price_parents_sql() -> str:
    """Build SQL that keeps each ``passed`` element that is the nearest such ancestor of a displayed price.

    Elements and prices are sorted by depth (the number of ``passed`` elements enclosing their content), then by
    position. In that order, each price directly follows its nearest ancestor or another price with that ancestor.
    """
    price_positions = rf"""filter(elements, leaf ->
        leaf.last = leaf.pos AND openings[leaf.opening].tag = 'span'
        AND {plain_text_sql("leaf")} RLIKE r'\p{{Nd}}{SPACE}*[₽P]').pos"""
    depth = f"{count_at_most_sql('passed', 'pos - 1')} - {count_at_most_sql('ends', 'pos - 1')}"
    events = f"""sort_array(concat(
        transform(passed, pos -> named_struct('depth', {depth} + 1, 'pos', pos, 'is_price', false)),
        transform({price_positions}, pos -> named_struct('depth', {depth}, 'pos', pos, 'is_price', true))))"""
    sorted_events = let_sql(
        "ends", "sort_array(transform(passed, pos -> elements[pos].last))", events
    )
    parents = "sort_array(filter(events, (event, i) -> NOT event.is_price AND get(events, i + 1).is_price).pos)"
    return let_sql("events", sorted_events, parents)


def _filter_by_text_sql(positions: str, pattern: str) -> str:
    """Build SQL that keeps the ``positions`` of elements containing a text node that matches ``pattern``."""
    matching_nodes = f"filter(transform(texts, (text, i) -> IF(text RLIKE r'{pattern}', i, -1)), i -> i >= 0)"
    contains_match = f"{_first_greater_sql('stretches', 'elements[pos].text_from - 1')} < elements[pos].text_to"
    return let_sql(
        "stretches", matching_nodes, f"filter({positions}, pos -> {contains_match})"
    )


# Selector tests that further filter the ``passed`` elements by their content.
_CONTENT_FILTERS = {
    "price_parent": _price_parents_sql(),
    "rouble_text": _filter_by_text_sql(_filter_by_text_sql("passed", "₽"), r"\p{Nd}"),
}


def _selector_matches_sql(selectors: Iterable[Selector]) -> str:
    """Build SQL for the sorted positions matched by ``s``, one of ``selectors``. Unused content filters are omitted."""
    matches = f"sort_array(flatten(filter(openings, opening -> {_SELECTOR_PREDICATE_SQL}).positions))"
    used_tests = {s.test for s in selectors}
    for test in sorted(used_tests & _CONTENT_FILTERS.keys()):
        filtered = f"IF(s.test = '{test}' AND size(passed) > 0, {_CONTENT_FILTERS[test]}, passed)"
        matches = let_sql("passed", matches, filtered)
    return matches


def _first_matching_selector_sql(selectors: Sequence[Selector]) -> str:
    """Build SQL for the priority and matches of the first card selector that matches on the page."""
    matches = _selector_matches_sql(
        selector for selector in selectors if selector.field_name == CARD
    )
    return f"""aggregate(
        profile.cards,
        named_struct('priority', bigint(NULL), 'cards', CAST(array() AS array<int>)),
        (won, s) -> IF(size(won.cards) > 0, won, named_struct('priority', s.priority, 'cards', {matches})))"""


def _matched_levels_sql(selectors: Sequence[Selector]) -> str:
    """Build SQL for the profile's levels, keeping only the selectors that match on the page."""
    matches = _selector_matches_sql(
        selector for selector in selectors if selector.field_name != CARD
    )
    return f"""transform(IF(n_cards > 0, profile.levels, NULL), level -> filter(
        transform(level, s -> named_struct('s', s, 'positions', {matches})), matched -> size(matched.positions) > 0))"""


_SCOPE_END_SQL = "least(elements[scope].last, IF(ends_at_next_card, get(cards, place + 1) - 1, NULL))"
_FIRST_IN_SCOPE_SQL = let_sql(
    "scope",
    "IF(matched.s.inside IS NULL, card, get(filter(found, box -> box.s.field_name = matched.s.inside), 0).pos)",
    let_sql(
        "next",
        _first_greater_sql("matched.positions", "scope"),
        f"IF(next <= {_SCOPE_END_SQL}, next, NULL)",
    ),
)

# Field matches for the element at position ``card``. Levels are searched in order, so containers are resolved first.
_FIELD_MATCHES_SQL = f"""aggregate(
    matched_levels,
    CAST(array() AS array<struct<s: {_SELECTOR_SCHEMA}, pos: int>>),
    (found, level) -> concat(found, filter(
        transform(level, matched -> named_struct('s', matched.s, 'pos', {_FIRST_IN_SCOPE_SQL})),
        hit -> hit.pos IS NOT NULL)),
    found -> transform(
        filter(found, (hit, i) -> hit.s.in_turn OR NOT hit.s.field_name <=> get(found, i - 1).s.field_name),
        hit -> named_struct(
            'field_name', hit.s.field_name,
            'priority', hit.s.priority,
            'plain_text', {plain_text_sql("elements[hit.pos]")},
            'tight_text', {_tight_text_sql("elements[hit.pos]")},
            'attrs', openings[elements[hit.pos].opening].attrs)))"""

_BEST_FIELD_MATCHES_SQL = """map_from_entries(transform(
    filter(hits, (hit, i) -> NOT hit.field_name <=> get(hits, i - 1).field_name), hit -> (hit.field_name, hit)))"""


def _selector_to_dict(selector: Selector) -> dict:
    return selector._replace(
        tag_name=None if selector.tag_name == "*" else selector.tag_name.lower(),
        attr=selector.attr and selector.attr.lower(),
        inside=None if selector.inside == CARD else selector.inside,
    )._asdict()


def _group_selectors_by_depth(
    selectors_by_field: dict[str, list[dict]],
) -> list[list[dict]]:
    """Topologically sort field selectors into levels, so that containers precede the fields nested in them."""
    levels, pending = [], dict(selectors_by_field)
    while pending:
        ready = [
            name
            for name, field_selectors in pending.items()
            if all(s["inside"] not in pending for s in field_selectors)
        ]
        levels.append(
            [
                selector
                for name in ready or list(pending)
                for selector in pending.pop(name)
            ]
        )
    return levels


def _lookup_site_profile(selectors: Sequence[Selector], in_turn: SiteFields) -> Column:
    selectors_by_site = defaultdict(lambda: defaultdict(list))
    for selector in sorted(selectors, key=lambda selector: selector.priority):
        site, field = selector.site, selector.field_name
        selectors_by_site[site][field].append(
            _selector_to_dict(selector) | {"in_turn": (site, field) in in_turn}
        )
    profiles = {
        site: {
            "cards": fields.pop(CARD, []),
            "levels": _group_selectors_by_depth(fields),
        }
        for site, fields in selectors_by_site.items()
    }
    return try_element_at(typed_literal(profiles, _PROFILES_SCHEMA), "site")


def locate_cards(
    pages: DataFrame, selectors: Sequence[Selector], in_turn: SiteFields = ()
) -> DataFrame:
    """Parse pages with ``site`` and ``html`` columns and locate their cards.

    Adds ``cards`` (positions in document order, including nested cards), ``n_cards``, the first matching selector's
    ``card_priority``, the site's ``profile`` and the columns added by :func:`parse_html`. Every column of ``pages``
    is serialized to the Python workers, so prune unneeded columns first.
    """
    return (
        parse_html(pages)
        .withColumn("profile", _lookup_site_profile(selectors, in_turn))
        .withColumn("won", expr(_first_matching_selector_sql(selectors)))
        .selectExpr(
            "* EXCEPT (won)",
            "won.cards",
            "bigint(coalesce(array_size(won.cards), 0)) AS n_cards",
            "IF(array_size(won.cards) > 0, won.priority, NULL) AS card_priority",
        )
    )


def extract_cards(
    pages: DataFrame,
    selectors: Sequence[Selector],
    keep_empty_pages: bool = False,
    in_turn: SiteFields = (),
    ends_at_next_card: bool = False,
) -> DataFrame:
    """Return one row per card, with a zero-based ``card_no``, its page's columns and ``card_priority``.

    ``fields`` maps each field name to the first match of its first matching selector, with ``plain_text``,
    ``tight_text`` (each text node trimmed before concatenation) and ``attrs``. ``hits`` lists these matches and, for
    the fields in ``in_turn``, those of all fallback selectors in priority order. With ``keep_empty_pages``, a page
    without cards yields one row with null card columns. With ``ends_at_next_card``, a card's scope ends where the
    next card starts, so an unclosed card doesn't capture the fields of later ones.
    """
    generator = "inline_outer" if keep_empty_pages else "inline"
    page_columns = [name for name in pages.columns if name != "html"]
    match_fields_sql = f"transform(cards, (card, place) -> {_FIELD_MATCHES_SQL})"
    card_matches_sql = let_sql(
        "matched_levels", _matched_levels_sql(selectors), match_fields_sql
    )
    cards_sql = f"transform({card_matches_sql}, (hits, card_no) -> struct(card_no, hits, {_BEST_FIELD_MATCHES_SQL}))"
    parsed_pages = locate_cards(pages, selectors, in_turn).withColumn(
        "ends_at_next_card", lit(ends_at_next_card)
    )
    return parsed_pages.selectExpr(
        *page_columns,
        "card_priority",
        f"{generator}({cards_sql}) AS (card_no, hits, fields)",
    )


def count_cards(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return each page's card count and the ``priority`` of its first matching card selector."""
    parsed_pages = locate_cards(
        pages.select("page_id", "site", "html"),
        [s for s in selectors if s.field_name == CARD],
    )
    return parsed_pages.selectExpr(
        "page_id", "site", "card_priority AS priority", "n_cards"
    )


def extract_field_texts(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return one row per card and matched field, with the selector's priority, ``plain_text`` and ``tight_text``."""
    return (
        extract_cards(pages.select("page_id", "site", "html"), selectors)
        .selectExpr("page_id", "card_no", "inline(map_values(fields))")
        .drop("attrs")
    )
