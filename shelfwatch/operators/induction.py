"""Selector induction for pages that the current site profiles can't parse.

Listings are detected by content: a formatted price, a longer text as the title, and usually an image. The smallest
elements that contain both a price and a title are treated as *records*. Each element has candidate selectors (the
``marks`` column) that match it by class, generated-class prefix, another attribute, or tag alone. The candidate
that most reliably matches an element containing exactly one record and its image becomes the card selector. Within
those cards, each field gets the candidate whose first match most often has the expected content.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    map_from_entries,
    regexp_count,
    xxhash64,
)

from shelfwatch.config.selectors import CARD, Selector, collect_selectors
from shelfwatch.functions.arrays import count_at_most_sql, let_sql
from shelfwatch.functions.printed import digit_value
from shelfwatch.functions.text import SPACE
from shelfwatch.operators.cards import plain_text_sql, extract_cards, split_words_sql
from shelfwatch.operators.extraction_health import find_pages_without_cards
from shelfwatch.operators.gate import filter_accepted_pages
from shelfwatch.operators.sites import PROCUREMENT_SITE, extract_generic_listings
from shelfwatch.operators.skew import salted_join, top_n_per_group
from shelfwatch.sources.tables import compute_task_count
from shelfwatch.sources.workspace import materialize, materialize_with_count

_CURRENCY = r"(?:₽|(?iu:руб\p{L}*+\.?|р\.))"
PRICE_PATTERN = rf"\p{{Nd}}{SPACE}*+{_CURRENCY}"
# Matches a standalone price. Instalments, discounts and delivery fees are excluded by their surrounding text.
FULL_PRICE_PATTERN = rf"\A(?iu:от|цена:?)?[\p{{Nd}}{SPACE}.,]++{_CURRENCY}\z"
MIN_TITLE_LETTERS, MAX_PRICE_LETTERS = 8, 16
# Inline tags split or style text without making their parent a container. They include the strikethrough tags.
STRIKING_TAGS = ("del", "s", "strike")
INLINE_TAGS = (
    "b",
    "br",
    "em",
    "i",
    "mark",
    "small",
    "span",
    "strong",
    "sub",
    "sup",
    "u",
    "wbr",
    *STRIKING_TAGS,
)
# Element rows compress so well that sizing partitions by shuffle bytes would give one task far too many to sort.
HTML_BYTES_PER_TASK = 16 * 2**20
ELEMENTS_PER_TASK = 200_000

# Selector match types, from most to least specific.
_TESTS = ("token", "equals", "contains", "present", "any")
_LOOSENESS = f"array_position(array{_TESTS}, mark.test)"
# Group candidates across tags: one that also matches unrelated elements, with any tag, is a weaker signal.
_ON_ANY_TAG = "mark.attr, mark.test, mark.pattern, IF(mark.test = 'any', mark.tag, '')"
_LAYOUT = ["site", "card_mark"]
_LATER_ON_PAGE = "OVER (PARTITION BY page_id ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FROM_HERE_ON = "OVER (PARTITION BY page_id ORDER BY pos DESC ROWS UNBOUNDED PRECEDING)"
_UP_TO_HERE = "OVER (PARTITION BY page_id ORDER BY pos ROWS UNBOUNDED PRECEDING)"
_IN_CARD = "OVER (PARTITION BY page_id, card_pos)"


def _candidate_selectors_sql() -> str:
    def selector_sql(attr: str, test: str, pattern: str) -> str:
        return f"named_struct('tag', e.tag, 'attr', {attr}, 'test', '{test}', 'pattern', {pattern})"

    def selector_array_sql(values: str, attr: str, test: str, pattern: str) -> str:
        return f"transform({values}, x -> {selector_sql(attr, test, pattern)})"

    classes = split_words_sql("coalesce(e.attrs['class'], '')")
    class_prefixes = f"array_remove(transform({classes}, x -> regexp_extract(x, '(.+(?:__|--)).')), '')"
    data_attrs = "filter(map_entries(e.attrs), x -> x.key RLIKE '^(data-(?!src|url)|itemprop$|itemtype$)')"
    return f"""array_distinct(concat(
        {selector_array_sql(classes, "'class'", "token", "x")}, {selector_array_sql(class_prefixes, "'class'", "contains", "x")},
        {selector_array_sql(data_attrs, "x.key", "equals", "x.value")}, {selector_array_sql(data_attrs, "x.key", "present", "''")},
        array({selector_sql("''", "any", "''")})))"""


def _extract_element_features(pages: DataFrame, n_tasks: int) -> DataFrame:
    """Return one row per element with its candidate selectors (``marks``), field ``role`` and descendant features."""
    contains_block = f"get(blocks, {count_at_most_sql('blocks', 'e.pos')}) <= e.last"
    elements_sql = rf"""transform(elements, e -> named_struct(
        'pos', e.pos, 'last', e.last, 'marks', {_candidate_selectors_sql()}, 'strikes', e.tag IN {STRIKING_TAGS},
        'is_photo', e.tag = 'img' AND (e.attrs['src'] RLIKE r'(?i)\.svg\b') IS NOT TRUE,
        'text', IF({contains_block}, NULL, {plain_text_sql("e")})))"""
    block_positions = f"filter(elements, e -> e.tag NOT IN {INLINE_TAGS}).pos"
    role = f"""CASE WHEN is_photo THEN 'image'
                    WHEN n_prices = 1 AND n_letters <= {MAX_PRICE_LETTERS} THEN 'price'
                    WHEN n_prices = 0 AND n_letters >= {MIN_TITLE_LETTERS} THEN 'name' END"""

    def has_descendant_sql(condition: str) -> str:
        return f"(min(IF({condition}, pos, NULL)) {_LATER_ON_PAGE} <= last) IS TRUE"

    text_features = {
        "n_prices": regexp_count("text", lit(PRICE_PATTERN)),
        "n_letters": regexp_count("text", lit(r"\p{L}")),
        "is_full_price": col("text").rlike(FULL_PRICE_PATTERN),
        "amount": digit_value(col("text")),
        "text_length": length("text"),
        "text_hash": xxhash64("text"),
    }
    return (
        pages.selectExpr(
            "page_id",
            "site",
            f"inline({let_sql('blocks', block_positions, elements_sql)})",
        )
        .withColumns(text_features)
        .selectExpr("* EXCEPT (text, is_photo, n_prices, n_letters)", f"{role} AS role")
        .repartition(n_tasks, "page_id")
        .selectExpr(
            "* EXCEPT (strikes)",
            f"""{has_descendant_sql("role = 'price'")} AND {has_descendant_sql("role = 'name'")} AS is_complete""",
            f"""{has_descendant_sql("role = 'image'")} AS has_image""",
            f"{has_descendant_sql('strikes')} OR (max(IF(strikes, last, NULL)) {_UP_TO_HERE} >= pos) IS TRUE AS is_struck",
        )
        .selectExpr(
            "*", f"is_complete AND NOT {has_descendant_sql('is_complete')} AS is_record"
        )
        .selectExpr(
            "*", f"min(IF(is_record, pos, NULL)) {_LATER_ON_PAGE} AS next_record"
        )
        .selectExpr(
            "* EXCEPT (is_complete, is_record, next_record)",
            f"is_complete AND (min(IF(is_record, next_record, NULL)) {_FROM_HERE_ON} <= last) IS NOT TRUE AS is_card",
        )
    )


def _detect_page_layouts(elements: DataFrame, n_tasks: int) -> DataFrame:
    """Return each page's best card selector as ``card_mark``, scored across all pages of the site."""
    candidates = elements.selectExpr(
        "page_id", "site", "is_card", "has_image", "explode(marks) AS mark"
    )
    scores = (
        candidates.groupBy("site", "mark")
        .agg(
            expr("count(*) AS n_uses"),
            expr("count_if(is_card) AS n_cards"),
            expr("count_if(is_card AND has_image) AS n_pictured"),
        )
        .selectExpr(
            "*",
            f"n_cards / sum(n_uses) OVER (PARTITION BY site, {_ON_ANY_TAG}) AS reliability",
        )
        .selectExpr(
            "site",
            "mark",
            "(n_cards + n_pictured) * reliability AS score",
            "mark.test = 'any' OR reliability < 0.5 AS is_last_resort",
        )
    )
    return (
        salted_join(
            candidates.filter("is_card"),
            scores.filter("score > 0"),
            ["site", "mark"],
            "page_id",
        )
        .repartition(n_tasks, "page_id")
        .groupBy("page_id")
        .agg(
            expr(
                f"min(struct(is_last_resort, -score, {_LOOSENESS}, mark)).mark AS card_mark"
            )
        )
    )


def _with_field_names(card_elements: DataFrame) -> DataFrame:
    """Add ``field_name`` to the elements that contain their card's image, title or current price.

    The current price is the lowest full price that isn't struck through. The title is the first text not repeated in
    other cards on the page, unless it is less than half as long as another title candidate.
    """
    same_text_window = "OVER (PARTITION BY page_id, text_hash)"
    price = f"min(IF(role = 'price', struct(is_struck, NOT is_full_price, amount), NULL)) {_IN_CARD}"
    title = f"min(IF(role = 'name', struct(is_short, recurs, pos, text_hash), NULL)) {_IN_CARD}"
    return (
        card_elements.selectExpr(
            "*",
            f"min(card_pos) {same_text_window} < max(card_pos) {same_text_window} AS recurs",
            f"2 * text_length < max(IF(role = 'name', text_length, NULL)) {_IN_CARD} AS is_short",
        )
        .selectExpr("*", f"{price} AS price", f"{title} AS title")
        .selectExpr(
            "*",
            """IF(CASE role WHEN 'price' THEN amount = price.amount AND is_struck = price.is_struck
                            WHEN 'name' THEN text_hash = title.text_hash ELSE true END, role, NULL) AS field_name""",
        )
    )


def _score_field_candidates(card_elements: DataFrame) -> DataFrame:
    """Score candidate selectors per layout and field.

    ``n_found`` counts the cards where the candidate's first match is that field; ``n_matches`` counts all its matches.
    """
    first_matches = (
        _with_field_names(card_elements)
        .withColumn("mark", explode("marks"))
        .groupBy("page_id", "card_pos", *_LAYOUT, "mark")
        .agg(
            expr("min_by(field_name, pos) AS field_name"), expr("count(*) AS n_matches")
        )
    )
    return (
        first_matches.groupBy(*_LAYOUT, "mark", "field_name")
        .agg(expr("count(*) AS n_found"), expr("sum(n_matches) AS n_matches"))
        .withColumn(
            "n_matches",
            expr(f"sum(n_matches) OVER (PARTITION BY site, card_mark, {_ON_ANY_TAG})"),
        )
        .filter("field_name IS NOT NULL")
    )


def _get_max_priority(selectors: Sequence[Selector]) -> int:
    return max((selector.priority for selector in selectors), default=0)


def induce_selectors(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Infer card, name, price and image selectors for each layout where the current selectors find no cards.

    The result has the columns of ``site_selectors`` and priorities after all existing ones, so it can
    be appended to that table. ``n_pages`` and ``n_cards`` count the layout's pages and cards, and ``coverage``
    is the fraction of those cards in which the selector finds its field. A tag-only card selector that matches
    just once per page, such as the wrapper of a page without listings, is not treated as a layout.
    """
    spark = pages.sparkSession
    html_bytes = pages.selectExpr("coalesce(sum(octet_length(html)), 0)").first()[0]
    elements, n_elements = materialize_with_count(
        _extract_element_features(
            find_pages_without_cards(pages, selectors),
            compute_task_count(spark, html_bytes, HTML_BYTES_PER_TASK),
        )
    )
    n_tasks = compute_task_count(spark, n_elements, ELEMENTS_PER_TASK)
    card_elements = materialize(
        elements.repartition(n_tasks, "page_id")
        .join(_detect_page_layouts(elements, n_tasks).hint("merge"), "page_id")
        .selectExpr(
            "*",
            f"max(IF(array_contains(marks, card_mark), struct(pos, last), NULL)) {_UP_TO_HERE} AS card",
        )
        .filter("pos <= card.last")
        .selectExpr("* EXCEPT (card)", "card.pos AS card_pos")
    )
    layouts = (
        card_elements.filter("pos = card_pos")
        .groupBy(*_LAYOUT)
        .agg(expr("count(DISTINCT page_id) AS n_pages"), expr("count(*) AS n_cards"))
        .filter("n_cards > n_pages OR card_mark.test <> 'any'")
    )
    candidate_order = [
        desc("n_found"),
        expr("mark.test = 'any'"),
        "n_matches",
        expr(_LOOSENESS),
        "mark",
    ]
    candidates = _score_field_candidates(
        card_elements.filter("pos > card_pos").repartition(n_tasks, "page_id")
    )
    field_selectors = top_n_per_group(
        candidates, [*_LAYOUT, "field_name"], candidate_order, 1
    )
    card_selectors = layouts.selectExpr(
        "*", f"'{CARD}' AS field_name", "card_mark AS mark", "n_cards AS n_found"
    )
    # Tag-only selectors would also match in other layouts, so layouts that need one are ranked last.
    priority_window = (
        "OVER (PARTITION BY site ORDER BY needs_a_bare_tag, n_pages DESC, card_mark)"
    )
    return (
        card_selectors.unionByName(
            field_selectors.join(layouts, _LAYOUT).select(*card_selectors.columns)
        )
        .selectExpr(
            "*",
            "bool_or(mark.test = 'any') OVER (PARTITION BY site, card_mark) AS needs_a_bare_tag",
        )
        .selectExpr(
            "site",
            "field_name",
            f"bigint({_get_max_priority(selectors)}) + dense_rank() {priority_window} AS priority",
            "mark.tag AS tag_name",
            "nullif(mark.attr, '') AS attr",
            "mark.test",
            "array_remove(array(mark.pattern), '') AS patterns",
            "string(NULL) AS inside",
            "n_pages",
            "n_cards",
            "n_found / n_cards AS coverage",
        )
    )


def recover_listings(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Extract listings from accepted shop pages that only the induced selectors can parse.

    Each listing is extracted with the selectors induced for its own layout.
    """
    shop_pages = pages.filter(f"site <> '{PROCUREMENT_SITE}'")
    induced_selectors = collect_selectors(induce_selectors(shop_pages, selectors))
    # Existing card selectors take precedence, so the priority filter below drops pages that they already parse.
    combined_selectors = [
        selector for selector in selectors if selector.field_name == CARD
    ] + induced_selectors
    accepted_pages = filter_accepted_pages(shop_pages).select(
        "page_id", "site", "fetched_at", "html"
    )
    induced_fields = {
        (selector.site, selector.field_name) for selector in induced_selectors
    }
    cards = extract_cards(
        accepted_pages,
        combined_selectors,
        in_turn=induced_fields,
        ends_at_next_card=True,
    )
    layout_fields = "transform(filter(hits, hit -> hit.priority = card_priority), hit -> (hit.field_name, hit))"
    recovered = cards.filter(f"card_priority > {_get_max_priority(selectors)}")
    return extract_generic_listings(
        recovered.withColumn("fields", map_from_entries(expr(layout_fields)))
    ).selectExpr(
        "page_id",
        "card_no",
        "site AS platform",
        "fetched_at AS snapshot_ts",
        "name",
        "price",
        "img_url",
    )
