"""Transformations for job board API data: paginated search responses and the area hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwatch.functions import json_values
from shelfwatch.operators.ordering import with_running_total
from shelfwatch.operators.salaries import flatten_salary
from shelfwatch.operators.skew import max_by_group

# Maps each top-level key of an item to the keys of its nested object, if any.
ITEM_KEYS = {
    "id": (),
    "name": (),
    "area": ("id",),
    "salary": ("from", "to", "currency"),
}

VACANCY_FIELDS = {
    "id": ("item.id", "string"),
    "name": ("item.name", "string"),
    "area_id": ("area.id", "string"),
    "salary_from": ("salary.`from`", "double"),
    "salary_to": ("salary.`to`", "double"),
    "currency": ("salary.currency", "string"),
}
_DETAIL_FIELDS = tuple(VACANCY_FIELDS)[1:]
_RESPONSES_PER_CHUNK = 65_536


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add each response's ``items`` and its reported page count, ``pages``. Each is null if missing."""
    # A generator is evaluated once, whereas a plain column would be re-parsed by every filter that references it.
    envelope = json_values.extract_fields("document", ["items", "pages"])
    items = json_values.elements("envelope.items")
    n_pages = json_values.cast_value("envelope.pages", "bigint")
    return (
        pages.selectExpr(
            "*", f"explode(array({json_values.parse_value('body')})) AS document"
        )
        .selectExpr("* EXCEPT (document)", f"{envelope} AS envelope")
        .selectExpr(
            "* EXCEPT (envelope)",
            f"inline(array(struct({items} AS items, {n_pages} AS pages)))",
        )
    )


def parse_responses(pages: DataFrame) -> DataFrame:
    """Parse responses into one row per item, with its 0-based position (``place``) and typed fields.

    A response without items yields one row with a null ``place``. ``is_readable`` is true if the body is a JSON object
    with an array of items; ``body`` is retained only for unreadable responses.
    """
    nested_fields = (
        f"{json_values.extract_fields(f'item.{name}', keys)} AS {name}"
        for name, keys in ITEM_KEYS.items()
        if keys
    )
    typed_fields = ", ".join(
        f"{json_values.cast_value(*field_spec)} AS {name}"
        for name, field_spec in VACANCY_FIELDS.items()
    )
    return (
        with_envelope(pages)
        .selectExpr(
            "* EXCEPT (body, pages)",
            "items IS NOT NULL AS is_readable",
            "nvl2(items, NULL, body) AS body",
        )
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (place, value)")
        .selectExpr(
            "* EXCEPT (value)",
            f"{json_values.extract_fields('value', list(ITEM_KEYS))} AS item",
        )
        .selectExpr("*", *nested_fields)
        .selectExpr(
            "* EXCEPT (item, area, salary)", f"inline(array(struct({typed_fields})))"
        )
    )


def unreadable_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the responses in which :func:`parse_responses` found no array of items."""
    return parsed_responses.filter("NOT is_readable").select(
        "response_id", "search_id", "page_no", "fetched_at", "body"
    )


def get_fetched_vacancies(parsed_responses: DataFrame) -> DataFrame:
    """Return the vacancy rows from the output of :func:`parse_responses`."""
    return parsed_responses.filter("place IS NOT NULL").drop("is_readable", "body")


def with_search_item_number(vacancies: DataFrame) -> DataFrame:
    """Add ``item_no``, each vacancy's 0-based index within its search in page order. Responses must be distinct."""
    chunk = expr(f"struct(page_no, response_id div {_RESPONSES_PER_CHUNK})")
    numbered = with_running_total(
        vacancies, ["search_id"], chunk, ["response_id", "place"]
    )
    return numbered.selectExpr(
        "search_id",
        "weight_before AS item_no",
        "response_id",
        "fetched_at",
        *VACANCY_FIELDS,
    )


def to_vacancy_documents(vacancies: DataFrame) -> DataFrame:
    """Convert flat vacancy rows to the job board's schema, with nested ``area`` and ``salary`` structs."""
    salary = "named_struct('from', salary_from, 'to', salary_to, 'currency', currency)"
    return vacancies.selectExpr(
        "* EXCEPT (area_id, salary_from, salary_to, currency)",
        "named_struct('id', area_id) AS area",
        f"IF(salary_from IS NULL AND salary_to IS NULL AND currency IS NULL, NULL, {salary}) AS salary",
    )


def build_initial_store(vacancies: DataFrame) -> DataFrame:
    """Build a vacancy store from the latest document for each id in the collections."""
    latest = max_by_group(
        flatten_salary(vacancies.filter("id IS NOT NULL")),
        ["id"],
        ["doc_id"],
        _DETAIL_FIELDS,
    )
    return latest.selectExpr(
        *VACANCY_FIELDS,
        "'stored' AS origin",
        "timestamp(NULL) AS fetched_at",
        "bigint(NULL) AS response_id",
        "int(NULL) AS place",
    )


def upsert_fetched_vacancies(store: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched vacancies into the store, keeping the most recently fetched row for each id.

    The store tracks each row's source response, so responses can safely be replayed or arrive out of order.
    """
    recency_cols = ["fetched_at", "response_id", "place"]
    updates = fetched.filter("id IS NOT NULL").selectExpr(
        *VACANCY_FIELDS, "'fetched' AS origin", *recency_cols
    )
    origin = "IF(min(origin) = max(origin), min(origin), 'both') AS origin"
    return max_by_group(
        store.unionByName(updates), ["id"], recency_cols, _DETAIL_FIELDS, [origin]
    ).select(*store.columns)


def flatten_areas(tree: DataFrame) -> DataFrame:
    """Return one row per searchable area with its country: every town, and every region that has no towns."""
    return (
        tree.selectExpr(
            "id AS country_id",
            "name AS country_name",
            "explode(array_compact(areas)) AS region",
        )
        .selectExpr("*", "array_compact(region.areas) AS towns")
        .selectExpr(
            "country_id",
            "country_name",
            "inline(IF(array_size(towns) > 0, towns, array(struct(region.id, region.name)))) AS (area_id, area_name)",
        )
    )
