"""Reference parsing of snapshot files and job-board responses, using the standard library JSON parser."""

import json
from collections import Counter
from collections.abc import Iterator

from tests.brute_force.values import first_non_null
from tests.support import read_rows

INVALID_JSON = object()
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_json(text: str | None) -> object:
    """Return the parsed value, or INVALID_JSON. A duplicate key takes the value and position of its last occurrence."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text or "",
            parse_constant=reject_constant,
            object_pairs_hook=lambda pairs: {
                k: v for i, (k, v) in enumerate(pairs) if k not in dict(pairs[i + 1 :])
            },
        )
    except ValueError:
        return INVALID_JSON


def is_object_array(value: object) -> bool:
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


def get_nested_value(value: object, expected_type: type, *path: str) -> object:
    """Return the value at ``path`` if it has the expected type, otherwise None."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is float and type(value) is int:
        return float(value)
    return (
        value
        if type(value) is expected_type
        and (expected_type is not int or -(2**63) <= value < 2**63)
        else None
    )


def get_file_status(file: dict) -> str:
    parsed_body = parse_json(file["body"])
    file_name = file["file_name"]
    rejection_checks = {
        "other_folder": file["folder"].removesuffix("/res")
        not in ("avito", "ozon", "wildberries", "electronics-stores"),
        "other_suffix": not file_name.endswith(".json"),
        "excluded_name": "labeled" in file_name or "classified" in file_name,
        "corrupt": parsed_body is INVALID_JSON,
        "not_list": not isinstance(parsed_body, list),
        "bad_record": not is_object_array(parsed_body),
    }
    return next(
        (reason for reason, applies in rejection_checks.items() if applies), "loaded"
    )


def load_records(data_dir: str) -> list[dict]:
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "platform": file["folder"]
            .removesuffix("/res")
            .replace("electronics-stores", "citilink"),
            "name": get_nested_value(record, str, "name"),
            "price": get_nested_value(record, int, "price"),
            "price_sell": get_nested_value(record, int, "price_sell"),
            "rating": get_nested_value(record, float, "rating"),
            "img_url": first_non_null(
                *(
                    get_nested_value(record, str, key)
                    for key in ("img_url", "img", "img-ref")
                )
            ),
        }
        for file in read_rows(data_dir, "listing_files")
        if get_file_status(file) == "loaded"
        for record_no, record in enumerate(parse_json(file["body"]))
    ]


def flatten_record(
    record: dict, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, object]]:
    for key, value in record.items():
        if isinstance(value, dict):
            yield from flatten_record(value, (*prefix, key))
        else:
            yield ".".join((*prefix, key)), value


def parse_vacancy_pages(data_dir: str) -> list[dict]:
    responses = {
        row["response_id"]: row for row in read_rows(data_dir, "vacancy_pages")
    }
    vacancies, counts_by_search = [], Counter()
    for response in sorted(
        responses.values(), key=lambda row: (row["page_no"], row["response_id"])
    ):
        for item in get_nested_value(parse_json(response["body"]), list, "items") or []:
            vacancies.append(
                {
                    "search_id": response["search_id"],
                    "item_no": counts_by_search[response["search_id"]],
                    "response_id": response["response_id"],
                    "fetched_at": response["fetched_at"],
                    "id": get_nested_value(item, str, "id"),
                    "name": get_nested_value(item, str, "name"),
                    "area_id": get_nested_value(item, str, "area", "id"),
                    "salary_from": get_nested_value(item, float, "salary", "from"),
                    "salary_to": get_nested_value(item, float, "salary", "to"),
                    "currency": get_nested_value(item, str, "salary", "currency"),
                }
            )
            counts_by_search[response["search_id"]] += 1
    return vacancies
