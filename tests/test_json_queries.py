"""Tests for the JSON queries, using Python's JSON parser as the reference."""

from collections import Counter
from operator import itemgetter

import pytest

from shelfwatch.operators import snapshot_files
from shelfwatch.queries import files, pages, streams, vacancies
from tests.brute_force.documents import (
    JSON_TYPE_NAMES,
    get_nested_value,
    flatten_record,
    is_object_array,
    parse_vacancy_pages,
    load_records,
    parse_json,
    get_file_status,
)
from tests.brute_force.values import ReferenceRules, finite_or_none, first_non_null
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_input_df,
    group_by,
    read_rows,
)


def expected_classified_records(data_dir: str) -> list[tuple]:
    rules, rows = ReferenceRules(data_dir), []
    for record in load_records(data_dir):
        rule_inputs = (
            record["platform"],
            record["name"],
            first_non_null(record["price"], record["price_sell"], 0),
        )
        rows.append(
            (
                record["file_id"],
                record["record_no"],
                *rule_inputs,
                *rules.segment(*rule_inputs),
            )
        )
    return rows


def expected_auto_labels(data_dir: str) -> list[tuple]:
    return [
        (file_id, record_no, name or "", amount, platform, segment)
        for file_id, record_no, platform, name, amount, segment, confidence in expected_classified_records(
            data_dir
        )
        if confidence > 0.5
    ]


def extract_table_rows(file: dict) -> list[dict]:
    document = parse_json(file["body"])
    return (
        [dict(flatten_record(document))]
        if isinstance(document, dict)
        else document if is_object_array(document) else []
    )


def test_loads_all_records_from_file_over_128_mib(spark):
    record_expr = """concat('{"name": "', repeat('x', 1000), '", "price": 2}')"""
    body_expr = f"concat('[', repeat(concat({record_expr}, ','), int(id)), {record_expr}, ']') AS body"
    file_df = spark.range(135_000, 135_001).selectExpr(
        "id AS file_id",
        "'ozon' AS folder",
        "'a.json' AS file_name",
        "now() AS landed_at",
        body_expr,
    )
    records_df = snapshot_files.get_loaded_records(snapshot_files.parse_files(file_df))
    assert records_df.selectExpr("count(name)", "sum(price)").first() == (
        135_001,
        270_002,
    )


@pytest.mark.parametrize(
    ("member", "name_length"),
    [(f'"name": "{"x" * 21_000_000}"', 21_000_000), (f'"price": {"9" * 1_001}', None)],
    ids=["string", "number"],
)
def test_oversized_value_does_not_drop_records(spark, member, name_length):
    file = {
        "folder": "ozon",
        "file_name": "a.json",
        "body": f'[{{{member}}}, {{"name": "a", "price": 5}}]',
    }
    records_df = snapshot_files.get_loaded_records(
        snapshot_files.parse_files(create_input_df(spark, "listing_files", [file]))
    )
    assert_same_rows(
        records_df.selectExpr("length(name)", "price"), [(name_length, None), (1, 5)]
    )


def test_exceeding_parser_limits_is_not_reported_as_corruption(spark):
    long_key_json = f'[{{"{"k" * 60_000}": 1}}]'
    deep_json = f'[{{"name": {"[" * 1_100}{"]" * 1_100}}}]'
    statuses = {
        long_key_json: "beyond_limits",
        deep_json: "beyond_limits",
        deep_json[:-1]: "corrupt",
        "[{}] x": "corrupt",
    }
    nested_template = "[" * 1_100 + "%s" + "]" * 1_100
    valid = ['{"a": [-0.5e+3, true, null, {}], "\\u00e9\\"]": "я"}, 7', " \n"]
    invalid = [
        "1,",
        "01",
        "1 2",
        "{1: 2}",
        '{"a"}',
        '{"a": 1,}',
        "[}",
        "s",
        '"\\x"',
        '"\t"',
        "NaN",
        "tru",
        '"a": 1',
    ]
    statuses |= {nested_template % inner: "beyond_limits" for inner in valid} | {
        nested_template % inner: "corrupt" for inner in invalid
    }
    statuses |= dict.fromkeys(
        [
            f"{deep_json} x",
            f"{deep_json} []",
            f"{'[' * 995}{']' * 995} junk",
            f"{long_key_json}]",
        ],
        "corrupt",
    )
    rows = [
        {"folder": "ozon", "file_name": "a.json", "body": body} for body in statuses
    ]
    quarantine_df = snapshot_files.get_unreadable_files(
        snapshot_files.parse_files(create_input_df(spark, "listing_files", rows))
    )
    assert_same_rows(quarantine_df.select("body", "status"), statuses.items())


def test_listing_file_audit(spark, data_dir):
    expected = [
        (
            file["file_id"],
            file["folder"],
            get_file_status(file),
            len(parse_json(file["body"])) if get_file_status(file) == "loaded" else 0,
        )
        for file in read_rows(data_dir, "listing_files")
    ]
    assert_same_rows(files.listing_file_audit(spark, data_dir), expected)


def test_load_listing_files(spark, data_dir):
    assert_same_rows(
        files.load_listing_files(spark, data_dir),
        [record.values() for record in load_records(data_dir)],
    )


def test_classify_listing_files(spark, data_dir):
    assert_same_rows(
        files.classify_listing_files(spark, data_dir),
        expected_classified_records(data_dir),
    )


def test_auto_label_listing_files(spark, data_dir):
    assert_same_rows(
        files.auto_label_listing_files(spark, data_dir), expected_auto_labels(data_dir)
    )


def test_merge_auto_labels(spark, data_dir):
    merged = {
        (platform, name, price): (label, "auto", None)
        for _, _, name, price, platform, label in expected_auto_labels(data_dir)
    }
    for row in sorted(
        read_rows(data_dir, "labeled_listings"), key=itemgetter("label_id")
    ):
        if row["segment"]:
            merge_key = (
                first_non_null(row["platform"], "unknown"),
                row["name"] or "",
                row["price"] or 0,
            )
            merged[merge_key] = row["segment"], "stored", row["label_id"]
    assert_same_rows(
        files.merge_auto_labels(spark, data_dir),
        [merge_key + label for merge_key, label in merged.items()],
    )


def test_stream_classify_files(spark, data_dir):
    landed_at_by_file = {
        file["file_id"]: file["landed_at"]
        for file in read_rows(data_dir, "listing_files")
    }
    expected = [
        (
            *key,
            len(rows),
            len({row[0] for row in rows}),
            max(landed_at_by_file[row[0]] for row in rows),
        )
        for key, rows in group_by(
            expected_classified_records(data_dir), itemgetter(2, 5)
        ).items()
    ]
    assert_same_rows(streams.stream_classify_files(spark, data_dir), expected)


def test_json_key_census(spark, data_dir):
    tables = [
        (file, value)
        for file in read_rows(data_dir, "listing_files")
        if is_object_array(value := parse_json(file["body"]))
    ]
    records = [(file, record) for file, table in tables for record in table]
    folder_record_counts = Counter(file["folder"] for file, _ in records)
    entries = [
        ((file["folder"], key, JSON_TYPE_NAMES[type(value)]), file)
        for file, record in records
        for key, value in record.items()
    ]
    expected = []
    for key, group in group_by(entries, itemgetter(0)).items():
        landed_at_by_file = {file["file_id"]: file["landed_at"] for _, file in group}
        expected.append(
            (
                *key,
                len(group),
                len(landed_at_by_file),
                len(group) / folder_record_counts[key[0]],
                min(landed_at_by_file.values()),
            )
        )
    assert_same_rows(files.json_key_census(spark, data_dir), expected)


def test_json_files_to_table(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "listing_files"):
        for row_no, row in enumerate(extract_table_rows(file)):
            for name, value in row.items():
                text = (
                    str(value).lower()
                    if isinstance(value, bool)
                    else get_nested_value(value, str)
                )
                n_children = len(value) if isinstance(value, list | dict) else None
                expected.append(
                    (
                        file["file_id"],
                        row_no,
                        name,
                        JSON_TYPE_NAMES[type(value)],
                        text,
                        get_nested_value(value, float),
                        n_children,
                    )
                )
    assert_same_rows(files.json_files_to_table(spark, data_dir), expected)


def test_json_shape_tables(spark, data_dir):
    def infer_column_type(values: list) -> str:
        python_types = {"string": str, "bigint": int, "double": float, "boolean": bool}
        return next(
            (
                name
                for name, python_type in python_types.items()
                if None not in [get_nested_value(v, python_type) for v in values]
            ),
            "json",
        )

    expected, shape_ids = [], {}
    for file in sorted(read_rows(data_dir, "listing_files"), key=itemgetter("file_id")):
        rows = extract_table_rows(file)
        column_names = {name for row in rows for name in row}
        non_null_values = {
            name: [row[name] for row in rows if row.get(name) is not None]
            for name in column_names
        }
        column_types = {
            name: infer_column_type(values) for name, values in non_null_values.items()
        }
        shape_id = shape_ids.setdefault(
            frozenset(column_types.items()), file["file_id"]
        )
        for name, values in non_null_values.items():
            total = (
                sum(map(float, values))
                if column_types[name] in ("bigint", "double")
                else None
            )
            total_length = (
                sum(map(len, values)) if column_types[name] == "string" else None
            )
            expected.append(
                (
                    file["file_id"],
                    name,
                    shape_id,
                    column_types[name],
                    len(rows),
                    len(values),
                    total,
                    total_length,
                )
            )
    assert_same_rows(files.json_shape_tables(spark, data_dir), expected)


def test_exported_spreadsheets_round_trip_job_results(spark, data_dir):
    sheets_df = files.export_job_spreadsheets(spark, data_dir)
    bodies = {
        file["file_id"]: parse_json(file["body"])
        for file in read_rows(data_dir, "listing_files")
    }
    python_types = {"string": str, "bigint": int, "double": float}
    rows = [
        {
            "sheet": "classified",
            "platform": platform,
            "predicted_segment": segment,
            "confidence": confidence,
        }
        | {
            key.replace("-", "_"): get_nested_value(
                bodies[file_id][record_no], python_types[dtype], key
            )
            for key, dtype in snapshot_files.RECORD_TYPES.items()
        }
        for file_id, record_no, platform, _, _, segment, confidence in expected_classified_records(
            data_dir
        )
    ]
    for site in ("avito", "wildberries", "dns"):
        rows += [
            row | {"sheet": site}
            for row in collect_dicts(
                getattr(pages, f"{site}_pages_to_listings")(spark, data_dir)
            )
        ]
    defaults = {
        name: "" if dtype == "string" else None for name, dtype in sheets_df.dtypes
    }
    assert_same_rows(
        sheets_df,
        [
            [
                first_non_null(row.get(name), default)
                for name, default in defaults.items()
            ]
            for row in rows
        ],
    )


def test_collect_vacancy_pages(spark, data_dir):
    assert_same_rows(
        vacancies.collect_vacancy_pages(spark, data_dir),
        [row.values() for row in parse_vacancy_pages(data_dir)],
    )


def test_vacancy_refetch_list(spark, data_dir):
    expected = []
    responses = {
        row["response_id"]: {**row, "body": parse_json(row["body"])}
        for row in read_rows(data_dir, "vacancy_pages")
    }
    for search_id, group in group_by(
        responses.values(), itemgetter("search_id")
    ).items():
        n_pages = max(
            max(row["page_no"] + 1, get_nested_value(row["body"], int, "pages") or 0)
            for row in group
        )
        attempts = Counter(row["page_no"] for row in group)
        missing_pages = set(range(n_pages)) - {
            row["page_no"]
            for row in group
            if get_nested_value(row["body"], list, "items") is not None
        }
        expected += [
            (
                search_id,
                n,
                attempts[n],
                "unreadable" if attempts[n] else "absent",
                min(missing_pages),
            )
            for n in missing_pages
        ]
    assert expected
    assert_same_rows(vacancies.vacancy_refetch_list(spark, data_dir), expected)


def test_upsert_vacancies(spark, data_dir):
    stored = {}
    for row in sorted(read_rows(data_dir, "vacancies"), key=itemgetter("doc_id")):
        salary = row["salary"] or {}
        details = (
            row["name"],
            row["area_id"],
            finite_or_none(salary.get("from")),
            finite_or_none(salary.get("to")),
            salary.get("currency"),
        )
        stored[row["id"]] = (*details, "stored", None)
    merged = dict(stored)
    for row in sorted(
        parse_vacancy_pages(data_dir),
        key=itemgetter("fetched_at", "response_id", "item_no"),
    ):
        details = itemgetter("name", "area_id", "salary_from", "salary_to", "currency")(
            row
        )
        merged[row["id"]] = (
            *details,
            "both" if row["id"] in stored else "fetched",
            row["fetched_at"],
        )
    expected = [(key, *row) for key, row in merged.items() if key is not None]
    assert_same_rows(vacancies.upsert_vacancies(spark, data_dir), expected)


def test_stream_salary_bands(spark, data_dir):
    counts = Counter(
        (row["fetched_at"].date(), band)
        for row in parse_vacancy_pages(data_dir)
        for band in {
            int(bound or 0) // 10_000 * 10_000
            for bound in (row["salary_from"], row["salary_to"])
        }
        if band >= 20_000
    )
    assert_same_rows(
        streams.stream_salary_bands(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )
