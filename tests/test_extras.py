"""Tests that values outside the declared schema are preserved in batch and streaming loads. All files are synthetic."""

import json
from functools import partial

from shelfwatch.config.rules import default_rules
from shelfwatch.operators.snapshot_files import RECORD_COLUMNS
from shelfwatch.operators.text_prices import (
    compute_text_price_impact,
    with_parsed_text_prices,
)
from shelfwatch.plans.classification import classify_files, load_files
from shelfwatch.queries.files import recover_text_prices
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming import landing
from shelfwatch.streaming.crawler_files import read_classified_listings
from shelfwatch.streaming.files import start_classification
from tests.brute_force.documents import parse_json
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    create_input_df,
    read_rows,
)
from tests.test_cli import AVITO_CARDS, write_file
from tests.test_crawler_files import WATCH_JOB
from tests.test_json_queries import expected_classified_records

SNAPSHOT_JSON = """[
    {"name": "Неттоп", "price": 5, "old_price": null},
    {"name": 7, "price": "600 000 ₽", "old_price": "7 руб.", "seller": {"title": "Лавка", "checked": true}, "": null},
    {"tags": [1], "Name": "x", "tags": ["торг", 12345678901234567890], "twice": {"k": 1, "k": 2}, "platform": "own"}]"""
EXPECTED_EXTRAS = [
    None,
    {
        "name": 7,
        "price": "600 000 ₽",
        "old_price": "7 руб.",
        "seller": {"title": "Лавка", "checked": True},
        "": None,
    },
    {
        "Name": "x",
        "tags": ["торг", 12345678901234567890],
        "twice": '{"k":1,"k":2}',
        "platform": "own",
    },
]


def create_single_file_df(spark, body: str):
    file = {
        "file_id": 1,
        "folder": "ozon",
        "file_name": "pc.json",
        "landed_at": timestamp_at(),
        "body": body,
    }
    return create_input_df(spark, "listing_files", [file]).coalesce(1)


def collect_extras(records_df) -> list[dict | None]:
    json_rows = records_df.orderBy("record_no").selectExpr("to_json(extras)").collect()
    return [text and json.loads(text) for (text,) in json_rows]


def test_extras_preserve_undeclared_and_mistyped_fields_and_are_queryable(
    spark, tmp_path
):
    loaded_df = load_files(create_single_file_df(spark, SNAPSHOT_JSON), str(tmp_path))
    assert collect_extras(loaded_df) == EXPECTED_EXTRAS
    checked_df = with_parsed_text_prices(loaded_df).filter(
        "variant_get(extras['seller'], '$.checked', 'boolean')"
    )
    seller_expr = "variant_get(extras['seller'], '$.title', 'string')"
    assert_same_rows(
        checked_df.selectExpr(seller_expr, "price", "old_price"),
        [("Лавка", 600_000, 7)],
    )


def test_every_json_key_maps_to_a_column_or_extras(spark, data_dir, tmp_path):
    bodies = {
        file["file_id"]: parse_json(file["body"])
        for file in read_rows(data_dir, "listing_files")
    }
    loaded_df = load_files(read_table(spark, data_dir, "listing_files"), str(tmp_path))
    rows = collect_dicts(
        loaded_df.selectExpr("* EXCEPT (extras)", "map_keys(extras) AS keys")
    )
    assert any(row["keys"] for row in rows)
    for row in rows:
        record = bodies[row["file_id"]][row["record_no"]]
        mapped_keys = {
            key
            for key, column in RECORD_COLUMNS.items()
            if row[column] is not None or record.get(key) is None
        }
        assert sorted(row["keys"] or []) == sorted(record.keys() - mapped_keys)


def test_only_unambiguous_amounts_are_parsed_as_prices(spark, tmp_path):
    amounts = {
        "56 890 ₽": 56_890,
        "1\xa0999,50\xa0Руб.": 1_999,
        " 500000 ": 500_000,
        150_000.5: 150_000,
        "0 ₽": 0,
    }
    amounts |= dict.fromkeys(
        ["от 100 ₽", "100–200", "-5", "1,500", "10 20", "5 $", "", "9" * 20, True], 0
    )
    segments = {
        56_890: "Средний",
        1_999: "Бюджетный",
        500_000: "Люкс",
        150_000: "Премиум",
        0: "Премиум",
    }
    records = [{"name": "Игровой ПК", "price": price} for price in [*amounts, 5, None]]
    impact_df = compute_text_price_impact(
        load_files(create_single_file_df(spark, json.dumps(records)), str(tmp_path)),
        default_rules(),
    )
    assert_same_rows(
        impact_df.select("record_no", "amount", "segment_before", "predicted_segment"),
        [
            (record_no, amount, "Премиум", segments[amount])
            for record_no, amount in enumerate(amounts.values())
        ],
    )


def test_query_recovers_every_text_price_in_sample_data(spark, sample_dir):
    bodies = {
        file["file_id"]: parse_json(file["body"])
        for file in read_rows(sample_dir, "listing_files")
    }
    expected = []
    for (
        file_id,
        record_no,
        platform,
        name,
        _,
        segment,
        _,
    ) in expected_classified_records(sample_dir):
        record = bodies[file_id][record_no]
        if isinstance(text := record.get("price", record.get("price_sell")), str):
            expected.append(
                (
                    file_id,
                    record_no,
                    platform,
                    name,
                    text,
                    int("".join(filter(str.isdigit, text))),
                    segment,
                )
            )
    assert expected
    assert_same_rows(
        recover_text_prices(spark, sample_dir).drop("predicted_segment"), expected
    )


def test_file_stream_preserves_extras(spark, tmp_path):
    job = partial(start_classification, rules=default_rules())
    stream = landing.backfill(
        job,
        create_single_file_df(spark, SNAPSHOT_JSON),
        "landed_at",
        str(tmp_path),
        deliveries=1,
    )
    assert (
        collect_extras(
            stream.table("classified").appended(
                "record_no int, extras map<string, variant>"
            )
        )
        == EXPECTED_EXTRAS
    )


def test_watcher_full_records_match_batch_job(spark, tmp_path):
    write_file(tmp_path / "saved/ozon/pc.json", SNAPSHOT_JSON)
    write_file(tmp_path / "saved/avito1.html", AVITO_CARDS)
    stream = landing.Stream(spark, str(tmp_path / "saved"), str(tmp_path / "watched"))
    landing.run_job(WATCH_JOB, stream)
    batch_df = classify_files(
        create_single_file_df(spark, SNAPSHOT_JSON),
        default_rules(),
        str(tmp_path / "batch"),
    )
    expected = [
        ("html", 0, None),
        *batch_df.selectExpr("'json'", "record_no", "record").collect(),
    ]
    assert_same_rows(
        read_classified_listings(stream).select("source_kind", "item_no", "record"),
        expected,
    )
