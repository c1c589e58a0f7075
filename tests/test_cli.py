"""End-to-end tests of CLI jobs on folders of raw files. All pages and files are synthetic."""

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwatch.cli import main
from shelfwatch.plans.exports import read_shape, read_wide_table
from shelfwatch.sources.folders import read_labeled_file

DNS_CARD = """<div class="catalog-product"><img class="catalog-product__image" data-src="//cdn.example/1.jpg">
    <a class="catalog-product__name">Ноутбук</a><div class="catalog-product__rating"><b>4,5</b></div>
    <div class="product-buy__price">10 999 ₽</div><div class="product-buy__price-old">12 000 ₽</div></div>"""
AVITO_CARDS = """<div class="styles-root-Wm6wB"><a class="title">Дом</a><p>35 000 000 ₽</p></div>
    <div class="styles-root-Wm6wB">реклама</div>"""
OZON_CARDS = """<div class="jm2_25"><div class="title">Неттоп</div><span class="price">500</span></div>
    <div class="jm2_25"><div class="title">Моноблок</div><span class="rating">4,8</span></div>"""


def run_cli(*args: object) -> int:
    return main([str(arg) for arg in args])


def write_file(path: Path, content: str | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def table(folder: Path) -> list[dict]:
    return [
        row
        for part in sorted(folder.rglob("part-*.parquet"))
        for row in pq.ParquetFile(part).read().to_pylist()
    ]


def sheet(folder: Path) -> list[list[str]]:
    """Return the header and rows of the latest version of a CSV table."""
    parts = sorted(max(folder.glob("version=*")).glob("part-*"))
    files = [
        list(csv.reader(part.read_text().splitlines(keepends=True))) for part in parts
    ]
    return [files[0][0], *(row for rows in files for row in rows[1:])]


def read_json_lines(folder: Path, pattern: str) -> list[dict]:
    return [
        json.loads(line)
        for part in folder.glob(f"{pattern}/part-*")
        for line in part.read_text().split("\n")
        if line
    ]


def test_site_job_writes_snapshots_that_classify_job_loads(spark, tmp_path):
    write_file(tmp_path / "pages/dns/page_1.html", DNS_CARD.ljust(10_000))
    write_file(tmp_path / "pages/dns/page_2.html", DNS_CARD.ljust(9_999))
    write_file(tmp_path / "pages/avito/_page 1.html", AVITO_CARDS)
    write_file(
        tmp_path / "pages/avito/unreadable.html", b"\xff\xfe" + AVITO_CARDS.encode()
    )
    write_file(tmp_path / "pages/avito/notes.txt", AVITO_CARDS)
    store = tmp_path / "store"
    for site in ("dns", "avito"):
        run_cli("site", site, "--html", tmp_path / "pages" / site, "--output", store)

    laptop = {
        "name": "Ноутбук",
        "img": "https://cdn.example/1.jpg",
        "price": 10_999,
        "old_price": 12_000,
        "rating": 4.5,
    }
    assert read_json_lines(store, "electronics-stores/dns_pc_*.json") == [
        {**laptop, "reviews_count": None, "availability": None}
    ]
    assert table(store / "tables/dns/discount_share")[0]["percent"] == 100
    assert table(store / "tables/avito/price_bands")[0]["band_min"] == 20_000_000
    assert table(store / "tables/avito/listings")[0]["parse_date"]
    assert [
        (row["page_no"], row["reason"])
        for row in table(store / "tables/dns/rejected_pages")
    ] == [(2, "too_small")]
    header, house = sheet(store / "tables/avito/sheet")
    assert (header[0], house[0], header[-1]) == ("name", "Дом", "parse_date")
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", house[-1])

    # The output path is inside a platform folder; the second run must not ingest the first run's output.
    for _ in range(2):
        run_cli(
            "classify",
            "--folders",
            store,
            tmp_path / "missing",
            "--output",
            store / "avito",
        )
    actual = sorted(
        (row["name"], row["predicted_segment"])
        for row in read_json_lines(store, "avito/classified_*.json")
    )
    assert actual == [("Дом", "Премиум")] * 2 + [("Ноутбук", "Бюджетный")] * 2
    assert {row["percent"] for row in table(store / "avito/statistics")} == {50}
    header, *shares = sheet(store / "avito/statistics_sheet")
    assert header == ["predicted_segment", "Количество", "Процент"]
    assert sorted(shares) == [["Бюджетный", "1", "50.0"], ["Премиум", "1", "50.0"]]
    assert {"img", "img_url", "img-ref"} < set(sheet(store / "avito/sheet")[0])


def test_rejected_pages_are_recorded_even_without_listings(spark, tmp_path):
    run_cli(
        "site",
        "dns",
        "--html",
        write_file(tmp_path / "short.html", DNS_CARD),
        "--output",
        tmp_path / "out",
    )
    assert [path.name for path in tmp_path.glob("out/*/*/*")] == ["rejected_pages"]
    assert [row["reason"] for row in table(tmp_path / "out")] == ["too_small"]


def test_ozon_job_writes_spreadsheet_statistics_and_error_cards(spark, tmp_path):
    run_cli(
        "site",
        "ozon",
        "--html",
        write_file(tmp_path / "one.html", OZON_CARDS),
        "--output",
        tmp_path,
    )
    assert [list(row) for row in read_json_lines(tmp_path, "ozon/*")] == [
        ["name", "price", "discount", "price_discount", "quantit", "img-ref", "rating"]
    ]
    assert [row[:4:3] for row in sheet(tmp_path / "tables/ozon/sheet")] == [
        ["Название", "Цена со скидкой"],
        ["Неттоп", "500"],
    ]
    assert [
        row["figure"] for row in table(tmp_path / "tables/ozon/statistics_sheet")
    ] == [1, 500, 500, 500, 0, 0, 0]
    assert [row["card_no"] for row in table(tmp_path / "tables/ozon/error_cards")] == [
        1
    ]


@pytest.mark.parametrize(
    "command", [("site", "wildberries", "--html"), ("classify", "--folders")]
)
def test_missing_input_is_logged_and_nothing_is_written(
    spark, tmp_path, caplog, command
):
    assert run_cli(*command, tmp_path / "missing", "--output", tmp_path / "out") == 0
    assert "does not exist" in caplog.text
    assert list(tmp_path.iterdir()) == []


def test_snapshots_are_classified_and_labeled_but_training_rejects_too_few_examples(
    spark, tmp_path, caplog
):
    root = tmp_path / "snapshots"
    write_file(
        root / "wildberries/_pc 2026_01_12_10_00.json",
        json.dumps([{"name": "Игровой ПК", "price_sell": 20_000}], indent=2),
    )
    write_file(root / "wildberries/res/cut.json", '[{"name": "a"}, {"na')
    write_file(root / "wildberries/empty.json", "")
    write_file(root / "wildberries/old/other.json", '[{"name": "a"}]')

    run_cli(
        "classify",
        "--folders",
        root,
        "--output",
        tmp_path / "a",
        "--mode",
        "model",
        "--model",
        tmp_path / "none",
    )
    run_cli(
        "classify", "--folders", root, "--output", tmp_path / "b", "--ignore-sale-price"
    )
    predictions = [
        (row["method"], row["predicted_segment"])
        for out in "ab"
        for row in table(tmp_path / out / "classified")
    ]
    assert predictions == [("rules", "Бюджетный"), ("rules", "Премиум")]
    quarantined = sorted(
        (row["file_name"], row["status"]) for row in table(tmp_path / "a/quarantine")
    )
    assert quarantined == [("cut.json", "corrupt"), ("empty.json", "corrupt")]

    run_cli("auto-label", "--folders", root, "--output", tmp_path / "labels")
    manual_labels = write_file(
        tmp_path / "by_hand.json", json.dumps([{"name": "a", "segment": "Люкс"}] * 3)
    )
    for labels_path, count in (
        (tmp_path / "labels", 1),
        (manual_labels, 3),
        (tmp_path / "missing", 0),
    ):
        assert (
            run_cli("train", "--labeled", labels_path, "--output", tmp_path / "model")
            == 1
        )
        assert f"but there are {count}" in caplog.text
    assert not (tmp_path / "model").exists()


def test_truncated_labeled_file_is_reported_as_unreadable_not_empty(
    spark, tmp_path, caplog
):
    valid_json = '[{"name": "ПК", "price": 2.0, "segment": "Люкс"}, {"name": 5, "price": "7", "platform": "ozon"}]'
    examples_df = read_labeled_file(
        spark, str(write_file(tmp_path / "whole.json", valid_json))
    )
    assert sorted(examples_df.drop("file_id").collect()) == [
        (0, "ПК", 2, None, "Люкс"),
        (1, None, None, "ozon", None),
    ]
    assert (
        run_cli(
            "train",
            "--labeled",
            write_file(tmp_path / "cut.json", valid_json[:-9]),
            "--output",
            tmp_path / "model",
        )
        == 1
    )
    assert "cut.json is unreadable" in caplog.text


def test_model_trained_on_merged_labels_classifies_snapshot_files(
    spark, small_dir, tmp_path, caplog
):
    files = f"{small_dir}/listing_files.parquet"
    labels = tmp_path / "labels"
    model = tmp_path / "model"
    run_cli(
        "merge-labels",
        "--files",
        files,
        "--stored",
        f"{small_dir}/labeled_listings.parquet",
        "--output",
        labels,
    )
    assert run_cli("train", "--labeled", labels, "--output", model) == 0
    assert "accuracy on the held-out rows" in caplog.text
    run_cli(
        "classify",
        "--files",
        files,
        "--output",
        tmp_path,
        "--mode",
        "model",
        "--model",
        model,
    )
    methods = {
        (row["name"] is None, row["method"]) for row in table(tmp_path / "classified")
    }
    assert methods - {(True, "rules")} == {(False, "model")}


def test_json_files_with_mixed_schemas_convert_to_wide_table(spark, tmp_path):
    write_file(
        tmp_path / "in/list.json",
        '[{"name": "a", "Name": "b", "tags": [1, 2], "row_no": 7.5}]',
    )
    write_file(tmp_path / "in/object.json", '{"name": "c", "range": {"last": 9}}')
    write_file(tmp_path / "in/number.json", "5")
    run_cli("json-to-table", "--folders", tmp_path / "in", "--output", tmp_path)
    wide_df = read_wide_table(spark, str(tmp_path))
    assert wide_df.columns == [
        "file_id",
        "row_no",
        "Name",
        "name",
        "range.last",
        "row_no",
        "tags",
    ]
    assert {row[2:] for row in wide_df.collect()} == {
        (None, "c", "9", None, None),
        ("b", "a", None, "7.5", "[1,2]"),
    }
    assert [
        (row["file_name"], row["reason"])
        for row in table(tmp_path / "unconvertible_files")
    ] == [("number.json", "not_a_table")]


def test_each_shape_round_trips_with_typed_columns(spark, tmp_path):
    write_file(
        tmp_path / "in/a.json",
        '[{"n": 1, "x": 2, "ok": true, "any": "1", "N": null}, {"x": 0.5, "any": [1]}]',
    )
    write_file(
        tmp_path / "in/b.json",
        '[{"N": "я", "any": {}, "ok": false, "x": 1e2, "n": -9223372036854775808}]',
    )
    write_file(
        tmp_path / "in/wide.json",
        json.dumps({"by_id": {str(n): n for n in range(5_000)}}),
    )
    run_cli("json-to-shapes", "--folders", tmp_path / "in", "--output", tmp_path)
    shapes = {
        row["file_name"]: (row["shape_id"], len(row["columns"]))
        for row in table(tmp_path / "catalogue")
    }
    assert shapes["a.json"] == shapes["b.json"]
    assert shapes["wide.json"][1] == 5_000
    typed_df = read_shape(spark, str(tmp_path), shapes["a.json"][0])
    assert dict(typed_df.dtypes[2:]) == {
        "n": "bigint",
        "x": "double",
        "ok": "boolean",
        "any": "string",
        "N": "string",
    }
    assert {
        (row["n"], row["x"], row["ok"], row["any"], row["N"])
        for row in typed_df.collect()
    } == {
        (1, 2.0, True, '"1"', None),
        (None, 0.5, None, "[1]", None),
        (-(2**63), 100.0, False, "{}", "я"),
    }


def test_salary_jobs_read_exported_collections(spark, tmp_path, capsys):
    documents = [
        {
            "_id": {"$oid": "0"},
            "id": str(n),
            "name": "Повар",
            "salary": {"from": 25_000, "to": 45_000},
        }
        for n in range(30)
    ]
    write_file(
        tmp_path / "in/12-01-2026.json",
        "\n".join(map(json.dumps, [*documents, {"id": "none", "salary": None}])),
    )
    write_file(tmp_path / "in/old drafts.jsonl", json.dumps({"salary": {"to": 20_000}}))

    run_cli("salary-mean", "--exports", tmp_path / "in")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|12-01-2026|31|30|35000.0|" in stdout and "|olddrafts|1|1|20000.0|" in stdout
    )

    run_cli(
        "salary-bands",
        "--exports",
        tmp_path / "in",
        "--collection",
        "12-01-2026",
        "--output",
        tmp_path,
    )
    records = read_json_lines(tmp_path, "bands/*/collection_name=*")
    assert sorted(
        (record["range"], record["count"])
        for record in records
        if record["record"] == "band"
    ) == [("20000 - 30000", 30), ("30000 - 40000", 0), ("40000 - 50000", 30)]
    band_vacancies = sorted(
        (row["band_min"], int(row["id"]), row["name"])
        for row in records
        if row["record"] == "vacancy"
    )
    assert band_vacancies == [
        (band, n, "Повар") for band in (20_000, 40_000) for n in range(30)
    ]


def test_areas_job_flattens_exported_area_tree(spark, tmp_path):
    tree = [
        {
            "id": "1",
            "name": "Страна",
            "areas": [{"id": "2", "name": "Город", "areas": []}],
        }
    ]
    run_cli(
        "areas",
        "--tree",
        write_file(tmp_path / "areas.json", json.dumps(tree, indent=1)),
        "--output",
        tmp_path / "out",
    )
    assert table(tmp_path / "out") == [
        {
            "country_id": "1",
            "country_name": "Страна",
            "area_id": "2",
            "area_name": "Город",
        }
    ]


@pytest.mark.parametrize(
    ("command", "source", "outputs"),
    [
        ("report-crawl --pages", "crawl_pages", "rejected_pages listings report"),
        (
            "site dns --pages",
            "crawl_pages",
            "tables/dns/rejected_pages tables/dns/top_statuses",
        ),
        ("procurement --pages", "crawl_pages", "stopped_runs"),
        ("load --files", "listing_files", "listings quarantine"),
        ("classify --listings", "listings", "classified statistics"),
        ("validate --listings", "listings", "valid_listings quarantine"),
        ("merge-offers --name monday --listings", "listings", "offers set_aside"),
        ("collect-vacancies --responses", "vacancy_pages", "unreadable_responses"),
        ("merge-vacancies --responses", "vacancy_pages", "store fetched_without_id"),
    ],
)
def test_table_jobs_write_non_empty_outputs(
    spark, awkward_dir, tmp_path, command, source, outputs
):
    assert (
        run_cli(
            *command.split(), f"{awkward_dir}/{source}.parquet", "--output", tmp_path
        )
        == 0
    )
    for output in outputs.split():
        assert table(tmp_path / output), output


def test_archive_contains_every_listing(spark, awkward_dir, tmp_path):
    run_cli(
        "archive", "--listings", f"{awkward_dir}/listings.parquet", "--output", tmp_path
    )
    archived = read_json_lines(tmp_path, "*/platform=*/snapshot_date=*")
    assert len(archived) == pq.read_metadata(f"{awkward_dir}/listings.parquet").num_rows


def test_stream_once_processes_available_landing_files(spark, small_dir, tmp_path):
    write_file(
        tmp_path / "landing/first.parquet",
        Path(small_dir, "crawl_pages.parquet").read_bytes(),
    )
    run_cli(
        "stream",
        "extract-pages",
        "--once",
        "--landing",
        tmp_path / "landing",
        "--output",
        tmp_path,
        "--settings",
        small_dir,
    )
    run_cli(
        "query",
        "extract_all_sites",
        "--tables",
        small_dir,
        "--output",
        tmp_path / "batch",
    )
    assert (
        len(table(tmp_path / "extracted/kind=listings"))
        == len(table(tmp_path / "batch"))
        > 0
    )
