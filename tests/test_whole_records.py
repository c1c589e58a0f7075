"""The classified JSON output preserves each source record in full. All test files are synthetic."""

import math
from collections.abc import Iterator

from shelfwatch.operators.whole_records import flatten_records
from shelfwatch.plans.classification import read_classified_records
from shelfwatch.queries.files import export_classified_records
from tests.brute_force.documents import JSON_TYPE_NAMES, get_nested_value, parse_json
from tests.support import assert_same_rows, read_rows
from tests.test_cli import write_file, run_cli
from tests.test_json_queries import expected_classified_records


def iter_leaves(value: object, path: str = "") -> Iterator[tuple]:
    if value and isinstance(value, list | dict):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(
                child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )
    else:
        text = (
            str(value).lower()
            if isinstance(value, bool)
            else get_nested_value(value, str)
        )
        number = get_nested_value(value, float)
        yield path, JSON_TYPE_NAMES[type(value)], text, (
            number if number is not None and math.isfinite(number) else None
        )


def test_export_round_trips_every_leaf_value(spark, data_dir):
    bodies = {
        file["file_id"]: parse_json(file["body"])
        for file in read_rows(data_dir, "listing_files")
    }
    expected = [
        (file_id, index, *leaf)
        for file_id, index, platform, _, _, segment, confidence in expected_classified_records(
            data_dir
        )
        for leaf in iter_leaves(
            bodies[file_id][index]
            | {
                "platform": platform,
                "predicted_segment": segment,
                "confidence": confidence,
            }
        )
    ]
    assert_same_rows(export_classified_records(spark, data_dir), expected)


def test_output_lines_match_source_records_except_for_added_fields(spark, tmp_path):
    nested_array = "[" * 300 + "]" * 300
    escaped_letter = "\\" + "u044f"
    escaped_emoji = "\\" + "ud83d\\" + "ude00"
    record = f"""{{"price": "12 990 ₽", "z": 1, "platform": [1], "Platform": "s", "file_id": null, "a/~": {nested_array},
        "big": [12345678901234567890.10, -0, 1e400],
        "in": {{ "{escaped_letter}": "{escaped_emoji} 1s\\n\\"", "": {{}}, "k": 1, "k": false }}, "z": "s"}}"""
    write_file(tmp_path / "in/ozon/a.json", f"[{record}, {{}}, {{}}]")
    write_file(tmp_path / "in/ozon/numeric_key.json", '[{"a": {1: 2}}]')
    run_cli("classify", "--folders", tmp_path / "in", "--output", tmp_path)

    added_fields = '"platform":"ozon","predicted_segment":"Бюджетный","confidence":0.9'
    expected_record = (
        f'{{"price":"12 990 ₽","Platform":"s","file_id":null,"a/~":{nested_array},"big":[12345678901234567890.10,-0,1e400],'
        f'"in":{{"я":"😀 1s\\n\\"","":{{}},"k":1,"k":false}},"z":"s",{added_fields}}}'
    )
    expected_lines = [expected_record, f"{{{added_fields}}}", f"{{{added_fields}}}"]
    actual_lines = [
        line
        for part_file in tmp_path.glob("classified_*.json/part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(actual_lines) == sorted(expected_lines)
    assert_same_rows(
        flatten_records(read_classified_records(spark, str(tmp_path))).drop("file_id"),
        [
            (index, *leaf)
            for index, line in enumerate(expected_lines)
            for leaf in iter_leaves(parse_json(line))
        ],
    )
