"""Tests for discovering empty and hidden files."""

from pyspark.sql.functions import spark_partition_id

from shelfwatch.sources.overlooked import read_skipped_files
from tests.support import assert_same_rows


def test_lists_directories_in_parallel_and_finds_files_at_every_depth(
    spark, tmp_path, monkeypatch
):
    hidden_files = [
        "_top.json",
        "day0/_drafts/a.json",
        *(f"day{n}/_a.json" for n in range(12)),
    ]
    for name in (
        *hidden_files,
        "day0/plain.json",
        "day0/_other.txt",
        "day0/_temporary/a.json",
        ".work/a.json",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "day1/empty.json").touch()
    df_class, captured_dfs = type(spark.range(0)), []
    original_map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(*args):
        captured_dfs.append(original_map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    result_df = read_skipped_files(spark, str(tmp_path), ".json").selectExpr(
        "path", "string(content)"
    )
    expected = [(f"file:{tmp_path}/{name}", name) for name in hidden_files]
    assert_same_rows(result_df, [*expected, (f"file:{tmp_path}/day1/empty.json", "")])
    dir_listing_dfs = (df for df in captured_dfs if "content" not in df.columns)
    assert any(
        len(set(df.select(spark_partition_id()).collect())) > 1
        for df in dir_listing_dfs
    )


def test_accepts_single_file_path(spark, tmp_path):
    (tmp_path / "empty.json").touch()
    result_df = read_skipped_files(spark, f"{tmp_path}/empty.json", ".json")
    assert_same_rows(result_df.select("path"), [(f"file:{tmp_path}/empty.json",)])
