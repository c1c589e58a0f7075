"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from shelfwatch.operators import matching, similarity
from shelfwatch.queries import get_query_registry
from shelfwatch.sources import tables
from shelfwatch.sources.workspace import materialize
from tests.support import physical_plan

QUERIES = get_query_registry()


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory) -> str:
    """Repartition the small tables into one file per core to mimic the layout of large tables."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in tables.SCHEMAS:
        df = tables.read_table(spark, small_dir, name)
        df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def get_query_plan(spark, data_dir: str, query_name: str) -> str:
    return physical_plan(QUERIES[query_name](spark, data_dir), "formatted")


def count_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("extract_all_sites", 0, 1),
        ("extraction_counters", 1, 1),
        ("listing_file_audit", 0, 0),
        ("segment_rules", 0, 0),
        ("listing_features", 0, 0),
        ("salary_band_members", 0, 0),
        ("price_summary", 1, 0),
        ("price_outliers", 1, 0),
        ("claimed_discount_check", 1, 0),
    ],
)
def test_query_scans_once_without_extra_shuffles_or_python_steps(
    spark, split_dir, name, shuffles, python_steps
):
    plan = get_query_plan(spark, split_dir, name)
    assert count_nodes(plan, "Scan parquet") == 1
    assert count_nodes(plan, "Exchange") == shuffles
    assert count_nodes(plan, r"(MapInArrow|\w*EvalPython)") == python_steps


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, split_dir):
    plan = get_query_plan(spark, split_dir, "extract_metro")
    assert "EqualTo(platform,avito)" in plan
    assert (
        "ReadSchema: struct<listing_id:bigint,platform:string,location:string>" in plan
    )
    assert "body" not in get_query_plan(spark, split_dir, "snapshot_times_from_names")


@pytest.mark.parametrize(
    ("name", "schema"),
    [
        ("listing_file_audit", "ArrayType(ArrayType("),
        ("json_key_census", "ArrayType(ArrayType("),
        ("vacancy_refetch_list", "StructField("),
    ],
)
def test_json_is_parsed_once(spark, split_dir, name, schema):
    assert get_query_plan(spark, split_dir, name).count(f"from_json({schema}") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, split_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        spark, split_dir, "top_rated_offers"
    )


def test_similar_product_matching_uses_shuffled_equi_joins(
    spark, split_dir, monkeypatch
):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(physical_plan(df, "formatted"))
        return materialize(df)

    for module in (similarity, matching):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    plan = "\n".join(
        [
            get_query_plan(spark, split_dir, "match_similar_products"),
            *materialized_plans,
        ]
    )
    assert count_nodes(plan, r"(CartesianProduct|\w*NestedLoopJoin)") == 0
    assert count_nodes(plan, "SortMergeJoin") >= 2
