"""Tests for exact top-k search against a brute-force Python reference."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfwatch.llm import queries, queries_sql, search
from shelfwatch.llm.search import quantise_vector, top_k_search
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows

BIGINT_LIMIT = 2**63


def create_vectors_df(spark, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table)).repartition(3)


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        dot_products = [
            (sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidate_rows
        ]
        ranked = sorted(
            (-max(min(score, BIGINT_LIMIT - 1), -BIGINT_LIMIT), vec_id)
            for score, vec_id in dot_products
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_blocked_search_matches_brute_force_with_duplicates_and_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "MAX_BLOCK_QUERIES", 16)
    monkeypatch.setattr(search, "TILE_QUERIES", 7)
    monkeypatch.setattr(search, "TILE_CANDIDATES", 200)
    random_choices = random.Random(0).choices
    rows = [
        (n, random_choices(range(-300, 300), k=6) if n % 3 else [200] * 6)
        for n in range(1_500)
    ]
    rows += [(1_500, [0] * 6), (1_501, [-9_000] * 6)]
    query_rows = rows[::50]
    assert_same_rows(
        top_k_search(
            create_vectors_df(spark, query_rows), create_vectors_df(spark, rows)
        ),
        brute_force_top_k(query_rows, rows, 10),
    )


def test_handles_overflow_nulls_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 3, 2]),
        (3, [BIGINT_LIMIT - 1, 0]),
        (4, [-BIGINT_LIMIT]),
        (5, []),
        (-6, [1, 2, 3]),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [1, 1]), (7, None), (8, [1, None])]
    result_df = top_k_search(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    )
    assert_same_rows(
        result_df, brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 10)
    )


@pytest.mark.parametrize(
    ("asked", "rows"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_returns_no_rows_without_queries_or_other_candidates(spark, asked, rows):
    assert_same_rows(
        top_k_search(create_vectors_df(spark, asked), create_vectors_df(spark, rows)),
        [],
    )


def test_quantisation_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001, 0.0],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    quantised_df = spark.createDataFrame(rows, "x array<float>").select(
        quantise_vector("x", 1_024)
    )
    assert_same_rows(quantised_df, [([512, -1, 0],), *[(None,)] * 4])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", queries_sql.NEAREST_NEIGHBOURS)
    assert_same_rows(queries.nearest_neighbours(spark, sample_dir), expected)
