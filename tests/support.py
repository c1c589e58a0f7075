"""Test helpers for building small input tables and comparing results."""

import contextlib
import io
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.tables import SCHEMAS

START = datetime(2026, 1, 12, tzinfo=UTC)

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), _TEXT)


def _long_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), _LONG)


_AREA_FIELDS = _string_fields("id name")
ARROW_TYPES = {
    "listings": {
        **_long_fields("listing_id price price_sell old_price price_discount"),
        **_string_fields(
            "platform name img_url sell discount rating_count quantit availability location"
        ),
        **{
            "snapshot_ts": _TIMESTAMP,
            "loaded_at": _TIMESTAMP,
            "rating": _DOUBLE,
            "reviews_count": _INT,
        },
    },
    "listing_files": {
        "file_id": _LONG,
        "landed_at": _TIMESTAMP,
        **_string_fields("folder file_name body"),
    },
    "crawl_pages": {
        **_long_fields("page_id run_id"),
        **_string_fields("site category_code category url html"),
        **{"page_no": _INT, "fetched_at": _TIMESTAMP, "landed_at": _TIMESTAMP},
    },
    "card_texts": {
        "card_id": _LONG,
        "img": pa.struct(_string_fields("src data_src data_url srcset")),
        **_string_fields("site price_text discount_text rating_text reviews_text"),
    },
    "labeled_listings": {
        **_long_fields("label_id price"),
        **_string_fields("name platform segment"),
    },
    "vacancies": {
        "doc_id": _LONG,
        "salary": pa.struct({"from": _DOUBLE, "to": _DOUBLE, "currency": _TEXT}),
        **_string_fields("collection_name id name area_id"),
    },
    "vacancy_pages": {
        **_long_fields("response_id search_id"),
        "page_no": _INT,
        "fetched_at": _TIMESTAMP,
        "body": _TEXT,
    },
    "area_tree": {
        **_AREA_FIELDS,
        "areas": pa.list_(
            pa.struct({**_AREA_FIELDS, "areas": pa.list_(pa.struct(_AREA_FIELDS))})
        ),
    },
    "segment_thresholds": {
        **_string_fields("platform segment"),
        **_long_fields("priority min_price max_price"),
    },
    "segment_keywords": {"priority": _LONG, **_string_fields("segment keyword")},
    "site_selectors": {
        "priority": _LONG,
        "patterns": pa.list_(_TEXT),
        **_string_fields("site field_name tag_name attr test inside"),
    },
}
ARROW_TYPES["redesigned_pages"] = ARROW_TYPES["crawl_pages"]


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test period."""
    return START + timedelta(**offset)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file with an input table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(ARROW_TYPES[table_name])), path
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema; missing columns are null."""
    return spark.createDataFrame([dict(row) for row in rows], SCHEMAS[table_name])


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each input table registered as a view."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist()]


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], [
        f"{value + 0.0:.6e}" for value in floats
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicate counts; doubles are compared to nine significant digits."""
    expected_rows = (
        collect_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (collect_tuples(actual), expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def group_by[T, K](rows: Iterable[T], key: Callable[[T], K]) -> dict[K, list[T]]:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups
