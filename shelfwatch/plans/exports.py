"""Export listings and converted files for downstream tools as a JSON archive, CSV files or validated tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.times import utc_day
from shelfwatch.operators import json_tables
from shelfwatch.operators.listings import with_validation_errors
from shelfwatch.sources.store import Table, run_concurrently, write_tables
from shelfwatch.sources.tables import SCHEMAS, collect_settings
from shelfwatch.sources.workspace import materialize

# Column-to-header mappings for each site's CSV export, in output order.
OZON_HEADERS = {
    "name": "Название",
    "price": "Цена",
    "discount": "Скидка",
    "price_discount": "Цена со скидкой",
    "quantit": "Наличие",
    "img_ref": "Ссылка на изображение",
    "rating": "Рейтинг",
}
CITILINK_HEADERS = {
    "name": "Название",
    "price": "Цена",
    "img": "Изображение",
    "rating": "Рейтинг",
}

ARCHIVE_PARTITION_COLUMNS = ("platform", "snapshot_date")

CATALOGUE_SCHEMA = """
    shape_id bigint, columns array<struct<name: string, type: string>>, file_id bigint, folder string,
    file_name string"""


def archive_listings(listings: DataFrame, path: str) -> None:
    """Write listings as JSON partitioned by platform and crawl day, superseding only the partitions in the input."""
    dated_listings = listings.withColumn("snapshot_date", utc_day("snapshot_ts"))
    Table(listings.sparkSession, path, "json").add(
        dated_listings, partition_by=ARCHIVE_PARTITION_COLUMNS
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived listings with their ``snapshot_date``."""
    archived = Table(spark, path, "json").latest_partitions(
        f"{SCHEMAS['listings']}, snapshot_date date", ARCHIVE_PARTITION_COLUMNS
    )
    # Partition paths can't distinguish '' from null, and a listing's platform is never null.
    return archived.fillna({"platform": ""})


def write_display_table(
    rows: DataFrame, headers: Mapping[str, str], path: str
) -> DataFrame:
    """Write the columns in ``headers`` as CSV under their display names, and read the result back."""
    Table(rows.sparkSession, path, "csv").add(
        rows.select(*headers).toDF(*headers.values())
    )
    return read_display_table(rows, headers, path)


def read_display_table(
    template: DataFrame, headers: Mapping[str, str], path: str
) -> DataFrame:
    """Read the latest CSV at ``path`` using the column names and types of ``template``. Null strings become ''."""
    schema = template.select(*headers).toDF(*headers.values()).schema
    return (
        Table(template.sparkSession, path, "csv")
        .latest(schema)
        .toDF(*headers)
        .fillna("")
    )


def split_valid_and_quarantine(listings: DataFrame, output: str) -> DataFrame:
    """Write valid listings to ``valid_listings``, and full invalid rows with their errors to ``quarantine``.

    Returns the union of both tables, with ``is_valid`` and ``faults`` columns.
    """
    spark = listings.sparkSession
    validated = with_validation_errors(listings)
    tables = {
        "valid_listings": validated.filter("is_valid").drop("is_valid", "faults"),
        "quarantine": validated.filter("NOT is_valid"),
    }
    write_tables(spark, output, tables)
    valid, invalid = (
        Table(spark, f"{output}/{name}").latest(rows.schema)
        for name, rows in tables.items()
    )
    return valid.selectExpr("*", "'' AS faults", "true AS is_valid").unionByName(
        invalid
    )


def convert_json_files(files: DataFrame, output: str) -> DataFrame:
    """Convert JSON files into one wide table, ``rows``, record the unconvertible files, and return the cells.

    The table is stored as JSON Lines with one key per column. Read it with :func:`read_wide_table`.
    """
    spark = files.sparkSession
    rows = materialize(json_tables.parse_table_rows(files))
    wide_table = Table(spark, f"{output}/rows", "text")
    run_concurrently(
        spark,
        lambda: wide_table.add(
            json_tables.serialize_json_lines(rows, json_tables.infer_file_schemas(rows))
        ),
        lambda: Table(spark, f"{output}/unconvertible_files").add(
            json_tables.unconvertible_files(rows)
        ),
    )
    return json_tables.explode_cells(rows)


def read_wide_table(
    spark: SparkSession, output: str, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns (all by default) from the output of :func:`convert_json_files`, as strings."""
    rows = json_tables.parse_json_lines(
        Table(spark, f"{output}/rows", "text").latest("line string")
    )
    if column_names is None:
        distinct_keys = collect_settings(
            rows.selectExpr("explode(map_keys(cells))").distinct(),
            "columns in one table",
        )
        column_names = sorted(name for (name,) in distinct_keys)
    return json_tables.to_typed_columns(rows, dict.fromkeys(column_names, "string"))


def write_shape_tables(files: DataFrame, output: str) -> DataFrame:
    """Write JSON Lines to ``shapes``, with one partition per distinct schema (shape), in a single distributed write.

    ``catalogue`` records each file's shape and columns; use :func:`read_shape` to read one shape. Returns a summary of
    every column of every file, computed from the written data.
    """
    spark = files.sparkSession
    rows = materialize(json_tables.parse_table_rows(files))
    file_schemas = json_tables.with_shape_ids(json_tables.infer_file_schemas(rows))
    shapes_table = Table(spark, f"{output}/shapes", "text")
    catalogue, *_ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/catalogue").write(file_schemas.drop("file_no")),
        lambda: shapes_table.add(
            json_tables.serialize_json_lines(rows, file_schemas, "shape_id"),
            partition_by=["shape_id"],
        ),
        lambda: Table(spark, f"{output}/unconvertible_files").add(
            json_tables.unconvertible_files(rows)
        ),
    )
    return json_tables.summarize_columns(
        json_tables.parse_json_lines(shapes_table.latest("line string")), catalogue
    )


def read_shape(spark: SparkSession, output: str, shape_id: int) -> DataFrame:
    """Read one partition written by :func:`write_shape_tables`: ``file_id``, ``row_no``, then its typed columns."""
    catalogue = Table(spark, f"{output}/catalogue").latest(CATALOGUE_SCHEMA)
    if (
        first_file := catalogue.filter(
            f"shape_id = {shape_id:d} AND file_id = shape_id"
        ).first()
    ) is None:
        raise ValueError(f"There is no shape {shape_id} in {output}.")
    shapes_table = Table(spark, f"{output}/shapes", "text")
    lines = shapes_table.read(
        [f"{shapes_table.find()}/shape_id={shape_id}"], "line string"
    )
    return json_tables.to_typed_columns(
        json_tables.parse_json_lines(lines), dict(first_file.columns)
    )
