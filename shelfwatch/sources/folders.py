"""Read directories of raw files into DataFrames with the same schemas as the warehouse tables."""

import fnmatch
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from shelfwatch.functions import json_values
from shelfwatch.functions.text import sql_text
from shelfwatch.sources import filesystem
from shelfwatch.sources.overlooked import read_skipped_files
from shelfwatch.sources.store import FORMAT_OPTIONS, create_empty_df
from shelfwatch.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Each snapshot part file is read back as a single row, so cap its size.
RECORDS_PER_PART = 10_000


class UnreadableFile(ValueError):
    """Raised when a required input file is malformed."""


def decode_content(files_df: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with ``text``, which is null if the content isn't valid UTF-8."""
    return files_df.selectExpr(
        "* EXCEPT (content)", "try_validate_utf8(string(content)) AS text"
    )


def with_path_segments(files_df: DataFrame, root: str) -> DataFrame:
    """Add ``names``, the segments of each file's path relative to ``root``, ending with the file name."""
    prefix_length = (
        len(filesystem.qualify_path(files_df.sparkSession, root).rstrip("/")) + 1
    )
    return files_df.selectExpr(
        "*", f"split(substring(path, {prefix_length + 1}), '/') AS names"
    )


def _read_whole_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Recursively read the matching files under a path, one row each, and apply :func:`decode_content`."""
    if not filesystem.exists(spark, path):
        log.warning("Nothing to read: %s does not exist.", path)
        return create_empty_df(spark, "path string, modified timestamp, text string")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*{suffix}",
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
    )
    files_df = reader.load(path).selectExpr(
        "path", "modificationTime AS modified", "content"
    )
    return decode_content(files_df.union(read_skipped_files(spark, path, suffix)))


def read_saved_pages(spark: SparkSession, path: str, site: str) -> DataFrame:
    """Read one site's saved ``.html`` file, or a directory of them, as ``crawl_pages``. Unreadable files are skipped.

    Each directory is treated as one crawl run, and the trailing number in a file name is its page number.
    """
    return (
        _read_whole_files(spark, path, ".html")
        .filter("text IS NOT NULL")
        .selectExpr(
            "xxhash64(path) AS page_id",
            "xxhash64(regexp_extract(path, '(.*)/')) AS run_id",
            f"{sql_text(site)} AS site",
            "'' AS category_code",
            "'' AS category",
            r"coalesce(try_cast(regexp_extract(path, r'(\d+)\.html$') AS int), 1) AS page_no",
            "path AS url",
            "modified AS fetched_at",
            "modified AS landed_at",
            "text AS html",
        )
    )


def as_snapshot_files(
    files_df: DataFrame, file_id_expr: str = "xxhash64(path)"
) -> DataFrame:
    """Convert decoded files from :func:`with_path_segments` to the ``listing_files`` schema.

    ``file_id_expr`` is a SQL expression and may reference the ``file_name`` column.
    """
    return (
        files_df.selectExpr("*", r"path RLIKE r'\.json/part-[^/]*$' AS is_part")
        .selectExpr("*", "array_size(names) - int(is_part) AS depth")
        .selectExpr(
            "*",
            "coalesce(nullif(get(names, depth - 1), ''), substring_index(path, '/', -1)) AS file_name",
        )
        .selectExpr(
            f"{file_id_expr} AS file_id",
            "array_join(slice(names, 1, greatest(depth - 1, 0)), '/') AS folder",
            "file_name",
            "modified AS landed_at",
            r"IF(is_part, concat('[', replace(btrim(text, '\n'), '\n', ','), ']'), text) AS body",
        )
    )


def read_snapshot_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read the ``.json`` files under ``roots`` as ``listing_files``, with each ``folder`` relative to its root.

    Each part file from :func:`write_snapshot` becomes one row, named after the snapshot, with a JSON array as its body.
    """
    file_dfs = (
        with_path_segments(_read_whole_files(spark, root, ".json"), root)
        for root in roots
    )
    return as_snapshot_files(reduce(DataFrame.union, file_dfs))


def _new_snapshot_path(spark: SparkSession, folder: str, prefix: str) -> str:
    now = datetime.now(UTC)
    while filesystem.exists(
        spark, path := f"{folder}/{prefix}_{now:%Y_%m_%d_%H_%M_%S}.json"
    ):
        now += timedelta(seconds=1)
    return path


def write_snapshot(records: DataFrame, folder: str, prefix: str) -> str:
    """Write the records to the directory ``<folder>/<prefix>_<UTC time>.json`` as JSON Lines in unescaped UTF-8."""
    path = _new_snapshot_path(records.sparkSession, folder, prefix)
    records.write.options(
        **FORMAT_OPTIONS["json"], maxRecordsPerFile=RECORDS_PER_PART
    ).json(path)
    return path


def write_snapshot_lines(lines_df: DataFrame, folder: str, prefix: str) -> str:
    """Write a single column of serialized JSON records in the same layout as :func:`write_snapshot`."""
    path = _new_snapshot_path(lines_df.sparkSession, folder, prefix)
    lines_df.write.option("maxRecordsPerFile", RECORDS_PER_PART).text(path)
    return path


def read_snapshot_lines(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Read the latest snapshot with this prefix as a ``record`` column of JSON strings, empty if there is none."""
    snapshot_names = fnmatch.filter(
        filesystem.list_children(spark, folder), f"{prefix}_????_??_??_??_??_??.json"
    )
    return (
        spark.read.text(f"{folder}/{snapshot_names[-1]}").toDF("record")
        if snapshot_names
        else create_empty_df(spark, "record string")
    )


def read_vacancy_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines exports, one file per collection, as ``vacancies``. The file stem is the collection name.

    Malformed lines are kept, with nulls in the fields that can't be parsed.
    """
    document_schema = StructType(StructType.fromDDL(SCHEMAS["vacancies"]).fields[2:])
    collection_name = F.expr(
        r"url_decode(replace(regexp_replace(_metadata.file_name, r'\.jsonl?(\.\w+)?$', ''), '+', '%2B'))"
    )
    return (
        spark.read.schema(document_schema)
        .json(path)
        .select(
            monotonically_increasing_id().alias("doc_id"),
            collection_name.alias("collection_name"),
            *document_schema.names,
        )
    )


def read_area_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a job board's exported JSON array of countries as ``area_tree``."""
    return spark.read.schema(SCHEMAS["area_tree"]).json(
        path, multiLine=True, mode="FAILFAST"
    )


def read_labeled_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained JSON array of labeled listings, keyed by ``file_id`` and ``record_no``.

    Returns an empty DataFrame if the file is missing. Prices are truncated to integers. Raises
    :class:`UnreadableFile` unless the file is a complete array of objects, to avoid silently training on partial data.
    """
    records_expr = json_values.parse_array("text")
    is_object = json_values.is_object("record")
    parsed_df = _read_whole_files(spark, path, ".json").selectExpr(
        "path",
        "xxhash64(substring_index(path, '/', -1)) AS file_id",
        f"explode(array({records_expr})) AS records",
    )
    if (
        malformed_file := parsed_df.filter(
            f"forall(records, record -> {is_object}) IS NOT TRUE"
        )
        .select("path")
        .first()
    ):
        raise UnreadableFile(
            f"{malformed_file.path} is unreadable: it must be one whole JSON array of objects, in UTF-8."
        )
    field_exprs = {
        name: json_values.cast_value(f"record.{name}", "string")
        for name in ("name", "price", "platform", "segment")
    }
    bigint_price, double_price = (
        json_values.cast_value("record.price", data_type)
        for data_type in ("bigint", "double")
    )
    field_exprs["price"] = (
        f"coalesce({bigint_price}, try_cast({double_price} AS bigint))"
    )
    return (
        parsed_df.selectExpr("file_id", "posexplode(records) AS (record_no, text)")
        .selectExpr(
            "* EXCEPT (text)",
            f"{json_values.extract_fields('text', list(field_exprs))} AS record",
        )
        .selectExpr(
            "file_id",
            "record_no",
            *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        )
    )
