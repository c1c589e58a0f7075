"""Ingest raw crawler files as a stream and convert them to page and snapshot tables.

Crawlers restart page numbering on every run and overwrite files in place, so one path has many versions over time.
Executors list the directories, and a join against a ledger detects new versions by ``stamp`` (mtime in seconds, size).
Spark's file source tracks every path on the driver, so it is only used for file systems that executors can't list.
A file's first version takes its ID from the ``<number>~`` file name prefix, if present. All other IDs are hashes.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from shelfwatch.functions.text import sql_text
from shelfwatch.operators.ordering import with_running_total
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.folders import (
    as_snapshot_files,
    decode_content,
    with_path_segments,
)
from shelfwatch.sources.overlooked import list_files, read_listed_files
from shelfwatch.sources.tables import compute_task_count
from shelfwatch.sources.workspace import materialize, materialize_with_metrics

PAGE_SUFFIX, SNAPSHOT_SUFFIX = SUFFIXES = (".html", ".json")
# The last ingested version of each path. A null stamp means the path is still pending.
LEDGER_SCHEMA = "path string, stamp struct<second: bigint, length: bigint>, save_no int"
FILE_VERSION_SCHEMA = (
    f"{LEDGER_SCHEMA}, modified timestamp, text string, names array<string>"
)

BYTES_PER_TASK = 128 * 2**20

_STREAMED_FILE_TYPE = """struct<
    path: string, modified: timestamp, stamp: struct<second: bigint, length: bigint>, root: string, text: string,
    names: array<string>>"""
_READ_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"*{{{','.join(SUFFIXES)}}}",
    "ignoreMissingFiles": True,
    # By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def _file_stamp_expr(length_expr: str) -> str:
    return f"named_struct('second', unix_seconds(modified), 'length', bigint({length_expr})) AS stamp"


def _decode_with_metadata(files_df: DataFrame, root: str) -> DataFrame:
    return with_path_segments(
        decode_content(
            files_df.selectExpr(
                "*", _file_stamp_expr("length(content)"), f"{sql_text(root)} AS root"
            )
        ),
        root,
    )


def watch_folders(
    spark: SparkSession, roots: Sequence[str], batch_bytes: int | None = None
) -> DataFrame:
    """Stream the page and snapshot files that appear at new paths under ``roots``, which may be empty.

    Every trigger produces a micro-batch, even an empty one, so :func:`iter_new_file_versions` can poll the listed roots.
    """

    def read_file_stream(root: str) -> DataFrame:
        reader = spark.readStream.format("binaryFile").options(**_READ_STREAM_OPTIONS)
        rate_limited_reader = (
            reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
        )
        files_df = rate_limited_reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        ).load(root)
        return _decode_with_metadata(
            files_df.selectExpr("path", "modificationTime AS modified", "content"), root
        )

    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    empty_stream_df = (
        heartbeat_df.filter("value < 0")
        .selectExpr(f"CAST(NULL AS {_STREAMED_FILE_TYPE}) AS file")
        .select("file.*")
    )
    return reduce(DataFrame.unionByName, map(read_file_stream, roots), empty_stream_df)


def _is_recently_modified(stamp_col: str, settle_seconds: int) -> str:
    # Only listed files can be deferred, because the stream never delivers a path twice.
    return f"(NOT is_delivered AND abs(unix_seconds(now()) - {stamp_col}.second) < {settle_seconds:d})"


def _find_pending_paths(
    batch_df: DataFrame, roots: Sequence[str], ledger_df: DataFrame, settle_seconds: int
) -> DataFrame:
    """Return the paths whose current version is stable and not yet ingested."""
    listing_dfs = (
        list_files(batch_df.sparkSession, root, SUFFIXES).selectExpr(
            "path", "false", _file_stamp_expr("length"), sql_text(root)
        )
        for root in roots
    )
    streamed_df = batch_df.selectExpr(
        "path", "true AS is_delivered", "stamp AS found", "root"
    )
    return (
        reduce(DataFrame.union, listing_dfs, streamed_df)
        .repartition("path")
        .groupBy("path")
        .agg(expr("max(struct(is_delivered, found, root)) AS file"))
        .select("path", "file.*")
        .join(ledger_df.hint("merge"), "path", "left")
        .filter(
            f"NOT found <=> stamp AND NOT {_is_recently_modified('found', settle_seconds)}"
        )
        .selectExpr(
            "path", "root", "is_delivered", "coalesce(save_no, 0) AS n_taken", "found.*"
        )
    )


def _read_file_versions(
    batch_df: DataFrame,
    roots: Sequence[str],
    pending_df: DataFrame,
    n_bytes: int,
    settle_seconds: int,
) -> DataFrame:
    n_tasks = compute_task_count(batch_df.sparkSession, n_bytes, BYTES_PER_TASK)
    paths_df = pending_df.select("path", "root", "is_delivered", "n_taken")
    fetched_dfs = (
        _decode_with_metadata(
            read_listed_files(
                paths_df.filter(col("root") == root).drop("root"), root, n_tasks
            ),
            root,
        )
        for root in roots
    )
    streamed_df = size_aware_join(
        batch_df, paths_df.filter("is_delivered"), ["path", "root"], row_id="path"
    )
    is_deferred = expr(_is_recently_modified("stamp", settle_seconds))
    return reduce(DataFrame.unionByName, fetched_dfs, streamed_df).select(
        "path",
        when(~is_deferred, col("stamp")).alias("stamp"),
        (col("n_taken") + (~is_deferred).cast("int")).alias("save_no"),
        "modified",
        when(~is_deferred, col("text")).alias("text"),
        "names",
    )


def iter_new_file_versions(
    batch_df: DataFrame,
    roots: Sequence[str],
    ledger_df: DataFrame,
    settle_seconds: int = 0,
    batch_bytes: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the file versions missing from the ledger, as DataFrames with ``FILE_VERSION_SCHEMA``.

    Candidates come from a :func:`watch_folders` micro-batch and from listing the other ``roots``. They are yielded
    oldest first, in chunks that exceed ``batch_bytes`` by at most one file. Nothing is yielded if nothing is new.
    A listed file modified within ``settle_seconds`` may be partially written, so it is deferred to a later poll.
    If that is only detected at read time, its row has a null ``stamp`` and ``text``.
    """
    pending_df, metrics = materialize_with_metrics(
        _find_pending_paths(batch_df, roots, ledger_df, settle_seconds),
        n_bytes="sum(length)",
    )
    if (n_bytes := metrics["n_bytes"]) is None:
        return
    if not batch_bytes or n_bytes <= batch_bytes:
        yield _read_file_versions(batch_df, roots, pending_df, n_bytes, settle_seconds)
        return
    bucket = expr("struct(second, shiftright(xxhash64(path), 56))")
    cumulative_df = with_running_total(pending_df, [], bucket, ["path"], "length")
    chunked_df = materialize(
        cumulative_df.selectExpr("*", f"weight_before div {batch_bytes:d} AS part")
    )
    for (chunk_id,) in sorted(chunked_df.select("part").distinct().collect()):
        yield _read_file_versions(
            batch_df,
            roots,
            chunked_df.filter(f"part = {chunk_id}"),
            batch_bytes,
            settle_seconds,
        )


def _id(file_name_expr: str) -> str:
    explicit_id = (
        rf"try_cast(regexp_extract({file_name_expr}, r'\A(-?\d+)~') AS bigint)"
    )
    return f"IF(save_no = 1, coalesce({explicit_id}, xxhash64(path)), xxhash64(path, save_no))"


def to_crawl_pages(files_df: DataFrame, sites: Collection[str]) -> DataFrame:
    """Convert the ``.html`` files to page rows with a ``folder``, a ``file_name`` and a null ``url``.

    ``site`` is inferred from the file name prefix, as in ``avito7.html`` or ``ozon_pc.html``, falling back to the
    nearest matching parent directory up to the root, and then to ''. ``html`` is null if the file isn't valid UTF-8.
    """
    site_pattern = sql_text(
        rf"\A({'|'.join(map(re.escape, sorted(sites, reverse=True)))})(?!\p{{L}})"
    )
    reversed_segments = "slice(reverse(split(path, '/')), 1, size(names) + 1)"
    matched_sites = f"array_remove(transform({reversed_segments}, name -> regexp_extract(name, {site_pattern})), '')"
    return files_df.filter(f"endswith(path, '{PAGE_SUFFIX}')").selectExpr(
        f"{_id('element_at(names, -1)')} AS page_id",
        f"coalesce(get({matched_sites}, 0), '') AS site",
        "array_join(slice(names, 1, size(names) - 1), '/') AS folder",
        "element_at(names, -1) AS file_name",
        "string(NULL) AS url",
        "modified AS fetched_at",
        "text AS html",
    )


def to_listing_files(files_df: DataFrame) -> DataFrame:
    """Convert the ``.json`` files to the ``listing_files`` schema."""
    return as_snapshot_files(
        files_df.filter(f"endswith(path, '{SNAPSHOT_SUFFIX}')"), _id("file_name")
    )
