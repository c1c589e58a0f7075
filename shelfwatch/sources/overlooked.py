"""List and read the files that Spark's readers silently skip: empty files and those named ``_*`` or ``.*``.

Listing and reading run on executors through PyArrow file systems, so no single process holds all paths or contents.
The directory tree is traversed breadth-first, with each level's directories distributed across tasks. The watcher
lists and reads all of its files this way.
"""

import logging
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from shelfwatch.sources import filesystem
from shelfwatch.sources.store import create_empty_df
from shelfwatch.sources.workspace import materialize_with_count

log = logging.getLogger(__name__)

_HIDDEN_PREFIXES = ("_", ".")
_FILE_CONTENT_SCHEMA = "path string, modified timestamp, content binary"
_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.timestamp("us", "UTC"), "content": pa.binary()}
)
_FILE_METADATA_SCHEMA = "path string, modified timestamp, length bigint"
_NAMES_AT_A_TIME = 10_000
_BYTES_AT_A_TIME = 8 * 2**20

Suffix = str | tuple[str, ...]


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and the path within it."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _is_in_progress(file: fs.FileInfo, base_path: str) -> bool:
    """Return whether the file is in a writer's staging directory and should therefore be ignored."""
    *folders, _ = file.path.removeprefix(base_path).split("/")
    return any(
        folder.startswith(".")
        or folder.endswith("._COPYING_")
        or folder == "_temporary"
        for folder in folders
    )


def _is_skipped_by_spark(file: fs.FileInfo, base_path: str) -> bool:
    is_hidden = any(
        name.startswith(_HIDDEN_PREFIXES) and "=" not in name
        for name in file.path.removeprefix(base_path).split("/")
    )
    return (file.size == 0 or is_hidden) and not _is_in_progress(file, base_path)


def _list_folders_and_skipped_files(
    root: str, suffix: Suffix, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the subdirectories and skipped files directly under each path. A file path is treated as its own listing."""
    arrow_fs, base_path = resolve_filesystem(root)
    for batch in batches:
        for entry in arrow_fs.get_file_info(batch["path"].to_pylist()):
            children = (
                arrow_fs.get_file_info(fs.FileSelector(entry.path))
                if entry.type == fs.FileType.Directory
                else [entry]
            )
            files = (
                child
                for child in children
                if child.is_file and child.path.endswith(suffix)
            )
            rows = [
                {"path": file.path, "is_folder": False}
                for file in files
                if _is_skipped_by_spark(file, base_path)
            ]
            rows += (
                {"path": child.path, "is_folder": True}
                for child in children
                if child.type == fs.FileType.Directory
            )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _find_skipped_paths(spark: SparkSession, root: str, suffix: Suffix) -> DataFrame:
    """Return the root, all directories under it and the skipped files, as PyArrow file system paths."""
    # Pickle this module by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    _, base_path = resolve_filesystem(root)
    level_df = spark.range(1, numPartitions=1).select(
        lit(base_path).alias("path"), lit(True).alias("is_folder")
    )
    level_dfs, n_folders = [level_df], 1
    while n_folders:
        folders_df = level_df.filter("is_folder").repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        children_df = folders_df.mapInArrow(
            partial(_list_folders_and_skipped_files, root, suffix),
            "path string, is_folder boolean",
        )
        level_df, n_folders = materialize_with_count(children_df, "is_folder")
        level_dfs.append(level_df)
    return reduce(DataFrame.union, level_dfs)


def _list_file_metadata(
    root: str, suffix: Suffix, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = resolve_filesystem(root)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        children = arrow_fs.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        for files in batched(
            (
                child
                for child in children
                if child.is_file and child.path.endswith(suffix)
            ),
            _NAMES_AT_A_TIME,
        ):
            if _is_in_progress(files[0], base_path):
                break
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "path": root + file.path.removeprefix(base_path),
                        "modified": file.mtime,
                        "length": file.size,
                    }
                    for file in files
                ]
            )


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each file, fetching its mtime afterwards so concurrent writes are detectable. Missing files are dropped."""
    arrow_fs, base_path = resolve_filesystem(root)
    for batch in batches:
        schema = pa.schema([*_ARROW_SCHEMA, *batch.drop_columns("path").schema])
        rows, n_bytes = [], 0
        for file in batch.to_pylist():
            with suppress(FileNotFoundError), arrow_fs.open_input_file(
                file["path"]
            ) as stream:
                content = stream.read()
                if modified := arrow_fs.get_file_info(file["path"]).mtime:
                    path = root + file["path"].removeprefix(base_path)
                    rows.append(
                        {**file, "path": path, "modified": modified, "content": content}
                    )
                    n_bytes += len(content)
            if n_bytes >= _BYTES_AT_A_TIME:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def can_open(spark: SparkSession, path: str) -> bool:
    """Return whether PyArrow supports the path's file system. If not, log a warning about the files that won't be read."""
    try:
        resolve_filesystem(filesystem.qualify_path(spark, path))
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Empty, hidden and rewritten files below %s are not read, as Arrow can't open it: %s",
            path,
            error,
        )
        return False
    return True


def read_skipped_files(spark: SparkSession, path: str, suffix: Suffix) -> DataFrame:
    """Return the ``path``, ``modified`` time and ``content`` of the files under a path that Spark skips."""
    if not can_open(spark, path):
        return create_empty_df(spark, _FILE_CONTENT_SCHEMA)
    root = filesystem.qualify_path(spark, path)
    files_df = (
        _find_skipped_paths(spark, root, suffix).filter("NOT is_folder").select("path")
    )
    return files_df.repartition("path").mapInArrow(
        partial(_read, root), _FILE_CONTENT_SCHEMA
    )


def list_files(spark: SparkSession, folder: str, suffix: Suffix) -> DataFrame:
    """Recursively list the ``path``, ``modified`` time and ``length`` of matching files, including those Spark skips."""
    root = filesystem.qualify_path(spark, folder)
    folders_df = (
        _find_skipped_paths(spark, root, suffix)
        .filter("is_folder")
        .repartition(spark.sparkContext.defaultParallelism, "path")
    )
    return folders_df.mapInArrow(
        partial(_list_file_metadata, root, suffix), _FILE_METADATA_SCHEMA
    )


def read_listed_files(files_df: DataFrame, folder: str, n_tasks: int) -> DataFrame:
    """Add ``modified`` and ``content`` columns to a subset of the paths that :func:`list_files` returned for ``folder``."""
    root = filesystem.qualify_path(files_df.sparkSession, folder)
    _, base_path = resolve_filesystem(root)
    arrow_paths_df = files_df.withColumn(
        "path", concat(lit(base_path), expr(f"substring(path, {len(root) + 1})"))
    )
    schema = StructType(
        [*StructType.fromDDL(_FILE_CONTENT_SCHEMA), *files_df.drop("path").schema]
    )
    return arrow_paths_df.repartition(n_tasks, "path").mapInArrow(
        partial(_read, root), schema
    )
