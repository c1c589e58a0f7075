"""Versioned output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of versions named like ``version=000001_<label>``. Each write creates a new version and
commits it with a success marker, and readers see only committed versions. Nothing is overwritten or deleted.
The label is the write timestamp or the name of a load or batch. Writes with an explicit label are idempotent.
Concurrent writers to the same table are not supported.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfwatch.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="

# Reader and writer options that make each format round-trip losslessly.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "csv": {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Stay under the spreadsheet limit of just over a million rows.
        "maxRecordsPerFile": "1000000",
    },
}

Schema = StructType | str


def _parse_schema(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition(VERSION_PREFIX)[2].partition("_")[0])


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(_parse_schema(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A directory of table versions. Read state with :meth:`latest` and an append-only log with :meth:`appended`.

    An instance caches the directory listing and tracks its own writes, so the cost of a write doesn't grow with
    the number of versions when the instance is reused. Create a new instance to see later commits by other writers.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"

    def add(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        **options,
    ) -> str:
        """Write the rows as a new version, unless the label is already committed, and return the version directory."""
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        writer = (
            output_df.write.format(self.format)
            .options(**FORMAT_OPTIONS[self.format])
            .partitionBy(*partition_by)
        )
        return self.commit(writer.options(**options).save, label)

    def write(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the rows with :meth:`add` and read that version back."""
        return self.read([self.add(rows, label, partition_by)], rows.schema)

    def commit(self, write_fn: Callable[[str], None], label: str | None = None) -> str:
        """Commit a new version written by ``write_fn``, unless the label is already committed, and return its directory."""
        if label and (folder := self.find(label)):
            return folder
        version_number = (
            _parse_version_number(self._attempts[None][-1]) + 1
            if self._attempts[None]
            else 1
        )
        version_label = label or datetime.now(UTC).strftime("%Y%m%d_%H%M%S")
        folder = f"{self.path}/{VERSION_PREFIX}{version_number:06d}_{version_label}"
        for key in (None, version_label):
            self._attempts[key].append(folder)
        write_fn(folder)
        filesystem.touch(self.spark, f"{folder}/{SUCCESS_MARKER}")
        if "folders" in vars(self):
            self.folders.append(folder)
        return folder

    def find(self, label: str | None = None) -> str | None:
        """Return the directory of the latest committed version, optionally filtered by label, or None."""
        return next(filter(self._is_complete, reversed(self._attempts[label])), None)

    @cached_property
    def folders(self) -> list[str]:
        """The directories of all committed versions, oldest first."""
        return list(filter(self._is_complete, self._attempts[None]))

    def latest(self, schema: Schema) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        folder = self.find()
        return self.read([folder] if folder else [], schema)

    def appended(self, schema: Schema) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read(self.folders, schema)

    def latest_partitions(
        self, schema: Schema, partition_by: Sequence[str]
    ) -> DataFrame:
        """Read each partition from the latest committed version that contains it."""
        folders, latest_paths = self.folders[::-1], {}
        if len(folders) == 1:
            return self.read(folders, schema)
        for folder in folders:
            partitions = [""]
            for column in partition_by:
                partitions = [
                    f"{parent}/{name}"
                    for parent in partitions
                    for name in filesystem.list_children(self.spark, folder + parent)
                    if name.startswith(f"{column}=")
                ]
            for partition in partitions:
                latest_paths.setdefault(partition, folder + partition)
        return self.read(list(latest_paths.values()), schema)

    @cached_property
    def _attempts(self) -> dict[str | None, list[str]]:
        """Version directories by label, committed or not, oldest first. The ``None`` key holds those of all labels."""
        names = (
            name
            for name in filesystem.list_children(self.spark, self.path)
            if name.startswith(VERSION_PREFIX)
        )
        attempts = defaultdict(list)
        for name in sorted(names, key=_parse_version_number):
            for key in (None, name.partition("_")[2]):
                attempts[key].append(f"{self.path}/{name}")
        return attempts

    def _is_complete(self, folder: str) -> bool:
        return filesystem.exists(self.spark, f"{folder}/{SUCCESS_MARKER}")

    def read(self, folders: list[str], schema: Schema) -> DataFrame:
        """Read the given version or partition directories of this table."""
        if not folders:
            return create_empty_df(self.spark, schema)
        parsed_schema = _parse_schema(schema)
        reader = self.spark.read.format(self.format).options(
            **FORMAT_OPTIONS[self.format], basePath=self.path
        )
        return (
            reader.schema(parsed_schema)
            .load(folders)
            .selectExpr(*map(quoted, parsed_schema.names))
        )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots, hyphens or spaces."""
    return "`" + column.replace("`", "``") + "`"


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, since running small jobs sequentially underuses the cluster."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    label: str | None = None,
) -> None:
    """Write each DataFrame as a new version of the Parquet table ``<folder>/<name>``."""
    run_concurrently(
        spark,
        *(
            partial(Table(spark, f"{folder}/{name}").add, df, label)
            for name, df in tables.items()
        ),
    )
