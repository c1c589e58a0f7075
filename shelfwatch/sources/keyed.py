"""Merge-on-read state table with one row per key, where upsert cost scales with the batch rather than the table.

Each upsert writes a version containing only the changed rows, and reads take the latest row per key. Every 8th
version also compacts the previous 7, every 64th the previous 63, and so on. Readers therefore open few versions,
and each row is rewritten only a logarithmic number of times.

Each version is globally sorted by key hash and written with small Parquet pages, so page indexes prune a small
lookup to one page per key. A lookup of more than ``MAX_SOUGHT_KEYS`` keys falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfwatch.operators.skew import max_by_group
from shelfwatch.sources.store import Table

VERSIONS_PER_MERGE = 8
ROWS_PER_PAGE = 500
MAX_SOUGHT_KEYS, KEYS_PER_SCAN = 2_000, 500

# Spark pushes IN lists of up to ten values down to Parquet as equality filters. Longer lists only prune pages by range.
_MAX_IN_LIST_SIZE = 10
_METADATA_COLUMNS = ("_hash", "_revision")


def _hash_in_predicate(hashes: Sequence[int]) -> str:
    return " OR ".join(
        f"_hash IN ({', '.join(map(str, chunk))})"
        for chunk in batched(hashes, _MAX_IN_LIST_SIZE)
    )


def _count_updates_in_version(revision: int) -> int:
    """Return the number of updates a version contains: its own plus the earlier ones it compacts."""
    return (
        VERSIONS_PER_MERGE * _count_updates_in_version(revision // VERSIONS_PER_MERGE)
        if revision % VERSIONS_PER_MERGE == 0
        else 1
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table with the given schema and a unique, non-null primary key made up of ``keys``."""

    table: Table
    schema: str
    keys: Sequence[str]

    def current(self) -> DataFrame:
        """Return all rows as of the last committed update."""
        folders = self._folders()
        stored_df = self._read(folders)
        return (self._newest(stored_df) if len(folders) > 1 else stored_df).drop(
            *_METADATA_COLUMNS
        )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``batch_df``."""
        if not (folders := self._folders()):
            return self.current()
        keys_df, stored_df = batch_df.select(*self.keys).distinct(), self._read(folders)
        hashes = sorted(
            row["_hash"]
            for row in self._hashed(keys_df).select("_hash").take(MAX_SOUGHT_KEYS + 1)
        )
        if len(hashes) <= MAX_SOUGHT_KEYS:
            scans = (
                stored_df.filter(_hash_in_predicate(chunk))
                for chunk in batched(hashes, KEYS_PER_SCAN)
            )
            # Versions written without hashes are scanned in full until they are compacted.
            stored_df = reduce(
                DataFrame.union, scans, stored_df.filter("_hash IS NULL")
            )
        matched_df = stored_df.join(keys_df, list(self.keys), "semi").select(
            *stored_df.columns
        )
        return self._newest(matched_df).drop(*_METADATA_COLUMNS)

    def update(self, updates_df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert rows by key. An update with a given label is applied at most once."""
        revision = len(self.table.folders) + 1
        folders_to_compact = self._folders(
            after=revision - _count_updates_in_version(revision)
        )
        versioned_df = updates_df.selectExpr("*", f"{revision}L AS _revision")
        combined_df = self._hashed(
            self._read(folders_to_compact).drop("_hash").unionByName(versioned_df)
        )
        sorted_df = (
            self._newest(combined_df) if folders_to_compact else combined_df
        ).orderBy("_hash")
        self.table.add(
            sorted_df, label, **{"parquet.page.row.count.limit": ROWS_PER_PAGE}
        )

    def _folders(self, after: int = 0) -> list[str]:
        """Return the version directories that together cover all updates after the given revision."""
        revision, folders = len(self.table.folders), []
        while revision > after:
            folders.append(self.table.folders[revision - 1])
            revision -= _count_updates_in_version(revision)
        return folders

    def _read(self, folders: list[str]) -> DataFrame:
        return self.table.read(
            folders, f"{self.schema}, _hash bigint, _revision bigint"
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(*self.keys))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, "_revision")
        ]
        return max_by_group(df, self.keys, ["_revision"], value_cols).select(
            *df.columns
        )
