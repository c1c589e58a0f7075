"""Incrementally maintained table of product sketches per platform and week.

A sketch takes about 1 MB regardless of how many listings it summarizes. Queries about shared, exclusive and new
products are served from this table alone, without rescanning the listings.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.assortments import (
    WEEK_KEYS,
    build_assortment_sketches,
    merge_assortment_sketches,
)
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.store import Table
from shelfwatch.sources.workspace import materialize

SKETCH_SCHEMA = "platform string, week_start date, products binary"


def _get_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(Table(spark, path), SKETCH_SCHEMA, WEEK_KEYS)


def read_assortment_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the sketches as of the last committed batch, or an empty DataFrame if there is none."""
    return _get_sketch_table(spark, path).current()


def upsert_assortment_sketches(
    batch: DataFrame, path: str, batch_name: str | None = None
) -> None:
    """Merge a batch's products into the stored sketches, writing only the affected platforms and weeks.

    Batches may overlap, repeat or arrive out of order. A batch whose name is already committed is skipped unread.
    """
    sketch_table = _get_sketch_table(batch.sparkSession, path)
    if batch_name and sketch_table.table.find(batch_name):
        return
    batch_sketches = materialize(build_assortment_sketches(batch))
    sketch_table.update(
        merge_assortment_sketches(
            sketch_table.rows_for(batch_sketches), batch_sketches
        ),
        batch_name,
    )
