"""Incrementally maintained table of each offer's current state."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import SegmentRules
from shelfwatch.operators.listings import IS_OBSERVATION, OFFER_KEYS
from shelfwatch.operators.offers import merge_observations
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.store import Table, run_concurrently

OFFER_STATE_SCHEMA = """
    platform string, img_url string, listing_id bigint, name string, amount bigint, predicted_segment string,
    first_seen timestamp, last_seen timestamp, n_sightings bigint"""


def _offers_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(Table(spark, f"{output}/offers"), OFFER_STATE_SCHEMA, OFFER_KEYS)


def read_current_offers(spark: SparkSession, output: str) -> DataFrame:
    """Read the offers as of the last committed batch."""
    return _offers_table(spark, output).current()


def upsert_offers(
    batch: DataFrame, batch_name: str, rules: SegmentRules, output: str
) -> None:
    """Upsert a batch of listings into ``offers``, quarantining rows with no offer key or crawl time in ``set_aside``.

    Only the offers in the batch are read and written. The upsert is idempotent per ``batch_name``, so a batch can be
    safely reapplied, including after an interruption.
    """
    spark = batch.sparkSession
    offers_table = _offers_table(batch.sparkSession, output)
    run_concurrently(
        spark,
        lambda: offers_table.update(
            merge_observations(
                offers_table.rows_for(batch.filter(IS_OBSERVATION)), batch, rules
            ),
            batch_name,
        ),
        lambda: Table(spark, f"{output}/set_aside").add(
            batch.filter(f"({IS_OBSERVATION}) IS NOT TRUE"), batch_name
        ),
    )
