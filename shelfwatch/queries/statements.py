"""Reports written in Spark SQL using the functions registered by :mod:`shelfwatch.sql`."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import load_rules
from shelfwatch.sources.tables import read_table
from shelfwatch.sql import register_functions

_REVIEWS_BY_SEGMENT = """
SELECT platform, rated.segment, count(*) AS n_listings, avg(rated.confidence) AS mean_confidence,
       count(DISTINCT crawl_day) AS n_days, count(reviews) AS n_reviewed, avg(reviews) AS mean_reviews
FROM (
    SELECT platform, price_segment(platform, name, listing_amount(price, price_sell)) AS rated,
           utc_day(snapshot_ts) AS crawl_day, coalesce(reviews_count, review_count(rating_count)) AS reviews
    FROM {listings})
GROUP BY ALL
"""


def segment_reviews_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts per platform and price segment by running Spark SQL on the raw listings."""
    register_functions(spark, load_rules(spark, data_dir))
    return spark.sql(
        _REVIEWS_BY_SEGMENT, listings=read_table(spark, data_dir, "listings")
    )
