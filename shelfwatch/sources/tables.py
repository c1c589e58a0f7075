"""Input table schemas and helpers for reading them."""

import math

from pyspark.sql import DataFrame, Row, SparkSession

SCHEMAS = {
    "listings": """
        listing_id bigint, platform string, snapshot_ts timestamp, loaded_at timestamp, name string, img_url string,
        price bigint, price_sell bigint, old_price bigint, price_discount bigint, sell string, discount string,
        rating double, rating_count string, reviews_count int, quantit string, availability string, location string""",
    "listing_files": "file_id bigint, folder string, file_name string, landed_at timestamp, body string",
    "crawl_pages": """
        page_id bigint, run_id bigint, site string, category_code string, category string, page_no int, url string,
        fetched_at timestamp, landed_at timestamp, html string""",
    "card_texts": """
        card_id bigint, site string, price_text string, discount_text string, rating_text string, reviews_text string,
        img struct<src: string, data_src: string, data_url: string, srcset: string>""",
    "labeled_listings": "label_id bigint, name string, price bigint, platform string, segment string",
    "vacancies": """
        doc_id bigint, collection_name string, id string, name string, area_id string,
        salary struct<`from`: double, `to`: double, currency: string>""",
    "vacancy_pages": "response_id bigint, search_id bigint, page_no int, fetched_at timestamp, body string",
    "area_tree": """
        id string, name string,
        areas array<struct<id: string, name: string, areas: array<struct<id: string, name: string>>>>""",
    "segment_thresholds": "platform string, priority bigint, segment string, min_price bigint, max_price bigint",
    "segment_keywords": "priority bigint, segment string, keyword string",
    "site_selectors": """
        site string, field_name string, priority bigint, tag_name string, attr string, test string,
        patterns array<string>, inside string""",
}
SCHEMAS["redesigned_pages"] = SCHEMAS["crawl_pages"]

MAX_SETTING_ROWS = 10_000
MAX_TASKS_PER_SPLIT = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the scan has so few partitions that most cores would be idle.

    Intended for highly compressed input ahead of expensive per-row work. Large tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = max(df.rdd.getNumPartitions(), 1)
    if 2 * n_splits > n_cores:
        return df
    return df.repartition(min(n_cores, n_splits * MAX_TASKS_PER_SPLIT), df.columns[0])


def compute_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``size_per_task``, with at least one task per core."""
    return max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )


def collect_settings(settings_df: DataFrame, description: str) -> list[Row]:
    """Collect a settings table to inline in a query plan. Raises ``ValueError`` if it exceeds ``MAX_SETTING_ROWS``."""
    rows = settings_df.limit(MAX_SETTING_ROWS + 1).collect()
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(
            f"Expected at most {MAX_SETTING_ROWS} {description}, but there are more."
        )
    return rows
