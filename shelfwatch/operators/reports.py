"""Per-platform reports on prices, ratings, availability and discounts. Each report is a single aggregation."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, nullifzero

from shelfwatch.functions.numbers import finite_or_null, percent, rounded_ratio
from shelfwatch.functions.printed import floor_area, marked_metro
from shelfwatch.functions.times import utc_day
from shelfwatch.operators.listings import (
    IS_OBSERVATION,
    PROPERTY_PLATFORM,
    get_latest_offers,
    filter_priced,
    with_amount,
)
from shelfwatch.operators.ordering import (
    LOWER_MEDIAN,
    UPPER_MEDIAN,
    compute_order_statistics,
)
from shelfwatch.operators.skew import top_n_per_group

# Lower bounds of the price bands, in roubles.
PROPERTY_BANDS = (0, 1_000_000, 5_000_000, 10_000_000, 20_000_000, 50_000_000)
ELECTRONICS_BANDS = (0, 10_000, 50_000, 100_000, 500_000)

# Row labels of the statistics sheet, in output order.
SHEET_ROW_LABELS = {
    "n_listings": "Всего товаров",
    "mean_price": "Средняя цена",
    "min_price": "Мин. цена",
    "max_price": "Макс. цена",
    "mean_rating": "Средний рейтинг",
    "n_discounted": "Товаров со скидкой",
    "n_in_stock": "Товаров в наличии",
}

PRICE_PERCENTILES = (5, 25, 50, 75, 90, 99)
# These sketch sizes give a rank error of about 0.07% and a standard error of about 0.6% on distinct counts.
QUANTILE_SKETCH_SIZE = 4_096
DISTINCT_SKETCH_BITS = 15


def price_summary(listings: DataFrame) -> DataFrame:
    """Compute the mean (rounded down), minimum and maximum of the positive prices per platform."""
    prices = with_amount(listings).selectExpr(
        "platform", "IF(amount > 0, amount, NULL) AS amount"
    )
    return prices.groupBy("platform").agg(
        expr("count(*) AS n_listings"),
        expr("count(amount) AS n_priced"),
        expr(
            "sum(CAST(amount AS decimal(28, 0))) div nullif(count(amount), 0) AS mean_price"
        ),
        expr("min(amount) AS min_price"),
        expr("max(amount) AS max_price"),
    )


def _price_band_sql(lower_bounds: tuple[int, ...]) -> str:
    when_clauses = " ".join(
        f"WHEN amount < {high} THEN ({low}L, {high}L)"
        for low, high in pairwise(lower_bounds)
    )
    return f"CASE {when_clauses} ELSE ({lower_bounds[-1]}L, bigint(NULL)) END"


def price_bands(listings: DataFrame) -> DataFrame:
    """Count priced listings per platform and fixed price band, omitting empty bands."""
    band_sql = f"IF(platform = '{PROPERTY_PLATFORM}', {_price_band_sql(PROPERTY_BANDS)}, {_price_band_sql(ELECTRONICS_BANDS)})"
    return (
        filter_priced(listings)
        .groupBy(
            "platform",
            expr(f"{band_sql}.col1 AS band_min"),
            expr(f"{band_sql}.col2 AS band_max"),
        )
        .agg(expr("count(*) AS n_listings"))
    )


def rating_stats(listings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum rating per platform, treating 0 as unrated."""
    return (
        listings.withColumn("rating", nullifzero(finite_or_null("rating")))
        .groupBy("platform")
        .agg(
            expr("count(rating) AS n_rated"),
            expr("avg(rating) AS mean_rating"),
            expr("min(rating) AS min_rating"),
            expr("max(rating) AS max_rating"),
        )
    )


def top_statuses(listings: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent availability statuses per platform, breaking ties by first occurrence."""
    status_counts = (
        listings.selectExpr(
            "platform", "listing_id", "coalesce(availability, quantit) AS status"
        )
        .filter("status <> ''")
        .groupBy("platform", "status")
        .agg(expr("count(*) AS n_listings"), expr("min(listing_id) AS first_seen"))
    )
    ranked = top_n_per_group(
        status_counts, ["platform"], [desc("n_listings"), "first_seen"], count
    )
    return ranked.select("platform", "place", "status", "n_listings")


def discount_share(listings: DataFrame) -> DataFrame:
    """Compute the count and percentage of listings per platform with a higher old price or a discount label."""
    is_discounted = (
        "old_price <> 0 AND old_price > price OR discount <> '' OR sell <> ''"
    )
    return (
        listings.groupBy("platform")
        .agg(
            expr("count(*) AS n_listings"),
            expr(f"count_if({is_discounted}) AS n_discounted"),
        )
        .withColumn("percent", percent("n_discounted", "n_listings"))
        .selectExpr("*", "100 * n_discounted div n_listings AS whole_percent")
    )


def statistics_sheet(listings: DataFrame) -> DataFrame:
    """Compute the seven summary metrics for an export. Unlike other reports, this includes zero prices and ratings."""
    metrics = listings.withColumn("rating", finite_or_null("rating")).selectExpr(
        "count(*) AS n_listings",
        "sum(CAST(price AS decimal(28, 0))) AS price_total",
        "count(price) AS n_prices",
        "min(price) AS min_price",
        "max(price) AS max_price",
        # The inner rounding removes floating-point summation error, which would otherwise decide exact ties.
        "bround(bround(avg(rating), 10), 2) AS mean_rating",
        "count_if(discount <> '') AS n_discounted",
        "count_if(quantit <> '') AS n_in_stock",
    )
    stack_args = ", ".join(
        f"{line_no}, '{label}', double(coalesce({column}, 0))"
        for line_no, (column, label) in enumerate(SHEET_ROW_LABELS.items(), 1)
    )
    return metrics.withColumn(
        "mean_price", rounded_ratio("price_total", "n_prices", 2)
    ).selectExpr(
        f"stack({len(SHEET_ROW_LABELS)}, {stack_args}) AS (line_no, metric, figure)"
    )


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price percentiles per platform using a mergeable KLL sketch that keeps prices as integers."""
    fractions = ", ".join(f"{pct / 100}D" for pct in PRICE_PERCENTILES)
    sketch_sql = f"kll_sketch_agg_bigint(amount, {QUANTILE_SKETCH_SIZE})"
    return (
        filter_priced(listings)
        .groupBy("platform")
        .agg(
            expr("count(*) AS n_priced"),
            expr(
                f"kll_sketch_get_quantile_bigint({sketch_sql}, array({fractions})) AS prices"
            ),
        )
        .selectExpr(
            "*", f"inline(arrays_zip(array{PRICE_PERCENTILES}, prices)) AS (pct, price)"
        )
        .select("platform", "pct", "n_priced", "price")
    )


def estimate_distinct_offers(listings: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct offers per platform from daily HyperLogLog sketches."""
    daily_sketches = (
        listings.filter(IS_OBSERVATION)
        .groupBy("platform", utc_day("snapshot_ts").alias("crawl_day"))
        .agg(
            expr("count(*) AS n_sightings"),
            expr(f"hll_sketch_agg(img_url, {DISTINCT_SKETCH_BITS}) AS day"),
        )
    )
    union_sql = "hll_union_agg(day) OVER (PARTITION BY platform ORDER BY unix_date(crawl_day) RANGE {} PRECEDING)"
    windowed = daily_sketches.selectExpr(
        "*",
        f"{union_sql.format(6)} AS week",
        f"{union_sql.format('UNBOUNDED')} AS to_date",
    )
    # A merged sketch estimates from its registers alone, so the self-union makes the result independent of row order.
    estimates = (
        f"hll_sketch_estimate(hll_union({s}, {s})) AS offers_{s}"
        for s in ("day", "week", "to_date")
    )
    return windowed.selectExpr("platform", "crawl_day", "n_sightings", *estimates)


def get_property_offers(listings: DataFrame) -> DataFrame:
    """Return the latest priced observation of each property offer that has a ``metro`` station and an ``area``."""
    return (
        get_latest_offers(
            listings.filter(f"platform = '{PROPERTY_PLATFORM}'"), ["name", "location"]
        )
        .withColumns({"metro": marked_metro("location"), "area": floor_area("name")})
        .filter("metro IS NOT NULL AND area > 0")
    )


def metro_price_per_sqm(listings: DataFrame) -> DataFrame:
    """Compute the exact median price per square metre and the mean area of property offers per metro station."""
    offers = get_property_offers(listings).selectExpr(
        "metro", "area", "amount / area AS per_sqm"
    )
    median_ranks = {"low": LOWER_MEDIAN, "high": UPPER_MEDIAN}
    return compute_order_statistics(
        offers, ["metro"], "per_sqm", median_ranks, sums={"all_area": "area"}
    ).selectExpr(
        "metro",
        "n_values AS n_offers",
        "(low + high) / 2 AS median_per_sqm",
        "all_area / n_values AS mean_area",
    )
