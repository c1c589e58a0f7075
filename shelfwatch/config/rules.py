"""Price ranges and title keywords that determine a listing's segment."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfwatch.sources.store import run_concurrently
from shelfwatch.sources.tables import collect_settings, read_table

BUDGET, MIDDLE, PREMIUM, LUXURY = SEGMENTS = ("Бюджетный", "Средний", "Премиум", "Люкс")

# Platforms without their own price ranges use this platform's ranges.
FALLBACK_PLATFORM = "ozon"

# Price boundaries between adjacent segments for each platform, in roubles.
SEGMENT_PRICE_THRESHOLDS = {
    "avito": (10_000_000, 30_000_000, 100_000_000),
    "ozon": (50_000, 150_000, 500_000),
    "citilink": (40_000, 100_000, 300_000),
    "wildberries": (30_000, 80_000, 200_000),
}

# Lower-case title keywords, in priority order.
SEGMENT_KEYWORDS = {
    LUXURY: ("rtx 4090", "rtx 5090", "i9", "ryzen 9", "премиум"),
    PREMIUM: ("rtx 4080", "rtx 5080", "i7", "gaming", "игровой"),
    BUDGET: ("бюджетный", "эконом", "office", "офисный", "celeron", "i3"),
}


class PriceRange(NamedTuple):
    """Prices from ``min_price`` (inclusive) to ``max_price`` (exclusive); None means unbounded."""

    platform: str
    segment: str
    min_price: int
    max_price: int | None


class Keyword(NamedTuple):
    priority: int
    segment: str
    keyword: str


@dataclass(frozen=True)
class SegmentRules:
    """Price ranges and keywords, each in priority order."""

    ranges: tuple[PriceRange, ...]
    keywords: tuple[Keyword, ...]


def default_rules() -> SegmentRules:
    """Return the built-in segment rules."""
    ranges = (
        PriceRange(platform, segment, min_price, max_price)
        for platform, thresholds in SEGMENT_PRICE_THRESHOLDS.items()
        for segment, min_price, max_price in zip(
            SEGMENTS, (0, *thresholds), (*thresholds, None), strict=True
        )
    )
    keyword_pairs = (
        (segment, keyword)
        for segment, keywords in SEGMENT_KEYWORDS.items()
        for keyword in keywords
    )
    return SegmentRules(
        tuple(ranges),
        tuple(
            Keyword(priority, *pair) for priority, pair in enumerate(keyword_pairs, 1)
        ),
    )


def _collect_by_priority(spark: SparkSession, data_dir: str, table: str) -> list:
    return sorted(
        collect_settings(read_table(spark, data_dir, table), table),
        key=lambda row: row.priority,
    )


def load_keywords(spark: SparkSession, data_dir: str) -> tuple[Keyword, ...]:
    """Load keywords from the ``segment_keywords`` table, in priority order."""
    return tuple(
        Keyword(*row)
        for row in _collect_by_priority(spark, data_dir, "segment_keywords")
    )


def load_rules(spark: SparkSession, data_dir: str) -> SegmentRules:
    """Load rules from the ``segment_thresholds`` and ``segment_keywords`` tables."""
    ranges, keywords = run_concurrently(
        spark,
        lambda: _collect_by_priority(spark, data_dir, "segment_thresholds"),
        lambda: load_keywords(spark, data_dir),
    )
    ranges.sort(key=lambda row: row.platform)
    return SegmentRules(
        tuple(
            PriceRange(r.platform, r.segment, r.min_price, r.max_price) for r in ranges
        ),
        keywords,
    )
