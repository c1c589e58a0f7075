"""Recover prices that crawlers saved as text from the ``extras`` column of loaded records.

The loader accepts only integer prices. A record with '34 600 000 ₽' is therefore treated as unpriced, and is
classified by keyword or assigned the default segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_element_at

from shelfwatch.config.rules import SegmentRules
from shelfwatch.functions.printed import parse_single_amount
from shelfwatch.operators.listings import with_amount
from shelfwatch.operators.segments import classify

AMOUNT_FIELDS = ("price", "price_sell")
PRICE_FIELDS = (*AMOUNT_FIELDS, "old_price", "price_discount")


def _get_raw_value(field: str) -> Column:
    return try_element_at("extras", lit(field)).try_cast("string")


def with_parsed_text_prices(records: DataFrame) -> DataFrame:
    """Fill null price fields with whole roubles when the raw value is a single amount, as text or with kopecks.

    Ranges, non-numeric text and negative amounts stay null. The raw values in ``extras`` are left unchanged.
    """
    return records.withColumns(
        {
            field: coalesce(field, parse_single_amount(_get_raw_value(field)))
            for field in PRICE_FIELDS
        }
    )


def compute_text_price_impact(records: DataFrame, rules: SegmentRules) -> DataFrame:
    """Return records with a non-integer price or sale price, with their segment before and after parsing it."""
    affected = records.withColumn(
        "price_text", coalesce(*map(_get_raw_value, AMOUNT_FIELDS))
    ).filter("price_text IS NOT NULL")
    baseline = classify(with_amount(affected), rules).select(
        *affected.columns, expr("predicted_segment AS segment_before")
    )
    return classify(with_amount(with_parsed_text_prices(baseline)), rules).select(
        "file_id",
        "record_no",
        "platform",
        "name",
        "price_text",
        "amount",
        "segment_before",
        "predicted_segment",
    )
