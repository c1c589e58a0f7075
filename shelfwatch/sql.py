"""Spark SQL UDFs that expose the library's cleaning and segmentation logic to analysts and SQL-only tools.

The UDFs are defined in SQL, so Spark inlines them into the query plan and no Python code runs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import SegmentRules
from shelfwatch.functions import printed
from shelfwatch.functions.numbers import foreign_digits
from shelfwatch.functions.text import (
    PRODUCT_WORD,
    WHITE_SPACE,
    sql_text,
    unigrams_and_bigrams_sql,
)
from shelfwatch.functions.times import DAY
from shelfwatch.operators.gate import verdict_sql
from shelfwatch.operators.listings import AMOUNT_SQL
from shelfwatch.operators.segments import segment_sql
from shelfwatch.sources import filesystem
from shelfwatch.sources.store import quoted
from shelfwatch.sources.tables import SCHEMAS, read_table


class SqlFunction(NamedTuple):
    signature: str
    returns: str
    comment: str
    body: str


def _regexp_extract(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract({text}, {sql_text(pattern)}, {group})"


def _regexp_remove(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, {sql_text(pattern)}, '')"


def _extract_decimal(text: str, pattern: str) -> str:
    number = _regexp_extract(f"replace({text}, ',', '.')", pattern)
    return f"nullif(try_cast({number} AS double), double('inf'))"


def build_sql_functions(rules: SegmentRules) -> list[SqlFunction]:
    """Build the SQL UDF definitions. The rules are embedded in ``price_segment`` as literals."""
    digits = f"translate({_regexp_remove('text', printed.NO_DIGITS)}, {', '.join(map(sql_text, foreign_digits()))})"
    words = f"regexp_extract_all(lower(title), {sql_text(PRODUCT_WORD)}, 0)"
    return [
        SqlFunction(
            "clean_price(text string)",
            "bigint",
            "A printed price in whole roubles; 0 if it has no digits or too many.",
            f"coalesce(try_cast({digits} AS bigint), 0)",
        ),
        SqlFunction(
            "clean_discount(text string)",
            "string",
            "The digits and hyphens of a printed discount.",
            f"coalesce({_regexp_remove('text', printed.NO_DISCOUNT)}, '')",
        ),
        SqlFunction(
            "clean_rating(text string)",
            "double",
            "The first number of a text, with a decimal point or comma.",
            _extract_decimal("text", printed.DECIMAL),
        ),
        SqlFunction(
            "review_count(text string)",
            "bigint",
            "The first whole number of a text, with its groups of thousands.",
            f"try_cast({_regexp_remove(_regexp_extract('text', printed.GROUPED_NUMBER), '[^0-9]')} AS bigint)",
        ),
        SqlFunction(
            "metro_station(location string)",
            "string",
            "The station that an address line marks as one; null without.",
            f"nullif(btrim({_regexp_extract('location', printed.PREFIXED_METRO, 1)}, {sql_text(WHITE_SPACE)}), '')",
        ),
        SqlFunction(
            "floor_area(title string)",
            "double",
            "The square metres that a title states; null without.",
            _extract_decimal("title", printed.AREA),
        ),
        SqlFunction(
            "product_key(title string)",
            "string",
            "The distinct words of a title in lower case and in order; null without any.",
            f"nullif(array_join(sort_array(array_distinct({words})), ' '), '')",
        ),
        SqlFunction(
            "listing_amount(price bigint, price_sell bigint)",
            "bigint",
            "The price, else the sale price, else 0.",
            AMOUNT_SQL,
        ),
        SqlFunction(
            "utc_day(moment timestamp)",
            "date",
            "The date in UTC, whatever the time zone of the session.",
            f"date_from_unix_date((unix_micros(moment) - pmod(unix_micros(moment), {DAY})) div {DAY})",
        ),
        SqlFunction(
            "page_verdict(site string, url string, html string)",
            "string",
            "Whether a fetched page is missing, a captcha, at a wrong_url, too_small or ok.",
            verdict_sql(),
        ),
        SqlFunction(
            "price_segment(platform string, name string, amount bigint)",
            "struct<segment: string, confidence: double>",
            "The segment of a listing by the rules, and their confidence in it.",
            segment_sql(rules),
        ),
        SqlFunction(
            "title_terms(title string)",
            "TABLE (term string)",
            "A row for each word of a title, and for each two neighbouring ones.",
            f"SELECT explode(terms) FROM (SELECT {unigrams_and_bigrams_sql('title')} AS terms)",
        ),
    ]


def register_functions(
    spark: SparkSession, rules: SegmentRules, schema: str | None = None
) -> None:
    """Create or replace the UDFs as temporary functions, or as persistent ones in the given catalog ``schema``."""
    prefix = "TEMPORARY FUNCTION " if schema is None else f"FUNCTION {quoted(schema)}."
    for signature, returns, comment, body in build_sql_functions(rules):
        spark.sql(
            f"CREATE OR REPLACE {prefix}{signature} RETURNS {returns} COMMENT {sql_text(comment)} RETURN {body}"
        )


def run_statement(
    spark: SparkSession, data_dir: str, rules: SegmentRules, statement: str
) -> DataFrame:
    """Register the UDFs and a temporary view for each input table in ``data_dir``, then run the SQL statement."""
    register_functions(spark, rules)
    dir_entries = filesystem.list_children(spark, data_dir)
    for name in SCHEMAS:
        if f"{name}.parquet" in dir_entries:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement)
