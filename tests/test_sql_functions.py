"""Registered Spark SQL functions return the same results as the library's column expressions."""

import pytest
from pyspark.sql.functions import array_join

from shelfwatch.config.rules import Keyword, SegmentRules, default_rules
from shelfwatch.functions import printed
from shelfwatch.functions.text import non_empty, word_set
from shelfwatch.functions.times import utc_day
from shelfwatch.operators.gate import with_verdict
from shelfwatch.operators.listings import with_amount
from shelfwatch.operators.segments import classify
from shelfwatch.queries.statements import segment_reviews_in_sql
from shelfwatch.sources.tables import read_table
from shelfwatch.sql import register_functions
from tests.support import assert_same_rows, physical_plan
from tests.test_cli import run_cli, table


def test_sql_functions_return_expected_values(spark):
    register_functions(spark, default_rules())
    cases = {
        "clean_price('10 999 ₽')": 10_999,
        "clean_price(NULL)": 0,
        "clean_rating('4,8 из 5')": 4.8,
        "review_count('1 234 отзыва')": 1_234,
        "metro_station('Москва, м. Сокол, 5 мин')": "Сокол",
        "product_key('ПК Acer, пк')": "acer пк",
        "price_segment('ozon', 'ПК', clean_price('150 000 руб.')).segment": "Премиум",
        "price_segment(NULL, 'Core I9', NULL).confidence": 0.7,
    }
    assert tuple(spark.sql(f"SELECT {', '.join(cases)}").first()) == tuple(
        cases.values()
    )
    terms_df = spark.sql(
        "SELECT term FROM VALUES ('RTX 4090 и'), (NULL) AS titles(name), LATERAL title_terms(name)"
    )
    assert_same_rows(terms_df, [("rtx",), ("4090",), ("rtx 4090",)])


def test_sql_functions_match_column_expressions_on_edge_cases(spark, awkward_dir):
    register_functions(spark, default_rules())
    table_names = "card_texts", "listings", "crawl_pages"
    cards_df, listings_df, pages_df = (
        read_table(spark, awkward_dir, name) for name in table_names
    )
    card_exprs = {
        "clean_price(price_text)": printed.digit_value("price_text"),
        "clean_discount(discount_text)": printed.discount_digits("discount_text"),
        "clean_rating(rating_text)": printed.rating_value("rating_text"),
        "review_count(reviews_text)": printed.review_count("reviews_text"),
    }
    listing_exprs = {
        "metro_station(location)": printed.marked_metro("location"),
        "floor_area(name)": printed.floor_area("name"),
        "product_key(name)": non_empty(array_join(word_set("name"), " ")),
        "utc_day(snapshot_ts)": utc_day("snapshot_ts"),
        "listing_amount(price, price_sell)": "amount",
        "price_segment(platform, name, amount).segment": "predicted_segment",
        "price_segment(platform, name, amount).confidence": "confidence",
    }
    page_exprs = {"page_verdict(site, url, html)": "verdict"}
    classified_df = classify(with_amount(listings_df), default_rules())
    for df, exprs in (
        (cards_df, card_exprs),
        (classified_df, listing_exprs),
        (with_verdict(pages_df), page_exprs),
    ):
        assert_same_rows(
            df.selectExpr(*exprs).toDF(*exprs), df.select(*exprs.values()).toDF(*exprs)
        )


def test_sql_report_avoids_python_udfs_and_prunes_columns(spark, small_dir):
    plan = physical_plan(segment_reviews_in_sql(spark, small_dir), "formatted")
    assert not any(token in plan for token in ("Python", "Arrow", "Join", "img_url"))


def test_schema_functions_are_shared_across_sessions_and_use_latest_rules(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS shop")
    for rules in (
        default_rules(),
        SegmentRules((), (Keyword(1, "it's ${odd}", "i9"),)),
    ):
        register_functions(spark, rules, "shop")
    assert (
        spark.newSession()
        .sql("SELECT shop.price_segment('ozon', 'i9', 0).segment")
        .first()[0]
        == "it's ${odd}"
    )


@pytest.mark.usefixtures("spark")
def test_cli_runs_sql_against_table_directory(awkward_dir, tmp_path):
    statement = """
        SELECT price_segment(site, NULL, clean_price(price_text)).segment AS segment,
               max(clean_price(price_text)) AS top
        FROM card_texts WHERE price_text LIKE '%руб.' GROUP BY 1"""
    run_cli("sql", statement, "--tables", awkward_dir, "--output", tmp_path)
    assert table(tmp_path) == [{"segment": "Премиум", "top": 199_950}]
