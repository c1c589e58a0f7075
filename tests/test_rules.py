"""Table-driven tests for segment rules and for parsing values from scraped text."""

import pytest

from shelfwatch.config.rules import (
    Keyword,
    PriceRange,
    SegmentRules,
    default_rules,
    load_rules,
)
from shelfwatch.functions import printed
from shelfwatch.functions.numbers import rounded_ratio
from shelfwatch.operators.segments import classify
from tests.support import assert_same_rows

PARSE_CASES = {
    printed.digit_value: {
        "10 999 ₽": 10_999,
        "20 000 руб.": 20_000,
        "15,000": 15_000,
        "1 999,50": 199_950,
        "٤٢²": 42,
        None: 0,
    },
    printed.discount_digits: {"-15%": "-15", "−15%": "15", None: ""},
    printed.rating_value: {
        "4,8": 4.8,
        "4.8 из 5": 4.8,
        "4, 8": 4.0,
        "5": 5.0,
        "нет": None,
        "9" * 400: None,
    },
    printed.review_count: {
        "1 234 отзыва": 1_234,
        "12 отз., 3 вопроса": 12,
        "1 2345": 1,
        "9" * 20: None,
    },
    printed.loose_metro: {
        "Москва, Физтех": "осква",
        "Туман, центр": "ан",
        "м. Сокол": "Сокол",
        "км.": ".",
        None: "",
    },
    printed.marked_metro: {
        "Москва, Физтех": None,
        "10 км. от МКАД": None,
        "Метрологов": None,
        "у МЕТРО Сокол, 5": "Сокол",
    },
    printed.floor_area: {
        "2-к. квартира, 45,5\xa0м², 3/9 эт.": 45.5,
        "ДОМ 120М2": 120.0,
        "участок 6 сот.": None,
    },
}


@pytest.mark.parametrize("read", PARSE_CASES, ids=lambda parser: parser.__name__)
def test_parses_values_from_text(spark, read):
    df = spark.createDataFrame([(text,) for text in PARSE_CASES[read]], "text string")
    assert_same_rows(df.select("text", read("text")), PARSE_CASES[read].items())


def test_ratios_round_half_to_even_exactly(spark):
    cases = [
        (1225, 100, 12.2),
        (1235, 100, 12.4),
        (-1225, 100, -12.2),
        (1, 3, 0.3),
        (5 * 10**16 + 1, 10**18, 0.1),
        (1, 0, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "n bigint, d bigint")
    assert_same_rows(df.withColumn("ratio", rounded_ratio("n", "d", 1)), cases)


def assert_classified(spark, rules: SegmentRules, cases: list[tuple]) -> None:
    df = spark.createDataFrame(
        [case[:3] for case in cases], "platform string, name string, amount bigint"
    )
    assert_same_rows(classify(df, rules), cases)


def test_classifies_with_default_rules(spark):
    cases = [
        ("citilink", "ПК", 39_999, "Бюджетный", 0.9),
        ("citilink", "ПК", 40_000, "Средний", 0.9),
        ("avito", "Пентхаус эконом", 100_000_000, "Люкс", 0.9),
        ("a new shop", "ПК", 150_000, "Премиум", 0.9),
        ("ozon", "Офисный игровой Core I9", 0, "Люкс", 0.7),
        ("ozon", "Wi3 Link", None, "Бюджетный", 0.7),
        ("ozon", " ", 0, "Средний", 0.5),
        ("ozon", "", 0, "Бюджетный", 0.9),
        ("ozon", None, None, "Бюджетный", 0.9),
        ("ozon", "Core i9", -1, "Средний", 0.5),
    ]
    assert_classified(spark, default_rules(), cases)


def test_custom_rules_allow_overlaps_gaps_and_special_characters(spark):
    platform = "it's a \\ ${shop}"
    ranges = (
        PriceRange(platform, "first", 10, 20),
        PriceRange(platform, "o'clock", -5, 30),
        PriceRange(platform, "top", 50, None),
    )
    cases = [
        (platform, "", 15, "first", 0.9),
        (platform, "", -5, "o'clock", 0.9),
        (platform, "", 40, "Средний", 0.5),
        ("other", "", 15, "Средний", 0.5),
        (platform, "100% c++ 'pro'\\", 0, "odd", 0.7),
    ]
    assert_classified(
        spark, SegmentRules(ranges, (Keyword(1, "odd", "% c++ 'pro'\\"),)), cases
    )


def test_empty_rules_fall_back_to_default_segment(spark):
    assert_classified(
        spark,
        SegmentRules((), ()),
        [("ozon", "i9", 0, "Средний", 0.5), ("ozon", "", 5, "Средний", 0.5)],
    )


def test_default_rules_match_rule_tables(spark, sample_dir):
    loaded = load_rules(spark, sample_dir)
    defaults = default_rules()
    assert (set(loaded.ranges), loaded.keywords) == (
        set(defaults.ranges),
        defaults.keywords,
    )
