"""Test queries against hand-computed results on small inputs, including ties and boundary cases."""

import math
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame

from shelfwatch.queries import get_query_registry
from tests import awkward_tables
from tests.support import assert_same_rows, timestamp_at, write_rows

BUDGET = "Бюджетный"
MIDDLE = "Средний"
PREMIUM = "Премиум"
LUXURY = "Люкс"
ID_COLUMNS = ("listing_id", "doc_id", "label_id", "page_id")


@pytest.fixture
def ask(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on the given tables with default settings. Row IDs start at 1."""

    def run_query(query_name: str, **tables: list[dict]) -> DataFrame:
        awkward_tables.write_empty_tables(tmp_path)
        for table, rows in tables.items():
            rows_with_ids = [
                dict.fromkeys(ID_COLUMNS, n) | row for n, row in enumerate(rows, 1)
            ]
            write_rows(tmp_path / f"{table}.parquet", table, rows_with_ids)
        return get_query_registry()[query_name](spark, str(tmp_path))

    return run_query


def make_listing(
    offer_id: str | None, hours: float | None, price: int | None, **fields
) -> dict:
    """Build a listing row. The platform defaults to ozon, with segment boundaries at 50,000, 150,000 and 500,000."""
    snapshot_ts = None if hours is None else timestamp_at(hours=hours)
    return {
        "platform": "ozon",
        "img_url": offer_id,
        "snapshot_ts": snapshot_ts,
        "loaded_at": timestamp_at(),
        "price": price,
    } | fields


def date_at_offset(days: int) -> date:
    return timestamp_at(days=days).date()


def make_vacancy(
    vacancy_id: str | None,
    salary_from: float | None,
    salary_to: float | None = None,
    currency: str | None = "RUR",
    **fields,
):
    salary = {"from": salary_from, "to": salary_to, "currency": currency}
    return {
        "id": vacancy_id,
        "collection_name": "12-01-2026",
        "salary": salary,
    } | fields


def test_price_history_starts_new_period_when_price_reverts(ask):
    rows = [
        make_listing("a", 0, 100),
        make_listing("a", 1, 70),
        make_listing("a", 1, 100),
        make_listing("a", 90, 80),
        make_listing("a", 95, 0),
    ]
    rows += [
        make_listing("a", 99, None, price_sell=100),
        make_listing("a", None, 5),
        make_listing("", 3, 5),
    ]
    decrease_ts = timestamp_at(hours=90)
    increase_ts = timestamp_at(hours=99)
    assert_same_rows(
        ask("offer_price_history", listings=rows).drop("platform", "img_url"),
        [
            (timestamp_at(), decrease_ts, 100, None, 2),
            (decrease_ts, increase_ts, 80, 100, 1),
            (increase_ts, None, 100, 80, 1),
        ],
    )


# Crawl days 0, 2 and 3. Offer a closes day 0 at 100, d is missing on day 2, and e has no valid price on day 3.
THREE_DAY_LISTINGS = [
    *(
        make_listing("a", 1, 10),
        make_listing("a", 23.9, 400),
        make_listing("a", 23.9, 100),
    ),
    *(make_listing("b", 2, 100), make_listing("c", 2, 9), make_listing("d", 2, 9)),
    *(
        make_listing("a", 48, 50),
        make_listing("b", 49, 1_600),
        make_listing("c", 49, 9),
        make_listing("e", 49, 9),
    ),
    *(make_listing("d", 72, 1), make_listing("e", 72, 0)),
]


def test_daily_changes_compare_closing_prices_of_consecutive_crawl_days(ask):
    assert_same_rows(
        ask("daily_offer_changes", listings=THREE_DAY_LISTINGS),
        [
            ("ozon", date_at_offset(2), date_at_offset(0), 1, 1, 1, 1, 1),
            ("ozon", date_at_offset(3), date_at_offset(2), 1, 4, 0, 0, 0),
        ],
    )


def test_price_index_is_geometric_mean_of_matched_offers(ask):
    assert_same_rows(
        ask("daily_price_index", listings=THREE_DAY_LISTINGS),
        [
            ("ozon", date_at_offset(0), 0, 1.0, 100.0),
            ("ozon", date_at_offset(2), 3, 2.0, 200.0),
            ("ozon", date_at_offset(3), 0, 1.0, 200.0),
        ],
    )


def test_price_on_boundary_moves_offer_to_higher_segment(ask):
    prices = [25_000, 50_000, 149_999, 10_000, 40_000, 120_000]
    rows = [
        *(make_listing("a", n, price) for n, price in enumerate(prices)),
        make_listing("b", 0, 20_000),
        make_listing("b", 1, 80_000),
    ]
    rows += [
        make_listing("c", 0, 900_000),
        make_listing("c", 0, 10),
        make_listing("c", 1, 10),
    ]
    assert_same_rows(
        ask("segment_transitions", listings=rows),
        [
            ("ozon", BUDGET, MIDDLE, 3, 2, 3.0),
            ("ozon", MIDDLE, BUDGET, 1, 1, 10_000 / 149_999),
        ],
    )


def test_outlier_threshold_is_inclusive_at_factor_of_ten_from_lower_median(ask):
    rows = [
        make_listing("a", None, price) for price in (10, 11, 100, 200, 999, 1_000)
    ] + [make_listing("b", 0, 1), make_listing("b", 1, 900)]
    rows += [
        make_listing("c", 0, price) for price in (2**63 - 1, 2**63 - 1, 2**63 // 10)
    ]
    assert_same_rows(
        ask("price_outliers", listings=rows).drop("platform"),
        [
            (1, 10, 100, "low"),
            (6, 1_000, 100, "high"),
            (11, 2**63 // 10, 2**63 - 1, "low"),
        ],
    )


def test_claimed_discount_check_uses_inclusive_two_week_lookback(ask):
    rows = [
        make_listing("a", 0, 100, old_price=200),
        make_listing("a", 336, 60, old_price=100),
        make_listing("a", 336.001, 50, old_price=100),
    ]
    rows += [
        make_listing("a", 336.001, 500),
        make_listing("a", 400, 70, old_price=70),
        make_listing("a", 401, 0, old_price=70),
    ]
    assert_same_rows(
        ask("claimed_discount_check", listings=rows),
        [
            (1, 100, 200, None, "no_history"),
            (2, 60, 100, 100, "confirmed"),
            (3, 50, 100, 60, "unconfirmed"),
        ],
    )


def test_offer_ends_when_platform_is_crawled_three_days_after_last_seen(ask):
    day_ranges = {"a": (0, 0), "b": (0, 1), "c": (5, 6), "d": (6, 7), "e": (0, 9)}
    rows = [
        make_listing(offer_id, 24 * day, 10 if day == days[0] else 10**6)
        for offer_id, days in day_ranges.items()
        for day in days
    ]
    assert_same_rows(
        ask(
            "offer_time_on_market",
            listings=[*rows, make_listing("f", 0, None, name="Core i9")],
        ).drop("platform"),
        [
            (BUDGET, 1, 5, 1, 0, 0.8),
            (BUDGET, 2, 4, 2, 1, 0.4),
            (BUDGET, 10, 1, 0, 1, 0.4),
            (LUXURY, 1, 1, 1, 0, 0.0),
        ],
    )


def test_proposed_keyword_requires_ten_examples_and_70_percent_precision(ask):
    titles = [("Мини ПК", 9)] * 10 + [("алюминий", 9)] * 4 + [("доминик", 60_000)] * 6
    titles += (
        [("неттоп, office", 9)] * 10 + [("неттопы", 60_000)] * 5 + [("моноблок", 9)] * 9
    )
    rows = [
        make_listing(str(n), 0, price, name=name)
        for n, (name, price) in enumerate(titles)
    ]
    rows += [
        make_listing(None, None, 0, name=name)
        for name in ("ультрамини пкх", "мини", "мини", "мини office")
    ]
    assert_same_rows(
        ask("propose_segment_keywords", listings=rows),
        [
            ("мини", BUDGET, 20, 14, 3),
            ("пк", BUDGET, 10, 10, 1),
            ("мини пк", BUDGET, 10, 10, 1),
        ],
    )


def test_churn_orders_collections_by_date_and_compares_salaries_in_same_currency(ask):
    before = [
        make_vacancy("1", 100),
        make_vacancy("2", 100, 300),
        make_vacancy("3", 100),
    ]
    before += [make_vacancy("4", 100, None, None), make_vacancy("5", 1)]
    after = [
        make_vacancy("1", 50),
        make_vacancy("1", 101),
        make_vacancy("2", 200),
        make_vacancy("3", 9, None, "USD"),
    ]
    after += [
        make_vacancy("4", None, 99, None),
        make_vacancy("6", 1),
        make_vacancy("7", None),
        make_vacancy(None, 1),
    ]
    documents_by_collection = {
        "31-01-2026": before,
        "01-02-2026": after,
        "30-02-2026": before,
        "1-03-2026": before,
    }
    rows = [
        row | {"collection_name": name}
        for name, documents in documents_by_collection.items()
        for row in documents
    ]
    assert_same_rows(
        ask("vacancy_churn", vacancies=rows),
        [(date(2026, 2, 1), date(2026, 1, 31), 2, 1, 4, 1, 1)],
    )


def test_salaries_in_non_leaf_region_map_to_unknown_area(ask):
    regions = [
        {"id": "r", "name": "Край", "areas": [{"id": "t", "name": "Город"}]},
        {"id": "c", "name": "Столица"},
    ]
    rows = [
        make_vacancy("1", 999, area_id="t"),
        make_vacancy("1", 100, 200, area_id="t"),
        make_vacancy("1", None, area_id="t"),
    ]
    rows += [
        make_vacancy(None, 300, area_id="c"),
        make_vacancy(None, 600, area_id="c"),
        make_vacancy("2", 7, None, None, area_id="r"),
    ]
    assert_same_rows(
        ask(
            "salary_by_area",
            vacancies=rows,
            area_tree=[{"id": "1", "name": "Страна", "areas": regions}],
        ),
        [
            ("1", "t", "RUR", "Город", 1, 150.0, 350.0),
            ("1", "c", "RUR", "Столица", 2, 450.0, 350.0),
            ("unknown", "unknown", "unknown", "unknown", 1, 7.0, 7.0),
        ],
    )


def test_normalization_converts_sentinel_values_to_null(ask):
    rows = [
        make_listing(
            "a",
            0,
            2,
            name="\xa0Мини \n ПК ",
            old_price=3,
            rating=5.0,
            rating_count="1 234 отзыва",
            quantit="мало",
        ),
        make_listing(
            "",
            0,
            0,
            name=" ",
            price_sell=9,
            sell="-",
            discount="−23% 7",
            rating=0.0,
            reviews_count=0,
            quantit="",
        ),
        make_listing(
            None,
            0,
            None,
            price_sell=9,
            old_price=90,
            sell="9" * 20,
            rating=5.1,
            rating_count="нет",
        ),
    ]
    assert_same_rows(
        ask("normalize_listings", listings=rows).drop("platform"),
        [
            (1, "Мини ПК", 2, 33, 5.0, 1_234, "мало", "a"),
            (2, None, None, 23, None, 0, None, None),
            (3, None, 9, None, None, None, None, None),
        ],
    )


def test_features_count_code_points_and_match_keywords_as_substrings(ask):
    rows = [
        make_listing("a", 0, 7, name="Mi3 ИГРОВОЙ м²٣😀"),
        make_listing("a", 0, -5, platform="Ozon"),
    ]
    assert_same_rows(
        ask("listing_features", listings=rows),
        [(1, 7, 0, 1, 0, 0, 16, 3, 8, 1, 0, 1, 1), (2, *[0] * 12)],
    )


def test_tfidf_weights_are_l2_normalized_and_skip_single_letter_tokens(ask):
    rows = [
        {"platform": "aa", "name": "x AA", "segment": BUDGET},
        {"platform": "aa", "segment": BUDGET},
    ]
    rows.append({"name": "unlabelled"})
    rare_term_idf = math.log(3 / 2) + 1
    assert_same_rows(
        ask("tfidf_weights", labeled_listings=rows),
        [
            (1, "aa", 2, 2 / math.hypot(2, rare_term_idf)),
            (1, "aa aa", 1, rare_term_idf / math.hypot(2, rare_term_idf)),
            (2, "aa", 1, 1.0),
        ],
    )


def test_keyword_applies_only_when_no_higher_priority_keyword_matches(ask):
    rows = [
        make_listing("a", 0, 500_000, name="i9 Gaming I9"),
        make_listing("a", 0, 499_999, name="xi9"),
        make_listing("a", 0, 0, name="i9"),
    ]
    audit_df = ask("keyword_rule_audit", listings=rows).filter(
        "keyword IN ('i9', 'gaming', 'office')"
    )
    assert_same_rows(
        audit_df.drop("priority"),
        [
            ("i9", LUXURY, 2, 2, 1, 0.5),
            ("gaming", PREMIUM, 1, 0, 0, None),
            ("office", BUDGET, 0, 0, 0, None),
        ],
    )


def test_subtotals_use_lower_median_and_keep_rows_with_null_day(ask):
    rows = [
        make_listing("a", 0, 10),
        make_listing("a", 23, 30),
        make_listing("a", None, 0, name="без цены"),
    ]
    assert_same_rows(
        ask("segment_price_subtotals", listings=rows),
        [
            ("day", "ozon", BUDGET, date_at_offset(0), 2, 0, 20.0, 10),
            ("day", "ozon", MIDDLE, None, 1, 1, None, None),
            ("platform_segment", "ozon", BUDGET, None, 2, 0, 20.0, 10),
            ("platform_segment", "ozon", MIDDLE, None, 1, 1, None, None),
            ("platform", "ozon", None, None, 3, 1, 20.0, 10),
            ("segment", None, BUDGET, None, 2, 0, 20.0, 10),
            ("segment", None, MIDDLE, None, 1, 1, None, None),
            ("total", None, None, None, 3, 1, 20.0, 10),
        ],
    )


def test_price_per_sqm_uses_latest_listing_per_flat(ask):
    flats = [("a", 0, 1, "2-к, 50 м²"), ("a", 1, 5_000, "2-к, 50 м²")]
    flats += [("b", 0, 2_500, "12,5\xa0М2"), ("c", 0, 9, "0 м²")]
    rows = [
        make_listing(
            *flat[:3], name=flat[3], platform="avito", location="Город, м. Парк"
        )
        for flat in flats
    ]
    rows.append(
        make_listing("d", 0, 9, name="9 м²", platform="avito", location="Москва")
    )
    assert_same_rows(
        ask("metro_price_per_sqm", listings=rows), [("Парк", 2, 150.0, 31.25)]
    )


def test_price_gaps_ignore_word_order_and_break_ties_by_platform(ask):
    rows = [
        make_listing("a", 0, 45_000, name="ПК, Мини"),
        make_listing("a", 0, 45_000, name="мини-пк мини", platform="citilink"),
    ]
    rows += [
        make_listing("b", 0, 46_000, name="пк мини"),
        make_listing("c", 0, 1, name="мини пк", platform="avito"),
    ]
    rows += [
        make_listing("d", 0, 5, name="моноблок"),
        make_listing("e", 0, 6, name="моноблок"),
    ]
    gaps_df = ask("cross_platform_price_gaps", listings=rows)
    assert_same_rows(gaps_df, [("мини пк", 2, 3, 2, 45_000, 46_000, "citilink")])


def test_refetch_list_reports_failure_reason_from_latest_attempt(ask):
    crawl_fields = {"run_id": 1, "site": "ozon", "category_code": "7", "category": "пк"}
    fetches = [
        (1, 0, "<p>"),
        (1, 1, "captcha"),
        (3, 5, "captcha"),
        (3, 5, None),
        (3, 2, "CAPTCHA"),
        (4, 0, "<p>"),
    ]
    rows = [
        crawl_fields
        | {"page_no": n, "fetched_at": timestamp_at(hours=hours), "html": html}
        for n, hours, html in fetches
    ]
    assert_same_rows(
        ask("crawl_refetch_list", crawl_pages=rows).drop(*crawl_fields),
        [(2, 0, "absent", "catalog/7/пк/", 2), (3, 3, "missing", "catalog/7/пк/", 2)],
    )


def test_blind_time_counts_distinct_failed_runs_and_merges_overlapping_intervals(ask):
    def make_crawl_page(
        run_id: int, page_no: int, hours: float, html: str = "<p>", site: str = "ozon"
    ) -> dict:
        page = {
            "run_id": run_id,
            "site": site,
            "category_code": "1",
            "category": "pc",
            "page_no": page_no,
        }
        return page | {"fetched_at": timestamp_at(hours=hours), "html": html}

    pages = [
        *(make_crawl_page(1, 1, 8), make_crawl_page(1, 3, 12)),
        *(make_crawl_page(2, 1, 7), make_crawl_page(2, 2, 9, "captcha")),
        make_crawl_page(3, 2, 10),
        *(make_crawl_page(4, 1, 20, ""), make_crawl_page(4, 1, 22)),
        *(make_crawl_page(5, 2, -1), make_crawl_page(5, 2, 0)),
        *(
            make_crawl_page(1, 1, 0, "", "avito"),
            make_crawl_page(1, 1, 30, "", "avito"),
        ),
    ]
    listings = [
        make_listing("a", 0, 100),
        make_listing("a", 10, 90),
        make_listing("a", 0, 5, platform="yandex"),
    ]
    periods_df = ask("price_period_blind_time", listings=listings, crawl_pages=pages)
    assert_same_rows(
        periods_df.select("amount", "n_failed_runs", "blind_seconds"),
        [(100, 3, 3 * 3_600), (90, 2, 2 * 3_600), (5, 0, 0)],
    )


def test_comparables_use_exact_decimal_distance_and_break_ties_by_lowest_id(ask):
    titles = [
        "Квартира 45,1 м²",
        "КВАРТИРА, 44.9 м2",
        "1 квартира 45 м²",
        "Студия 45 м²",
    ]
    rows = [
        make_listing(title, 0, price, platform="avito", name=title, location="м. Сокол")
        for title, price in zip(titles, (451, 898, 1_350, 7), strict=True)
    ]
    assert_same_rows(
        ask("value_by_comparables", listings=rows).drop("metro", "area", "amount"),
        [
            (1, "квартира", 2, 3, 45.1 * 25, 0.4),
            (2, "квартира", 2, 3, 44.9 * 20, 1.0),
            (3, "квартира", 2, 1, 45.0 * 15, 2.0),
            (4, "студия", 0, None, None, None),
        ],
    )


def test_assortments_are_compared_within_same_week_or_same_platform(ask):
    rows = [
        make_listing(None, 0, 0, name="Acer ПК"),
        make_listing("a", 167, 5, name="Dell"),
        make_listing("a", 168, 5, name="HP"),
    ]
    rows += [
        make_listing("b", 1, 5, name=name, platform="dns")
        for name in ("пк, ACER пк", "!!!", None)
    ]
    rows += [
        make_listing("c", 1, 5, name="Dell", platform="avito"),
        make_listing("d", None, 5, name="Dell", platform="dns"),
    ]
    assert_same_rows(
        ask("approx_assortment_overlap", listings=rows),
        [
            ("dns", date_at_offset(0), "ozon", date_at_offset(0), 1, 0, 1),
            ("ozon", date_at_offset(0), "ozon", date_at_offset(7), 0, 2, 1),
        ],
    )


def test_title_trends_use_latest_title_per_offer_and_week(ask):
    rows = [
        make_listing("a", 0, 0, name="old title"),
        make_listing("a", 5, 0, name="HP x hp"),
        make_listing("b", 5, 0, name=None),
    ]
    rows += [
        make_listing("a", 168, 0, name="hp"),
        make_listing("b", 170, 0, name="Acer"),
        make_listing("a", 3 * 168, 0, name="hp"),
    ]
    assert_same_rows(
        ask("weekly_title_trends", listings=rows).drop("platform"),
        [
            (date_at_offset(0), 1, "hp", 1, 0.5, None),
            (date_at_offset(0), 2, "hp hp", 1, 0.5, None),
            (date_at_offset(7), 1, "acer", 1, 0.5, 0.0),
            (date_at_offset(7), 2, "hp", 1, 0.5, 0.5),
            (date_at_offset(21), 1, "hp", 1, 1.0, None),
        ],
    )


def test_card_images_resolve_from_first_non_empty_attribute(ask):
    images = [
        {"src": "", "data_src": "//cdn/a.jpg", "srcset": "b"},
        {"srcset": " /c.jpg 1x, d.jpg 2x"},
        {},
        None,
    ]
    assert_same_rows(
        ask(
            "resolve_card_images",
            card_texts=[{"card_id": n, "img": image} for n, image in enumerate(images)],
        ),
        [
            (0, "https://cdn/a.jpg", "data_src"),
            (1, "/c.jpg", "srcset"),
            (2, None, None),
            (3, None, None),
        ],
    )


def test_snapshot_times_are_parsed_from_file_names_and_duplicates_reference_earliest_file(
    ask,
):
    files = [
        {
            "file_id": n,
            "folder": folder,
            "file_name": name,
            "landed_at": timestamp_at(hours=hours),
            "body": body,
        }
        for n, folder, name, hours, body in [
            (1, "ozon", "pc_2026-01-12_01-30.json", 2, "[{}]"),
            (2, "avito", "flats_20260112_013001.json", 1, "[{}]"),
            (3, "avito", "pc_2026_02_30_01_30.json", 1, "[{}]"),
            (4, "avito", "plain.json", 0, "[{} ]"),
        ]
    ]
    assert_same_rows(
        ask("snapshot_times_from_names", listing_files=files),
        [
            (1, timestamp_at(minutes=90), 1_800),
            (2, timestamp_at(minutes=90, seconds=1), -1_801),
            (3, None, None),
            (4, None, None),
        ],
    )
    assert_same_rows(
        ask("repeated_snapshot_files", listing_files=files),
        [(1, 2, 3, False), (3, 2, 3, True)],
    )


def test_validation_reports_all_failed_checks(ask):
    rows = [
        make_listing("a", 0, 0, name="ПК", rating=math.nan),
        make_listing("a", None, -1, name=" ", rating=5.1),
    ]
    assert_same_rows(
        ask("validate_listings", listings=rows).drop("platform"),
        [
            (1, True, ""),
            (2, False, "no_name_or_price,negative_price,rating_range,no_snapshot_time"),
        ],
    )


def test_sale_price_fallback_moves_listings_out_of_default_segment(ask):
    rows = [
        make_listing("a", 0, None, price_sell=600_000, name=name)
        for name in ("ПК", "ПК", "Core i3")
    ]
    assert_same_rows(
        ask("sale_price_impact", listings=rows),
        [("ozon", MIDDLE, LUXURY, 2, 2), ("ozon", BUDGET, LUXURY, 1, 0)],
    )


def test_price_rating_and_availability_reports_ignore_missing_and_invalid_values(ask):
    fields = [
        (10, 4.0, "мало"),
        (15, 5.0, "много"),
        (0, 0.0, "много"),
        (-3, math.inf, "нет"),
        (None, None, ""),
    ]
    rows = [
        make_listing("a", 0, price, rating=rating, quantit=stock)
        for price, rating, stock in fields
    ]
    assert_same_rows(ask("price_summary", listings=rows), [("ozon", 5, 2, 12, 10, 15)])
    assert_same_rows(ask("rating_stats", listings=rows), [("ozon", 2, 4.5, 4.0, 5.0)])
    assert_same_rows(
        ask("availability_top5", listings=rows).drop("platform"),
        [(1, "много", 2), (2, "мало", 1), (3, "нет", 1)],
    )


def test_offers_are_ranked_by_latest_rating_then_price(ask):
    rows = [
        make_listing("a", 0, 5, rating=5.0),
        make_listing("a", 1, 5, rating=3.0),
        make_listing("b", 0, 9, rating=4.0),
    ]
    rows += [make_listing("c", 0, 8, rating=4.0), make_listing("d", 0, 1, rating=5.5)]
    assert_same_rows(
        ask("top_rated_offers", listings=rows).select("place", "img_url"),
        [(1, "c"), (2, "b"), (3, "a")],
    )


def test_price_drop_alert_requires_newer_price_at_least_ten_percent_lower(ask):
    prices = [(0, 100), (2, 90), (1, 10), (3, 82), (4, 0), (5, 73)]
    rows = [
        make_listing("a", hours, price, loaded_at=timestamp_at(hours=n))
        for n, (hours, price) in enumerate(prices, 10)
    ]
    assert_same_rows(
        ask("stream_price_drop_alerts", listings=rows).select(
            "amount", "previous_amount"
        ),
        [(90, 100), (73, 82)],
    )


def test_offer_is_undercut_only_while_another_platform_has_lower_best_price(ask):
    rows = [
        make_listing("a", hours, price, name="Неттоп X1")
        for hours, price in [(6, 100), (30, 100), (60, 95), (80, 95)]
    ]
    rows += [
        make_listing("b", hours, 90, name="x1, неттоп", platform="dns")
        for hours in (30, 50, 130)
    ]
    rows += [
        make_listing("c", 6, 1, name="Неттоп X1", platform="avito"),
        make_listing("d", 6, 150, name="Неттоп X1"),
    ]
    assert_same_rows(
        ask("best_price_history", listings=rows).drop("product_key"),
        [
            (timestamp_at(), timestamp_at(days=1), "ozon", 100),
            (timestamp_at(days=1), timestamp_at(days=3), "dns", 90),
            (timestamp_at(days=3), timestamp_at(days=4), "ozon", 95),
            (timestamp_at(days=5), timestamp_at(days=6), "dns", 90),
        ],
    )
    assert_same_rows(
        ask("offer_undercut_periods", listings=rows),
        [
            (
                "ozon",
                "a",
                "x1 неттоп",
                timestamp_at(hours=24),
                timestamp_at(hours=60),
                100,
                "dns",
                90,
            ),
            (
                "ozon",
                "a",
                "x1 неттоп",
                timestamp_at(hours=60),
                timestamp_at(hours=72),
                95,
                "dns",
                90,
            ),
        ],
    )


def test_label_agreement_uses_platform_specific_rules(ask):
    labels = [
        ("ozon", 49_999, BUDGET),
        ("ozon", 50_000, BUDGET),
        ("ozon", 50_000, BUDGET),
        ("ozon", 500_000, LUXURY),
    ]
    labels += [("ozon", 1, ""), ("ozon", 1, None), (None, None, PREMIUM)]
    rows = [
        {"platform": platform, "price": price, "segment": segment}
        for platform, price, segment in labels
    ]
    assert_same_rows(
        ask("label_rule_agreement", labeled_listings=rows),
        [
            ("ozon", BUDGET, BUDGET, 1, 1 / 3, 0.5),
            ("ozon", BUDGET, MIDDLE, 2, 2 / 3, 0.5),
            ("ozon", LUXURY, LUXURY, 1, 1.0, 0.5),
            ("unknown", PREMIUM, BUDGET, 1, 1.0, 0.0),
        ],
    )


def test_scaling_treats_null_and_negative_prices_as_zero(ask):
    labels = [(None, MIDDLE), (-5, BUDGET), (20, LUXURY), (20, MIDDLE), (999, "")]
    rows = [{"price": price, "segment": segment} for price, segment in labels]
    expected_rows = [
        (1, MIDDLE, 2, -1.0),
        (2, BUDGET, 0, -1.0),
        (3, LUXURY, 1, 1.0),
        (4, MIDDLE, 2, 1.0),
    ]
    assert_same_rows(
        ask("scale_prices_encode_labels", labeled_listings=rows),
        [(*row, 10.0, 10.0) for row in expected_rows],
    )
