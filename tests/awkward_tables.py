"""Small input tables of edge cases. All content, including malformed text, is synthetic."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from shelfwatch.config.rules import SEGMENTS, default_rules
from shelfwatch.config.selectors import CARD, Selector, default_selectors
from tests.support import ARROW_TYPES, timestamp_at, write_rows

MAX_BIGINT = 2**63 - 1
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]

PLATFORMS = [
    "avito",
    "avito",
    "ozon",
    "ozon",
    "wildberries",
    "dns",
    "citilink",
    "yandex",
    "Ozon",
    "a/b=c %",
    "",
]
NAMES = [
    *(
        None,
        "",
        " ",
        "\xa0\u2009\n",
        "!!!",
        "ПК Core I9 игровой",
        "Офисный  i3",
        "RTX\xa04090",
        "Wi3 Link",
        "ПРЕМИУМ эконом",
    ),
    *(
        'a "quoted", back\\slash\\',
        "line\nbreak\r\nand\rreturn",
        " padded\t",
        "🔥 й Ⅻ x² ₅ ٣",
        "null",
        "#comment",
    ),
    *(
        "Квартира 45,5 м², 2 этаж",
        "Дом 1.2.5М2",
        "Комната 0 м²",
        "Студия 30\xa0М² 12 м²",
        "a b c d",
        "d c b a e",
        "A,B;C d",
    ),
    *(
        "one two three four five six seven eight nine",
        "one two three four five six seven eight ten",
        "snake_case x y",
    ),
]
LOCATIONS = [
    *(
        None,
        "",
        "Туман, центр",
        "м. Сокол",
        "М.Сокол, 5 мин",
        "10 км. от м.\xa0Сокол ",
        "метро\xa0Динамо",
        "Метрологов, 3",
    ),
    *("м.", "м., м. Сокол", "м, дом", "МЕТРО Динамо\n", "м..x", "дом", "5м. Аэропорт"),
]
PRICES = [
    None,
    None,
    0,
    0,
    -1,
    1,
    9,
    10,
    90,
    91,
    100,
    1000,
    29_999,
    30_000,
    50_000,
    200_000,
    10**7,
    10**8,
    MAX_BIGINT,
    MAX_BIGINT - 1,
]
ONE_MICROSECOND = timedelta(microseconds=1)


def listings(pick: random.Random) -> list[dict]:
    hours = [0, 1, 23, 24, 25, 72, 96, 335, 336, 337, 360, 672]
    delays = [
        timedelta(0),
        timedelta(minutes=5),
        timedelta(hours=24),
        timedelta(hours=24) + ONE_MICROSECOND,
        -ONE_MICROSECOND,
        timedelta(days=4),
    ]
    rows = []
    for listing_id in pick.sample(range(-200, 5_000), 2_500):
        snapshot_ts = timestamp_at(
            hours=pick.choice(hours), minutes=pick.choice([0, 0, 10, 20, 59])
        )
        snapshot_ts += pick.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        is_promoted = pick.random() < 1 / 3
        rows.append(
            {
                "listing_id": listing_id,
                "platform": "dns" if is_promoted else pick.choice(PLATFORMS),
                "img_url": (
                    "promoted"
                    if is_promoted
                    else pick.choice([None, "", " ", *(f"p{n}" for n in range(40))])
                ),
                "snapshot_ts": None if pick.random() < 0.03 else snapshot_ts,
                "loaded_at": snapshot_ts + pick.choice(delays),
                "name": pick.choice(NAMES),
                "location": pick.choice(LOCATIONS),
                **{
                    column: pick.choice(PRICES)
                    for column in ("price", "price_sell", "old_price", "price_discount")
                },
                "sell": pick.choice([None, None, "", "-", "-43", "9" * 20]),
                "discount": pick.choice([None, None, "", "−23% 5", "скидка"]),
                "rating": pick.choice(
                    [*NULL_AND_NON_FINITE, 0.0, -1.0, 4.8, 4.8, 3.3, 5.0, 5.1]
                ),
                "rating_count": pick.choice(
                    [None, "", "1\xa0234 отзыва", "нет", "9" * 20]
                ),
                "reviews_count": pick.choice([None, None, 0, 7]),
                "quantit": pick.choice([None, "", *"abcdefg"]),
                "availability": pick.choice(
                    [None, None, "", "В наличии", "в наличии "]
                ),
            }
        )
    return rows


def listing_files(pick: random.Random) -> list[dict]:
    values = [
        None,
        "",
        "text",
        "Игровой ПК",
        "12",
        0,
        -5,
        45_000,
        4.5,
        100.0,
        1e3,
        2**63,
        MAX_BIGINT,
        True,
        [],
        [1, {}],
        {"k": 1},
    ]
    keys = [
        "name",
        "name",
        "price",
        "price",
        "price_sell",
        "rating",
        "img",
        "img_url",
        "img-ref",
        "platform",
        "Name",
        "a.b",
        "",
    ]
    bodies = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            " [ ]\n",
            "{}",
            "[{}]",
            "[null]",
            "[{}, 1]",
            "[[]]",
            "[{}] x",
            "[{}]]",
        ),
        *(
            "[{}], [{}]",
            '[{"name": "cut',
            "[{},]",
            "[{'name': 'x'}]",
            '[{"rating": NaN}]',
            '[{"price": 01}]',
            "\ufeff[]",
        ),
        '[{"name": "first", "n\\u0061me": "last", "price": 1, "price": "2", "x": {"y": 1, "y": 2}}]',
        '{"a": {"b": 1, "c": {}}, "a.b": 2, "d": [1, 2], "e": null, "f": false}',
        '{"a.b": 2, "a": {"b": "x"}, "s": "{\\"not\\": 1}", "": {"": 3}}',
        '{"a": {"gone": 1}, "z": 0, "a": {"kept": 2.5e2}}',
        '{"n":' * 11 + '"deep"' + "}" * 11,
    ]
    bodies += [
        json.dumps(
            [
                {pick.choice(keys): pick.choice(values) for _ in range(6)}
                for _ in range(6)
            ],
            ensure_ascii=n % 2 == 0,
        )
        for n in range(30)
    ]
    folders = [
        "avito",
        "avito/res",
        "ozon",
        "ozon/res",
        "wildberries",
        "electronics-stores/res",
    ] * 3
    folders += ["dns", "Avito", "ozon/results", "avito/res/res", ""]
    file_names = [
        *(
            "a_2026_01_12_10_20_30.json",
            "b 2026_01_13_23_59.json",
            "c_2026-01-12_00-00.json",
            "d20260112_010203.json",
        ),
        *(
            "e_2026_02_30_10_20.json",
            "f_2026_01_12_24_00.json",
            "g_2026_01_12_23_59_60.json",
            "h_2024_02_29_00_00.json",
        ),
        *(
            "plain.json",
            "i_2026_01_12_10_20.JSON",
            "j_2026_01_12_10_20.json.tmp",
            "unlabeled.json",
            "Classified.json",
        ),
        *(
            "12026_01_12_10_20.json",
            "k_2026_01_12.json",
            "classified_20260112_000000.json",
        ),
    ]
    return [
        {
            "file_id": file_id,
            "folder": pick.choice(folders),
            "file_name": pick.choice(file_names),
            "landed_at": timestamp_at(
                hours=pick.randrange(0, 72, 12), milliseconds=pick.choice([0, 500])
            ),
            "body": body,
        }
        for file_id, body in enumerate(bodies * 3)
    ]


RAW_FIELD_TEXTS = [
    *(
        "",
        " ",
        "10 999 ₽",
        "15,000",
        "1\xa0999,50 руб.",
        "0 ₽",
        "٢٠٧ ₽",
        "４０ P",
        "𝟗𝟗",
        "x²",
        "9" * 20,
        "-15%",
        "−7%",
        "4,8",
        "4.8",
    ),
    *(
        "4 , 8",
        "5.",
        "4.8 из 5",
        "1\u2009234 отзыва",
        "1 2345",
        "12 отз., 3",
        "1 234 56",
        "нет",
        "\n Игровой  ПК\xa0",
        "007",
    ),
]


def _random_start_tag(selector: Selector, pick: random.Random) -> tuple[str, str]:
    tag = "section" if selector.tag_name == "*" else selector.tag_name
    pattern = pick.choice(selector.patterns or [""])
    value = pick.choice(
        [pattern] * 4 + [f"x {pattern}\ty", f"x{pattern}", pattern.upper()]
    )
    if selector.attr == "href":
        value = pick.choice(
            [
                f"/n?{pattern}0012&amp;tab=2",
                f"/n?a=1&amp;{pattern}",
                f"/n?{pattern}5&amp;{pattern}6",
            ]
        )
    attr_variants = [f'{selector.attr}="{value}"'] * 3 + [
        f"{str(selector.attr).upper()} = '{value}'",
        str(selector.attr),
    ]
    attributes = [pick.choice(attr_variants)] if selector.attr else []
    for name in pick.sample(["src", "data-src", "data-url", "srcset", "content"], 2):
        attributes.append(
            f'{name}="{pick.choice(["", "//cdn/a.jpg", "/b.jpg 1x, c.jpg 2x", " ,x", "a > 12"])}"'
        )
    return (
        tag,
        f"<{pick.choice([tag] * 5 + [tag.upper()])} {' '.join(attributes)}{pick.choice([''] * 15 + ['/'])}>",
    )


def _random_html(selectors: list[Selector], pick: random.Random, depth: int) -> str:
    fragments = []
    for _ in range(pick.randrange(3, 9) if depth < 2 else pick.randrange(1, 3)):
        is_card = depth == 0 or pick.random() < 0.05
        candidates = [
            selector
            for selector in selectors
            if (selector.field_name == CARD) == is_card
        ]
        if depth < 2 or (depth == 2 and pick.random() < 0.4):
            nested_selectors = (
                [selector for selector in candidates if selector.inside]
                if depth == 2
                else []
            )
            tag, start_tag = _random_start_tag(
                pick.choice(nested_selectors or candidates), pick
            )
            fragments += [
                start_tag,
                _random_html(selectors, pick, depth + 1),
                pick.choice([f"</{tag}>"] * 12 + ["", f"</{tag.upper()} >"]),
            ]
        else:
            fragments.append(
                pick.choice(RAW_FIELD_TEXTS)
                .replace("\xa0", "&nbsp;")
                .replace("₽", pick.choice(["₽", "&#8381;"]))
            )
        noise = [
            "<!-- <div class='tile'> -->",
            "<script>a='<img></div>'</script>",
            "</u>",
            "<br>",
            "<b>",
            " 1 < 2 ",
            "<p>5 ₽</p>",
        ]
        fragments.append(pick.choice([""] * 40 + noise + ["<span>7 ₽</span>"]))
    return "".join(fragments)


def crawl_pages(pick: random.Random) -> list[dict]:
    rows, all_selectors = [], default_selectors()
    for page_id in range(240):
        site = pick.choice(
            [
                "avito",
                "avito",
                "wildberries",
                "ozon",
                "dns",
                "dns",
                "citilink",
                "zakupki",
                "yandex",
            ]
        )
        site_selectors = [
            selector for selector in all_selectors if selector.site == site
        ] or all_selectors
        card_selector = pick.choice(
            [selector for selector in site_selectors if selector.field_name == CARD]
        )
        html = _random_html(
            [
                card_selector,
                *(
                    selector
                    for selector in site_selectors
                    if selector.field_name != CARD
                ),
            ],
            pick,
            0,
        )
        if site == "dns":
            html = html.ljust(pick.choice([0, 9_999, 10_000, 10_000, 12_000]), "я")
        rows.append(
            {
                "page_id": page_id,
                "run_id": pick.randrange(4),
                "site": site,
                "category_code": pick.choice(["17a", ""]),
                "category": "пк и ноутбуки",
                "page_no": pick.choice([0, 1, 1, 2, 3, 5, 9])
                + {7: 250, 8: 10_500}.get(page_id, 0),
                "url": pick.choice(
                    ["https://shop.example/catalog/"] * 4
                    + ["https://shop.example/CATALOG", "/", None]
                ),
                "fetched_at": timestamp_at(
                    days=pick.choice([0, 1, 4]), minutes=10 * pick.randrange(-3, 9)
                )
                + pick.choice([0, 0, 1]) * ONE_MICROSECOND,
                "landed_at": timestamp_at(days=pick.randrange(9)),
                "html": pick.choice(
                    [html] * 20
                    + [
                        None,
                        "",
                        html + "<!-- CaPtChA -->",
                        "<div class='a b a'><DIV class=b>",
                    ]
                ),
            }
        )
    return rows


def card_texts(pick: random.Random) -> list[dict]:
    image_urls = [
        None,
        None,
        "",
        "",
        " ",
        "//cdn/a.jpg",
        "\xa0//cdn/a.jpg 1x, b 2x",
        ", b",
        "/rel.gif",
    ]
    return [
        {
            "card_id": card_id,
            "site": "ozon",
            **{
                f"{field}_text": pick.choice([None, *RAW_FIELD_TEXTS])
                for field in ("price", "discount", "rating", "reviews")
            },
            "img": (
                None
                if card_id % 20 == 0
                else {
                    k: pick.choice(image_urls)
                    for k in ("src", "data_src", "data_url", "srcset")
                }
            ),
        }
        for card_id in range(500)
    ]


def labeled_listings(pick: random.Random) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "name": pick.choice([*NAMES, "text", "Игровой ПК"]),
            "price": pick.choice([None, 0, -5, 45_000, 10**12]),
            "platform": pick.choice([None, *PLATFORMS]),
            "segment": (
                "rare" if label_id == 7 else pick.choice([None, "", " ", *SEGMENTS])
            ),
        }
        for label_id in range(400)
    ]


def _random_salary(pick: random.Random, bounds: list) -> dict | None:
    if pick.random() < 0.1:
        return None
    return {
        "from": pick.choice(bounds),
        "to": pick.choice(bounds),
        "currency": pick.choice(["RUR", "RUR", "USD", None, "unknown"]),
    }


SALARY_BOUNDS = [
    None,
    None,
    0.0,
    -5.0,
    19_999.99,
    20_000.0,
    29_999.999999999996,
    30_000.0,
    35_000.5,
    120_000.0,
]


def vacancies(pick: random.Random) -> list[dict]:
    collections = [
        "31-12-2025",
        "01-02-2026",
        "12-01-2026",
        "30-02-2026",
        "1-01-2026",
        "12-01-2026 ",
        "a/b",
        "",
    ]
    rows = [
        {
            "doc_id": doc_id,
            "collection_name": pick.choice(collections),
            "id": pick.choice([None, None, "", *map(str, range(60))]),
            "name": pick.choice([None, "", " Повар\xa0", "повар", "Водитель"]),
            "area_id": pick.choice([None, "1", "10", "11", "12", "13", "99"]),
            "salary": _random_salary(pick, SALARY_BOUNDS + NULL_AND_NON_FINITE),
        }
        for doc_id in range(600)
    ]
    return [*rows, {"doc_id": 600, "collection_name": "drafts"}]


def vacancy_pages(pick: random.Random) -> list[dict]:
    def random_item() -> object:
        vacancy = {
            "id": pick.choice([None, 5, *map(str, range(40, 80))]),
            "name": pick.choice([None, "Повар", ["x"]]),
            "area": pick.choice([None, "1", {"id": "10"}, {"id": 10}, {}]),
            "salary": pick.choice(
                [_random_salary(pick, [*SALARY_BOUNDS, 50_000, "60000", True])] * 9
                + [[1]]
            ),
        }
        return pick.choice([vacancy] * 12 + [None, 3, {}, {"ID": "upper"}])

    malformed_bodies = [
        None,
        "",
        "[]",
        '{"items": null}',
        '{"items": {}}',
        '{"items": "[]"}',
        '{"items": [{}]} x',
        '{"items": [{',
    ]
    malformed_bodies += [
        '[{"items": [{}]}]',
        '{"items": [1], "items": [{"id": "twice"}]}',
        '{"pages": 600}',
        '{"pages": "9"}',
    ]
    bodies = malformed_bodies + [
        json.dumps({"items": [random_item() for _ in range(pick.randrange(6))]})
        for _ in range(70)
    ]
    rows = [
        {
            "response_id": response_id,
            "search_id": pick.randrange(3),
            "page_no": pick.randrange(4),
            "fetched_at": timestamp_at(hours=pick.randrange(0, 96, 12)),
            "body": body,
        }
        for response_id, body in zip(
            pick.sample(range(-200_000, 400_000), len(bodies)), bodies, strict=True
        )
    ]
    return rows + pick.choices(rows, k=30)


def area_tree(_: random.Random) -> list[dict]:
    towns = [
        {"id": "10", "name": None},
        None,
        {"id": "10", "name": "Б"},
        {"id": None, "name": "В"},
        {"id": "13", "name": None},
    ]
    regions = [
        {"id": "1", "name": "Край", "areas": towns},
        None,
        {"id": "11", "name": "Город", "areas": []},
    ]
    return [
        {
            "id": "5",
            "name": "Страна",
            "areas": [*regions, {"id": "12", "name": "Округ", "areas": None}],
        },
        {
            "id": "40",
            "name": "Соседняя",
            "areas": [{"id": "11", "name": "Тёзка", "areas": None}],
        },
        {"id": "6", "name": "Пустая", "areas": []},
        {"id": "7", "name": "Неизвестная", "areas": None},
    ]


def _write_settings(folder: Path) -> None:
    rules = default_rules()
    ranges = [
        {**rule._asdict(), "priority": priority}
        for priority, rule in enumerate(rules.ranges)
    ]
    write_rows(
        folder / "segment_thresholds.parquet", "segment_thresholds", ranges[::-1]
    )
    write_rows(
        folder / "segment_keywords.parquet",
        "segment_keywords",
        [rule._asdict() for rule in rules.keywords][::-1],
    )
    write_rows(
        folder / "site_selectors.parquet",
        "site_selectors",
        [s._asdict() for s in default_selectors()][::-1],
    )


def write(folder: Path, seed: int = 1) -> str:
    """Write all input tables into the folder."""
    for generate_rows in (
        listings,
        listing_files,
        crawl_pages,
        card_texts,
        labeled_listings,
        vacancies,
        vacancy_pages,
        area_tree,
    ):
        write_rows(
            folder / f"{generate_rows.__name__}.parquet",
            generate_rows.__name__,
            generate_rows(random.Random(seed)),
        )
    write_rows(folder / "redesigned_pages.parquet", "redesigned_pages", [])
    _write_settings(folder)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write the configuration tables and an empty version of every other input table."""
    for table in ARROW_TYPES:
        write_rows(folder / f"{table}.parquet", table, [])
    _write_settings(folder)
    return str(folder)
