"""Reference extraction of cards and site records from a DOM tree built with the standard library HTML parser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.brute_force.values import digit_value, discount_digits
from tests.support import read_rows

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"


@dataclass(eq=False)
class Node:
    tag: str
    attrs: dict[str, str]
    parent: "Node | None"
    content: list = field(default_factory=list)

    def descendants(self) -> Iterator["Node"]:
        for child in self.content:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def ancestors(self) -> list["Node"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def stretches(self) -> list[str]:
        return [
            text
            for child in self.content
            for text in (child.stretches() if isinstance(child, Node) else [child])
        ]

    @property
    def plain(self) -> str:
        return "".join(self.stretches()).strip()

    @property
    def tight(self) -> str:
        return "".join(text.strip() for text in self.stretches())


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = self.current.content[-1]

    def handle_startendtag(self, tag, attrs):
        self.current.content.append(
            Node(tag, {name: value or "" for name, value in attrs}, self.current)
        )

    def handle_endtag(self, tag):
        closed_node = next(
            (
                node
                for node in [self.current, *self.current.ancestors()]
                if node.tag == tag
            ),
            None,
        )
        self.current = closed_node.parent if closed_node else self.current
        self.handle_comment("")

    def handle_comment(self, data):
        self.current.content.append("")

    def handle_data(self, data):
        content = self.current.content
        if self.current.tag not in ("script", "style"):
            content.append(
                content.pop() + data
                if content and isinstance(content[-1], str)
                else data
            )


def parse_html(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def matches_selector(node: Node, selector: dict) -> bool:
    if selector["tag_name"] not in ("*", node.tag):
        return False
    value = node.attrs.get(selector["attr"])
    patterns = selector["patterns"]
    match_type = selector["test"]
    if match_type == "any" or value is None:
        return match_type == "any"
    if match_type == "price_parent":
        price_spans = [
            span
            for span in node.descendants()
            if span.tag == "span"
            and not list(span.descendants())
            and re.search(r"\d\s*[₽P]", span.plain)
        ]
        contains_selector = {**selector, "test": "contains"}
        return any(
            next(
                (a for a in span.ancestors() if matches_selector(a, contains_selector)),
                None,
            )
            is node
            for span in price_spans
        )
    return {
        "present": True,
        "equals": value in patterns,
        "token": bool(set(value.split()) & set(patterns)),
        "contains": any(pattern in value for pattern in patterns),
    }.get(match_type, False)


@dataclass
class Card:
    number: int
    node: Node
    selectors: list[dict]

    def hits(self, field_name: str) -> list[tuple[int, Node]]:
        """Return the priority and first matching node for each of the field's selectors that matches."""
        hits = []
        for selector in self.selectors:
            if selector["field_name"] == field_name:
                scope = (
                    self.element(selector["inside"])
                    if selector["inside"]
                    else self.node
                )
                matches = (
                    [
                        node
                        for node in scope.descendants()
                        if matches_selector(node, selector)
                    ]
                    if scope
                    else []
                )
                hits += [(selector["priority"], node) for node in matches[:1]]
        return hits

    def element(self, field_name: str) -> Node | None:
        return next((node for _, node in self.hits(field_name)), None)

    def plain(self, field_name: str) -> str | None:
        return (node := self.element(field_name)) and node.plain

    def tight(self, field_name: str) -> str | None:
        return (node := self.element(field_name)) and node.tight

    def attribute(self, field_name: str, attribute: str) -> str:
        return (
            node.attrs.get(attribute, "") if (node := self.element(field_name)) else ""
        )

    def price(self, field_name: str) -> int | None:
        return (node := self.element(field_name)) and digit_value(node.plain)

    def image(self, *attributes: str) -> str | None:
        for name in attributes:
            if value := self.attribute("image", name):
                url = (
                    [*value.split(",")[0].split(), ""][0] if name == "srcset" else value
                )
                return re.sub("^//", "https://", url)
        return None


@dataclass
class Page:
    row: dict
    root: Node
    selectors: list[dict]
    priority: int | None
    cards: list[Card]

    @property
    def is_whole_catalogue(self) -> bool:
        url = self.row["url"] or ""
        html = self.row["html"] or ""
        return self.row["site"] != "dns" or (
            "catalog" in url.lower() and len(html) >= 10_000
        )

    @property
    def has_captcha(self) -> bool:
        return "captcha" in (self.row["html"] or "").lower()

    @property
    def is_ok(self) -> bool:
        return (
            bool(self.row["html"]) and not self.has_captcha and self.is_whole_catalogue
        )

    def records(self) -> list[tuple[int, dict]]:
        parse_card = SITE_PARSERS.get(self.row["site"], lambda card: None)
        return [
            (card.number, record) for card in self.cards if (record := parse_card(card))
        ]


def read_pages(data_dir: str) -> list[Page]:
    all_selectors = sorted(
        read_rows(data_dir, "site_selectors"), key=lambda selector: selector["priority"]
    )
    pages = []
    for row in read_rows(data_dir, "crawl_pages"):
        root, site_selectors = parse_html(row["html"]), [
            selector for selector in all_selectors if selector["site"] == row["site"]
        ]
        candidates = [
            (s["priority"], [n for n in root.descendants() if matches_selector(n, s)])
            for s in site_selectors
            if s["field_name"] == "card"
        ]
        priority, nodes = next(
            (candidate for candidate in candidates if candidate[1]), (None, [])
        )
        pages.append(
            Page(
                row,
                root,
                site_selectors,
                priority,
                [
                    Card(card_no, node, site_selectors)
                    for card_no, node in enumerate(nodes)
                ],
            )
        )
    return pages


def parse_decimal(text: str | None) -> float | None:
    return float(text) if text and re.fullmatch(DECIMAL_PATTERN, text) else None


def avito(card: Card) -> dict | None:
    price_texts = [card.plain("price")] if card.element("price") else []
    price_texts += filter(None, [card.attribute("price_meta", "content")])
    price_texts += [
        node.plain
        for node in card.node.descendants()
        if node.tag in ("span", "p", "strong")
        and "₽" in node.plain
        and any(map(str.isdecimal, node.plain))
    ]
    location = card.tight("location") or ""
    metro_candidates = [
        location[i + 1 :].split(",")[0]
        for i, char in enumerate(location)
        if char in "мМ"
    ]
    metro_text = next(filter(None, metro_candidates), "")
    return card.tight("name") and {
        "name": card.tight("name"),
        "price": digit_value(price_texts[0]) if price_texts else 0,
        "location": location,
        "metro": (metro_text.removeprefix(".") or metro_text).strip(),
        "img": card.image("src", "data-src", "data-url", "srcset") or "",
    }


def wildberries(card: Card) -> dict | None:
    texts = {
        name: [node.plain for _, node in card.hits(name)]
        for name in ("price", "discount", "rating", "reviews")
    }
    ratings = [
        float(match[0])
        for text in texts["rating"]
        if (match := re.search(r"\d+(\.\d+)?", text))
    ]
    record = {
        "name": card.plain("name") or "",
        "price": next(filter(None, map(digit_value, texts["price"])), 0),
        "sell": next(filter(None, map(discount_digits, texts["discount"])), ""),
        "img": card.attribute("image", "src") or card.attribute("image", "data-src"),
        "rating": [*ratings, 0.0][0],
        "rating_count": next(filter(None, texts["reviews"]), ""),
    }
    return record if record["name"] or record["price"] else None


def is_ozon_error(card: Card) -> bool:
    return parse_decimal(card.plain("rating") or "0") is None


def ozon(card: Card) -> dict | None:
    price = card.price("price") or 0
    if is_ozon_error(card) or not (card.element("name") or price):
        return None
    return {
        "name": (
            card.plain("name") if card.element("name") else f"No name {card.number}"
        ),
        "price": price,
        "discount": card.plain("discount") or "",
        "price_discount": (
            card.price("price_discount") if card.element("price_discount") else price
        ),
        "quantit": card.plain("stock") or "",
        "img": card.image("src") or "",
        "rating": parse_decimal(card.plain("rating") or "0"),
    }


def dns(card: Card) -> dict | None:
    review_counts = [
        int(digits) for digits in re.findall(r"\d+", card.tight("reviews") or "")[:1]
    ]
    return card.tight("name") and {
        "name": card.tight("name"),
        "img": card.image("src", "data-src", "srcset"),
        "price": card.price("price"),
        "old_price": card.price("old_price"),
        "rating": parse_decimal((card.plain("rating") or "").replace(",", ".")),
        "reviews_count": next(
            (count for count in review_counts if count < 2**63), None
        ),
        "availability": card.tight("stock"),
    }


def citilink(card: Card) -> dict | None:
    return card.plain("name") and {
        "name": card.plain("name"),
        "price": card.price("price") or 0,
        "img": card.attribute("image", "src"),
        "rating": parse_decimal(
            (card.plain("rating") or "").replace(",", ".").replace(" ", "")
        )
        or 0.0,
    }


SITE_PARSERS = {
    parser.__name__: parser for parser in (avito, wildberries, ozon, dns, citilink)
}
