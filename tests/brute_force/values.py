"""Reference implementations of value parsing and segment rules."""

import math
from fractions import Fraction

from tests.support import read_rows


def digit_value(text: str | None) -> int:
    number = int("".join(filter(str.isdecimal, text or "")) or 0)
    return number if number < 2**63 else 0


def discount_digits(text: str | None) -> str:
    return "".join(char for char in text or "" if char.isdecimal() or char == "-")


def percent(count: int, total: int) -> float:
    return float(round(Fraction(100 * count, total), 1))


def finite_or_none(number: float | None) -> float | None:
    return number if number is not None and math.isfinite(number) else None


def first_non_null(*values: object) -> object:
    return next((value for value in values if value is not None), None)


class ReferenceRules:
    def __init__(self, data_dir: str):
        self.ranges, self.keywords = (
            sorted(read_rows(data_dir, table), key=lambda rule: rule["priority"])
            for table in ("segment_thresholds", "segment_keywords")
        )

    def segment(
        self, platform: str, name: str | None, price: int | None
    ) -> tuple[str, float]:
        price = price or 0
        if name and not price:
            matches = [
                (rule["segment"], 0.7)
                for rule in self.keywords
                if rule["keyword"] in name.lower()
            ]
        else:
            effective_platform = (
                platform
                if any(rule["platform"] == platform for rule in self.ranges)
                else "ozon"
            )
            matches = [
                (rule["segment"], 0.9)
                for rule in self.ranges
                if rule["platform"] == effective_platform
                and price
                in range(rule["min_price"], first_non_null(rule["max_price"], 2**63))
            ]
        return matches[0] if matches else ("Средний", 0.5)
