"""Parsers for listing card fields: prices, ratings, image URLs, metro stations and floor areas."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_replace, replace

from shelfwatch.functions import ColumnOrName
from shelfwatch.functions.numbers import normalize_digits, extract_first_number
from shelfwatch.functions.text import SPACE, non_empty, null_to_empty, trim_whitespace

DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
GROUPED_NUMBER = "[0-9]++(?:[ \xa0\u2009][0-9]{3}(?![0-9]))*+"
SINGLE_AMOUNT = rf"\A{SPACE}*+({GROUPED_NUMBER})(?:[.,][0-9][0-9]?)?{SPACE}*+(?iu:₽|р(?:уб)?\.?)?{SPACE}*+\z"
NO_DIGITS = r"\P{Nd}++"
NO_DISCOUNT = r"[^\p{Nd}-]++"
PREFIXED_METRO = rf"(?:\A|\P{{L}})(?iu:м\.|метро{SPACE})([^,]*+)"
AREA = rf"(?<![0-9]){DECIMAL}(?={SPACE}*[мМ][²2])"


def digit_value(text: ColumnOrName) -> Column:
    """Parse all decimal digits as one bigint: '10 999 ₽' gives 10999. Return 0 if there are none or on overflow."""
    return coalesce(
        normalize_digits(regexp_replace(text, NO_DIGITS, "")).try_cast("bigint"), lit(0)
    )


def parse_single_amount(text: ColumnOrName) -> Column:
    """Parse text containing only a single amount as whole roubles: '1 999,50 ₽' gives 1999, '100–200' gives null."""
    return regexp_replace(
        regexp_extract(text, SINGLE_AMOUNT, 1), "[^0-9]", ""
    ).try_cast("bigint")


def discount_digits(text: ColumnOrName) -> Column:
    """Keep only decimal digits and ASCII hyphens: '-15%' gives '-15'. Return '' for null."""
    return null_to_empty(regexp_replace(text, NO_DISCOUNT, ""))


def normalize_decimal_separator(text: ColumnOrName) -> Column:
    """Replace commas with decimal points."""
    return replace(text, lit(","), lit("."))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse text as a double if it contains only ASCII digits with an optional fractional part; otherwise null."""
    return extract_first_number(text, rf"\A{DECIMAL}\z", "double")


def rating_value(text: ColumnOrName) -> Column:
    """Extract the first number, accepting a decimal point or comma: '4,8 из 5' gives 4.8."""
    return extract_first_number(normalize_decimal_separator(text), DECIMAL, "double")


def review_count(text: ColumnOrName) -> Column:
    """Extract the first integer, allowing thousands separators: '1 234 отзыва' gives 1234."""
    number_text = regexp_extract(text, GROUPED_NUMBER, 0)
    return regexp_replace(number_text, "[^0-9]", "").try_cast("bigint")


def first_srcset_url(srcset: ColumnOrName) -> Column:
    """Extract the first URL from a ``srcset`` attribute; '' if it has no URL, null if the input is null or ''."""
    return regexp_extract(non_empty(srcset), rf"\A{SPACE}*+([^,{SPACE}]*+)", 1)


def add_url_scheme(url: ColumnOrName) -> Column:
    """Prepend 'https:' to a protocol-relative URL (one starting with '//')."""
    return regexp_replace(url, r"\A//", "https://")


def loose_metro(location: ColumnOrName) -> Column:
    """Extract the text between the first letter м, even mid-word, and the next comma; '' if there is no match.

    Property snapshots store this value. For analysis, prefer :func:`marked_metro`.
    """
    return null_to_empty(
        trim_whitespace(regexp_extract(location, r"[мМ]\.?([^,]++)", 1))
    )


def marked_metro(location: ColumnOrName) -> Column:
    """Extract the station between an explicit 'м.' or 'метро' prefix and the next comma; null if there is no match."""
    return non_empty(trim_whitespace(regexp_extract(location, PREFIXED_METRO, 1)))


def floor_area(title: ColumnOrName, data_type: str = "double") -> Column:
    """Extract the first number in the title that is followed by 'м²' or 'м2'."""
    return extract_first_number(normalize_decimal_separator(title), AREA, data_type)
