"""Column expressions for exact ratios and for parsing numbers from text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, translate

from shelfwatch.functions import ColumnOrName

_DIGIT_CODE_POINT_LIMIT = 0x20000


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and positive or negative infinity in a double column with null."""
    return expr(f"CASE WHEN abs({col_name}) < double('inf') THEN {col_name} END")


def rounded_ratio(dividend: str, divisor: str, scale: int) -> Column:
    """Divide two integer SQL expressions, rounding half to even to ``scale`` decimals; null if the divisor is 0.

    Uses integer arithmetic because a floating-point quotient can fall on either side of a rounding tie.
    """
    scaled = f"(CAST({dividend} AS DECIMAL(38, 0)) * {10**scale})"
    remainder = f"pmod({scaled}, {divisor})"
    quotient = f"(({scaled} - {remainder}) / {divisor})"
    carry = f"CASE WHEN 2 * {remainder} = {divisor} THEN pmod({quotient}, 2) WHEN 2 * {remainder} > {divisor} THEN 1 ELSE 0 END"
    return expr(
        f"CASE WHEN {divisor} > 0 THEN double(({quotient} + {carry}) / {10**scale}) END"
    )


def percent(count_col: str, total_col: str) -> Column:
    """Return ``count_col`` as a percentage of ``total_col``, rounded to one decimal place."""
    return rounded_ratio(f"100 * {count_col}", total_col, 1)


@cache
def foreign_digits() -> tuple[str, str]:
    """Return the non-ASCII decimal digits and their ASCII equivalents as two parallel strings."""
    digits = "".join(
        filter(str.isdecimal, map(chr, range(0x80, _DIGIT_CODE_POINT_LIMIT)))
    )
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def normalize_digits(text: ColumnOrName) -> Column:
    """Convert Unicode decimal digits to ASCII 0-9."""
    return translate(text, *foreign_digits())


def extract_first_number(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the first match of ``pattern`` to ``data_type``; null if there is no match or it doesn't fit the type."""
    number = normalize_digits(regexp_extract(text, pattern, 0)).try_cast(data_type)
    return nullif(number, lit(float("inf"))) if data_type == "double" else number
