"""Unicode-aware text expressions.

Spark's built-in ``trim``, ``\\s`` and ``\\d`` only handle ASCII, but shop pages often contain no-break
spaces, thin spaces and non-ASCII digits.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    sort_array,
    substring,
    trim,
    unhex,
)

from shelfwatch.functions import ColumnOrName

# Characters with the Unicode White_Space property, as a literal string and as a regular expression.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
PRODUCT_WORD = r"[\p{L}\p{N}]+"


def sql_text(value: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or whitespace-only."""
    return rlike(null_to_empty(text), lit(rf"\A{SPACE}*+\z"))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(non_empty, texts))


def count_characters(text: ColumnOrName, character_class: str) -> Column:
    """Count the code points that match a regex character class such as ``\\p{Nd}``."""
    return length(regexp_replace(text, f"[^{character_class}]++", ""))


def word_set(text: ColumnOrName) -> Column:
    """Return the distinct lowercase alphanumeric tokens, sorted by code point."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit(PRODUCT_WORD), 0))
    )


def tokens_sql(text: str) -> str:
    """Build SQL that splits a string expression into lowercase tokens of at least two characters."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}_]{{2,}}+', 0)"


def unigrams_and_bigrams_sql(text: str) -> str:
    """Build SQL for an array of the tokens from :func:`tokens_sql`, followed by their bigrams."""
    bigrams = "transform(slice(words, 2, array_size(words)), (word, i) -> concat(words[i], ' ', word))"
    return f"transform(array({tokens_sql(text)}), words -> concat(words, {bigrams}))[0]"


def explode_words_sql(sorted_words: str) -> str:
    """Build SQL that explodes a sorted array into ``word`` rows, with ``is_first`` marking each first occurrence.

    Summing the flag gives a word's document frequency without the second shuffle that a distinct count needs.
    """
    flagged_words = f"transform({sorted_words}, (word, i) -> (word, NOT word <=> get({sorted_words}, i - 1)))"
    return f"inline({flagged_words}) AS (word, is_first)"


def digest(*texts: ColumnOrName) -> Column:
    """Hash the texts into a compact shuffle key (SHA-256 truncated to 128 bits); null if any input is null."""
    *leading, last = texts
    length_prefixed = [
        part
        for text in leading
        for part in (octet_length(text).cast("string"), lit(":"), text)
    ]
    return unhex(substring(sha2(concat(*length_prefixed, last), 256), 1, 32))
