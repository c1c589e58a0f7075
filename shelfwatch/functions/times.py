"""Date and time expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    startswith,
    translate,
    trunc,
    when,
)

from shelfwatch.functions import ColumnOrName

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats that crawlers append to file names.
FILE_TIMESTAMP_PATTERNS = (
    r"\d{4}_\d\d_\d\d_\d\d_\d\d_\d\d",
    r"\d{4}_\d\d_\d\d_\d\d_\d\d",
    r"\d{4}-\d\d-\d\d_\d\d-\d\d",
    r"\d{8}_\d{6}",
)


def floor_periods(micros_expr: str, period_micros: int) -> Column:
    """Floor-divide a SQL expression in microseconds by ``period_micros``, rounding toward negative infinity."""
    return expr(
        f"({micros_expr} - pmod({micros_expr}, {period_micros})) div {period_micros}"
    )


def period_index(timestamp_col: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_periods(f"unix_micros({timestamp_col})", period_micros)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(period_index(timestamp_col, DAY))


def utc_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp column."""
    return trunc(utc_day(timestamp_col), "week")


def parse_file_timestamp(file_name: ColumnOrName) -> Column:
    """Parse the UTC timestamp immediately before the '.json' extension; null if it is missing or invalid."""
    timestamp_text = regexp_extract(
        file_name, rf"({'|'.join(FILE_TIMESTAMP_PATTERNS)})\.json\z", 1
    )
    digits = rpad(translate(timestamp_text, "_-", ""), 14, "0")
    iso_text = regexp_replace(
        digits, r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z"
    )
    return when(
        ~startswith(timestamp_text, lit("0000")), iso_text.try_cast("timestamp")
    )


def parse_collection_date(collection_name: ColumnOrName) -> Column:
    """Parse a collection name as a date; null unless it matches dd-MM-yyyy exactly."""
    date_text = regexp_extract(collection_name, r"\A\d\d-\d\d-(?!0000)\d{4}\z", 0)
    return regexp_replace(date_text, r"(\d+)-(\d+)-(\d+)", "$3-$2-$1").try_cast("date")
