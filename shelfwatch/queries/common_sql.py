"""DuckDB SQL fragments shared by several query modules."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

PRICED_LISTINGS = (
    "(SELECT *, coalesce(price, price_sell) AS amount FROM listings WHERE amount > 0)"
)
PRICED_OBSERVATIONS = (
    f"(FROM {PRICED_LISTINGS} WHERE img_url <> '' AND snapshot_ts IS NOT NULL)"
)
LATEST_OFFERS = f"""(
    FROM {PRICED_OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY platform, img_url ORDER BY snapshot_ts DESC, listing_id DESC) = 1)"""

USABLE_EXAMPLES = """(
    SELECT label_id, coalesce(platform, 'unknown') AS platform, coalesce(name, '') AS name,
           coalesce(price, 0) AS amount, segment
    FROM labeled_listings WHERE segment <> '')"""

VALIDATED_PAGES = """(
    SELECT *, CASE WHEN coalesce(html, '') = '' THEN 'missing'
                   WHEN contains(lower(html), 'captcha') THEN 'captcha'
                   WHEN site = 'dns' AND NOT contains(lower(coalesce(url, '')), 'catalog') THEN 'wrong_url'
                   WHEN site = 'dns' AND length(html) < 10000 THEN 'too_small'
                   ELSE 'ok' END AS verdict
    FROM crawl_pages)"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def to_utc_date(timestamp: str) -> str:
    return f"{to_utc(timestamp)}::DATE"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def finite_or_null(number: str) -> str:
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def rounded_ratio(dividend: str, divisor: str, digits: int) -> str:
    """Return SQL for a ratio rounded half to even. Scaling before dividing keeps ties exact in a double."""
    return f"round_even(({dividend})::HUGEINT * {10**digits} / ({divisor}), 0) / {10**digits}"


def with_predicted_segment(relation: str) -> str:
    """Return SQL that adds ``predicted_segment`` and ``confidence`` to a relation with platform, name and amount."""
    return f"""(
        SELECT * EXCLUDE (by_keyword, found), coalesce(found, 'Средний') AS predicted_segment,
               (CASE WHEN found IS NULL THEN 0.5 WHEN by_keyword THEN 0.7 ELSE 0.9 END)::DOUBLE AS confidence
        FROM (
            SELECT r.*, r.amount = 0 AND coalesce(r.name, '') <> '' AS by_keyword,
                   CASE WHEN by_keyword
                        THEN (SELECT arg_min(k.segment, k.priority) FROM segment_keywords k
                              WHERE contains(lower(r.name), k.keyword))
                        ELSE (SELECT arg_min(t.segment, t.priority) FROM segment_thresholds t
                              WHERE t.platform = coalesce(known.platform, 'ozon')
                                AND r.amount >= t.min_price AND (t.max_price IS NULL OR r.amount < t.max_price))
                   END AS found
            FROM {relation} r
            LEFT JOIN (SELECT DISTINCT platform FROM segment_thresholds) known ON known.platform = r.platform))"""


CLASSIFIED_LISTINGS = with_predicted_segment(
    "(SELECT *, coalesce(price, price_sell, 0) AS amount FROM listings)"
)
