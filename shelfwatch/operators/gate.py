"""Validation of fetched pages before extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfwatch.operators.skew import salted_join

VERDICT_OK = "ok"
CAPTCHA = "captcha"

# This site blocks crawlers by redirecting away from the catalogue or serving a stub page.
CATALOGUE_CHECK_SITE = "dns"
MIN_PAGE_LENGTH = 10_000

_HAS_CAPTCHA_SQL = "html RLIKE '(?i)captcha'"


def has_captcha() -> Column:
    """Return whether ``html`` contains 'captcha', ignoring case."""
    return expr(_HAS_CAPTCHA_SQL)


def _catalogue_error_sql(min_length: int, check_url: bool) -> str:
    return f"""CASE WHEN site <> '{CATALOGUE_CHECK_SITE}' THEN NULL
                    WHEN {check_url} AND (url IS NULL OR url NOT RLIKE '(?i)catalog') THEN 'wrong_url'
                    WHEN html IS NULL OR length(html) < {min_length} THEN 'too_small' END"""


def check_catalogue_page(
    min_length: int = MIN_PAGE_LENGTH, check_url: bool = True
) -> Column:
    """Return 'wrong_url' or 'too_small' for an invalid catalogue page from ``CATALOGUE_CHECK_SITE``, otherwise null."""
    return expr(_catalogue_error_sql(min_length, check_url))


def verdict_sql(min_length: int = MIN_PAGE_LENGTH, check_url: bool = True) -> str:
    """Build SQL for a page's first failed check ('missing', 'captcha', 'wrong_url', 'too_small'), or 'ok' if none."""
    return f"""CASE WHEN html IS NULL OR html = '' THEN 'missing'
                    WHEN {_HAS_CAPTCHA_SQL} THEN '{CAPTCHA}'
                    ELSE coalesce({_catalogue_error_sql(min_length, check_url)}, '{VERDICT_OK}') END"""


def with_verdict(
    pages: DataFrame, min_length: int = MIN_PAGE_LENGTH, check_url: bool = True
) -> DataFrame:
    """Add the ``verdict`` column. Disable ``check_url`` for pages saved as files, which have no URL."""
    return pages.withColumn("verdict", expr(verdict_sql(min_length, check_url)))


def filter_accepted_pages(pages: DataFrame, check_url: bool = True) -> DataFrame:
    """Return the pages whose verdict is 'ok'."""
    return (
        with_verdict(pages, check_url=check_url)
        .filter(f"verdict = '{VERDICT_OK}'")
        .drop("verdict")
    )


def get_page_verdicts(pages: DataFrame) -> DataFrame:
    """Return all pages with ``verdict`` and ``html_length`` added and ``html`` dropped."""
    return (
        with_verdict(pages)
        .withColumn("html_length", expr("bigint(length(html))"))
        .drop("html")
    )


def find_first_captcha_pages(pages: DataFrame) -> DataFrame:
    """Return ``captcha_page_no``, the lowest page number with a captcha, for each run that hit one."""
    return (
        pages.filter(has_captcha())
        .groupBy("run_id")
        .agg(expr("min(page_no) AS captcha_page_no"))
    )


def filter_before_captcha(df: DataFrame, first_captcha_pages: DataFrame) -> DataFrame:
    """Keep the rows before their run's first captcha, if any. Requires ``run_id``, ``page_id`` and ``page_no``."""
    joined = salted_join(df, first_captcha_pages, ["run_id"], "page_id", "left")
    return joined.filter("captcha_page_no IS NULL OR page_no < captcha_page_no").drop(
        "captcha_page_no"
    )
