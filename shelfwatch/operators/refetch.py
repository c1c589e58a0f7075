"""Find the missing or failed pages that a crawl or job-board search still needs to fetch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwatch.operators.gate import VERDICT_OK, with_verdict
from shelfwatch.operators.job_board import with_envelope
from shelfwatch.operators.skew import explode_range

CRAWL_KEYS = ("run_id", "site", "category_code", "category")

_PAGE_NUMBERS_PER_BLOCK = 256


def _find_missing_pages(
    page_stats: DataFrame, keys: Sequence[str], first_page: int
) -> DataFrame:
    """Find each group's pages with no successful fetch, from ``first_page`` to its highest, and its ``resume_page``.

    ``page_stats`` has one row per group and known ``page_no``, with ``n_attempts``, ``succeeded`` and ``reason``.
    Pages are aggregated into blocks first, so the window over the whole group only sees one row per block.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    blocks = (
        page_stats.filter(f"page_no >= {first_page}")
        .groupBy(*keys, expr(f"page_no div {_PAGE_NUMBERS_PER_BLOCK} AS block"))
        .agg(
            expr("min(page_no) AS lowest"),
            expr("max(page_no) AS highest"),
            expr("collect_list(IF(succeeded, page_no, NULL)) AS good"),
            expr(
                "map_from_entries(collect_list(IF(succeeded, NULL, (page_no, (n_attempts, reason))))) AS failed"
            ),
        )
        .selectExpr(
            "*",
            f"lag(highest, 1, {first_page - 1}) OVER ({partition_clause} ORDER BY block) + 1 AS start",
        )
        .selectExpr(
            "*",
            "IF(start < lowest, start, get(array_except(sequence(lowest, highest), good), 0)) AS first_gap",
        )
        .selectExpr("*", f"min(first_gap) OVER ({partition_clause}) AS resume_page")
    )
    return (
        explode_range(blocks, "number", "start", "highest")
        .selectExpr("*", "int(number) AS page_no")
        .filter("NOT array_contains(good, page_no)")
        .selectExpr(
            *keys,
            "page_no",
            "coalesce(failed[page_no].n_attempts, 0) AS n_attempts",
            "coalesce(failed[page_no].reason, 'absent') AS reason",
            "resume_page",
        )
    )


def find_crawl_gaps(pages: DataFrame) -> DataFrame:
    """Find each crawl's pages that have no accepted fetch, with the last attempt's verdict and the category path."""
    page_stats = (
        with_verdict(pages)
        .groupBy(*CRAWL_KEYS, "page_no")
        .agg(
            expr("count(*) AS n_attempts"),
            expr(f"bool_or(verdict = '{VERDICT_OK}') AS succeeded"),
            expr("max_by(verdict, struct(fetched_at, page_id)) AS reason"),
        )
    )
    return _find_missing_pages(page_stats, CRAWL_KEYS, first_page=1).selectExpr(
        "* EXCEPT (resume_page)",
        "concat('catalog/', category_code, '/', category, '/') AS category_path",
        "resume_page",
    )


def find_failed_runs(pages: DataFrame) -> DataFrame:
    """Find each ``site`` and ``run_id`` with gaps per :func:`find_crawl_gaps`, with its first and last fetch times.

    Missing pages are counted rather than enumerated, so an outlier page number adds no cost.
    """
    fetch_time_aggs = expr("min(first_fetch) AS first_fetch"), expr(
        "max(last_fetch) AS last_fetch"
    )
    return (
        with_verdict(pages)
        .selectExpr("*", "fetched_at AS first_fetch", "fetched_at AS last_fetch")
        .groupBy(*CRAWL_KEYS, "page_no")
        .agg(*fetch_time_aggs, expr(f"bool_or(verdict = '{VERDICT_OK}') AS succeeded"))
        .groupBy(*CRAWL_KEYS)
        .agg(
            *fetch_time_aggs,
            expr("count_if(succeeded AND page_no >= 1) < max(page_no) AS lacks_pages"),
        )
        .groupBy("site", "run_id")
        .agg(*fetch_time_aggs, expr("bool_or(lacks_pages) AS has_failed"))
        .filter("has_failed")
        .drop("has_failed")
    )


def find_search_gaps(responses: DataFrame) -> DataFrame:
    """Find each search's pages that have no parseable response, up to the last page fetched or reported."""
    # Each response also emits a row for the last page it reports, which doesn't count as a fetch attempt.
    page_refs = with_envelope(responses).selectExpr(
        "search_id",
        """stack(2, page_no, response_id, items IS NOT NULL, try_cast(try_subtract(pages, 1) AS int), NULL, false)
            AS (page_no, response_id, is_readable)""",
    )
    page_stats = page_refs.groupBy("search_id", "page_no").agg(
        expr("count(DISTINCT response_id) AS n_attempts"),
        expr("bool_or(is_readable) AS succeeded"),
        expr("IF(count(response_id) > 0, 'unreadable', NULL) AS reason"),
    )
    return _find_missing_pages(page_stats, ["search_id"], first_page=0)
