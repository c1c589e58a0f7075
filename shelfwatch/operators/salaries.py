"""Salary reports on stored vacancy collections.

A vacancy has a salary range in which either bound can be missing. Its *midpoint* is the mean of both
bounds, or the only bound present. Currencies are never converted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, percentile_approx

from shelfwatch.functions.numbers import finite_or_null
from shelfwatch.functions.text import null_to_empty, trim_whitespace
from shelfwatch.functions.times import parse_collection_date
from shelfwatch.operators.periods import compare_periods
from shelfwatch.operators.skew import explode_range, max_by_group

FIRST_BAND_MIN = 20_000
BAND_WIDTH = 10_000

SALARY_PERCENTILES = (25, 50, 75, 90)

_MIDPOINT_SQL = (
    "coalesce(salary_from / 2 + salary_to / 2, salary_from, salary_to) AS midpoint"
)
_BAND_KEYS = ("collection_name", "band_min")
_BAND_LABEL_SQL = f"concat(band_min, ' - ', band_min + {BAND_WIDTH})"


def flatten_salary(vacancies: DataFrame) -> DataFrame:
    """Replace the ``salary`` struct with ``salary_from``, ``salary_to``, ``currency`` and ``midpoint``."""
    with_bounds = vacancies.withColumns(
        {
            "salary_from": finite_or_null("salary.`from`"),
            "salary_to": finite_or_null("salary.`to`"),
        }
    )
    return with_bounds.selectExpr("* EXCEPT (salary)", "salary.currency", _MIDPOINT_SQL)


def compute_mean_salaries(vacancies: DataFrame) -> DataFrame:
    """Compute the mean salary midpoint per collection, or null if none of its documents has a salary."""
    return (
        flatten_salary(vacancies)
        .groupBy("collection_name")
        .agg(
            expr("count(*) AS n_docs"),
            expr("count(midpoint) AS n_salaried"),
            expr("avg(midpoint) AS mean_salary"),
        )
    )


def explode_salary_bands(df: DataFrame) -> DataFrame:
    """Emit one row per band containing a row's ``salary_from`` or ``salary_to``, with ``band_min`` and ``matched_by``.

    The band is computed from the salary, so no range join is needed.
    """
    band_exprs = (
        f"IF(salary_{bound} >= {FIRST_BAND_MIN}, floor(salary_{bound}) div {BAND_WIDTH} * {BAND_WIDTH}, NULL) AS {bound}_band"
        for bound in ("from", "to")
    )
    unpivot_sql = """stack(2, from_band, IF(from_band = to_band, 'both', 'from'), nullif(to_band, from_band), 'to')
        AS (band_min, matched_by)"""
    return (
        df.selectExpr("*", *band_exprs)
        .selectExpr("* EXCEPT (from_band, to_band)", unpivot_sql)
        .filter("band_min IS NOT NULL")
    )


def get_band_members(vacancies: DataFrame) -> DataFrame:
    """Return one row per document and band that contains one of its salary bounds."""
    return explode_salary_bands(flatten_salary(vacancies)).select(
        "doc_id", "band_min", "collection_name", "id", "name", "matched_by"
    )


def count_vacancies_by_band(vacancies: DataFrame) -> DataFrame:
    """Count vacancies per collection and band, from the first band to its highest non-empty one, zero-filling gaps."""
    band_counts = get_band_members(vacancies).groupBy(*_BAND_KEYS).count()
    # Each non-empty band also generates the empty bands between it and the previous non-empty one.
    previous_band_sql = f"lag(band_min, 1, {FIRST_BAND_MIN - BAND_WIDTH}) OVER (PARTITION BY collection_name ORDER BY band_min)"
    band_ranges = band_counts.selectExpr(
        "collection_name",
        "count",
        "band_min AS filled",
        f"{previous_band_sql} + {BAND_WIDTH} AS lowest",
    )
    return explode_range(
        band_ranges, "band_min", "lowest", "filled", BAND_WIDTH
    ).selectExpr(
        *_BAND_KEYS,
        f"{_BAND_LABEL_SQL} AS band_label",
        "IF(band_min = filled, count, 0) AS n_vacancies",
    )


def build_band_records(vacancies: DataFrame, band_counts: DataFrame) -> DataFrame:
    """Build a 'band' ``record`` per row of :func:`count_vacancies_by_band` and a 'vacancy' record per band member.

    Both record types include the band's ``range``, and band records also include its ``count``. Record size
    does not depend on band size, so the same layout works at any scale.
    """
    summaries = band_counts.selectExpr(
        "'band' AS record", *_BAND_KEYS, "band_label AS range", "n_vacancies AS count"
    )
    members = get_band_members(vacancies).selectExpr(
        "'vacancy' AS record", *_BAND_KEYS, f"{_BAND_LABEL_SQL} AS range", "id", "name"
    )
    return summaries.unionByName(members, allowMissingColumns=True)


def compute_salaries_by_area(vacancies: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute area and country mean midpoints per currency, using each vacancy's latest document with a salary."""
    salaried = (
        flatten_salary(vacancies)
        .filter("midpoint IS NOT NULL")
        .selectExpr("*", "IF(id IS NULL, doc_id, NULL) AS own")
    )
    latest = max_by_group(
        salaried, ["id", "own"], ["doc_id"], ["area_id", "currency", "midpoint"]
    )
    totals = latest.groupBy("area_id", "currency").agg(
        expr("count(*) AS n"), expr("sum(midpoint) AS total")
    )
    area_lookup = areas.groupBy("area_id").agg(
        expr("min(struct(country_id, area_name IS NULL, area_name)) AS place")
    )
    country_window = "OVER (PARTITION BY country_id, currency)"
    return (
        totals.join(area_lookup, "area_id", "left")
        .groupBy(
            expr("IF(place IS NULL, 'unknown', place.country_id) AS country_id"),
            expr("IF(place IS NULL, 'unknown', area_id) AS area_id"),
            expr("coalesce(currency, 'unknown') AS currency"),
        )
        .agg(
            expr("min(IF(place IS NULL, 'unknown', place.area_name)) AS area_name"),
            expr("sum(n) AS n_vacancies"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            "* EXCEPT (total)",
            "total / n_vacancies AS mean_salary",
            f"sum(total) {country_window} / sum(n_vacancies) {country_window} AS country_mean",
        )
    )


def estimate_salary_percentiles(vacancies: DataFrame) -> DataFrame:
    """Estimate salary midpoint percentiles per job title and currency."""
    return (
        flatten_salary(vacancies)
        .filter("midpoint IS NOT NULL")
        .groupBy(
            lower(trim_whitespace(null_to_empty("name"))).alias("title"),
            expr("coalesce(currency, 'unknown') AS currency"),
        )
        .agg(
            expr("count(*) AS n_salaried"),
            percentile_approx(
                "midpoint", [pct / 100 for pct in SALARY_PERCENTILES], 2_000
            ).alias("estimates"),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS p{pct}" for i, pct in enumerate(SALARY_PERCENTILES)),
        )
    )


def compute_vacancy_churn(vacancies: DataFrame) -> DataFrame:
    """Count opened, closed and retained vacancies, and salary changes, between consecutive dated collections."""
    vacancies_with_id = flatten_salary(vacancies.filter("id IS NOT NULL"))
    latest = (
        max_by_group(
            vacancies_with_id,
            ["id", "collection_name"],
            ["doc_id"],
            ["midpoint", "currency"],
        )
        .withColumn("collection_date", parse_collection_date("collection_name"))
        .filter("collection_date IS NOT NULL")
    )
    change_exprs = {
        name: f"int(currency <=> previous_currency AND midpoint {op} previous_midpoint)"
        for name, op in (("n_raised", ">"), ("n_lowered", "<"))
    }
    comparison = compare_periods(
        latest, [], "id", "collection_date", ["midpoint", "currency"], change_exprs
    )
    return comparison.filter("previous_period IS NOT NULL").selectExpr(
        "collection_date",
        "previous_period AS previous_date",
        "n_members - n_kept AS n_opened",
        "n_previous - n_kept AS n_closed",
        "n_kept",
        *change_exprs,
    )
