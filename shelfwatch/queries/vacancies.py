"""Queries on job-board responses and stored vacancy collections."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import job_board, refetch, salaries
from shelfwatch.plans import vacancies
from shelfwatch.sources.tables import read_table, repartition_small_scan
from shelfwatch.sources.workspace import new_scratch_path


def _read_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vacancies")


def _read_vacancy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "vacancy_pages"))


def collect_vacancy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each search's paginated responses into one list of vacancies and persist it."""
    return vacancies.collect_searches(
        _read_vacancy_pages(spark, data_dir), new_scratch_path(spark, "searches")
    )


def vacancy_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each search's expected or attempted pages that have no parseable response."""
    return refetch.find_search_gaps(_read_vacancy_pages(spark, data_dir))


def upsert_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched responses into a store with one current row per vacancy."""
    output_path = new_scratch_path(spark, "vacancy-store")
    vacancies.seed_store(_read_vacancies(spark, data_dir), output_path)
    return vacancies.upsert_vacancy_pages(
        _read_vacancy_pages(spark, data_dir), output_path
    )


def flatten_area_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tree of countries, regions and towns into one row per searchable area."""
    return job_board.flatten_areas(read_table(spark, data_dir, "area_tree"))


def salary_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's mean offered salary from salary range midpoints."""
    return salaries.compute_mean_salaries(_read_vacancies(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each collection's vacancies in salary bands of width 10,000 and write each band with its vacancies."""
    return vacancies.write_salary_bands(
        _read_vacancies(spark, data_dir), new_scratch_path(spark, "salary-bands")
    )


def salary_band_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vacancy and matching salary band."""
    return salaries.get_band_members(_read_vacancies(spark, data_dir))


def salary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean salary per area and currency alongside the country mean."""
    return salaries.compute_salaries_by_area(
        _read_vacancies(spark, data_dir), flatten_area_tree(spark, data_dir)
    )


def vacancy_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened vacancies, closed vacancies and salary changes between consecutive dated collections."""
    return salaries.compute_vacancy_churn(_read_vacancies(spark, data_dir))


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per job title and currency."""
    return salaries.estimate_salary_percentiles(_read_vacancies(spark, data_dir))
