"""Build vacancy snapshots and a vacancy store from job-board responses, and salary-band files from collections."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import job_board
from shelfwatch.operators.salaries import count_vacancies_by_band, build_band_records
from shelfwatch.sources.folders import write_snapshot
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.store import Table, run_concurrently
from shelfwatch.sources.workspace import materialize

STORE_SCHEMA = """
    id string, name string, area_id string, salary_from double, salary_to double, currency string,
    origin string, fetched_at timestamp, response_id bigint, place int"""


def collect_searches(pages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each search's vacancies as a JSON snapshot and unreadable responses to a table. Return the vacancies."""
    spark = pages_df.sparkSession
    responses_df = materialize(
        job_board.parse_responses(pages_df.dropDuplicates(["response_id"]))
    )
    vacancies_df = job_board.with_search_item_number(
        job_board.get_fetched_vacancies(responses_df)
    )
    run_concurrently(
        spark,
        lambda: write_snapshot(
            job_board.to_vacancy_documents(vacancies_df), output_dir, "vacancies"
        ),
        lambda: Table(spark, f"{output_dir}/unreadable_responses").add(
            job_board.unreadable_responses(responses_df)
        ),
    )
    return vacancies_df


def _vacancy_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(Table(spark, f"{output_dir}/store"), STORE_SCHEMA, ["id"])


def seed_store(vacancies_df: DataFrame, output_dir: str) -> None:
    """Initialise the vacancy store from stored collections unless it exists, quarantining documents with a null id."""
    spark = vacancies_df.sparkSession
    store = _vacancy_table(vacancies_df.sparkSession, output_dir)
    if store.table.find() is None:
        Table(spark, f"{output_dir}/documents_without_id").add(
            vacancies_df.filter("id IS NULL"), "seed"
        )
        store.update(job_board.build_initial_store(vacancies_df), "seed")


def upsert_vacancy_pages(pages_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert fetched vacancies into the store and return its current rows, quarantining vacancies with a null id."""
    spark = pages_df.sparkSession
    store = _vacancy_table(pages_df.sparkSession, output_dir)
    fetched_df = materialize(
        job_board.get_fetched_vacancies(job_board.parse_responses(pages_df))
    )
    run_concurrently(
        spark,
        lambda: store.update(
            job_board.upsert_fetched_vacancies(store.rows_for(fetched_df), fetched_df)
        ),
        lambda: Table(spark, f"{output_dir}/fetched_without_id").add(
            fetched_df.filter("id IS NULL").distinct()
        ),
    )
    return store.current().drop("response_id", "place")


def write_salary_bands(vacancies_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the salary-band counts, and write each band's vacancies as JSON partitioned by collection."""
    spark = vacancies_df.sparkSession
    band_counts_df = Table(spark, f"{output_dir}/band_counts").write(
        count_vacancies_by_band(vacancies_df)
    )
    Table(spark, f"{output_dir}/bands", "json").add(
        build_band_records(vacancies_df, band_counts_df),
        partition_by=["collection_name"],
    )
    return band_counts_df
