"""Streaming salary bands from job-board responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.times import utc_day
from shelfwatch.operators.job_board import get_fetched_vacancies, parse_responses
from shelfwatch.operators.salaries import explode_salary_bands
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.streaming.landing import Stream

BAND_SCHEMA = "fetch_day date, band_min bigint, n_vacancies bigint"
SEEN_RESPONSES_SCHEMA = "response_id bigint"


def daily_bands(stream: Stream) -> DataFrame:
    """Return vacancy counts per day and salary band as of the latest micro-batch."""
    return stream.table("bands").latest(BAND_SCHEMA)


def start_band_counts(stream: Stream) -> list[StreamingQuery]:
    """Incrementally update ``bands``, counting each response once even if it is redelivered or arrives late.

    Processed ids are stored in the ``seen_responses`` table. It is written after the counts, so a retried
    batch reads the same ids as its first attempt.
    """
    bands = stream.table("bands")
    seen_responses = KeyedTable(
        stream.table("seen_responses"), SEEN_RESPONSES_SCHEMA, ["response_id"]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Batch deduplication runs before the shuffle; a stateful dropDuplicates would send all duplicates to one task.
        new_responses = batch_df.dropDuplicates(["response_id"]).join(
            seen_responses.rows_for(batch_df), "response_id", "left_anti"
        )
        totals = (
            explode_salary_bands(get_fetched_vacancies(parse_responses(new_responses)))
            .select(
                utc_day("fetched_at").alias("fetch_day"),
                "band_min",
                expr("1L AS n_vacancies"),
            )
            .union(bands.latest(BAND_SCHEMA))
            .groupBy("fetch_day", "band_min")
            .agg(expr("sum(n_vacancies) AS n_vacancies"))
        )
        bands.add(totals, batch_label)
        seen_responses.update(batch_df.select("response_id").distinct(), batch_label)

    return [stream.for_each_batch(stream.read("vacancy_pages"), "bands", process_batch)]
