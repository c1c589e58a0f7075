"""Streaming classification of snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.config.rules import SegmentRules
from shelfwatch.operators.listings import with_amount
from shelfwatch.operators.segments import classify
from shelfwatch.operators.snapshot_files import (
    get_loaded_records,
    parse_files,
    get_unreadable_files,
)
from shelfwatch.sources.store import run_concurrently
from shelfwatch.streaming.landing import Stream, computed_once

REPORT_SCHEMA = "platform string, predicted_segment string, n_listings bigint, n_files bigint, last_landed timestamp"


def segment_totals(stream: Stream) -> DataFrame:
    """Return record and file counts per platform and segment as of the latest batch."""
    return stream.table("report").latest(REPORT_SCHEMA)


def _merge_into_report(report: DataFrame, classified: DataFrame) -> DataFrame:
    """Add a batch to the running totals. Each file is in exactly one batch, so distinct file counts are additive."""
    per_file = classified.groupBy("platform", "predicted_segment", "file_id").agg(
        expr("count(*) AS n_listings"),
        expr("1L AS n_files"),
        expr("max(landed_at) AS last_landed"),
    )
    return (
        per_file.drop("file_id")
        .unionByName(report)
        .groupBy("platform", "predicted_segment")
        .agg(
            expr("sum(n_listings) AS n_listings"),
            expr("sum(n_files) AS n_files"),
            expr("max(last_landed) AS last_landed"),
        )
    )


def start_classification(stream: Stream, rules: SegmentRules) -> list[StreamingQuery]:
    """Append incoming records to ``classified`` and unreadable files to ``quarantine``, and update ``report``.

    Keys missing from the schema and values with unexpected types are preserved in each record's ``extras``.
    """
    classified_table, quarantine_table, report_table = map(
        stream.table, ("classified", "quarantine", "report")
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with computed_once(batch):
            classified = classify(with_amount(get_loaded_records(batch)), rules)
            run_concurrently(
                stream.spark,
                lambda: classified_table.add(classified, label),
                lambda: quarantine_table.add(get_unreadable_files(batch), label),
                lambda: report_table.add(
                    _merge_into_report(report_table.latest(REPORT_SCHEMA), classified),
                    label,
                ),
            )

    return [
        stream.for_each_batch(
            parse_files(stream.read("listing_files"), keep_extras=True),
            "classified",
            write_batch,
        )
    ]
