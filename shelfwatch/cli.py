"""Run shelfwatch's jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from shelfwatch.config.rules import SegmentRules, default_rules, load_rules
from shelfwatch.config.selectors import Selector, default_selectors, load_selectors
from shelfwatch.ml.segment_model import SegmentModel, TooFewExamples
from shelfwatch.operators import assortments
from shelfwatch.operators.job_board import flatten_areas
from shelfwatch.operators.salaries import compute_mean_salaries
from shelfwatch.operators.segments import compute_segment_shares
from shelfwatch.operators.sites import MARKETPLACES, PROCUREMENT_SITE
from shelfwatch.plans import (
    assortment_store,
    classification,
    crawl_report,
    exports,
    offer_store,
    site_snapshots,
    vacancies,
)
from shelfwatch.queries import get_query_registry
from shelfwatch.session import build_session
from shelfwatch.sources import folders
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import SCHEMAS, repartition_small_scan
from shelfwatch.sql import run_statement
from shelfwatch.streaming import crawler_files, landing, refetches, silences
from shelfwatch.streaming import files as file_streams
from shelfwatch.streaming import listings as listing_streams
from shelfwatch.streaming import pages as page_streams
from shelfwatch.streaming import vacancies as vacancy_streams

log = logging.getLogger(__name__)

ROWS_TO_SHOW = 50
FILE_SETTLE_SECONDS = 5


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed options, with readers for the inputs given on the command line."""

    spark: SparkSession
    options: argparse.Namespace

    def table(self, name: str, path: str) -> DataFrame:
        return repartition_small_scan(
            self.spark.read.schema(SCHEMAS[name]).parquet(path)
        )

    def rules(self) -> SegmentRules:
        return (
            load_rules(self.spark, self.options.settings)
            if self.options.settings
            else default_rules()
        )

    def selectors(self) -> list[Selector]:
        return (
            load_selectors(self.spark, self.options.settings)
            if self.options.settings
            else default_selectors()
        )

    def pages(self, site: str) -> DataFrame:
        if self.options.html:
            return folders.read_saved_pages(self.spark, self.options.html, site)
        return self.table("crawl_pages", self.options.pages)

    def files(self) -> DataFrame:
        if self.options.folders:
            return folders.read_snapshot_files(self.spark, self.options.folders)
        return self.table("listing_files", self.options.files)

    def vacancies(self) -> DataFrame:
        if self.options.exports:
            documents = folders.read_vacancy_exports(self.spark, self.options.exports)
        else:
            documents = self.table("vacancies", self.options.vacancies)
        collection = self.options.collection
        return (
            documents
            if collection is None
            else documents.filter(col("collection_name") == collection)
        )

    def model(self) -> SegmentModel | None:
        model = (
            SegmentModel.load(self.spark, self.options.model)
            if self.options.model
            else None
        )
        if model is None:
            log.warning("There is no saved model, so the rules answer.")
        return model


def _show(result: DataFrame) -> None:
    result.show(ROWS_TO_SHOW, truncate=60)


def site(run: Run) -> None:
    """Turn one marketplace's pages into a listing snapshot with tables and reports."""
    site_name = run.options.site
    has_urls = not run.options.html
    site_snapshots.snapshot_site(
        run.pages(site_name),
        site_name,
        run.selectors(),
        run.options.output,
        check_url=has_urls,
    )


def procurement(run: Run) -> None:
    """Collect notice numbers from procurement register pages."""
    _show(
        site_snapshots.collect_registry_numbers(
            run.pages(PROCUREMENT_SITE), run.selectors(), run.options.output
        )
    )


def report_crawl(run: Run) -> None:
    """Check, extract and classify the pages of all sites, and report segment shares."""
    pages = run.table("crawl_pages", run.options.pages)
    _show(
        crawl_report.write_crawl_report(
            pages, run.selectors(), run.rules(), run.options.output
        )
    )


def load(run: Run) -> None:
    """Load snapshot files into one table of listings."""
    classification.load_files(run.files(), run.options.output)


def classify(run: Run) -> None:
    """Assign a price segment to each listing, using the rules or a saved model."""
    model = run.model() if run.options.mode == "model" else None
    use_sale_price = not run.options.ignore_sale_price
    if run.options.listings:
        job = classification.classify_listings
        input_df = run.table("listings", run.options.listings)
        order_by = ["listing_id"]
    else:
        job = classification.classify_files
        input_df = run.files()
        order_by = classification.RECORD_KEY
    _show(
        compute_segment_shares(
            job(input_df, run.rules(), run.options.output, model, use_sale_price),
            order_by,
        )
    )


def auto_label(run: Run) -> None:
    """Write a labelled set of the listings that the rules classify with confidence."""
    classification.auto_label(
        run.files(), run.rules(), run.options.output, not run.options.ignore_sale_price
    )


def merge_labels(run: Run) -> None:
    """Add rule-labelled listings to a training set, optionally seeded from a table of stored labels."""
    if run.options.stored:
        classification.seed_training_set(
            run.table("labeled_listings", run.options.stored), run.options.output
        )
    classification.extend_training_set(run.files(), run.rules(), run.options.output)


def train(run: Run) -> None:
    """Train the segment model, report its held-out accuracy and save it."""
    labeled, keys = classification.read_examples(run.spark, run.options.labeled)
    classification.train_and_save(labeled, run.rules(), run.options.output, keys)


def bootstrap(run: Run) -> None:
    """Label snapshot files by the rules, train on the labels, and classify everything with the model."""
    classification.bootstrap(
        run.files(), run.rules(), run.options.output, run.options.name
    )


def validate(run: Run) -> None:
    """Validate listings and quarantine the invalid ones."""
    validated = exports.split_valid_and_quarantine(
        run.table("listings", run.options.listings), run.options.output
    )
    _show(validated.groupBy("faults").count())


def archive(run: Run) -> None:
    """Archive listings as JSON by platform and crawl day."""
    exports.archive_listings(
        run.table("listings", run.options.listings), run.options.output
    )


def json_to_table(run: Run) -> None:
    """Convert JSON files of any shape to one wide table."""
    exports.convert_json_files(run.files(), run.options.output)


def json_to_shapes(run: Run) -> None:
    """Convert JSON files to one typed table per set of columns."""
    exports.write_shape_tables(run.files(), run.options.output)


def merge_offers(run: Run) -> None:
    """Upsert a batch of listings into the table of current offers."""
    offer_store.upsert_offers(
        run.table("listings", run.options.listings),
        run.options.name,
        run.rules(),
        run.options.output,
    )


def merge_assortments(run: Run) -> None:
    """Merge a batch of listings into the stored weekly product sketches, and show the latest weeks' turnover."""
    assortment_store.upsert_assortment_sketches(
        run.table("listings", run.options.listings),
        run.options.output,
        run.options.name,
    )
    sketches = assortment_store.read_assortment_sketches(run.spark, run.options.output)
    _show(
        assortments.estimate_assortment_turnover(sketches).orderBy(
            desc("week_start"), "platform"
        )
    )


def compare_assortments(run: Run) -> None:
    """Estimate the shared and exclusive products of two selections of platforms and weeks, from stored sketches."""
    sketches = assortment_store.read_assortment_sketches(
        run.spark, run.options.sketches
    )
    _write_or_show(
        run, assortments.compare_assortments(sketches, *map(expr, run.options.choice))
    )


def collect_vacancies(run: Run) -> None:
    """Combine job-board responses into one list of vacancies per search."""
    vacancies.collect_searches(
        run.table("vacancy_pages", run.options.responses), run.options.output
    )


def merge_vacancies(run: Run) -> None:
    """Upsert job-board responses into the vacancy store, optionally seeded from stored collections."""
    if run.options.vacancies:
        vacancies.seed_store(
            run.table("vacancies", run.options.vacancies), run.options.output
        )
    vacancies.upsert_vacancy_pages(
        run.table("vacancy_pages", run.options.responses), run.options.output
    )


def areas(run: Run) -> None:
    """Flatten a job board's tree of areas."""
    Table(run.spark, run.options.output).add(
        flatten_areas(folders.read_area_export(run.spark, run.options.tree))
    )


def salary_mean(run: Run) -> None:
    """Show the mean salary of one vacancy collection or of all."""
    _show(compute_mean_salaries(run.vacancies()).orderBy("collection_name"))


def salary_bands(run: Run) -> None:
    """Write the salary bands of one vacancy collection or of all."""
    vacancies.write_salary_bands(run.vacancies(), run.options.output)


STREAM_JOBS: dict[str, Callable[[Run], landing.Job]] = {
    "extract-pages": lambda run: partial(
        page_streams.start_extraction, selectors=run.selectors(), rules=run.rules()
    ),
    "crawl-health": lambda run: page_streams.start_health_watch,
    "refetches": lambda run: refetches.start_refetch_watch,
    "silences": lambda run: silences.start_silence_watch,
    "classify-files": lambda run: partial(
        file_streams.start_classification, rules=run.rules()
    ),
    "segment-windows": lambda run: partial(
        listing_streams.start_segment_windows, rules=run.rules()
    ),
    "first-arrivals": lambda run: listing_streams.start_first_arrivals,
    "price-drops": lambda run: listing_streams.start_price_drop_alerts,
    "score": lambda run: partial(
        listing_streams.start_scoring, model=run.model(), rules=run.rules()
    ),
    "salary-bands": lambda run: vacancy_streams.start_band_counts,
}


def _create_stream(run: Run, input_dir: str) -> landing.Stream:
    interval = None if run.options.once else run.options.every
    return landing.Stream(
        run.spark, input_dir, run.options.output, interval, run.options.batch_bytes
    )


def stream(run: Run) -> None:
    """Run a streaming job on a landing folder, every minute or once over the available data."""
    job = STREAM_JOBS[run.options.job](run)
    config = _create_stream(run, run.options.landing)
    if run.options.until:
        landing.run_job(job, replace(config, interval=None))
        config.advance_clock(run.options.until)
    landing.run_job(job, config)


def watch(run: Run) -> None:
    """Classify the .html and .json files that crawlers save, every minute or once over the existing files."""
    first_root, *extra_roots = run.options.folders
    default_settle_seconds = 0 if run.options.once else FILE_SETTLE_SECONDS
    settle_seconds = (
        default_settle_seconds if run.options.settle is None else run.options.settle
    )
    job = partial(
        crawler_files.start_crawler_watch,
        selectors=run.selectors(),
        rules=run.rules(),
        more_roots=extra_roots,
    )
    landing.run_job(
        partial(job, settle_seconds=settle_seconds), _create_stream(run, first_root)
    )


def _write_or_show(run: Run, result: DataFrame) -> None:
    if run.options.output:
        log.info(
            "Wrote %s.",
            Table(run.spark, run.options.output, run.options.format).add(result),
        )
    else:
        _show(result)


def query(run: Run) -> None:
    """Run a named query on a folder of tables, and show or write its result."""
    _write_or_show(
        run, get_query_registry()[run.options.query](run.spark, run.options.tables)
    )


def sql(run: Run) -> None:
    """Run Spark SQL, with the library's functions, on a folder of tables."""
    _write_or_show(
        run,
        run_statement(
            run.spark, run.options.tables, run.rules(), run.options.statement
        ),
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


OPTIONS = {
    "site": {"choices": MARKETPLACES},
    "job": {"choices": list(STREAM_JOBS)},
    "query": {
        "choices": list(get_query_registry()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "SQL in which each input table is a view"},
    "choice": {"nargs": 2, "help": "SQL condition on platform and week_start"},
    "--pages": {"help": "Parquet table of fetched pages"},
    "--html": {"help": "a saved .html file, or a folder of them"},
    "--files": {"help": "Parquet table of snapshot files"},
    "--folders": {
        "nargs": "+",
        "metavar": "ROOT",
        "help": "folders with the platforms' folders of saved files inside",
    },
    "--listings": {"help": "Parquet table of listings"},
    "--labeled": {
        "help": "labelled listings: a Parquet table, a .json array, or what auto-label or merge-labels wrote"
    },
    "--stored": {"help": "Parquet table of labelled listings"},
    "--sketches": {"help": "folder that merge-assortments writes to"},
    "--responses": {"help": "Parquet table of job-board responses"},
    "--vacancies": {"help": "Parquet table of vacancy collections"},
    "--exports": {"help": "vacancy collections as JSON lines, one file each"},
    "--tree": {"help": "JSON array of countries with their regions and towns"},
    "--tables": {"help": "folder with a <table>.parquet for each input table"},
    "--landing": {"help": "folder into which deliveries arrive as Parquet files"},
    "--output": {"help": "folder to write to"},
    "--settings": {
        "help": "folder with tables of rules and selectors to use in place of the built-in ones"
    },
    "--mode": {"choices": ["rules", "model"], "default": "rules"},
    "--model": {"help": "folder of a saved model"},
    "--ignore-sale-price": {
        "action": "store_true",
        "help": "treat listings that have only a sale price as unpriced",
    },
    "--name": {
        "help": "name of this run or load; what is already written under it isn't written again"
    },
    "--collection": {"help": "use only this collection"},
    "--every": {
        "default": "1 minute",
        "help": "time between batches (default: %(default)s)",
    },
    "--batch-bytes": {
        "type": int,
        "default": landing.BATCH_BYTES,
        "help": "most input per batch (default: 32 GiB)",
    },
    "--once": {"action": "store_true", "help": "process what has landed, then stop"},
    "--settle": {
        "type": int,
        "help": f"seconds a file must lie unchanged (default: {FILE_SETTLE_SECONDS}, 0 with --once)",
    },
    "--until": {
        "type": _instant,
        "help": "ISO time, by default in UTC, up to which everything has landed",
    },
    "--format": {"choices": ["parquet", "json", "csv"], "default": "parquet"},
}

# Each command's arguments in usage syntax: [optional] and mutually|exclusive.
COMMANDS = {
    site: "site --pages|--html --output [--settings]",
    procurement: "--pages|--html --output [--settings]",
    report_crawl: "--pages --output [--settings]",
    load: "--files|--folders --output",
    classify: "--files|--folders|--listings --output [--mode] [--model] [--ignore-sale-price] [--settings]",
    auto_label: "--files|--folders --output [--ignore-sale-price] [--settings]",
    merge_labels: "--files|--folders --output [--stored] [--settings]",
    train: "--labeled --output [--settings]",
    bootstrap: "--files|--folders --output --name [--settings]",
    validate: "--listings --output",
    archive: "--listings --output",
    json_to_table: "--files|--folders --output",
    json_to_shapes: "--files|--folders --output",
    merge_offers: "--listings --name --output [--settings]",
    merge_assortments: "--listings --output [--name]",
    compare_assortments: "choice --sketches [--output] [--format]",
    collect_vacancies: "--responses --output",
    merge_vacancies: "--responses --output [--vacancies]",
    areas: "--tree --output",
    salary_mean: "--vacancies|--exports [--collection]",
    salary_bands: "--vacancies|--exports --output [--collection]",
    stream: "job --landing --output [--every] [--once] [--until] [--batch-bytes] [--model] [--settings]",
    watch: "--folders --output [--every] [--once] [--settle] [--batch-bytes] [--settings]",
    query: "query --tables [--output] [--format]",
    sql: "statement --tables [--output] [--format] [--settings]",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, usage in COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        for token in usage.split():
            if "|" in token:
                group = subparser.add_mutually_exclusive_group(required=True)
                for name in token.split("|"):
                    group.add_argument(name, **OPTIONS[name])
            elif token.startswith("--"):
                subparser.add_argument(token, required=True, **OPTIONS[token])
            else:
                subparser.add_argument(token.strip("[]"), **OPTIONS[token.strip("[]")])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    try:
        options.action(Run(SparkSession.getActiveSession() or build_session(), options))
    except (TooFewExamples, folders.UnreadableFile) as error:
        log.error("%s Nothing was saved.", error)
        return 1
    return 0
