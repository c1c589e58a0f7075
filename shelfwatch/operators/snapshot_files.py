"""Parse JSON snapshot files into listings, determine their load status, and run file-level quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwatch.functions import json_values
from shelfwatch.functions.arrays import let_sql
from shelfwatch.functions.text import digest
from shelfwatch.functions.times import SECOND, parse_file_timestamp, floor_periods
from shelfwatch.operators.skew import salted_join
from shelfwatch.sources.workspace import materialize

# Maps each snapshot folder to its platform. Files are stored directly in the folder or in its 'res' subfolder.
FOLDER_PLATFORMS = {
    "avito": "avito",
    "ozon": "ozon",
    "wildberries": "wildberries",
    "electronics-stores": "citilink",
}

# Files whose names contain one of these markers are outputs of earlier runs.
OUTPUT_FILE_MARKERS = ("labeled", "classified")

# Record schema for each site, as JSON key to data type.
RECORD_SCHEMAS = {
    "avito": {
        "name": "string",
        "price": "bigint",
        "location": "string",
        "metro": "string",
        "img_url": "string",
    },
    "wildberries": {
        "name": "string",
        "price_sell": "bigint",
        "sell": "string",
        "img": "string",
        "rating": "double",
        "rating_count": "string",
    },
    "ozon": {
        "name": "string",
        "price": "bigint",
        "discount": "string",
        "price_discount": "bigint",
        "quantit": "string",
        "img-ref": "string",
        "rating": "double",
    },
    "citilink": {
        "name": "string",
        "price": "bigint",
        "img": "string",
        "rating": "double",
    },
    "dns": {
        "name": "string",
        "img": "string",
        "price": "bigint",
        "old_price": "bigint",
        "rating": "double",
        "reviews_count": "bigint",
        "availability": "string",
    },
}
# Sites share folders, so every record is read with the union of all site schemas.
RECORD_TYPES = {
    key: data_type
    for schema in RECORD_SCHEMAS.values()
    for key, data_type in schema.items()
}
RECORD_COLUMNS = {key: key.replace("-", "_") for key in RECORD_TYPES}

STATUS_LOADED = "loaded"
UNREADABLE_STATUSES = ("corrupt", "not_list", "bad_record", "beyond_limits")

_ALL_OBJECTS_SQL = f"forall(elements, element -> {json_values.is_object('element')})"

_FILE_COLUMNS = ("file_id", "folder", "file_name", "landed_at")

_PLATFORM_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN folder IN ('{folder}', '{folder}/res') THEN '{platform}'"
        for folder, platform in FOLDER_PLATFORMS.items()
    )
)
_SKIP_REASON_SQL = f"""CASE
    WHEN {_PLATFORM_SQL} IS NULL THEN 'other_folder'
    WHEN NOT endswith(file_name, '.json') THEN 'other_suffix'
    WHEN {" OR ".join(f"contains(file_name, '{marker}')" for marker in OUTPUT_FILE_MARKERS)} THEN 'excluded_name' END"""


def _with_elements(
    files: DataFrame, body_column: str = "body", exact_numbers: bool = False
) -> DataFrame:
    """Add an ``elements`` column with the parsed values, if the entire body is a single JSON array."""
    # A generator is evaluated once, whereas a plain column would be re-parsed by every filter that references it.
    return files.selectExpr(
        "*",
        f"explode(array({json_values.parse_array(body_column, exact_numbers)})) AS elements",
    )


def with_status(files: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Add ``n_records`` and ``status`` ('loaded' or the first skip or failure reason). Skipped files aren't parsed."""
    with_skip_reason = files.selectExpr(
        "*", f"{_SKIP_REASON_SQL} AS skipped"
    ).selectExpr("*", "IF(skipped IS NULL, body, NULL) AS text")
    status_sql = f"""CASE WHEN skipped IS NOT NULL THEN skipped
                      WHEN {_ALL_OBJECTS_SQL} THEN '{STATUS_LOADED}'
                      WHEN elements IS NOT NULL THEN 'bad_record'
                      WHEN {json_values.is_json("text")} THEN 'not_list'
                      WHEN {json_values.is_well_formed("text")} THEN 'beyond_limits'
                      ELSE 'corrupt' END"""
    parsed = _with_elements(with_skip_reason, "text", exact_numbers)
    validated = parsed.selectExpr(
        "* EXCEPT (skipped, text)", f"explode(array({status_sql})) AS status"
    )
    return validated.selectExpr(
        "*",
        f"bigint(IF(status = '{STATUS_LOADED}', array_size(elements), 0)) AS n_records",
    )


def _extra_fields_sql() -> str:
    """Build SQL for the members of a record's ``element`` that are not captured by its typed columns."""
    captured_keys = (
        f"IF(record.`{key}` IS NULL OR {column} IS NOT NULL, '{key}', NULL)"
        for key, column in RECORD_COLUMNS.items()
    )
    return let_sql(
        "held",
        f"array_compact(array({', '.join(captured_keys)}))",
        json_values.extract_extra_fields("element", "held"),
    )


def parse_files(
    files: DataFrame, keep_cells: bool = False, keep_extras: bool = False
) -> DataFrame:
    """Parse files into one row per record, with a zero-based ``record_no``, ``platform`` and typed fields.

    A file with no loaded records yields a single row. Records are cast individually, so an invalid value nulls only
    its own field. Only unreadable files retain their ``body``, for the quarantine table.

    ``keep_cells`` adds ``cells``, with all of the record's members, whether or not they are in the schema.
    ``keep_extras`` adds ``extras``, a map from each undeclared or type-mismatched key to its value as a variant.
    It is null if the typed fields capture the entire record.
    """
    fields = ", ".join(
        f"{json_values.cast_value(f'record.`{key}`', data_type)} AS {RECORD_COLUMNS[key]}"
        for key, data_type in RECORD_TYPES.items()
    )
    cells = [f"{json_values.object_to_cells('element')} AS cells"] if keep_cells else []
    extras = [f"{_extra_fields_sql()} AS extras"] if keep_extras else []
    return (
        with_status(files, exact_numbers=keep_cells or keep_extras)
        .selectExpr(
            *_FILE_COLUMNS,
            "status",
            "elements",
            f"{_PLATFORM_SQL} AS platform",
            f"IF(status IN {UNREADABLE_STATUSES}, body, NULL) AS body",
        )
        .selectExpr(
            "* EXCEPT (elements)",
            f"posexplode_outer(IF(status = '{STATUS_LOADED}', elements, NULL)) AS (record_no, element)",
        )
        .selectExpr(
            "*",
            *cells,
            f"{json_values.extract_fields('element', list(RECORD_TYPES))} AS record",
        )
        # The generator stops predicate pushdown from inlining the parsing into every branch of a downstream filter.
        .selectExpr("*", f"inline(array(struct({fields})))")
        .selectExpr("* EXCEPT (element, record)", *extras)
    )


def get_loaded_records(parsed: DataFrame) -> DataFrame:
    """Return the records loaded by :func:`parse_files`, coalescing the site-specific image URLs into ``image``."""
    return parsed.filter("record_no IS NOT NULL").selectExpr(
        "file_id",
        "record_no",
        "landed_at",
        "platform",
        *RECORD_COLUMNS.values(),
        "coalesce(img_url, img, img_ref) AS image",
        *(name for name in ("cells", "extras") if name in parsed.columns),
    )


def get_unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_files` tried and failed to load, with their raw content."""
    return parsed.filter(f"status IN {UNREADABLE_STATUSES}").select(
        *_FILE_COLUMNS, "status", "body"
    )


def extract_snapshot_times(files: DataFrame) -> DataFrame:
    """Return each file's crawl time, parsed from its name, and its landing lag in whole seconds."""
    timestamped = files.withColumn("snapshot_ts", parse_file_timestamp("file_name"))
    lag = floor_periods("(unix_micros(landed_at) - unix_micros(snapshot_ts))", SECOND)
    return timestamped.select("file_id", "snapshot_ts", lag.alias("lag_seconds"))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same content as a file that landed earlier. Only digests are shuffled, not file bodies."""
    file_digests = materialize(
        files.filter("body <> ''").select(
            "file_id", "folder", "landed_at", digest("body").alias("text")
        )
    )
    originals = (
        file_digests.groupBy("text")
        .agg(
            expr("min(struct(landed_at, file_id, folder)) AS original"),
            expr("count(*) AS group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        salted_join(file_digests, originals, ["text"], "file_id")
        .filter("file_id <> original.file_id")
        .selectExpr(
            "file_id",
            "original.file_id AS original_file_id",
            "group_size",
            "folder = original.folder AS same_folder",
        )
    )


def profile_record_keys(files: DataFrame) -> DataFrame:
    """Return record counts, file counts and the first landing time per folder, record key and JSON type."""
    # Each record also emits a null-key entry, so the folder's total record count is computed in the same pass.
    entries = (
        _with_elements(files)
        .selectExpr(
            "folder",
            "file_id",
            "landed_at",
            f"explode(IF({_ALL_OBJECTS_SQL}, elements, NULL)) AS record",
        )
        .selectExpr(
            "folder",
            "file_id",
            "landed_at",
            f"inline(array_append({json_values.object_entries('record')}, NULL))",
        )
    )
    json_type = expr(f"{json_values.json_type_of('value')} AS kind")
    counts_per_file = entries.groupBy(
        "folder", "file_id", "landed_at", expr("key AS json_key"), json_type
    ).count()
    return (
        counts_per_file.groupBy("folder", "json_key", "kind")
        .agg(
            expr("sum(count) AS n_records"),
            expr("count(*) AS n_files"),
            expr("min(landed_at) AS first_landed"),
        )
        .selectExpr(
            "* EXCEPT (first_landed)",
            "n_records / max(IF(json_key IS NULL, n_records, NULL)) OVER (PARTITION BY folder) AS share",
            "first_landed",
        )
        .filter("json_key IS NOT NULL")
    )
