"""Conversion of JSON files with arbitrary schemas to tables.

An array of objects yields one row per element and is parsed with Spark's built-in functions. A single object yields one
row, with nested objects flattened to dot-separated column names. Only single objects and input that Spark's parser
rejects are handled in Python. Rows are stored as JSON Lines, so one distributed write can hold any number of schemas.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from shelfwatch.functions import json_values, nested_json
from shelfwatch.functions.json_values import quote_string
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.workspace import materialize

_FILE_COLUMNS = ["file_no", "file_id", "folder", "file_name"]

# Names reserved for metadata in stored rows. A data column with such a name is escaped with an extra underscore.
_RESERVED_NAME_PATTERN = "(?:file_id|row_no|shape_id|version)_*"

_NUMBER_SQL = "IF(kind = 'number', double(text), NULL)"
TEXT_VALUE_SQL = "IF(kind IN ('string', 'boolean'), text, NULL) AS text_value"
NUMBER_VALUE_SQL = (
    f"IF(abs({_NUMBER_SQL}) < double('inf'), {_NUMBER_SQL}, NULL) AS number_value"
)

# The column type inferred from a single cell. Null for JSON nulls and for numbers that overflow a double.
_CELL_TYPE_SQL = """CASE
    WHEN cell.kind IN ('array', 'object') THEN 'json'
    WHEN cell.kind IN ('string', 'boolean') THEN cell.kind
    WHEN try_cast(cell.text AS bigint) IS NOT NULL THEN 'bigint'
    WHEN abs(try_cast(cell.text AS double)) < double('inf') THEN 'double' END"""


def parse_table_rows(files: DataFrame) -> DataFrame:
    """Parse each file into rows of ``cells``, or into a single row with a ``reason`` if it can't be converted.

    A cell has its column ``name``, its JSON type (``kind``) and its ``text``, which is JSON-encoded except for strings.
    For duplicate names, the last value is kept. ``file_no`` distinguishes files with duplicate ids; it is
    nondeterministic, so materialize the result before grouping by it.
    """
    records = json_values.parse_array("body", exact_numbers=True)
    is_object_array = f"forall(records, record -> {json_values.is_object('record')})"
    return (
        files.withColumn("file_no", monotonically_increasing_id())
        .selectExpr(*_FILE_COLUMNS, "body", f"explode(array({records})) AS records")
        .selectExpr(
            *_FILE_COLUMNS,
            f"inline(array(IF({is_object_array}, (records, NULL AS rest), (NULL AS records, body AS rest))))",
        )
        .withColumn(
            "other",
            nested_json.json_to_table(
                expr("IF(records IS NULL, coalesce(rest, ''), NULL)")
            ),
        )
        .selectExpr(
            *_FILE_COLUMNS, "other", "posexplode_outer(records) AS (record_no, record)"
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "other.reason",
            "record_no",
            "record",
            "posexplode_outer(other.rows) AS (row_no, cells)",
        )
        .filter("reason IS NOT NULL OR record_no IS NOT NULL OR row_no IS NOT NULL")
        .selectExpr(
            *_FILE_COLUMNS,
            "reason",
            "coalesce(row_no, record_no) AS row_no",
            f"coalesce(cells, {json_values.object_to_cells('record')}) AS cells",
        )
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per cell, with its JSON type (``kind``) and its value in the column for that type."""
    cells = rows.selectExpr("file_id", "row_no", "inline(cells)")
    return cells.selectExpr(
        "file_id",
        "row_no",
        "name AS column_name",
        "kind",
        TEXT_VALUE_SQL,
        NUMBER_VALUE_SQL,
        "n_children",
    )


def unconvertible_files(rows: DataFrame) -> DataFrame:
    """Return the files that failed conversion, with the ``reason``: 'broken', 'not_a_table' or 'nested_too_deeply'."""
    return rows.filter("reason IS NOT NULL").select(
        "file_id", "folder", "file_name", "reason"
    )


def infer_file_schemas(rows: DataFrame) -> DataFrame:
    """Infer the ``columns`` (``name`` and ``type``) of each file that has rows, in order of first appearance.

    A column is 'bigint', 'double', 'boolean' or 'string' if all its values in the file fit that type, and otherwise
    'json'. Cells are aggregated map-side, so only one row per file and column is shuffled.
    """
    types = ["string", "bigint", "double", "boolean", "json"]
    type_bits = {name: 2**position for position, name in enumerate(types, 1)}
    common_type = f"""CASE WHEN seen <= {type_bits["string"]} THEN 'string'
                           WHEN seen = {type_bits["bigint"]} THEN 'bigint'
                           WHEN seen & ~{type_bits["bigint"]} = {type_bits["double"]} THEN 'double'
                           WHEN seen = {type_bits["boolean"]} THEN 'boolean'
                           ELSE 'json' END"""
    cell_type_bit = (
        f"shiftleft(1, int(array_position(array{tuple(types)}, {_CELL_TYPE_SQL})))"
    )
    column_entry = f"IF(name IS NULL, NULL, struct(first_cell, struct(name, {common_type} AS type) AS declared))"
    return (
        rows.filter("reason IS NULL")
        .selectExpr(
            *_FILE_COLUMNS, "row_no", "posexplode_outer(cells) AS (cell_no, cell)"
        )
        .groupBy(*_FILE_COLUMNS, expr("cell.name AS name"))
        .agg(
            expr(f"coalesce(bit_or({cell_type_bit}), 0) AS seen"),
            expr("min(shiftleft(bigint(row_no), 32) + cell_no) AS first_cell"),
        )
        .groupBy(*_FILE_COLUMNS)
        .agg(expr(f"sort_array(collect_list({column_entry})).declared AS columns"))
    )


def with_shape_ids(file_schemas: DataFrame) -> DataFrame:
    """Add ``shape_id`` to the output of :func:`infer_file_schemas`.

    It is the lowest ``file_id`` among the files with the same column names and types.
    """
    hashed_schemas = materialize(
        file_schemas.selectExpr(
            "*", "unhex(sha2(to_json(sort_array(columns)), 256)) AS shape"
        )
    )
    shape_ids = hashed_schemas.groupBy("shape").agg(expr("min(file_id) AS shape_id"))
    return size_aware_join(
        hashed_schemas, shape_ids, ["shape"], row_id="file_no"
    ).select("shape_id", "columns", *_FILE_COLUMNS)


def serialize_json_lines(
    rows: DataFrame, file_schemas: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Serialize each table row as a JSON ``line``, along with its file's ``passthrough_cols``.

    ``file_schemas`` comes from :func:`infer_file_schemas`. Values in a 'json' column are stored as JSON strings.
    """
    key = quote_string(
        rf"IF(cell.name RLIKE r'\A{_RESERVED_NAME_PATTERN}\z', cell.name || '_', cell.name)"
    )
    cell_json = json_values.cell_to_json("cell")
    value = f"""CASE WHEN {_CELL_TYPE_SQL} IS NULL THEN 'null'
                     WHEN cell.n_children IS NOT NULL OR array_contains(as_json, cell.name) THEN {quote_string(cell_json)}
                     ELSE {cell_json} END"""
    members = (
        f"array_join(transform(cells, cell -> concat(',', {key}, ':', {value})), '')"
    )
    line = f"""concat('{{"file_id":', coalesce(string(file_id), 'null'), ',"row_no":', row_no, {members}, '}}')"""
    json_columns = file_schemas.selectExpr(
        "file_no",
        *passthrough_cols,
        "filter(columns, column -> column.type = 'json').name AS as_json",
    )
    size_estimate = "1 + octet_length(to_json(as_json)) div 64"
    joined = size_aware_join(
        rows, json_columns, ["file_no"], row_id="row_no", entries=size_estimate
    )
    return joined.selectExpr(f"{line} AS line", *passthrough_cols)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse stored JSON lines into ``file_id``, ``row_no`` and ``cells``, a map from column name to text value."""
    names, values = (
        f"filter(items, (item, i) -> i > 3 AND i % 2 = {parity})" for parity in (0, 1)
    )
    unescaped_names = rf"transform({names}, name -> regexp_replace(name, r'\A({_RESERVED_NAME_PATTERN})_\z', '$1'))"
    return lines.selectExpr(
        f"explode(array({json_values.parse_flat_object('line')})) AS items"
    ).selectExpr(
        "bigint(items[1]) AS file_id",
        "int(items[3]) AS row_no",
        f"map_from_arrays({unescaped_names}, {values}) AS cells",
    )


def to_typed_columns(rows: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Expand the ``cells`` from :func:`parse_json_lines` into one typed column per entry in ``column_types``."""
    columns = (
        rows["cells"][name].cast(data_type.replace("json", "string")).alias(name)
        for name, data_type in column_types.items()
    )
    return rows.select("file_id", "row_no", *columns)


def summarize_columns(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Profile rows from :func:`parse_json_lines` per file and column.

    Reports the type, the row and non-null counts, and the numeric sum or total text length. A catalogue column that is
    missing from ``rows`` is still returned, with null statistics.
    """
    # Append a null sentinel entry to every row so that the file's row count is computed in the same pass.
    column_stats = (
        rows.selectExpr(
            "file_id",
            "inline(array_append(map_entries(cells), NULL)) AS (column_name, text)",
        )
        .groupBy("file_id", "column_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(text) AS n_filled"),
            expr(
                r"sum(IF(text RLIKE r'\A[-+.\deE]++\z', try_cast(text AS double), NULL)) AS number_sum"
            ),
            expr("coalesce(sum(length(text)), 0) AS text_length"),
        )
        .withColumn("n_rows", expr("max(n_rows) OVER (PARTITION BY file_id)"))
    )
    catalogue_columns = catalogue.selectExpr(
        "file_id", "shape_id", "inline(columns) AS (column_name, column_type)"
    )
    return catalogue_columns.join(
        column_stats, ["file_id", "column_name"], "left"
    ).selectExpr(
        "* EXCEPT (number_sum, text_length)",
        "IF(column_type IN ('bigint', 'double'), number_sum, NULL) AS number_sum",
        "IF(column_type = 'string', text_length, NULL) AS text_length",
    )
