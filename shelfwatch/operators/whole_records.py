"""Serialize classified records to JSON, preserving all source fields, including those not in the schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from shelfwatch.functions import json_values, nested_json
from shelfwatch.functions.json_values import quote_string
from shelfwatch.functions.text import digest
from shelfwatch.operators.json_tables import NUMBER_VALUE_SQL, TEXT_VALUE_SQL
from shelfwatch.operators.skew import salted_join

# Keys that classification adds to a record, overwriting any existing values.
ADDED_KEYS = ("platform", "predicted_segment", "confidence")


def with_record_json(classified: DataFrame) -> DataFrame:
    """Replace ``cells`` with ``record``, a single-line JSON object of the source members plus ``ADDED_KEYS``.

    Member order, number formatting and nested values are preserved. Only whitespace between values and escapes that
    are unnecessary in UTF-8 are dropped. For duplicate keys, the last value wins.
    """
    source_cells_sql = f"filter(cells, cell -> cell.name NOT IN {ADDED_KEYS})"
    members_sql = f"transform({source_cells_sql}, cell -> concat({quote_string('cell.name')}, ':', {json_values.cell_to_json('cell')}, ','))"
    added_members_sql = f"substring(to_json(struct({', '.join(ADDED_KEYS)})), 2)"
    return classified.selectExpr(
        "* EXCEPT (cells)",
        f"concat('{{', array_join({members_sql}, ''), {added_members_sql}) AS record",
    )


def attach_record_ids(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Attach ``file_id`` and ``record_no`` from the same run's classified table to each exported ``record``.

    Exported lines contain only the record itself, so its digest is used as the join key.
    """
    record_ids = classified.select(
        "file_id", "record_no", digest("record").alias("digest")
    )
    distinct_records = lines.groupBy(digest("record").alias("digest")).agg(
        expr("min(record) AS record")
    )
    hashed_ids = record_ids.withColumn("place", xxhash64("file_id", "record_no"))
    return salted_join(hashed_ids, distinct_records, ["digest"], "place").select(
        "file_id", "record_no", "record"
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten ``record`` to one row per scalar, null or empty container, with its JSON Pointer as ``leaf_path``."""
    cells_sql = json_values.object_to_cells(
        json_values.parse_array("concat('[', record, ']')", exact_numbers=True) + "[0]"
    )
    return (
        records.selectExpr("* EXCEPT (record)", f"inline_outer({cells_sql})")
        .withColumn(
            "leaves", nested_json.extract_leaves(expr("IF(n_children > 0, text, NULL)"))
        )
        .selectExpr("* EXCEPT (leaves, n_children)", "explode_outer(leaves) AS leaf")
        .selectExpr(
            "* EXCEPT (name, kind, text, leaf)",
            "concat('/', replace(replace(name, '~', '~0'), '/', '~1'), coalesce(leaf.name, '')) AS leaf_path",
            "coalesce(leaf.kind, kind) AS kind",
            "IF(leaf IS NULL, text, leaf.text) AS text",
        )
        .selectExpr("* EXCEPT (text)", TEXT_VALUE_SQL, NUMBER_VALUE_SQL)
    )
