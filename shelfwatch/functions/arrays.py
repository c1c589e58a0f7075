"""Array expressions that Spark's built-in functions don't provide."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), body)[0]


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of :func:`let`, binding ``value`` to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def long_array_sql(values: Sequence[int]) -> str:
    """Build SQL for a constant ``array<bigint>`` that is a single plan node regardless of its length."""
    return f"from_json('{json.dumps(list(values))}', 'array<bigint>')"


def count_at_most_sql(sorted_array: str, value: str) -> str:
    """Build SQL that counts the elements ``<= value`` in an ascending array, using binary search."""
    next_count = "counted + shiftleft(1, power)"
    return f"""aggregate(
        sequence(int(log2(size({sorted_array}) + 1.5D)), 0), 0,
        (counted, power) -> IF(get({sorted_array}, {next_count} - 1) <= {value}, {next_count}, counted))"""
