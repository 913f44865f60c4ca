"""Array expressions and helpers for embedding fitted values in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array as a single literal in the query plan; ``lit`` would add one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def double_array_sql(elements: Iterable[str]) -> str:
    """Build SQL for an array of doubles. A SQL string sends hundreds of elements to Spark in one call."""
    return f"CAST(array({', '.join(elements)}) AS array<double>)"


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def lookup(values: Iterable, index_column: str, element_type: str = "string") -> Column:
    """Return the element of ``values`` at the zero-based index in ``index_column``."""
    return F.get(array_literal(values, element_type), F.col(index_column))
