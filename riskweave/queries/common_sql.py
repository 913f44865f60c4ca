"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskweave.sources.schemas import APPLICATION_SCHEMA, double_columns, string_columns

FORM_NUMERIC_COLUMNS = double_columns(APPLICATION_SCHEMA)
FORM_STRING_COLUMNS = string_columns(APPLICATION_SCHEMA)

IS_ELIGIBLE = "code_gender IS DISTINCT FROM 'XNA'"


def string_list_literal(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def cells(
    source: str, id_columns: str, columns: Iterable[str] | Mapping[str, str]
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``id_columns``, the column ``name`` and its value ``x``."""
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    return f"""(
        SELECT {id_columns}, unnest({string_list_literal(expressions)}) AS name, unnest([{", ".join(expressions.values())}]) AS x
        FROM {source}
    )"""


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    return nan_to_null(
        f"CASE WHEN {denominator} = 0 THEN {numerator} * 'inf'::DOUBLE ELSE {numerator} / {denominator} END"
    )


def divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def status(prediction: str) -> str:
    return (
        f"coalesce(['tn', 'fp', 'fn', 'tp'][1 + 2 * target + ({prediction})::INT], '')"
    )


def confusion_counts_sql(probability: str) -> str:
    """Build the aggregate expressions for a group's four confusion matrix counts at its ``threshold_pct``."""
    outcome = status(f"{probability} > threshold_pct / 100")
    return ", ".join(
        f"count(*) FILTER ({outcome} = '{name}') AS {name}"
        for name in ("tn", "fp", "fn", "tp")
    )


COST = f"{divide_or_zero('10 * fn + fp', 'tn + fp + fn + tp')} AS cost"
RECALL = f"{divide_or_zero('tp', 'tp + fn')} AS recall"
PRECISION = f"{divide_or_zero('tp', 'tp + fp')} AS precision"
ACCURACY = f"{divide_or_zero('tp + tn', 'tn + fp + fn + tp')} AS accuracy"
SWEEP_THRESHOLDS = "(SELECT unnest(range(35, 61))::INT AS threshold_pct)"
