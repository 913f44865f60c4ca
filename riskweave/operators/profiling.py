"""Descriptive statistics of tables and features."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import lookup
from riskweave.functions.names import quoted
from riskweave.functions.numeric import finite_or_null, without_nan
from riskweave.functions.outcomes import FALSE_NEGATIVE_COST
from riskweave.operators.feature_table import FeatureTable
from riskweave.operators.order_statistics import (
    OrderStatistics,
    middle_ranks,
    compute_order_statistics,
)
from riskweave.operators.reshape import pack_columns, union_all
from riskweave.sources.schemas import LABEL, double_columns
from riskweave.sources.tables import create_small_dataframe

_PROFILE_STATISTICS = ("min", "max", "mean", "median")


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count null and NaN values, returning ``n_rows``, ``n_missing`` and ``missing_share`` per ``column_name``."""
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(column)})' for column in df.columns)})"
    )
    counts = without_nan(df).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("filled")
    )
    n_missing = F.col("n_rows") - F.col("n_filled")
    return counts.select(
        "n_rows", F.posexplode("filled").alias("position", "n_filled")
    ).select(
        lookup(df.columns, "position").alias("column_name"),
        "n_rows",
        n_missing.alias("n_missing"),
        F.try_divide(n_missing, "n_rows").alias("missing_share"),
    )


def compute_feature_statistics(
    table: FeatureTable, names: Collection[str], min_values: int = 0
) -> dict[str, OrderStatistics]:
    """Compute the count, min, max, mean and exact median of each named feature's finite values.

    Features with no finite values are omitted. Those with fewer than ``min_values`` are skipped after the first pass.
    """

    def median_ranks(n: Column) -> list[Column]:
        return [F.when(n >= min_values, rank).otherwise(0) for rank in middle_ranks(n)]

    selected = table.only(names)
    feature_stats = compute_order_statistics(
        selected.cells(), F.col("position"), F.col("value"), median_ranks
    )
    return {
        selected.names[position]: stats for position, stats in feature_stats.items()
    }


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, min, max, mean and exact median of the finite values in each table's double columns."""
    columns: list[tuple[str, str]] = []
    unpivoted_dfs = []
    for table_name, df in tables.items():
        numeric_cols = double_columns(df.schema)
        cells = df.select(
            F.posexplode(pack_columns(numeric_cols, "double")).alias(
                "position", "value"
            )
        )
        unpivoted_dfs.append(
            cells.withColumn("position", F.col("position") + len(columns))
        )
        columns += [(table_name, column_name) for column_name in numeric_cols]
    cells = union_all(unpivoted_dfs)
    column_stats = compute_order_statistics(cells, F.col("position"), F.col("value"))
    records = [
        (
            *column,
            column_stats[position].n if position in column_stats else 0,
            *_get_profile_values(column_stats.get(position)),
        )
        for position, column in enumerate(columns)
    ]
    stats_ddl = ", ".join(f"{stat}_value double" for stat in _PROFILE_STATISTICS)
    return create_small_dataframe(
        cells.sparkSession,
        records,
        f"table_name string, column_name string, n bigint, {stats_ddl}",
    )


def profile_by_label(table: FeatureTable) -> DataFrame:
    """Compute each feature's ``min``, ``max``, ``mean`` and exact ``median``, overall and per label.

    Per-label columns are suffixed with the label value.
    """
    cohorts = ("", "0", "1")
    cells = table.cells()
    cohort_cells = cells.withColumn(
        "cohort", F.explode(F.array(F.lit(0), F.col(LABEL) + 1))
    )
    group_stats = compute_order_statistics(
        cohort_cells, F.col("position") * len(cohorts) + F.col("cohort"), F.col("value")
    )
    records = []
    for position, name in enumerate(table.names):
        groups = range(position * len(cohorts), (position + 1) * len(cohorts))
        records.append(
            (
                name,
                *(
                    stat
                    for group in groups
                    for stat in _get_profile_values(group_stats.get(group))
                ),
            )
        )
    stats_ddl = ", ".join(
        f"{stat}{cohort} double" for cohort in cohorts for stat in _PROFILE_STATISTICS
    )
    return create_small_dataframe(
        cells.sparkSession, records, f"feature string, {stats_ddl}"
    )


def approximate_medians(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the count ``n`` and approximate median of each double column's finite values in one pass.

    Each estimate is a value from the column, within ``rank_error * n`` ranks of the true median.
    """
    columns = double_columns(df.schema)
    accuracy = round(2 / rank_error)
    sketches = [
        F.struct(
            F.count(value).alias("n"),
            F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
        )
        for value in (finite_or_null(F.col(column)) for column in columns)
    ]
    summary = df.agg(F.array(*sketches).alias("sketches"))
    per_column = summary.select(F.posexplode("sketches").alias("position", "sketch"))
    return per_column.select(
        lookup(columns, "position").alias("column_name"), "sketch.*"
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute each label's row count and share, and the business cost of predicting that no applicant defaults."""
    counts = df.agg(
        F.count("*").alias("total"), F.count_if(F.col(LABEL) == 1).alias("defaults")
    )
    total = F.col("total")
    defaults = F.col("defaults")
    per_label = counts.select(
        "*", F.posexplode(F.array(total - defaults, defaults)).alias(LABEL, "n")
    ).where("n > 0")
    cost = FALSE_NEGATIVE_COST * defaults / total
    return per_label.select(
        LABEL,
        "n",
        "total",
        (F.col("n") / total).alias("share"),
        cost.alias("approve_all_cost"),
    )


def _get_profile_values(stats: OrderStatistics | None) -> tuple[float | None, ...]:
    if stats is None:
        return (None,) * len(_PROFILE_STATISTICS)
    return stats.minimum, stats.maximum, stats.mean, stats.median
