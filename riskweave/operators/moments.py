"""Mergeable per-key statistics that support incremental updates without rescanning historical rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.names import quoted
from riskweave.functions.numeric import nan_to_null, without_nan
from riskweave.operators.feature_table import FEATURES, FeatureTable

STATISTICS = ("min", "max", "mean", "sum", "var")

# ``spread`` is the sum of squared deviations from the mean (M2), which allows numerically stable merging.
_MOMENTS_TEMPLATE = (
    "named_struct('n', count({0}), 'low', min({0}), 'high', max({0}), 'total', coalesce(sum({0}), 0D),"
    " 'spread', coalesce(var_pop({0}) * count({0}), 0D))"
)


def compute_moments(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and an array of per-column ``moments`` for each key. Moments ignore null and NaN values."""
    moments_expr = F.expr(
        f"array({', '.join(_MOMENTS_TEMPLATE.format(quoted(column)) for column in columns)})"
    )
    return (
        without_nan(df)
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"), moments_expr.alias("moments"))
    )


def merge_moments(new_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Merge new and stored moments for the keys in ``new_df`` (Chan, Golub and LeVeque, 1979)."""
    previous_df = stored_df.select(
        key, F.col("n_rows").alias("earlier_rows"), F.col("moments").alias("earlier")
    )
    merged_moments = F.coalesce(
        F.zip_with("moments", "earlier", _merge_moment_structs), "moments"
    )
    n_rows = F.col("n_rows") + F.coalesce("earlier_rows", F.lit(0))
    return new_df.join(previous_df.hint("merge"), key, "left").select(
        key, n_rows.alias("n_rows"), merged_moments.alias("moments")
    )


def moments_to_features(
    moments_df: DataFrame, key: str, columns: Sequence[str], prefix: str
) -> FeatureTable:
    """Convert moments to features named ``{prefix}{column}_{statistic}`` and ``{prefix}count``."""

    def compute_statistics(moments: Column) -> Column:
        variance = F.when(moments.n > 1, moments.spread / (moments.n - 1))
        return F.array(
            moments.low,
            moments.high,
            *map(
                nan_to_null,
                (F.try_divide(moments.total, moments.n), moments.total, variance),
            ),
        )

    values = F.concat(
        F.flatten(F.transform("moments", compute_statistics)),
        F.array(F.col("n_rows").cast("double")),
    )
    names = [
        f"{prefix}{column}_{statistic}"
        for column in columns
        for statistic in STATISTICS
    ]
    return FeatureTable(
        moments_df.select(key, values.alias(FEATURES)), (*names, f"{prefix}count")
    )


def _merge_moment_structs(a: Column, b: Column) -> Column:
    mean_delta = b.total / b.n - a.total / a.n
    m2_correction = F.when(
        (a.n > 0) & (b.n > 0), mean_delta * mean_delta * a.n * b.n / (a.n + b.n)
    ).otherwise(0.0)
    return F.struct(
        (a.n + b.n).alias("n"),
        F.least(a.low, b.low).alias("low"),
        F.greatest(a.high, b.high).alias("high"),
        (a.total + b.total).alias("total"),
        (a.spread + b.spread + m2_correction).alias("spread"),
    )
