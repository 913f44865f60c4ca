"""Numeric column expressions that use null as the only missing value and do not raise on division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.names import quoted

# Sentinel for "not applicable" in day offset columns.
DAYS_SENTINEL = 365243


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark orders NaN above all other numbers."""
    return rows.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if data_type == "double"
                else quoted(name)
            )
            for name, data_type in rows.dtypes
        )
    )


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def nullify_days_sentinel(days: Column) -> Column:
    """Replace :data:`DAYS_SENTINEL` with null in a day offset column."""
    return F.when(days != DAYS_SENTINEL, days)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns. Division by zero gives infinity with the numerator's sign, or null for 0/0."""
    return nan_to_null(
        F.when(denominator == 0, numerator * math.inf).otherwise(
            numerator / denominator
        )
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def positive_part(value: Column) -> Column:
    """Clip negative values to 0. Null and NaN also become 0."""
    return F.greatest(F.lit(0.0), nan_to_null(value))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` places by scaling, rounding and rescaling in double precision."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))
