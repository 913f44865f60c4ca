"""Fixed-size quantile sketches of arbitrarily large distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str, max_error: float
) -> DataFrame:
    """Summarize each group as evenly spaced quantiles, each with a ``share`` weight and the group's exact count ``n``.

    For any input, the resulting CDF is within ``max_error`` of the true CDF. Quantile spacing accounts for half
    of that error budget, and the mergeable sketch behind ``percentile_approx`` for a quarter.
    """
    n_points = math.ceil(1 / max_error)
    probabilities = array_literal(
        [(i + 0.5) / n_points for i in range(n_points)], "double"
    )
    quantiles = F.percentile_approx(value_col, probabilities, 4 * n_points)
    sketches = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"), quantiles.alias("quantiles")
    )
    return sketches.select(
        *group_cols,
        "n",
        F.explode("quantiles").alias(value_col),
        F.lit(1 / n_points).alias("share"),
    )
