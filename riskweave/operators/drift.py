"""Column-level data drift detection between a baseline and a current DataFrame.

Both inputs are reduced to value counts per column, and every statistic is aggregated from those counts.
Null, NaN and infinite values are excluded, and columns with no valid values in either input are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arrays import lookup
from riskweave.functions.names import quoted
from riskweave.functions.numeric import is_finite, safe_divide
from riskweave.functions.tails import (
    chi_square_sf,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from riskweave.operators.reshape import pack_columns, union_tagged
from riskweave.operators.running_totals import with_running_totals
from riskweave.operators.sketches import build_quantile_sketch
from riskweave.runtime import checkpoint
from riskweave.sources.schemas import double_columns, string_columns

# A numeric column with more distinct values than this is treated as continuous.
MAX_DISCRETE_VALUES = 5
# Above this baseline sample size, significance tests would flag trivial changes, so distance metrics are used.
MAX_SMALL_BASELINE_ROWS = 1000
DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05
# Lower bound on the baseline standard deviation used to normalise Wasserstein distances.
MIN_STDDEV = 0.001
# Minimum fraction of drifted columns required to flag dataset drift.
DATASET_DRIFT_THRESHOLD = 0.5

_SAMPLE_SIZE_COLUMNS = ("column_name", "n_baseline", "n_current")
_IS_CONTINUOUS = f"is_numeric AND n_values > {MAX_DISCRETE_VALUES}"


def wasserstein(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the raw and normalised Wasserstein distance (area between the CDFs) for each continuous column."""
    stats_df = _continuous_statistics(baseline, current)
    distances_df = stats_df.select(
        *_SAMPLE_SIZE_COLUMNS, "distance", _wasserstein_score().alias("score")
    )
    return with_distance_drift_flag(distances_df)


def kolmogorov_smirnov(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic and asymptotic p-value for each continuous column."""
    stats_df = _continuous_statistics(baseline, current)
    result_cols = [F.col("ks").alias("statistic"), _ks_p_value().alias("p_value")]
    return _with_p_value_drift_flag(
        stats_df.select(*_SAMPLE_SIZE_COLUMNS, *result_cols)
    )


def jensen_shannon(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the Jensen-Shannon distance for each discrete column, using natural logarithms."""
    stats_df = _discrete_statistics(baseline, current)
    return with_distance_drift_flag(
        stats_df.select(*_SAMPLE_SIZE_COLUMNS, F.col("jensen_shannon").alias("score"))
    )


def chi_square(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Run a chi-square goodness-of-fit test against the baseline for discrete columns with over two distinct values."""
    stats_df = _discrete_statistics(baseline, current).where("n_values > 2")
    result_cols = [
        _degrees_of_freedom().alias("dof"),
        F.col("chi_square").alias("statistic"),
        _chi_square_p_value().alias("p_value"),
    ]
    return _with_p_value_drift_flag(
        stats_df.select(*_SAMPLE_SIZE_COLUMNS, *result_cols)
    )


def z_test(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Run a pooled two-proportion z-test for each column with at most two distinct values."""
    stats_df = _discrete_statistics(baseline, current).where("n_values <= 2")
    return _with_p_value_drift_flag(
        stats_df.select(*_SAMPLE_SIZE_COLUMNS, "abs_z", _z_p_value().alias("p_value"))
    )


def build_drift_report(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Select a drift test for each column and report its ``test_name``, ``score``, ``threshold`` and ``drifted`` flag."""
    counts_df = _with_cumulative_counts(
        _value_counts(baseline, current, with_texts=True)
    )
    stats_df = _aggregate_by_column(
        counts_df, *_continuous_aggregates(), *_discrete_aggregates()
    )
    is_large = F.col("n_baseline") > MAX_SMALL_BASELINE_ROWS
    is_continuous = F.expr(_IS_CONTINUOUS)

    def make_result(test_name: str, score: Column) -> Column:
        return F.struct(F.lit(test_name).alias("test_name"), score.alias("score"))

    selected_test = (
        F.when(
            is_large & is_continuous, make_result("wasserstein", _wasserstein_score())
        )
        .when(is_large, make_result("jensen_shannon", F.col("jensen_shannon")))
        .when(is_continuous, make_result("ks", _ks_p_value()))
        .when(F.col("n_values") > 2, make_result("chi_square", _chi_square_p_value()))
        .otherwise(make_result("z_test", _z_p_value()))
    )
    score = F.col("score")
    return stats_df.select(
        *_SAMPLE_SIZE_COLUMNS, F.inline(F.array(selected_test))
    ).withColumns(
        {
            "threshold": F.when(is_large, DISTANCE_THRESHOLD).otherwise(
                SIGNIFICANCE_LEVEL
            ),
            "drifted": F.when(is_large, score >= DISTANCE_THRESHOLD).otherwise(
                score < SIGNIFICANCE_LEVEL
            ),
        }
    )


def summarise_drift(column_report: DataFrame) -> DataFrame:
    """Return a single row with the tested and drifted column counts and a dataset-level drift flag."""
    counts_df = column_report.agg(
        F.count("*").alias("n_columns"), F.count_if("drifted").alias("n_drifted")
    )
    drifted_share = safe_divide(F.col("n_drifted"), F.col("n_columns"))
    return counts_df.withColumns(
        {
            "drifted_share": drifted_share,
            "dataset_drifted": drifted_share >= DATASET_DRIFT_THRESHOLD,
        }
    )


def approximate_kolmogorov_smirnov(
    baseline: DataFrame, current: DataFrame, error: float = 0.005
) -> DataFrame:
    """Estimate each double column's Kolmogorov-Smirnov ``statistic`` within ``error``, shuffling only sketches."""
    columns = _common_columns(
        double_columns(baseline.schema), double_columns(current.schema)
    )
    baseline, current = (df.select(*map(quoted, columns)) for df in (baseline, current))
    return approximate_kolmogorov_smirnov_tagged(
        union_tagged({False: baseline, True: current}, "is_current"), error
    )


def approximate_kolmogorov_smirnov_tagged(
    df: DataFrame, error: float = 0.005
) -> DataFrame:
    """Like :func:`approximate_kolmogorov_smirnov`, but for a single DataFrame tagged with an ``is_current`` column."""
    columns = double_columns(df.schema)
    long_df = df.select(
        "is_current",
        F.posexplode(pack_columns(columns, "double")).alias("position", "value"),
    )
    long_df = long_df.where(is_finite(F.col("value")))
    sketch_df = build_quantile_sketch(
        long_df, ["position", "is_current"], "value", error / 2
    )
    signed_share = F.when(F.col("is_current"), F.col("share")).otherwise(
        -F.col("share")
    )
    cdf_diff_df = sketch_df.withColumn(
        "gap", F.sum(signed_share).over(Window.partitionBy("position").orderBy("value"))
    )
    stats_df = cdf_diff_df.groupBy("position").agg(
        F.max(F.when(~F.col("is_current"), F.col("n"))).alias("n_baseline"),
        F.max(F.when(F.col("is_current"), F.col("n"))).alias("n_current"),
        F.least(F.max(F.abs("gap")), F.lit(1.0)).alias("statistic"),
    )
    result_df = stats_df.dropna().withColumn("column_name", lookup(columns, "position"))
    return result_df.select(*_SAMPLE_SIZE_COLUMNS, "statistic")


def jensen_shannon_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a value with probabilities ``p`` and ``q``."""
    kl_terms = [
        F.when(prob > 0, prob * F.log(2 * prob / (p + q))).otherwise(0.0)
        for prob in (p, q)
    ]
    return (kl_terms[0] + kl_terms[1]) / 2


def jensen_shannon_distance(divergence: Column) -> Column:
    """Convert the divergence to a distance, clamping at 0 because rounding can make it slightly negative."""
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def with_distance_drift_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("drifted", F.col("score") >= DISTANCE_THRESHOLD)


def _with_p_value_drift_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("drifted", F.col("p_value") < SIGNIFICANCE_LEVEL)


def _common_columns(columns: Sequence[str], other_columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column in other_columns]


def _unpivot_and_union(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    unpivot_expr = F.posexplode(pack_columns(columns, value_type)).alias(
        "position", "value"
    )
    return union_tagged(
        {False: baseline.select(unpivot_expr), True: current.select(unpivot_expr)},
        "is_current",
    )


def _value_counts(
    baseline: DataFrame, current: DataFrame, with_texts: bool
) -> DataFrame:
    """Count ``baseline`` and ``current`` rows per ``column_name`` and value; ``number`` is null for strings."""

    def count_values(
        long_df: DataFrame, columns: Sequence[str], numeric_value: Column
    ) -> DataFrame:
        count_exprs = [
            F.count_if(~F.col("is_current")).alias("baseline"),
            F.count_if("is_current").alias("current"),
        ]
        counts_df = long_df.groupBy("position", "value").agg(*count_exprs)
        column_name = lookup(columns, "position").alias("column_name")
        return counts_df.select(
            column_name, numeric_value.alias("number"), "baseline", "current"
        )

    numeric_cols = _common_columns(
        double_columns(baseline.schema), double_columns(current.schema)
    )
    finite_df = _unpivot_and_union(baseline, current, numeric_cols, "double").where(
        is_finite(F.col("value"))
    )
    counts_df = count_values(finite_df, numeric_cols, F.col("value"))
    string_cols = _common_columns(
        string_columns(baseline.schema), string_columns(current.schema)
    )
    if not (with_texts and string_cols):
        return counts_df
    return counts_df.unionByName(
        count_values(
            _unpivot_and_union(baseline, current, string_cols, "string").dropna(),
            string_cols,
            F.lit(None),
        )
    )


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    weighted_df = counts_df.withColumn(
        "baseline_sum", F.col("number") * F.col("baseline")
    )
    return with_running_totals(
        weighted_df,
        ["column_name"],
        [F.col("number")],
        ["baseline", "current", "baseline_sum"],
    )


def _aggregate_by_column(counts_df: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        counts_df.where("total_baseline > 0 AND total_current > 0")
        .groupBy("column_name")
        .agg(
            F.sum("baseline").alias("n_baseline"),
            F.sum("current").alias("n_current"),
            F.count("*").alias("n_values"),
            (F.count("number") > 0).alias("is_numeric"),
            *aggregates,
        )
    )


def _continuous_statistics(baseline: DataFrame, current: DataFrame) -> DataFrame:
    counts_df = _with_cumulative_counts(
        _value_counts(baseline, current, with_texts=False)
    )
    return _aggregate_by_column(counts_df, *_continuous_aggregates()).where(
        _IS_CONTINUOUS
    )


def _discrete_statistics(baseline: DataFrame, current: DataFrame) -> DataFrame:
    counts_df = checkpoint(_value_counts(baseline, current, with_texts=True))
    total_exprs = [
        F.sum(dataset).alias(f"total_{dataset}") for dataset in ("baseline", "current")
    ]
    totals_df = counts_df.groupBy("column_name").agg(*total_exprs)
    stats_df = _aggregate_by_column(
        counts_df.join(F.broadcast(totals_df), "column_name"), *_discrete_aggregates()
    )
    return stats_df.where(~F.expr(_IS_CONTINUOUS))


def _continuous_aggregates() -> list[Column]:
    def abs_cdf_diff(baseline_count: Column, current_count: Column) -> Column:
        return F.abs(
            baseline_count / F.col("total_baseline")
            - current_count / F.col("total_current")
        )

    diff_after = abs_cdf_diff(F.col("running_baseline"), F.col("running_current"))
    diff_before = abs_cdf_diff(
        F.col("running_baseline") - F.col("baseline"),
        F.col("running_current") - F.col("current"),
    )
    centred = F.col("number") - F.col("total_baseline_sum") / F.col("total_baseline")
    # Summation by parts avoids looking ahead to the next value, which may be in another partition.
    area = F.sum(centred * (diff_before - diff_after))
    return [
        F.max(diff_after).alias("ks"),
        F.abs(area).alias("distance"),
        F.sqrt(F.sum(centred * centred * F.col("baseline")) / F.sum("baseline")).alias(
            "deviation"
        ),
    ]


def _discrete_aggregates() -> list[Column]:
    n = F.col("total_baseline")
    m = F.col("total_current")
    p, q = F.col("baseline") / n, F.col("current") / m
    pooled = (F.col("baseline") + F.col("current")) / (n + m)
    return [
        jensen_shannon_distance(F.sum(jensen_shannon_term(p, q))).alias(
            "jensen_shannon"
        ),
        F.sum(
            F.coalesce(F.try_divide(m * (q - p) * (q - p), p), F.lit(math.inf))
        ).alias("chi_square"),
        F.max(
            safe_divide(F.abs(p - q), F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))
        ).alias("abs_z"),
    ]


def _wasserstein_score() -> Column:
    return F.col("distance") / F.greatest("deviation", F.lit(MIN_STDDEV))


def _ks_p_value() -> Column:
    return kolmogorov_tail(
        F.col("ks") / F.sqrt(1 / F.col("n_baseline") + 1 / F.col("n_current"))
    )


def _degrees_of_freedom() -> Column:
    return (F.col("n_values") - 1).cast("int")


def _chi_square_p_value() -> Column:
    return chi_square_sf(F.col("chi_square"), _degrees_of_freedom())


def _z_p_value() -> Column:
    return two_sided_normal_tail(F.col("abs_z"))
