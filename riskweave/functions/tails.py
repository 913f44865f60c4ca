"""Tail probabilities of test statistics, as Spark expressions. They run on one row per tested column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_sum


def kolmogorov_tail(t: Column) -> Column:
    """Return the asymptotic probability that a scaled Kolmogorov-Smirnov statistic exceeds ``t``.

    For ``t`` below 0.1, return 1 directly: this is exact to double precision, and the series converges slowly.
    """
    terms = F.transform(
        F.sequence(F.lit(1), F.lit(100)),
        lambda k: F.pow(-1.0, k - 1) * F.exp(-2 * k * k * t * t),
    )
    return F.when(t < 0.1, 1.0).otherwise(F.least(2 * array_sum(terms), F.lit(1.0)))


def two_sided_normal_tail(z: Column) -> Column:
    """Return the two-sided tail probability ``P(|Z| > z)`` of the standard normal distribution.

    Uses the power series of the error function for small ``z`` and Laplace's continued fraction otherwise.
    Both are evaluated from the last term to the first.
    """
    indices = F.sequence(F.lit(200), F.lit(1))
    series = F.aggregate(
        indices, F.lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    fraction = F.aggregate(indices, z, lambda acc, k: z + k / acc)
    twice_density = math.sqrt(2 / math.pi) * F.exp(-z * z / 2)
    return F.when(z < 2, 1 - twice_density * z * series).otherwise(
        twice_density / fraction
    )


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Return the chi-square survival function (upper tail). ``dof`` must be at least 2.

    Computed as a finite sum of ``x^a exp(-x) / gamma(a + 1)`` at ``x = statistic / 2``, for ``a`` from 0 or 1/2 up
    to ``dof / 2 - 1``, plus a normal tail for odd ``dof``. Terms are computed in log space to avoid overflow.
    """
    x, is_odd = statistic / 2, dof % 2 == 1
    first_power = F.when(is_odd, 0.5).otherwise(0.0)
    first_log_term = (
        F.when(is_odd, 0.5 * F.log(x) - math.lgamma(1.5)).otherwise(0.0) - x
    )

    def make_state(total: Column, log_term: Column) -> Column:
        return F.struct(total.alias("total"), log_term.alias("log_term"))

    final_state = F.aggregate(
        F.sequence(F.lit(1), F.shiftright(dof, 1)),
        make_state(
            F.when(is_odd, two_sided_normal_tail(F.sqrt(statistic))).otherwise(0.0),
            first_log_term,
        ),
        lambda acc, k: make_state(
            acc.total + F.exp(acc.log_term), acc.log_term + F.log(x / (first_power + k))
        ),
    )
    return (
        F.when(x == 0, 1.0)
        .when(x == math.inf, 0.0)
        .otherwise(F.least(final_state.total, F.lit(1.0)))
    )
