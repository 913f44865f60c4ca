"""Exact medians and other order statistics, without sorting the values or shuffling a group into one task.

The first pass builds a log-scale histogram per group to locate the bucket containing each target rank. That
bucket's value range is a bracket, which later passes subdivide until it contains a single distinct value. Every
pass is a hash aggregation whose output is bounded by the number of buckets, so heavily skewed values add no cost.
Small groups take two passes, and very large ones three or four.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskweave.functions.arrays import lookup
from riskweave.functions.numeric import is_finite
from riskweave.sources.tables import create_small_dataframe

BUCKETS_PER_PASS = 8192


@dataclass
class OrderStatistics:
    """A group's count, min, max and sum. ``picks`` maps the index of each requested rank to its value."""

    n: int
    minimum: float
    maximum: float
    total: float
    picks: dict[int, float] = field(default_factory=dict)

    @property
    def mean(self) -> float:
        return self.total / self.n

    @property
    def median(self) -> float:
        """The median. Only valid if the requested ranks were :func:`middle_ranks`."""
        return self.picks[0] / 2 + self.picks[1] / 2


def middle_ranks(n: Column) -> list[Column]:
    """Return the two ranks whose values average to the median; they are equal when ``n`` is odd."""
    return [F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1]


def compute_order_statistics(
    df: DataFrame,
    group: Column,
    value: Column,
    ranks_fn: Callable[[Column], list[Column]] = middle_ranks,
    buckets: int = BUCKETS_PER_PASS,
) -> dict[Hashable, OrderStatistics]:
    """Find the values at the 1-based ranks ``ranks_fn(n)`` in each group of ``n`` rows.

    ``value`` must be a bigint or a double; null, NaN and infinite values are skipped. ``group`` must be non-null
    and low-cardinality, such as a column index or a class label, since one record per group and rank is collected
    to the driver. Ranks outside 1 to ``n`` are omitted from ``picks``.
    """
    values = df.select(group.alias("group"), value.alias("value")).where(
        is_finite(F.col("value").cast("double"))
    )
    brackets = _build_initial_brackets(values, ranks_fn).collect()
    group_stats = {
        row.group: OrderStatistics(row.n, row.minimum, row.maximum, row.total)
        for row in brackets
    }
    while unresolved := _resolve_converged_brackets(brackets, group_stats):
        brackets = _refine_brackets(values, unresolved, buckets).collect()
    return group_stats


def _resolve_converged_brackets(
    brackets: list[Row], group_stats: dict[Hashable, OrderStatistics]
) -> list[Row]:
    """Update ``group_stats`` from the brackets that have converged to one value, and return the rest."""
    for bracket in brackets:
        if bracket.low == bracket.high:
            rank_indices = [
                index
                for index, rank in enumerate(bracket.ranks)
                if 1 <= rank <= bracket.rows
            ]
            group_stats[bracket.group].picks.update(
                dict.fromkeys(rank_indices, bracket.low)
            )
    return [bracket for bracket in brackets if bracket.low != bracket.high]


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _build_initial_brackets(
    values: DataFrame, ranks_fn: Callable[[Column], list[Column]]
) -> DataFrame:
    value = F.col("value").cast("double")
    bucket = (F.signum(value) * F.log1p(F.abs(value)) * 16).cast("int")
    histogram = values.groupBy("group", bucket.alias("bucket")).agg(
        *_bucket_aggregates(), F.sum(value).alias("sum")
    )
    running_window = Window.partitionBy("group").orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.select(
        "*",
        (F.sum("rows").over(running_window) - F.col("rows")).alias("below"),
        F.sum("rows").over(group_window).alias("n"),
        F.min("low").over(group_window).alias("minimum"),
        F.max("high").over(group_window).alias("maximum"),
        F.sum("sum").over(group_window).alias("total"),
    )
    return _filter_buckets_by_rank(
        cumulative.withColumn(
            "ranks", F.array(*ranks_fn(F.col("n"))).cast("array<bigint>")
        )
    )


def _refine_brackets(
    values: DataFrame, unresolved: list[Row], buckets: int
) -> DataFrame:
    (_, group_type), (_, value_type) = values.dtypes
    records = [
        (row.group, row.low, row.high, row.rows, bracket_id)
        for bracket_id, row in enumerate(unresolved)
    ]
    schema = f"group {group_type}, start {value_type}, end {value_type}, size bigint, bracket int"
    brackets = F.broadcast(create_small_dataframe(values.sparkSession, records, schema))

    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    bucket = F.when(F.col("size") <= buckets, value).otherwise(
        F.floor((value - start) / (end - start) * buckets)
    )
    in_range = values.join(brackets, "group").where(value.between(start, end))
    histogram = in_range.groupBy("group", "bracket", bucket.alias("bucket")).agg(
        *_bucket_aggregates()
    )
    running_window = Window.partitionBy("bracket").orderBy("bucket")
    cumulative = histogram.withColumn(
        "below", F.sum("rows").over(running_window) - F.col("rows")
    )
    ranks = lookup([row.ranks for row in unresolved], "bracket", "array<bigint>")
    return _filter_buckets_by_rank(cumulative.withColumn("ranks", ranks))


def _filter_buckets_by_rank(buckets: DataFrame) -> DataFrame:
    """Keep the buckets that contain a target rank, with ranks rebased to the start of each bucket."""
    rebased = buckets.withColumn(
        "ranks", F.expr("transform(ranks, rank -> rank - below)")
    )
    return rebased.where("exists(ranks, rank -> rank >= 1 AND rank <= rows)")
