"""Exact-size samples, train/test splits and cross-validation folds.

Rows are ranked by a seeded hash of their key, and :func:`compute_order_statistics` finds the hash at the target
rank. Rows are then selected by comparing against that cutoff, so they are never sorted or shuffled and class
imbalance does not cause skew. Keys must be unique bigints.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.randomness import DEFAULT_SEED, random_hash
from riskweave.operators.order_statistics import (
    OrderStatistics,
    compute_order_statistics,
)
from riskweave.sources.schemas import APPLICANT_ID, LABEL

TRAIN_FRACTION = 0.8
N_FOLDS = 5
MAX_ROWS_PER_OUTCOME = 500

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def build_sample_condition(
    rows: DataFrame,
    sort_key: Column,
    size_fn: Callable[[Column], Column],
    stratum: Column | None = None,
) -> Column:
    """Build a predicate selecting the ``size_fn(n)`` rows with the lowest ``sort_key`` in each stratum of ``n`` rows."""
    stratum = F.lit(True) if stratum is None else stratum
    stratum_stats = compute_order_statistics(
        rows, stratum, sort_key, lambda n: [size_fn(n)]
    )
    return F.coalesce(
        sort_key <= _stratum_cutoff(stratum_stats, stratum, 0), F.lit(False)
    )


def sample_exactly(
    rows: DataFrame, fraction: float, seed: int = DEFAULT_SEED, key: str = APPLICANT_ID
) -> DataFrame:
    """Sample ``fraction * n`` rows uniformly without replacement, rounding the sample size half to even."""
    return rows.where(
        build_sample_condition(
            rows, random_hash("sample", seed, key), lambda n: F.rint(n * fraction)
        )
    )


def with_split(
    rows: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = APPLICANT_ID,
) -> DataFrame:
    """Add a stratified ``split`` column: ``train`` for a random ``train_share`` of each label's rows, else ``test``."""
    in_train = build_sample_condition(
        rows,
        random_hash("split", seed, key),
        lambda n: F.rint(n * train_share),
        F.col(LABEL),
    )
    return rows.withColumn("split", F.when(in_train, "train").otherwise("test"))


def with_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, key: str = APPLICANT_ID
) -> DataFrame:
    """Add a 0-based ``fold`` column, stratified by label.

    Each label's rows are split into contiguous key ranges whose row counts differ by at most one.
    """

    def fold_boundary_ranks(n: Column) -> list[Column]:
        return [F.ceil(n * fold / n_folds) for fold in range(1, n_folds)]

    stratum_stats = compute_order_statistics(
        rows, F.col(LABEL), F.col(key), fold_boundary_ranks
    )
    cutoffs = [
        _stratum_cutoff(stratum_stats, F.col(LABEL), fold)
        for fold in range(n_folds - 1)
    ]
    return rows.withColumn(
        "fold", sum((F.col(key) > cutoff).cast("int") for cutoff in cutoffs)
    )


def sample_balanced(
    rows: DataFrame,
    group_col: str,
    max_rows: int = MAX_ROWS_PER_OUTCOME,
    seed: int = DEFAULT_SEED,
    key: str = APPLICANT_ID,
) -> DataFrame:
    """Sample the same number of rows from each group: ``max_rows``, capped at the size of the smallest group.

    ``group_col`` must be low-cardinality.
    """
    min_group_size = rows.groupBy(group_col).count().agg(F.min("count")).first()[0]
    sample_size = min(max_rows, min_group_size or 0)
    return rows.where(
        build_sample_condition(
            rows,
            random_hash("balance", seed, key),
            lambda n: F.lit(sample_size),
            F.col(group_col),
        )
    )


def sample_one_per_group(
    rows: DataFrame, group_col: str, seed: int = DEFAULT_SEED, key: str = APPLICANT_ID
) -> DataFrame:
    """Return one random row per group, with the group's row count ``n``."""
    record = F.struct(*(column for column in rows.columns if column != group_col))
    sampled = F.min_by(record, random_hash("exemplar", seed, key))
    return (
        rows.groupBy(group_col)
        .agg(F.count("*").alias("n"), sampled.alias("drawn"))
        .select(group_col, "n", "drawn.*")
    )


def top_k_per_group(
    rows: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Each input partition is first limited to ``k`` rows per group, so a large group never ends up in one task.
    Spark does this automatically for ``k`` up to ``windowGroupLimitThreshold``; above that, it costs an extra shuffle.
    """

    def take_top_k(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        ranked = rows.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.where(F.col(rank_col) <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_k(
            rows.withColumn("_origin", F.spark_partition_id()), [*group_cols, "_origin"]
        ).drop("_origin")
    return take_top_k(rows, group_cols)


def _stratum_cutoff(
    stratum_stats: Mapping[Hashable, OrderStatistics], stratum: Column, rank_index: int
) -> Column:
    cases = [
        F.when(stratum.isin(name), F.lit(stats.picks[rank_index]))
        for name, stats in stratum_stats.items()
        if rank_index in stats.picks
    ]
    return F.coalesce(*cases, F.lit(None).cast("bigint"))
