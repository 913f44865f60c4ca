"""Tests for input partitioning and concurrency when fitting models."""

from __future__ import annotations

import math
import threading
import time
from dataclasses import replace

import numpy as np
import pytest

from riskweave.models import learners, logistic, training_set
from riskweave.models.boosting import BoostingSettings
from riskweave.models.forest import ForestSettings
from riskweave.models.training_set import TrainingSet
from riskweave.runtime import MAX_CONCURRENT_ACTIONS
from tests.helpers import assert_same_rows, make_feature_table
from tests.test_learners import fit_logistic_newton, make_synthetic_dataset

N_ROWS = 8000


@pytest.fixture(scope="module")
def cores(spark):
    return max(2, spark.sparkContext.defaultParallelism)


@pytest.fixture(scope="module")
def lopsided(spark, cores):
    """Build a skewed training set with half of the rows in one partition and the rest spread across many."""

    def skew_partitions(df):
        return (
            df.where("sk_id_curr % 2 = 0")
            .coalesce(1)
            .union(df.where("sk_id_curr % 2 = 1").repartition(n_parts))
        )

    n_parts = 3 * cores
    return TrainingSet.of(
        make_feature_table(spark, *make_synthetic_dataset(N_ROWS, seed=0)).apply(
            skew_partitions
        )
    )


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    """Lower the target partition size so the test data is partitioned like a large table."""
    monkeypatch.setattr(training_set, "VALUES_PER_PARTITION", 100)


@pytest.fixture
def layouts(monkeypatch, lopsided):
    """Return a function that runs candidates together on stub learners and lists each one's rows per partition."""
    for learner in ("fit_boosted", "fit_forest"):
        monkeypatch.setattr(
            learners,
            learner,
            lambda train, _: train.packed_rows().rdd.glom().map(len).collect(),
        )
    return lambda candidates: learners.fit_models(
        [(lopsided, settings) for settings in candidates]
    )


def test_concurrent_boosted_fits_split_cores(layouts, cores):
    for sizes in layouts(
        BoostingSettings(seed=seed) for seed in range(MAX_CONCURRENT_ACTIONS)
    ):
        assert (len(sizes), sum(sizes)) == (
            max(2, math.ceil(cores / MAX_CONCURRENT_ACTIONS)),
            N_ROWS,
        )


def test_concurrent_forest_fits_split_cores(layouts, cores):
    for sizes in layouts(
        ForestSettings(seed=seed) for seed in range(MAX_CONCURRENT_ACTIONS)
    ):
        assert (len(sizes), sum(sizes)) == (
            max(2, math.ceil(cores / MAX_CONCURRENT_ACTIONS)),
            N_ROWS,
        )


def test_production_fit_balances_partitions_across_all_cores(layouts, cores):
    [sizes] = layouts([learners.PRODUCTION_SETTINGS])
    assert len(sizes) == cores and max(sizes) < 1.5 * N_ROWS / cores


def test_refit_with_more_rounds_gets_more_cores(layouts, lopsided, cores):
    fits = [
        (lopsided, BoostingSettings(rounds=300)),
        (replace(lopsided), BoostingSettings(rounds=100)),
    ]
    expected = [max(2, math.ceil(cores * fraction)) for fraction in (0.75, 0.25)]
    assert [len(sizes) for sizes in learners.fit_models(fits)] == expected


def test_fits_that_each_saturate_cluster_run_sequentially(monkeypatch, lopsided, cores):
    def get_fit_thread_id(*_):
        time.sleep(0.2)
        return threading.get_ident()

    monkeypatch.setattr(learners, "fit_boosted", get_fit_thread_id)
    fits = [(lopsided, BoostingSettings(seed=seed)) for seed in range(3)]
    assert len(set(learners.fit_models(fits))) == 3
    monkeypatch.setattr(
        learners, "MAX_VALUES_PER_PARTITION", lopsided.n_values // (2 * cores)
    )
    assert len(set(learners.fit_models(fits))) == 1


def test_search_runs_one_concurrent_fit_per_core(spark, monkeypatch, lopsided):
    n_cores = spark.sparkContext.defaultParallelism
    barrier = threading.Barrier(n_cores, timeout=20)
    monkeypatch.setattr(learners, "MAX_CONCURRENT_ACTIONS", 1)
    monkeypatch.setattr(learners, "fit_boosted", lambda *_: barrier.wait())
    fits = [(lopsided, BoostingSettings(seed=seed)) for seed in range(n_cores)]
    assert sorted(learners.fit_models(fits)) == list(range(n_cores))


def test_repartitioning_respects_size_limit_and_preserves_rows(monkeypatch, lopsided):
    monkeypatch.setattr(
        training_set, "MAX_VALUES_PER_PARTITION", lopsided.n_values // 7
    )
    repartitioned = lopsided.dealt(cores=3)
    assert repartitioned.packed_rows().rdd.getNumPartitions() == 9
    assert_same_rows(repartitioned.table.long(), lopsided.table.long(), tolerance=0)


def test_logistic_fit_converges_with_at_most_one_partition_per_core(
    monkeypatch, lopsided, cores
):
    original_scan = logistic._scan
    partition_counts = []

    def spy_scan(blocks, trials):
        partition_counts.append(blocks.getNumPartitions())
        return original_scan(blocks, trials)

    monkeypatch.setattr(logistic, "_scan", spy_scan)
    monkeypatch.setattr(logistic, "_BLOCK_VALUES", 1000)
    model = learners.fit_model(lopsided, logistic.LogisticSettings())
    weights, _ = fit_logistic_newton(*make_synthetic_dataset(N_ROWS, seed=0))
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], weights, atol=1e-10
    )
    assert max(partition_counts) <= cores
