"""Concurrent training of multiple models of any supported type."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import SparkSession

from riskweave.models.base import ConstantModel, Model
from riskweave.models.boosting import BoostingSettings, fit_boosted
from riskweave.models.forest import ForestSettings, fit_forest
from riskweave.models.logistic import LogisticSettings, fit_logistic
from riskweave.models.training_set import MAX_VALUES_PER_PARTITION, TrainingSet
from riskweave.runtime import MAX_CONCURRENT_ACTIONS, map_concurrently

Settings = LogisticSettings | ForestSettings | BoostingSettings
FitSpec = tuple[TrainingSet, Settings]

# Hyperparameters of the production model, and the number of neighbours used to oversample its training rows.
PRODUCTION_SETTINGS = BoostingSettings(rounds=500, min_leaf_rows=50)
PRODUCTION_NEIGHBORS = 30


def fit_model(training: TrainingSet, settings: Settings) -> Model:
    return fit_models([(training, settings)])[0]


def fit_models(fits: Sequence[FitSpec]) -> list[Model]:
    """Fit one model per (training set, settings) pair. A single-class training set yields a ``ConstantModel``.

    Of ensembles that differ only in tree count, only the largest is fitted; the smaller ones reuse its first trees.
    """
    spark = fits[0][0].table.rows.sparkSession
    source_fits = {
        fit: _find_largest_equivalent_fit(fit, fits)
        for fit in fits
        if fit[0].sizes.minority
    }
    fitted_models = _fit_concurrently(spark, list(dict.fromkeys(source_fits.values())))

    def resolve_model(fit: FitSpec) -> Model:
        training, settings = fit
        if fit not in source_fits:
            return ConstantModel(training.sizes.majority_label)
        model, (_, source_settings) = fitted_models[source_fits[fit]], source_fits[fit]
        if settings == source_settings:
            return model
        if isinstance(settings, ForestSettings):
            return model.first_trees(
                settings.trees, scale=source_settings.trees / settings.trees
            )
        return model.first_trees(settings.rounds)

    return [resolve_model(fit) for fit in fits]


def _find_largest_equivalent_fit(fit: FitSpec, fits: Sequence[FitSpec]) -> FitSpec:
    """Return the fit with the most trees among those that are otherwise identical to ``fit``."""
    training, settings = fit
    if isinstance(settings, LogisticSettings):
        return fit
    size_field = "trees" if isinstance(settings, ForestSettings) else "rounds"
    candidates = [
        other
        for other_training, other in fits
        if other_training is training and type(other) is type(settings)
    ]
    matches = [
        other
        for other in candidates
        if replace(settings, **{size_field: getattr(other, size_field)}) == other
    ]
    return training, max(matches, key=lambda other: getattr(other, size_field))


def _fit_concurrently(
    spark: SparkSession, fits: Sequence[FitSpec]
) -> dict[FitSpec, Model]:
    """Run the fits concurrently, most expensive first. Logistic fits on the same training set share their scans."""
    ensemble_fits = sorted(
        (fit for fit in fits if not isinstance(fit[1], LogisticSettings)),
        key=_estimate_fit_cost,
        reverse=True,
    )
    logistic_fits: dict[TrainingSet, list[FitSpec]] = defaultdict(list)
    for training, settings in fits:
        if isinstance(settings, LogisticSettings):
            logistic_fits[training].append((training, settings))
    groups = [*([fit] for fit in ensemble_fits), *logistic_fits.values()]
    concurrency = _max_concurrent_fits(spark, fits)
    repartitioned = _repartition_training_sets(spark, ensemble_fits, concurrency)

    def fit_group(group: Sequence[FitSpec]) -> list[Model]:
        training, settings = group[0]
        if isinstance(settings, BoostingSettings):
            return [fit_boosted(repartitioned[training], settings)]
        if isinstance(settings, LogisticSettings):
            return fit_logistic(training, [candidate for _, candidate in group])
        return [fit_forest(repartitioned[training], settings)]

    return dict(
        zip(
            chain(*groups),
            chain(*map_concurrently(spark, fit_group, groups, concurrency)),
        )
    )


def _max_concurrent_fits(spark: SparkSession, fits: Sequence[FitSpec]) -> int:
    """Return the concurrency limit, targeting at least one fit per core since fits idle between tree levels.

    Each running fit caches its own copy of the training rows, so the total is capped at two full partitions per core.
    """
    n_cores = spark.sparkContext.defaultParallelism
    cache_budget = 2 * n_cores * MAX_VALUES_PER_PARTITION
    return max(
        1,
        min(
            [
                max(n_cores, MAX_CONCURRENT_ACTIONS),
                *(cache_budget // training.n_values for training, _ in fits),
            ]
        ),
    )


def _repartition_training_sets(
    spark: SparkSession, fits: Sequence[FitSpec], at_once: int
) -> dict[TrainingSet, TrainingSet]:
    """Repartition each training set for its most expensive fit's share of the cores, with a minimum of two cores.

    MLlib builds and shuffles every node's histograms once per partition. When a fit has more partitions than cores,
    that costs several times as much as reading the rows.
    """
    n_cores = spark.sparkContext.defaultParallelism
    total_cost = sum(map(_estimate_fit_cost, fits))

    def repartition(training: TrainingSet) -> TrainingSet:
        core_fraction = max(
            1 / at_once,
            *(
                _estimate_fit_cost(fit) / total_cost
                for fit in fits
                if fit[0] is training
            ),
        )
        return training.dealt(max(2, math.ceil(n_cores * core_fraction)))

    training_sets = list(dict.fromkeys(training for training, _ in fits))
    return dict(zip(training_sets, map_concurrently(spark, repartition, training_sets)))


def _estimate_fit_cost(fit: FitSpec) -> float:
    """Estimate the number of values read when fitting an ensemble."""
    training, settings = fit
    tree_cost = training.n_values * (settings.max_depth + 1)
    if isinstance(settings, BoostingSettings):
        return tree_cost * settings.rounds
    return (
        tree_cost
        * settings.trees
        * settings.max_features
        / max(settings.max_features, len(training.table.names))
    )
