"""Missing-value rules that are fitted on training data and applied to every later batch.

Null, NaN and infinite values are all treated as missing.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.functions.names import is_indicator
from riskweave.functions.numeric import is_finite
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.profiling import compute_feature_statistics
from riskweave.sources import files

DEFAULT_MISSING_THRESHOLD = 0.5


def compute_missing_rates(table: FeatureTable) -> dict[str, float | None]:
    """Return the fraction of rows in which each feature is missing. Rates are ``None`` for an empty table."""
    missing_count = F.count("*") - F.count_if(is_finite(F.col("value")))
    missing_rates = dict(
        table.cells().groupBy("position").agg(missing_count / F.count("*")).collect()
    )
    return {
        name: missing_rates.get(position) for position, name in enumerate(table.names)
    }


def find_sparse_features(
    missing_rates: Mapping[str, float | None], missing_limit: float
) -> list[str]:
    """Return the features whose missing rate is strictly above ``missing_limit``."""
    return [
        name
        for name, rate in missing_rates.items()
        if rate is not None and rate > missing_limit
    ]


def compute_medians(
    table: FeatureTable, default: float | None = None
) -> dict[str, float | None]:
    """Return each feature's exact median, or ``default`` if all its values are missing."""
    stats = compute_feature_statistics(table, table.names)
    return {
        name: stats[name].median if name in stats else default for name in table.names
    }


def fill_missing(
    table: FeatureTable, fill_values: Mapping[str, float | None]
) -> FeatureTable:
    """Select exactly the features in ``fill_values``, in that order, imputing missing values and absent features."""
    imputed = F.zip_with(
        table.vector(list(fill_values)),
        array_literal(fill_values.values(), "double"),
        lambda value, fill_value: F.when(is_finite(value), value).otherwise(fill_value),
    )
    return FeatureTable(table.rows.withColumn(FEATURES, imputed), tuple(fill_values))


@dataclass(frozen=True)
class CleaningRules:
    """Feature selection and imputation rules for a model's input.

    Indicators are always kept and imputed with 0. Other features are dropped if their missing rate in the training
    data exceeds ``missing_limit``, and are otherwise imputed with their training median.
    """

    missing_limit: float
    dropped_columns: list[str]
    medians: dict[str, float]
    final_columns: list[str]

    @classmethod
    def fit(
        cls, table: FeatureTable, missing_limit: float = DEFAULT_MISSING_THRESHOLD
    ) -> CleaningRules:
        """Fit the rules. ``table`` is read several times, so it should be stored or checkpointed."""
        measures = {name for name in table.names if not is_indicator(name)}
        n_rows = table.rows.count()
        stats = compute_feature_statistics(
            table, measures, min_values=int(n_rows * (1 - missing_limit))
        )
        missing_rates = {
            name: (n_rows - stats[name].n) / n_rows if name in stats else 1.0
            for name in measures
        }
        dropped = set(find_sparse_features(missing_rates, missing_limit))
        selected = sorted(set(table.names) - dropped)
        medians = {
            name: stats[name].median if name in stats else 0.0
            for name in selected
            if not is_indicator(name)
        }
        return cls(missing_limit, sorted(dropped), medians, selected)

    @property
    def fill_values(self) -> dict[str, float]:
        return {name: self.medians.get(name, 0.0) for name in self.final_columns}

    def apply(
        self, table: FeatureTable, subset: Collection[str] | None = None
    ) -> FeatureTable:
        """Return the final features in training order, imputed to be finite and restricted to ``subset`` if given."""
        fill_values = {
            name: value
            for name, value in self.fill_values.items()
            if subset is None or name in subset
        }
        return fill_missing(table, fill_values)

    def save(self, spark: SparkSession, state_dir: str) -> None:
        files.write_json(spark, f"{state_dir}/cleaning.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, state_dir: str) -> CleaningRules:
        return cls(**files.read_json(spark, f"{state_dir}/cleaning.json"))
