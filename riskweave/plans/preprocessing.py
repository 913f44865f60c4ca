"""Preprocess raw tables into model-ready features: fit the state on training data and apply it to later batches."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features.application import get_unavailable_features
from riskweave.features.assembly import Encodings, build_features
from riskweave.features.related import RelatedTables
from riskweave.features.selection import make_feature_filter
from riskweave.functions.names import is_indicator
from riskweave.operators.cleaning import DEFAULT_MISSING_THRESHOLD, CleaningRules
from riskweave.operators.feature_table import FeatureTable
from riskweave.runtime import run_concurrently
from riskweave.sources import files
from riskweave.sources.feature_csv import read_feature_csv
from riskweave.sources.schemas import (
    APPLICATION_SCHEMA,
    LABELLED_APPLICATION_SCHEMA,
    SCORING_TABLE,
    TRAINING_TABLE,
)
from riskweave.sources.tables import (
    MissingColumnsError,
    create_small_dataframe,
    resolve_table_path,
    write_table,
)

# Maximum fraction of missing values for a feature to be used in model training.
TRAINING_MISSING_THRESHOLD = 0.3

FEATURE_TABLE = "features"


@dataclass(frozen=True)
class PreprocessingState:
    """State fitted on the training data and used to preprocess later batches.

    ``cleaning`` is ``None`` if cleaning was disabled. ``decimals`` is set if the model was trained on rounded values.
    """

    encodings: Encodings
    training_columns: list[str]
    cleaning: CleaningRules | None
    decimals: int | None = None

    @property
    def final_columns(self) -> list[str]:
        return self.cleaning.final_columns if self.cleaning else self.training_columns

    def prepare(
        self,
        tables: RelatedTables,
        features: Collection[str] | None = None,
        has_duplicate_ids: bool = False,
    ) -> FeatureTable:
        """Build a batch's final features in training order, optionally limited to ``features``.

        Nothing is fitted on the batch, so an applicant's values do not depend on other applicants.
        """
        if missing_features := sorted(
            get_unavailable_features(tables.applications.columns)
            & set(self.final_columns)
        ):
            raise MissingColumnsError("of applications", missing_features)
        names = list(filter(make_feature_filter(features), self.final_columns))
        table = build_features(
            _add_missing_form_columns(tables),
            self.encodings,
            make_feature_filter(names),
            has_duplicate_ids,
        )
        return self.finish(table, names)

    def finish(self, table: FeatureTable, names: Sequence[str]) -> FeatureTable:
        """Impute, reorder and round raw features as in training."""
        table = (
            self.cleaning.apply(table, set(names))
            if self.cleaning
            else table.select(names)
        )
        return table if self.decimals is None else table.rounded(self.decimals)

    def save(self, spark: SparkSession, state_dir: str) -> None:
        self.encodings.save(spark, state_dir)
        if self.cleaning:
            self.cleaning.save(spark, state_dir)
        metadata = {
            "cleaned": bool(self.cleaning),
            "decimals": self.decimals,
            "training_columns": self.training_columns,
        }
        files.write_json(spark, f"{state_dir}/columns.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, state_dir: str) -> PreprocessingState:
        metadata = files.read_json(spark, f"{state_dir}/columns.json")
        cleaning = CleaningRules.load(spark, state_dir) if metadata["cleaned"] else None
        return cls(
            Encodings.load(spark, state_dir),
            metadata["training_columns"],
            cleaning,
            metadata["decimals"],
        )


def fit_preprocessing(
    tables: RelatedTables,
    clean: bool = True,
    missing_limit: float = DEFAULT_MISSING_THRESHOLD,
    features: Collection[str] | None = None,
    fit_condition: str = "true",
) -> tuple[PreprocessingState, FeatureTable]:
    """Fit the preprocessing state on labelled applications and return it with their features, sorted by name.

    The cleaning rules are fitted on the rows that match ``fit_condition``. They treat each feature
    independently, so building a subset of ``features`` does not change their values.
    """
    if missing_columns := [
        column
        for column in LABELLED_APPLICATION_SCHEMA.names
        if column not in tables.applications.columns
    ]:
        raise MissingColumnsError("of training applications", missing_columns)
    encodings = Encodings.fit(tables, features)
    table = build_features(tables, encodings, make_feature_filter(features))
    training_columns = sorted(table.names)
    if not clean:
        return PreprocessingState(encodings, training_columns, None), table.select(
            training_columns
        )
    table = table.checkpoint()
    cleaning = CleaningRules.fit(table.where(fit_condition), missing_limit)
    return PreprocessingState(encodings, training_columns, cleaning), cleaning.apply(
        table
    )


def preprocess_training_data(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    output_dir: str,
    entry_table: str = TRAINING_TABLE,
    clean: bool = True,
    missing_limit: float = DEFAULT_MISSING_THRESHOLD,
) -> FeatureTable:
    """Build and write the training feature table, and save the fitted state for later batches.

    If ``clean`` is false, no feature is dropped or imputed. A rerun overwrites the state and the table.
    """
    state, table = fit_preprocessing(
        RelatedTables.load(spark, data_dir, entry_table), clean, missing_limit
    )
    stored_table = write_features(table, output_dir)
    state.save(spark, state_dir)
    return stored_table


def preprocess_batch(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    output_dir: str,
    entry_table: str = SCORING_TABLE,
) -> FeatureTable:
    """Write a batch's features, aligned to the training schema, and the :func:`find_missing_columns` report."""
    state = PreprocessingState.load(spark, state_dir)
    tables = RelatedTables.load(spark, data_dir, entry_table)
    _, stored_table = run_concurrently(
        spark,
        lambda: write_table(
            find_missing_columns(state.encodings, tables), output_dir, "lacking_columns"
        ),
        lambda: write_features(state.prepare(tables), output_dir),
    )
    return stored_table


def find_missing_columns(
    training_encodings: Encodings, tables: RelatedTables
) -> DataFrame:
    """Return the training columns that a batch would be missing if encoded on its own.

    Indicators for categories absent from the batch are ``fillable`` with zeros. Features derived from
    missing application columns are not.
    """
    available = set(
        Encodings.fit(_add_missing_form_columns(tables)).feature_names()
    ) - get_unavailable_features(tables.applications.columns)
    missing_features = [
        (name, is_indicator(name))
        for name in training_encodings.feature_names()
        if name not in available
    ]
    return create_small_dataframe(
        tables.applications.sparkSession,
        missing_features,
        "feature string, fillable boolean",
    )


def write_features(table: FeatureTable, output_dir: str) -> FeatureTable:
    """Write one row per application and one column per feature, and return the table read back from storage."""
    # Disable dictionary encoding: each task would hold hundreds of column dictionaries, costing more time and memory than it saves.
    write_table(
        table.wide(), output_dir, FEATURE_TABLE, {"parquet.enable.dictionary": "false"}
    )
    return read_features(table.rows.sparkSession, output_dir)


def read_features(
    spark: SparkSession, source: str, features: Sequence[str] | None = None
) -> FeatureTable:
    """Read the feature table from an output directory, or a cleaned table from a ``.csv`` file or directory.

    If ``features`` is given, only those present in the table are read.
    """
    path = (
        source
        if source.rstrip("/").lower().endswith(".csv")
        else resolve_table_path(spark, source, FEATURE_TABLE)
    )
    if path.lower().endswith(".parquet"):
        return FeatureTable.from_wide(spark.read.parquet(path), features)
    return read_feature_csv(spark, path, features)


def _add_missing_form_columns(tables: RelatedTables) -> RelatedTables:
    """Add a typed null column for each application column missing from the entry table."""
    df = tables.applications
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in APPLICATION_SCHEMA
        if field.name not in df.columns
    }
    return (
        replace(tables, applications=df.withColumns(null_columns))
        if null_columns
        else tables
    )
