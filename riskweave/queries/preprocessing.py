"""Queries that build and clean the full feature table and apply the fitted preprocessing state to new batches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features import history
from riskweave.features.application import build_application_numeric_features
from riskweave.features.assembly import Encodings, join_feature_blocks
from riskweave.features.related import RelatedTables
from riskweave.functions.arrays import lookup
from riskweave.functions.names import is_indicator
from riskweave.functions.numeric import finite_or_null
from riskweave.operators.cleaning import (
    CleaningRules,
    fill_missing,
    compute_medians,
    find_sparse_features,
    compute_missing_rates,
)
from riskweave.operators.feature_table import FeatureTable
from riskweave.operators.reshape import union_tagged
from riskweave.plans.preprocessing import (
    TRAINING_MISSING_THRESHOLD,
    PreprocessingState,
    fit_preprocessing,
    find_missing_columns,
    preprocess_batch,
    preprocess_training_data,
    read_features,
)
from riskweave.runtime import map_concurrently, scratch_folder
from riskweave.sources import files
from riskweave.sources.feature_csv import write_feature_csv
from riskweave.sources.schemas import APPLICANT_ID, LABEL, SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import read_tables, create_small_dataframe, write_table

MISSING_THRESHOLDS_PCT = (30, 50)


def fit_on_training_tables(
    spark: SparkSession, data_dir: str, features: Collection[str] | None = None
) -> tuple[PreprocessingState, FeatureTable]:
    """Return the fitted preprocessing state and cleaned training table, optionally limited to ``features``."""
    tables = RelatedTables.load(spark, data_dir, TRAINING_TABLE)
    return fit_preprocessing(
        tables, missing_limit=TRAINING_MISSING_THRESHOLD, features=features
    )


def fit_and_save_training_state(spark: SparkSession, data_dir: str) -> str:
    """Fit and save the preprocessing state used for model training, and return its directory."""
    state, _ = fit_on_training_tables(spark, data_dir)
    state_dir = scratch_folder(spark, "state")
    state.save(spark, state_dir)
    return state_dir


def write_training_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> FeatureTable:
    """Write the cleaned training table and its preprocessing state to ``folder``, and return the stored table."""
    folder = folder or scratch_folder(spark, "training-table")
    return preprocess_training_data(
        spark,
        data_dir,
        f"{folder}/state",
        folder,
        missing_limit=TRAINING_MISSING_THRESHOLD,
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all features for each eligible training applicant, without cleaning."""
    scratch_dir = scratch_folder(spark, "feature-table")
    return preprocess_training_data(
        spark, data_dir, f"{scratch_dir}/state", scratch_dir, clean=False
    ).long()


def preprocess_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with sparse features dropped and missing values imputed."""
    return write_training_table(spark, data_dir).long()


def preprocess_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring batch to the training features and impute missing values with the training medians."""
    state_dir = fit_and_save_training_state(spark, data_dir)
    return preprocess_batch(
        spark, data_dir, state_dir, scratch_folder(spark, "batch-table")
    ).long()


def cleaned_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned training and scoring tables through CSV, deriving each schema from the header alone."""
    scratch_dir = scratch_folder(spark, "handover")
    state, train_table = fit_on_training_tables(spark, data_dir)
    datasets = {
        "train": train_table,
        "score": state.prepare(RelatedTables.load(spark, data_dir, SCORING_TABLE)),
    }

    def round_trip_csv(name: str) -> DataFrame:
        loaded_table = read_features(
            spark, write_feature_csv(datasets[name], scratch_dir, name)
        )
        return loaded_table.long_with_clean_names().select(
            F.lit(name).alias("side"), "*"
        )

    train_df, batch_df = map_concurrently(spark, round_trip_csv, datasets)
    return train_df.unionByName(batch_df, allowMissingColumns=True)


def batch_lacking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training columns (form and history) that the scoring batch would lack if encoded independently."""
    encodings = Encodings.fit(RelatedTables.load(spark, data_dir, TRAINING_TABLE))
    return find_missing_columns(
        encodings, RelatedTables.load(spark, data_dir, SCORING_TABLE)
    )


def fitted_state_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the fitted preprocessing state, and return its contents for each training column."""
    state = PreprocessingState.load(spark, fit_and_save_training_state(spark, data_dir))
    fill_values = state.cleaning.fill_values
    positions = {
        name: position for position, name in enumerate(state.final_columns, start=1)
    }
    records = [
        (
            name,
            is_indicator(name),
            name in state.cleaning.dropped_columns,
            fill_values.get(name),
            positions.get(name),
        )
        for name in state.training_columns
    ]
    schema = "feature string, is_indicator boolean, dropped boolean, fill_value double, final_position int"
    return create_small_dataframe(spark, records, schema)


def drop_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing-rate threshold, flag the sparse numeric form columns and write both tables without them."""
    tables = read_tables(spark, data_dir, [TRAINING_TABLE, SCORING_TABLE])
    train_rates, batch_rates = map_concurrently(
        spark,
        lambda df: compute_missing_rates(build_application_numeric_features(df)),
        tables.values(),
    )
    scratch_dir = scratch_folder(spark, "dense-tables")

    def drop_above_threshold(threshold_pct: int) -> list[tuple]:
        output_dir = f"{scratch_dir}/limit_{threshold_pct}"
        files.write_json(
            spark,
            f"{output_dir}/dropped_columns.json",
            find_sparse_features(train_rates, threshold_pct / 100),
        )
        dropped_columns = files.read_json(spark, f"{output_dir}/dropped_columns.json")
        map_concurrently(
            spark,
            lambda name: write_table(
                tables[name].drop(*dropped_columns), output_dir, name
            ),
            tables,
        )
        return [
            (
                threshold_pct,
                name,
                train_rates[name],
                batch_rates[name],
                name in dropped_columns,
            )
            for name in train_rates
        ]

    records = [
        record
        for report in map_concurrently(
            spark, drop_above_threshold, MISSING_THRESHOLDS_PCT
        )
        for record in report
    ]
    schema = "limit_pct int, column_name string, train_share double, batch_share double, dropped boolean"
    return create_small_dataframe(spark, records, schema)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in both application tables with the saved training medians."""
    tables = read_tables(spark, data_dir, [TRAINING_TABLE, SCORING_TABLE])
    numeric_tables = {
        name: build_application_numeric_features(df.drop(LABEL))
        for name, df in tables.items()
    }
    path = f"{scratch_folder(spark, 'medians')}/medians.json"
    files.write_json(spark, path, compute_medians(numeric_tables[TRAINING_TABLE]))
    medians = files.read_json(spark, path)
    imputed_dfs = {
        name: fill_missing(table, medians).long("column_name")
        for name, table in numeric_tables.items()
    }
    return union_tagged(imputed_dfs, "table_name")


def missing_value_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each training applicant's previous-application features using the default missing-rate threshold."""
    applications_df, previous_df = read_tables(
        spark, data_dir, [TRAINING_TABLE, "previous_application"]
    ).values()
    feature_block = history.PREVIOUS_ROLLUP.apply(
        previous_df, history.history_vocabulary(previous_df)
    )
    table = join_feature_blocks(
        FeatureTable.from_columns(applications_df, [], [APPLICANT_ID]), [feature_block]
    ).checkpoint()
    rules = CleaningRules.fit(table)
    rules.save(spark, scratch_folder(spark, "cleaning"))
    cleaned_table = rules.apply(
        table.with_column("raw", table.vector(rules.final_columns))
    )
    return cleaned_table.cells().select(
        APPLICANT_ID,
        lookup(cleaned_table.names, "position").alias("feature"),
        "value",
        finite_or_null(F.get("raw", "position")).isNull().alias("was_missing"),
    )
