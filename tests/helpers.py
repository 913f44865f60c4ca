"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import re
from collections.abc import Sequence
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.matrices import to_list_array
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.sources.schemas import APPLICANT_ID, LABEL, SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            source = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {source}")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use ``atol=tolerance``, ``rtol=1e-9``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if field.type == pa.float64():
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=field.name,
            )
            actual_col = actual_col.is_null()
            expected_col = expected_col.is_null()
        assert actual_col.equals(expected_col), field.name


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the columns read by the file scans in the physical plan."""
    return set(
        re.findall(
            r"(\w+):",
            ",".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


def make_feature_table(
    spark: SparkSession,
    values: Sequence,
    labels: Sequence[int] | None = None,
    names: Sequence[str] | None = None,
) -> FeatureTable:
    """Build a feature table from a matrix, with row indices as applicant IDs. Names default to ``x0``, ``x1``, etc."""
    values = np.asarray(values, float)
    columns = {APPLICANT_ID: np.arange(len(values)), FEATURES: to_list_array(values)}
    if labels is not None:
        columns[LABEL] = np.asarray(labels, np.int32)
    names = names or [f"x{index}" for index in range(values.shape[1])]
    return FeatureTable(spark.createDataFrame(pa.table(columns)), tuple(names))


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of every (defaulted, repaid) pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def load_imputed_applications(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the training applications' median-imputed numeric features and labels, indexed by applicant ID."""
    applications = pd.read_parquet(f"{data_dir}/application_train.parquet").set_index(
        APPLICANT_ID
    )
    features = applications.select_dtypes(float).replace([np.inf, -np.inf], np.nan)
    return features.fillna(features.median()), applications[LABEL]
