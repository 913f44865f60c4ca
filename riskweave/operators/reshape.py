"""Operators that reshape DataFrames without changing their values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.functions.names import quoted
from riskweave.sources.schemas import double_columns, string_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading column named ``tag_col``."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def pack_columns(names: Sequence[str], element_type: str) -> Column:
    """Combine the named columns into one array column."""
    return F.expr(
        f"CAST(array({', '.join(map(quoted, names))}) AS array<{element_type}>)"
    )


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines a projected expression into the filters and array lambdas that reference it, where it
    would be evaluated once per element. A generator acts as an optimization barrier.
    """
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(record)))


def unpivot_by_type(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot double and string columns into ``column_name`` and ``num_value`` or ``text_value``, keeping ``id_cols``."""
    num_cols = [name for name in double_columns(df.schema) if name not in id_cols]
    text_cols = [name for name in string_columns(df.schema) if name not in id_cols]
    packed = df.select(
        *id_cols,
        pack_columns(num_cols, "double").alias("numbers"),
        pack_columns(text_cols, "string").alias("texts"),
    )
    exploded = packed.select(
        "*",
        F.posexplode(array_literal(num_cols + text_cols, "string")).alias(
            "position", "column_name"
        ),
    )
    return exploded.select(
        *id_cols,
        "column_name",
        F.get("numbers", "position").alias("num_value"),
        F.get("texts", F.col("position") - len(num_cols)).alias("text_value"),
    )
