"""DataFrame helpers for reading input columns, adding result columns and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.names import quoted
from riskweave.runtime import own_folder, scratch_folder, session_settings

Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def column(name: str) -> Column:
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def text_as_binary(name: str) -> Column:
    return text_or_empty(name).cast("binary")


def content_digest(content: Column) -> Column:
    """Return the SHA-256 digest truncated to 128 bits, which is enough to use as a join key for the content."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key that distinguishes different texts with the same ID. Using a struct makes it null-safe."""
    return F.struct(
        column(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def keyed_schema(df: DataFrame, columns_ddl: str) -> str:
    """Return a DDL schema string with the ``key`` column of ``df``, followed by ``columns_ddl``."""
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct once per row."""
    name = unique_column_name(df, "_record")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key`` and add the fields of ``build_result(match)`` as columns.

    ``match`` is the matching lookup row, or null if there is none. ``lookup_df`` must be unique on its ``key``
    column. If it is materialized, adaptive query execution splits skewed partitions.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, name) for name in ("_wanted", "_offered", "_match")
    )
    right_df = lookup_df.select(
        F.col("key").alias(right_key),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined_df = df.withColumn(left_key, join_key).join(
        right_df, F.col(left_key) == F.col(right_key), "left"
    )
    return with_struct_fields(joined_df, build_result(F.col(match_col))).drop(
        left_key, right_key, match_col
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate a materialized table's size and add a broadcast hint if it is small. Larger ones use a shuffle join."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back. The files are kept so later plans need not recompute it."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage. The files are deleted on exit."""
    table_ids = count()
    with own_folder(spark, purpose) as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{next(table_ids)}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # The shuffle files are never read again after the write, so Spark can clean them up immediately.
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
