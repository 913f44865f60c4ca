"""Table readers and writers. Each table is a file or directory named ``{table}.parquet`` or ``{table}.csv``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.functions.names import quoted
from riskweave.runtime import map_concurrently
from riskweave.sources import files
from riskweave.sources.csv_files import read_csv
from riskweave.sources.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"Table {table} lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table, matching its name case-insensitively and preferring Parquet over CSV."""
    default_path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, default_path):
        return default_path
    entries_by_name = {
        entry.lower(): entry for entry in files.list_directory(spark, data_dir)
    }
    for suffix in ("parquet", "csv"):
        if entry := entries_by_name.get(f"{name.lower()}.{suffix}"):
            return f"{data_dir}/{entry}"
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    required: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a table and conform it to its declared schema.

    ``schema`` defaults to ``SCHEMAS[name]``. All of its columns must be present unless ``required`` lists a
    subset, in which case missing optional columns are omitted. ``multi_line`` is passed to :func:`read_csv`.
    """
    schema = schema or SCHEMAS[name]
    path = resolve_table_path(spark, data_dir, name)
    df = (
        read_csv(spark, path, schema, multi_line)
        if path.lower().endswith(".csv")
        else spark.read.parquet(path)
    )
    source_columns = {column.lower() for column in df.columns}
    if missing_columns := [
        column for column in required or schema.names if column not in source_columns
    ]:
        raise MissingColumnsError(name, missing_columns)
    return conform_to_schema(
        df, StructType([field for field in schema if field.name in source_columns])
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str], multi_line: bool = False
) -> dict[str, DataFrame]:
    """Read several declared tables into a dict keyed by name, listing their files concurrently."""
    read = partial(read_table, spark, data_dir, multi_line=multi_line)
    return dict(zip(names, map_concurrently(spark, read, names)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    quoted_columns = {column.lower(): quoted(column) for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def write_table(
    df: DataFrame, output_dir: str, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``output_dir``, overwriting any previous output.

    Returns the table read back from storage to avoid recomputation. ``options`` are passed to the Parquet writer.
    """
    path = f"{output_dir}/{name}.parquet"
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted values or settings. Uses Arrow so its plan needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
