"""Read and write CSV files with headers, using options that preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riskweave.functions.names import quoted
from riskweave.functions.numeric import without_nan
from riskweave.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` to ``<output_dir>/<name>.csv``, overwriting any previous export, and return the path.

    Null, NaN and empty strings become empty fields.
    """
    path = f"{output_dir}/{name}.csv"
    without_nan(df).write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue=""
    ).partitionBy(*partition_by).csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or export directory with a header. Empty fields become null; malformed lines raise an error.

    With a ``schema``, header columns are matched by name, ignoring order and case, and take the schema's
    names and types. Unmatched columns are dropped. Without a schema, types are inferred.

    By default, files are split on line boundaries so large files can be read in parallel. Set ``multi_line`` if
    quoted fields may contain line breaks; each file is then read by a single task.
    """
    options = {**_CSV_OPTIONS, "multiLine": multi_line, "mode": "FAILFAST"}
    if schema is None:
        return spark.read.options(**options).csv(path, inferSchema=True)
    if all(name.startswith("_") for name in files.list_directory(spark, path)):
        return spark.createDataFrame([], schema)
    fields_by_name = {field.name.lower(): field for field in schema}
    header = spark.read.options(**options).csv(path).columns
    read_schema = StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in header
        ]
    )
    df = spark.read.options(**options).csv(
        path, schema=read_schema, enforceSchema=False
    )
    return df.selectExpr(
        *(quoted(name) for name in schema.names if name in read_schema.names)
    )
