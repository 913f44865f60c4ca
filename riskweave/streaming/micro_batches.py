"""Streaming table readers and idempotent micro-batch sinks for exactly-once output across restarts.

Spark replays an uncommitted micro-batch from its checkpoint with the same batch ID and rows. Every sink here
keys its output by batch ID, so a replay either overwrites the same output or writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.schemas import SCHEMAS


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` as a stream with its declared schema, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can also match a single file; a plain path must be a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def start(
    rows: DataFrame,
    sink: Callable[[DataFrame, int], None],
    output_dir: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, e.g. ``"1 minute"``. By default, process available data and stop.

    Restarting with the same output directory resumes from the checkpoint.
    """
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(sink).start()


def append_batch(rows: DataFrame, output_dir: str, name: str, batch_id: int) -> None:
    """Write a micro-batch to the ``batch={batch_id}`` partition of a Parquet table."""
    rows.write.mode("overwrite").parquet(
        f"{output_dir}/{name}.parquet/batch={batch_id}"
    )


def upsert_batch(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch idempotently. Replays must still be evaluated for Spark to commit aggregation state."""
    idempotency_key = f"batch-{batch_id}"
    if table.has_applied(idempotency_key):
        rows.write.format("noop").mode("overwrite").save()
    else:
        table.upsert(rows, idempotency_key)
