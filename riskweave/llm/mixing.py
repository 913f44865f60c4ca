"""Mix sources to target weights with systematic sampling, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    column,
    materialize,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are order-independent, so no sampling point is double-counted or missed at a partition boundary.
_RATE_TYPE = "decimal(20, 12)"
_TOTAL_TYPE = "decimal(30, 12)"


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build an expression that looks up each source's weight by name, falling back to ``default``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def allocate_source_targets(
    sources: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` times the total ``source_size`` by weight, returning one row per source.

    Each source is capped at ``max_epochs``, and the excess is redistributed by water-filling. Sources saturate in
    order of capacity per unit weight. For each source, assuming all preceding sources are saturated gives a
    candidate level (words per unit weight) for the rest. The maximum candidate is the final level.
    """
    weighted_sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_capacity = F.coalesce(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0.0),
    )
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    level = F.try_divide(
        budget * F.sum("source_size").over(global_window) - preceding_capacity,
        remaining_weight,
    )
    return weighted_sources.withColumn(
        "level", F.when(weight > 0, level).otherwise(0.0)
    ).select(
        "source",
        "source_size",
        F.least(capacity, weight * F.max("level").over(global_window)).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size`` (word count), per-source ``source_size`` and ``target``, ``copies`` and ``taken`` (sampled words).

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``weights_by_source(...)`` or
    ``F.pow("source_size", 0.7)``; null and negative weights are treated as 0. Each document has a sampling rate of
    ``target / source_size``. Rates are accumulated within each source from a random offset, and a document gets one
    copy for each integer the running total crosses. Each source is sorted by document size, so it deviates from
    its target by less than its largest document. Ties are broken by a hash of id and text, so reruns are
    deterministic.

    No task has to hold an entire source or size stratum: running totals are computed within cells (hash ranges of
    a stratum) and added to the cumulative offset of the preceding cells.

    Null and empty texts have size 0, and a source containing only such texts gets no copies. Null is treated as a
    distinct source. Duplicate rows are separate documents whose copy counts may differ by one. Null ids are
    allowed. Empty input returns no rows. Other columns pass through unless overwritten by an output column.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    cell_col, hash_col, plan_col = (
        unique_column_name(docs, prefix) for prefix in ("_cell", "_draw", "_plan")
    )
    # Each cell is a contiguous hash range, so the number of cells does not affect the order or the result.
    range_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    # Cast the cell key to the nullable type it has after materialization, so the window reuses the join's shuffle.
    [(_, source_type)] = docs.select(column(source_col)).dtypes
    keyed_docs = docs.withColumn(
        hash_col, F.xxhash64(F.lit(seed), column(id_col), text_or_empty(text_col))
    ).withColumn(
        cell_col,
        F.struct(
            column(source_col).alias("source"),
            F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.shiftright(hash_col, 64 - range_bits).alias("draws"),
        ).cast(f"struct<source: {source_type}, size: long, draws: long>"),
    )
    cells = materialize(
        keyed_docs.groupBy(cell_col).count().select(f"{cell_col}.*", "count"),
        "mix-cells",
    )
    sources = cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    cell_offsets = _compute_cell_offsets(
        cells, allocate_source_targets(sources, weight, budget, max_epochs), seed
    ).toDF(cell_col, plan_col)

    size = F.col(cell_col)["size"]
    sampling_rate = F.col(plan_col)["expected"]
    running_window = (
        Window.partitionBy(cell_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.col(plan_col)["start"] + F.sum(sampling_rate).over(running_window)
    copies = (F.floor(running_total) - F.floor(running_total - sampling_rate)).cast(
        "long"
    )
    result = F.struct(
        size.alias("size"),
        F.col(plan_col)["source_size"].alias("source_size"),
        F.col(plan_col)["target"].alias("target"),
        copies.alias("copies"),
        (copies * size).alias("taken"),
    )
    return with_struct_fields(
        keyed_docs.join(cell_offsets, cell_col, "left"), result
    ).drop(cell_col, hash_col, plan_col)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a 1-based ``copy`` index."""
    return mix_plan.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _compute_cell_offsets(cells: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return each cell with its source's size, target and sampling rate, and the cell's ``start`` offset.

    ``start`` is the source's random offset plus the expected number of copies in its preceding cells.
    """

    def count_preceding(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    source_key = F.struct("source").alias("source_key")
    stratum_key = F.struct("source", "size").alias("stratum")
    strata = (
        cells.groupBy("source", "size")
        .agg(F.sum("count").alias("count"))
        .select(
            source_key,
            stratum_key,
            count_preceding(["source"], "size").alias("smaller"),
        )
        .join(targets.select(source_key, "source_size", "target"), "source_key")
    )
    ranked_cells = cells.withColumn("stratum", stratum_key).withColumn(
        "drawn_before", count_preceding(["stratum"], "draws")
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast(
        _RATE_TYPE
    )
    random_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9
    ).cast(_RATE_TYPE)
    start = (F.col("smaller") + F.col("drawn_before")).cast(
        "decimal(15, 0)"
    ) * sampling_rate + random_offset
    return ranked_cells.join(strata, "stratum").select(
        F.struct("source", "size", "draws"),
        F.struct(
            "source_size",
            "target",
            sampling_rate.alias("expected"),
            start.cast(_TOTAL_TYPE).alias("start"),
        ),
    )
