"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.runtime import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_{name}`` and ``total_{name}`` columns for each name in ``count_cols``.

    Running totals include the current row and its ties. A window over a whole group would run in one task, so
    the rows are range-partitioned and each partition's running sum is offset by the totals of the preceding
    partitions. The partitioned data is checkpointed because range boundaries are sampled and both consumers
    must see the same ones.

    Group keys must be non-null and low-cardinality, such as models or column names: the broadcast holds at most
    one row per partition plus one per group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *group_cols,
            "slice",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in count_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in count_cols
            ),
        )
    )
    local_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_by)
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(local_window)
        for name in count_cols
    }
    return (
        partitioned.join(F.broadcast(offsets), [*group_cols, "slice"])
        .withColumns(running_totals)
        .drop("slice")
    )
