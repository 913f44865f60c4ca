"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import Materializer


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Given undirected (node, root) edges, map each node to its ``root``, the smallest node in its component.

    Roots themselves have no output row. Each iteration makes a node's smallest neighbour its parent, halves the
    tree heights, and moves the remaining edges up to the parents (Liu and Tarjan 2019). Long chains converge in
    few iterations, and adjacency lists are never collected.
    """

    def orient_edge(src_col: str, dst_col: str) -> list:
        return [
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        ]

    edges = edges.select(*orient_edge("node", "root")).where("node != root")
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        updated_edges = (
            edges.join(parents.toDF("root", "above"), "root", "left")
            .join(parents, "node")
            .select(
                F.when(F.col("root") == F.col("parent"), F.col("node"))
                .otherwise(F.col("parent"))
                .alias("one"),
                F.coalesce("above", "root").alias("other"),
                (F.col("above").isNotNull() | (F.col("root") != F.col("parent"))).alias(
                    "moved"
                ),
            )
        )
        updated_edges = checkpoint(
            updated_edges.groupBy(*orient_edge("one", "other")).agg(
                F.max("moved").alias("moved")
            )
        )
        edges = updated_edges.where("node != root").drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges
