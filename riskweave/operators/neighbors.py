"""Euclidean k-nearest-neighbour search, implemented as a partitioned self-join.

The vector space is partitioned into boxes. Each query point first searches its own box, where the k-th neighbour's
distance gives an upper bound on the search radius. It then searches adjacent boxes to tighten that bound, and
finally any remaining boxes within the updated radius. Tasks compare blocks of bounded size and emit at most ``k``
rows per query point and candidate fold, never the full cross product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.functions.matrices import get_row_slices, to_matrix
from riskweave.functions.randomness import DEFAULT_SEED
from riskweave.operators.joins import MAX_BROADCAST_KEYS
from riskweave.operators.sampling import top_k_per_group
from riskweave.operators.space_partition import SpacePartition
from riskweave.runtime import checkpoint, ship_package

POINTS_PER_BOX = 2048

# Halving the radius skips boxes that barely overlap it. These are the majority and contain few neighbours.
APPROXIMATE_RADIUS_FACTOR = 0.5
# Search the few boxes within this fraction of the radius first, as they shrink it to nearly its final value.
_ADJACENT_RADIUS_FACTOR = 0.25

_PAIR_SCHEMA = pa.schema(
    {
        "id": "int64",
        "fold": "int32",
        "neighbor_id": "int64",
        "neighbor_fold": "int32",
        "distance": "double",
    }
)


def find_nearest_neighbors(
    points_df: DataFrame,
    k: int,
    reach: float = 1.0,
    box_points: int = POINTS_PER_BOX,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``(id, neighbor_rank, neighbor_id, distance)`` rows.

    ``points_df`` must contain ``(id, vector)`` rows with finite values and is read several times. Self-matches are
    excluded and ties are broken by the smaller id. If there are fewer than ``k`` other points, all are returned.
    A ``reach`` of 1 gives exact results. A smaller value searches only that fraction of the radius, so a returned
    distance is at most ``1 / reach`` times the true distance at that rank.
    """
    return top_k_neighbors(
        _find_candidate_pairs(
            points_df.withColumn("fold", F.lit(0)), k, False, reach, box_points, seed
        ),
        k,
    )


def find_neighbors_by_fold(
    points_df: DataFrame,
    k: int,
    box_points: int = POINTS_PER_BOX,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(id, fold, neighbor_id, neighbor_fold, distance)`` neighbour pairs for ``(id, vector, fold)`` rows.

    After filtering out at most one fold from both sides, :func:`top_k_neighbors` gives the exact neighbours among
    the remaining points, so one search can be reused for every cross-validation split.
    """
    return _top_k_neighbors_per_fold(
        _find_candidate_pairs(points_df, k, True, 1.0, box_points, seed), k
    )


def top_k_neighbors(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest pairs for each point, with their ``neighbor_rank``."""
    nearest_df = top_k_per_group(
        pairs_df, ["id"], [F.col("distance"), F.col("neighbor_id")], k, "neighbor_rank"
    )
    return nearest_df.select("id", "neighbor_rank", "neighbor_id", "distance")


def _top_k_neighbors_per_fold(pairs_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs_df, ["id", "neighbor_fold"], [F.col("distance"), F.col("neighbor_id")], k
    ).drop("rank")


def _find_candidate_pairs(
    points_df: DataFrame,
    k: int,
    allow_holdout: bool,
    reach: float,
    box_points: int,
    seed: int,
) -> DataFrame:
    spark = points_df.sparkSession
    ship_package(spark)
    # Among duplicate vectors, only the k + 1 smallest ids can be neighbours. Drop the rest to keep the search cheap.
    candidates_df = checkpoint(_limit_duplicate_vectors(points_df, k + 1))
    space = SpacePartition.fit(candidates_df, candidates_df.count(), box_points, seed)
    reference_df = candidates_df.withColumn("box", space.home(spark))
    query_df = checkpoint(points_df.withColumn("box", space.home(spark)))
    unbounded_df = query_df.withColumn("radius", F.lit(math.inf))
    same_box_pairs_df = checkpoint(
        _top_k_neighbors_per_fold(
            _search_boxes(unbounded_df, reference_df, k, box_points, space.n_boxes), k
        )
    )
    tightened_space = space.tightened(reference_df)

    def add_search_radii(df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        return (
            df.hint("merge")
            .join(_compute_search_radii(pairs_df, k, allow_holdout), "id", "left")
            .fillna(math.inf, ["radius"])
        )

    def find_other_boxes(radius_factor: float) -> Column:
        return F.array_remove(
            tightened_space.boxes_within(spark, F.col("radius") * radius_factor),
            F.col("box"),
        )

    def search(df: DataFrame, boxes_col: str) -> DataFrame:
        exploded_df = df.select(
            "id", "vector", "fold", "radius", F.explode(boxes_col).alias("box")
        )
        return _search_boxes(exploded_df, reference_df, k, box_points, space.n_boxes)

    cross_box_query_df = add_search_radii(query_df, same_box_pairs_df).where(
        F.size(find_other_boxes(reach)) > 0
    )
    cross_box_query_df = checkpoint(
        cross_box_query_df.withColumn(
            "adjacent", find_other_boxes(min(reach, _ADJACENT_RADIUS_FACTOR))
        )
    )
    if cross_box_query_df.isEmpty():
        return same_box_pairs_df
    nearby_pairs_df = checkpoint(
        _top_k_neighbors_per_fold(
            same_box_pairs_df.unionByName(search(cross_box_query_df, "adjacent")), k
        )
    )
    remaining_boxes = F.array_except(find_other_boxes(reach), "adjacent")
    remaining_query_df = add_search_radii(
        cross_box_query_df.drop("radius"), nearby_pairs_df
    ).withColumn("farther", remaining_boxes)
    return nearby_pairs_df.unionByName(
        search(checkpoint(remaining_query_df.where(F.size("farther") > 0)), "farther")
    )


def _limit_duplicate_vectors(points_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` rows with the smallest ids for each vector and fold.

    Spark rebuilds both arrays of doubles on every sort comparison. Sorting by a hash first means the arrays are
    only compared when their hashes match.
    """
    hashed_df = points_df.withColumn("vector_hash", F.xxhash64("vector"))
    return top_k_per_group(
        hashed_df, ["vector_hash", "vector", "fold"], [F.col("id")], max_copies
    ).drop("vector_hash", "rank")


def _compute_search_radii(
    pairs_df: DataFrame, k: int, allow_holdout: bool
) -> DataFrame:
    """Return the smallest radius that contains ``k`` neighbours for each point.

    With ``allow_holdout``, ``k`` neighbours must remain after excluding the fold that contributes the most.
    """
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    ranked_df = pairs_df.withColumn("found", F.row_number().over(distance_window))
    if allow_holdout:
        ranked_df = ranked_df.withColumn(
            "in_fold",
            F.row_number().over(distance_window.partitionBy("id", "neighbor_fold")),
        )
        ranked_df = ranked_df.withColumn(
            "found", F.col("found") - F.max("in_fold").over(distance_window)
        )
    return (
        ranked_df.where(F.col("found") >= k)
        .groupBy("id")
        .agg(F.min("distance").alias("radius"))
    )


def _search_boxes(
    query_df: DataFrame, reference_df: DataFrame, k: int, box_points: int, n_boxes: int
) -> DataFrame:
    """Find neighbours within each box, salting boxes that are oversized on either side into blocks to limit skew."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("box").agg(
            F.ceil(F.count("*") / (2 * box_points)).alias(f"{side}_blocks")
        )

    block_counts_df = checkpoint(
        count_blocks(query_df, "seeker").join(
            count_blocks(reference_df, "resident"), "box"
        )
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks"))
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        joined_df = df.join(
            (
                F.broadcast(block_counts_df)
                if n_boxes <= MAX_BROADCAST_KEYS
                else block_counts_df
            ),
            "box",
        )
        return joined_df.select(
            *df.columns, own_block.alias(side), other_blocks.alias(other_side)
        )

    block = ["box", "seeker", "resident"]
    return _search_blocks(
        assign_blocks(query_df, "seeker", "resident"),
        assign_blocks(reference_df, "resident", "seeker"),
        block,
        k,
    )


def _search_blocks(
    query_df: DataFrame, reference_df: DataFrame, block: list[str], k: int
) -> DataFrame:
    def search_block(table: pa.Table) -> pa.Table:
        queries = table.filter(table["radius"].is_valid())
        references = table.filter(table["radius"].is_null())
        folds = references["fold"].unique() if queries.num_rows else []
        fold_pairs = [
            _nearest_in_block(
                queries, references.filter(pc.equal(references["fold"], fold)), k
            )
            for fold in folds
        ]
        return pa.concat_tables([_PAIR_SCHEMA.empty_table(), *fold_pairs])

    combined_df = query_df.select(*block, "id", "vector", "fold", "radius").unionByName(
        reference_df.select(*block, "id", "vector", "fold"), allowMissingColumns=True
    )
    return combined_df.groupBy(*block).applyInArrow(
        search_block, from_arrow_schema(_PAIR_SCHEMA)
    )


def _nearest_in_block(queries: pa.Table, references: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest reference points within each query point's search radius."""
    query_ids = queries["id"].to_numpy()
    radii = queries["radius"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    ref_ids = references["id"].to_numpy()
    ref_vectors = to_matrix(references["vector"])
    query_idx, ref_idx = _select_candidates(query_vectors, ref_vectors, radii, k + 1)
    distances = np.empty(len(query_idx))
    for batch in get_row_slices(len(query_idx), query_vectors.shape[1]):
        distances[batch] = np.linalg.norm(
            query_vectors[query_idx[batch]] - ref_vectors[ref_idx[batch]], axis=1
        )
    order = np.lexsort((ref_ids[ref_idx], distances, query_idx))
    order = order[(query_ids[query_idx] != ref_ids[ref_idx])[order]]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[ranks < k]
    pair_sides = (
        table.select(["id", "fold"]).take(row_idx[top_k_idx])
        for table, row_idx in ((queries, query_idx), (references, ref_idx))
    )
    return pa.table(
        [
            *(column for side in pair_sides for column in side.columns),
            distances[top_k_idx],
        ],
        _PAIR_SCHEMA,
    )


def _select_candidates(
    query_vectors: np.ndarray, ref_vectors: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that include each query's ``k`` nearest reference vectors within its radius.

    A matrix product computes all squared distances at once, but loses precision on unscaled amounts. It is
    therefore only used to prune pairs that exceed the distance threshold by more than the rounding error.
    """
    centre = np.median(ref_vectors, axis=0)
    query_vectors = query_vectors - centre
    ref_vectors = ref_vectors - centre
    query_sq_norms = (query_vectors**2).sum(axis=1)
    ref_sq_norms = (ref_vectors**2).sum(axis=1)
    kth_idx = min(k, len(ref_vectors)) - 1
    pairs = []
    for batch in get_row_slices(len(query_vectors), len(ref_vectors)):
        sq_norm_sums = query_sq_norms[batch, None] + ref_sq_norms
        sq_distances = sq_norm_sums - 2 * query_vectors[batch] @ ref_vectors.T
        error_bound = sq_norm_sums * (
            4 * (query_vectors.shape[1] + 4) * np.finfo(float).eps
        )
        threshold = np.minimum(
            np.partition(sq_distances + error_bound, kth_idx, axis=1)[:, kth_idx],
            radii[batch] ** 2,
        )
        pairs.append(
            np.argwhere(~(sq_distances - error_bound > threshold[:, None]))
            + [batch.start, 0]
        )
    return tuple(np.concatenate(pairs).T)
