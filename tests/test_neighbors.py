"""Tests for nearest neighbour search and oversampling, with a brute-force reference for the search."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskweave.operators import neighbors
from riskweave.operators.neighbors import (
    APPROXIMATE_RADIUS_FACTOR,
    top_k_neighbors,
    find_nearest_neighbors,
    find_neighbors_by_fold,
)
from riskweave.operators.oversampling import oversample
from riskweave.operators.sampling import top_k_per_group
from riskweave.operators.space_partition import SpacePartition, downsample_boxes
from riskweave.runtime import checkpoint, ship_package
from tests.helpers import assert_same_rows, make_feature_table, get_physical_plan

RNG = np.random.default_rng(3)
POINT_CLOUDS = {
    "uneven scales": RNG.lognormal(size=(900, 5)) * [1e6, 1e5, 1e3, 1, 1],
    "a third are copies": np.r_[np.ones((300, 3)), RNG.normal(size=(600, 3))],
    "ties on a grid": RNG.integers(0, 9, (900, 3)).astype(float),
    "far from the origin": np.r_[
        8.8e9 + RNG.normal(size=(450, 4)), RNG.normal(size=(450, 4))
    ],
    "no even cut": (RNG.random((500, 40)) < 0.05).astype(float),
    "fewer than k": RNG.normal(size=(4, 2)),
}


def make_points_df(spark, vectors):
    return make_feature_table(spark, vectors).rows.toDF("id", "vector")


def brute_force_knn(vectors, k, ids=None):
    ids = np.arange(len(vectors)) if ids is None else np.asarray(ids)
    records = []
    for point_id, vector in zip(ids, vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        nearest = [
            idx for idx in np.lexsort((ids, distances))[: k + 1] if ids[idx] != point_id
        ][:k]
        records += [
            (point_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, start=1)
        ]
    pairs = pd.DataFrame(
        records, columns=["id", "neighbor_rank", "neighbor_id", "distance"]
    )
    return pairs.astype({"neighbor_rank": "int32"})


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_partitioned_knn_matches_brute_force(spark, cloud):
    neighbors_df = find_nearest_neighbors(
        make_points_df(spark, POINT_CLOUDS[cloud]), k=7, box_points=64
    )
    assert_same_rows(neighbors_df, pa.table(brute_force_knn(POINT_CLOUDS[cloud], 7)))


def test_duplicate_detection_sorts_by_vector_hash(spark, monkeypatch):
    checkpointed_dfs = []
    monkeypatch.setattr(
        neighbors,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    vectors = np.array([[0.0, 1], [-0.0, 1], [0.0, 1], [-0.0, 1], [2, 1]])
    assert_same_rows(
        find_nearest_neighbors(make_points_df(spark, vectors), k=1),
        pa.table(brute_force_knn(vectors, 1)),
    )
    candidates = checkpointed_dfs[0]
    leading_sort_keys = re.findall(
        r"\) Sort\n.*\nArguments: \[(\w+)", get_physical_plan(candidates)
    )
    assert set(leading_sort_keys) == {"vector_hash"}
    assert sorted(row.id for row in candidates.collect()) == [0, 1, 4]


def test_approximate_knn_has_high_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 6))
    actual = find_nearest_neighbors(
        make_points_df(spark, vectors), 10, APPROXIMATE_RADIUS_FACTOR, box_points=128
    ).toPandas()
    joined = actual.merge(
        brute_force_knn(vectors, 10), on=["id", "neighbor_rank"], suffixes=("", "_true")
    )
    assert (
        len(joined) == 30_000
        and (joined.distance <= joined.distance_true / APPROXIMATE_RADIUS_FACTOR).all()
    )
    assert (
        joined.distance <= joined.groupby("id").distance_true.transform("max")
    ).mean() > 0.9


def test_boxes_are_balanced_and_small_radius_intersects_few(spark):
    ship_package(spark)
    points = make_points_df(spark, np.random.default_rng(5).random((20_000, 3)))
    space = SpacePartition.fit(points, 20_000, box_points=100, seed=1)
    assert (
        points.select(space.home(spark).alias("box"))
        .groupBy("box")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    avg_boxes_visited = (
        points.select(F.size(space.boxes_within(spark, F.lit(0.03))).alias("n"))
        .agg(F.avg("n"))
        .first()[0]
    )
    assert space.n_boxes >= 200 and avg_boxes_visited < 4


def test_tightened_bounds_prune_more_boxes_without_missing_neighbors(spark):
    ship_package(spark)
    vectors = POINT_CLOUDS["uneven scales"]
    points = make_points_df(spark, vectors)
    space = SpacePartition.fit(points, len(vectors), box_points=64, seed=1)
    tightened = space.tightened(points.withColumn("box", space.home(spark)))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    radii = np.sort(distances)[:, 7]
    box_ids = (
        tightened.descend(vectors, np.full(len(vectors), -1.0)).flatten().to_numpy()
    )
    intersected = tightened.descend(vectors, radii)
    assert all(
        set(box_ids[in_radius]) <= set(boxes)
        for in_radius, boxes in zip(
            distances <= radii[:, None], intersected.to_pylist()
        )
    )
    assert len(intersected.flatten()) < len(space.descend(vectors, radii).flatten())


@pytest.mark.parametrize("cloud", ["uneven scales", "a third are copies"])
def test_single_search_is_exact_with_any_fold_held_out(spark, cloud):
    vectors, ids = POINT_CLOUDS[cloud], np.arange(900)
    points = make_points_df(spark, vectors).withColumn(
        "fold", (F.col("id") / 180).cast("int")
    )
    pairs = checkpoint(find_neighbors_by_fold(points, k=5, box_points=64))
    for held_out_fold in range(-1, 5):
        neighbors_df = top_k_neighbors(
            pairs.where(
                f"fold != {held_out_fold} AND neighbor_fold != {held_out_fold}"
            ),
            5,
        )
        train_mask = ids // 180 != held_out_fold
        assert_same_rows(
            neighbors_df,
            pa.table(brute_force_knn(vectors[train_mask], 5, ids[train_mask])),
        )


def test_boxes_are_downsampled_before_shuffle(spark):
    sample = checkpoint(
        spark.range(200_000).select(F.lit(1).alias("box"), (F.rand(1) / 2).alias("lot"))
    )
    downsampled_df = downsample_boxes(sample, fraction=0.5)
    assert not any(
        operator in get_physical_plan(downsampled_df)
        for operator in ("SinglePartition", "Sort", "Window", "NestedLoop")
    )
    assert 3800 < downsampled_df.count() < 4400


def test_large_top_k_is_limited_per_partition_first(spark):
    top_k_df = top_k_per_group(
        spark.range(20_000, numPartitions=4).withColumn("g", F.lit(1)),
        ["g"],
        [F.desc("id")],
        1500,
    )
    assert "hashpartitioning(_origin" in get_physical_plan(top_k_df)
    assert sorted((row.rank, row.id) for row in top_k_df.collect()) == [
        (rank, 20_000 - rank) for rank in range(1, 1501)
    ]


def test_synthetic_rows_interpolate_between_minority_rows(spark):
    table = make_feature_table(spark, [[9, 9]] * 7 + [[0, 0], [2, 2]], [0] * 7 + [1, 1])
    synthetic = oversample(table, neighbors=30).rows.where("copy_no > 0").collect()
    assert sorted(row.copy_no for row in synthetic) == [1, 1, 2, 2, 3]
    assert all(
        row.target == 1 and 0 <= row.features[0] == row.features[1] <= 2
        for row in synthetic
    )


@pytest.mark.parametrize("labels", [[0, 0, 0, 1], [1, 1, 1, 1], [0, 0, 1, 1]])
def test_oversampling_is_noop_with_too_few_minority_rows_or_balanced_classes(
    spark, labels
):
    assert oversample(make_feature_table(spark, np.eye(4), labels)).rows.count() == 4


def test_oversampling_is_independent_of_partitioning(spark):
    table = make_feature_table(
        spark, POINT_CLOUDS["a third are copies"], np.arange(900) % 10 > 0
    )
    balanced = oversample(table)
    assert balanced.rows.where("target = 0").count() == 810
    assert_same_rows(
        balanced.long(), oversample(table.apply(lambda df: df.repartition(5))).long()
    )
