"""A k-d tree that partitions a vector space into boxes with similar point counts, for use as shuffle keys."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_matrix
from riskweave.functions.randomness import random_uniform
from riskweave.runtime import checkpoint

# Boxes are split until they hold at most this many sampled points; each child keeps at least a quarter of that.
_SAMPLE_PER_BOX = 64
# Caps the tree at about a million boxes, or 40 MB of splits to broadcast.
_MAX_SAMPLE_ROWS = 2**24
_SAMPLE_PER_TASK = 4096
# Bounding boxes add at most 64 MB to the broadcast, because they cover fewer axes in larger trees.
_BOUNDING_BOX_AXES = 24
_MAX_BOUNDING_BOX_INTERVALS = 2**22

_SPLIT_SCHEMA = pa.schema(
    [("box", pa.int64()), ("axis", pa.int64()), ("position", pa.float64())]
)


@dataclass(frozen=True)
class BoundingBoxes:
    """The minimum and maximum coordinates of each box's points along ``axes``, sorted by ``box``."""

    axes: np.ndarray
    box: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def distances(
        self, vectors: np.ndarray, row_idx: np.ndarray, box: np.ndarray
    ) -> np.ndarray:
        """For each ``(row_idx, box)`` pair, return a lower bound on the distance from that vector to the box's points."""
        box_idx = np.searchsorted(self.box, box)
        sq_dist = np.zeros(len(row_idx))
        for axis, low, high in zip(self.axes, self.low.T, self.high.T):
            value = vectors[row_idx, axis]
            sq_dist += (value - np.clip(value, low[box_idx], high[box_idx])) ** 2
        return np.sqrt(sq_dist)


@dataclass(frozen=True)
class SpacePartition:
    """An array-backed k-d tree whose root, box 1, covers the whole space.

    Box ``b`` splits into ``2b``, for values up to and including ``position`` on ``axis``, and ``2b + 1``. The arrays
    describe the internal nodes, sorted by ``box``. ``low`` and ``high`` are a box's bounds on its split axis.
    """

    box: np.ndarray
    axis: np.ndarray
    position: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hulls: BoundingBoxes | None = None

    @classmethod
    def fit(
        cls, points: DataFrame, n_points: int, box_points: int, seed: int
    ) -> SpacePartition:
        """Fit a tree to ``(id, vector)`` rows, targeting at most ``box_points`` rows per box.

        Each pass splits every box into about 64, using one task and a bounded sample per box.
        """
        tree = cls._from_cuts(splits := _SPLIT_SCHEMA.empty_table())
        fraction = min(
            1.0, _SAMPLE_PER_BOX / box_points, _MAX_SAMPLE_ROWS / max(n_points, 1)
        )
        sample = points.withColumn("lot", random_uniform("boxes", seed, "id")).where(
            F.col("lot") < fraction
        )
        n_boxes = max(n_points * fraction / _SAMPLE_PER_BOX, 1)
        for _ in range(
            math.ceil(math.log(n_boxes, _SAMPLE_PER_TASK / _SAMPLE_PER_BOX))
        ):
            downsampled = downsample_boxes(
                checkpoint(sample.withColumn("box", tree.home(points.sparkSession))),
                fraction,
            )
            new_splits = downsampled.groupBy("box").applyInArrow(
                _split_box, "box bigint, axis bigint, position double"
            )
            tree = cls._from_cuts(
                splits := pa.concat_tables([splits, new_splits.toArrow()])
            )
        return tree

    @classmethod
    def _from_cuts(cls, splits: pa.Table) -> SpacePartition:
        box, axis, position = (
            column.to_numpy() for column in splits.sort_by("box").columns
        )
        low = np.full(len(box), -np.inf)
        high = np.full(len(box), np.inf)
        child = box
        while (has_parent := child > 1).any():
            parent = np.searchsorted(box, child // 2)
            same_axis = has_parent & (axis[parent] == axis)
            high = np.where(
                same_axis & (child % 2 == 0), np.minimum(high, position[parent]), high
            )
            low = np.where(
                same_axis & (child % 2 == 1), np.maximum(low, position[parent]), low
            )
            child = child // 2
        return cls(box, axis, position, low, high)

    @property
    def n_boxes(self) -> int:
        return len(self.box) + 1

    def tightened(self, points: DataFrame) -> SpacePartition:
        """Return the tree with a bounding box around each leaf's points, on the most frequently split axes.

        ``points`` must be the fitted points with their assigned ``box``, so that no box is empty.
        """
        axes, n_splits = np.unique(self.axis, return_counts=True)
        axes = axes[
            np.argsort(-n_splits)[
                : min(_BOUNDING_BOX_AXES, _MAX_BOUNDING_BOX_INTERVALS // self.n_boxes)
            ]
        ]
        if not len(axes):
            return self
        bounds = (
            F.array(*(agg_fn(F.col("vector")[axis]) for axis in axes.tolist()))
            for agg_fn in (F.min, F.max)
        )
        box, low, high = (
            points.groupBy("box").agg(*bounds).toArrow().sort_by("box").columns
        )
        return replace(
            self,
            hulls=BoundingBoxes(axes, box.to_numpy(), to_matrix(low), to_matrix(high)),
        )

    def home(self, spark: SparkSession) -> Column:
        """Return the box that contains each row's ``vector``."""
        return (
            self.boxes_within(spark, F.lit(-1.0))[0]
            if len(self.box)
            else F.lit(1).cast("bigint")
        )

    def boxes_within(self, spark: SparkSession, radius: Column) -> Column:
        """Return the box that contains each row's ``vector`` and every other box within ``radius`` of that vector."""
        broadcast_tree = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<bigint>")
        def boxes_within(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            return broadcast_tree.value.descend(to_matrix(vectors), radii.to_numpy())

        return boxes_within.asNondeterministic()("vector", radius)

    def descend(self, vectors: np.ndarray, radii: np.ndarray) -> pa.Array:
        """Traverse the tree to find each vector's leaves, also visiting the far child when it is within the radius."""
        row_idx, box, sq_dist = (
            np.arange(len(vectors)),
            np.ones(len(vectors), np.int64),
            np.zeros(len(vectors)),
        )
        in_box, radii = np.ones(len(vectors), bool), radii * (1 + 1e-9)
        leaves = [(row_idx[:0], box[:0], in_box[:0])]
        while len(row_idx):
            split_idx = np.searchsorted(self.box, box)
            is_internal = np.searchsorted(self.box, box, side="right") > split_idx
            leaves.append(
                (row_idx[~is_internal], box[~is_internal], in_box[~is_internal])
            )
            row_idx, box, in_box, sq_dist, split_idx = (
                arr[is_internal] for arr in (row_idx, box, in_box, sq_dist, split_idx)
            )
            value = vectors[row_idx, self.axis[split_idx]]
            axis_offset = value - np.clip(
                value, self.low[split_idx], self.high[split_idx]
            )
            far_sq_dist = sq_dist + (
                (value - self.position[split_idx]) ** 2 - axis_offset**2
            )
            visit_far = np.sqrt(far_sq_dist) <= radii[row_idx]
            near_child = 2 * box + (value > self.position[split_idx])
            row_idx = np.concatenate([row_idx, row_idx[visit_far]])
            box = np.concatenate([near_child, near_child[visit_far] ^ 1])
            sq_dist = np.concatenate([sq_dist, far_sq_dist[visit_far]])
            in_box = np.pad(in_box, (0, visit_far.sum()))
        row_idx, box, in_box = map(np.concatenate, zip(*leaves))
        if self.hulls:
            in_range = in_box | (
                self.hulls.distances(vectors, row_idx, box) <= radii[row_idx]
            )
            row_idx, box = row_idx[in_range], box[in_range]
        order = np.argsort(row_idx, kind="stable")
        offsets = np.searchsorted(row_idx[order], np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), box[order])


def downsample_boxes(sample: DataFrame, fraction: float) -> DataFrame:
    """Downsample each ``box`` to at most about ``_SAMPLE_PER_TASK`` rows. ``lot`` must be uniform on ``[0, fraction)``.

    Rows are filtered map-side, before any shuffle. The broadcast has one count per box, so its size is bounded.
    """
    with_counts = sample.join(F.broadcast(sample.groupBy("box").count()), "box")
    return with_counts.where(
        F.col("lot") * F.col("count") < fraction * _SAMPLE_PER_TASK
    ).drop("count")


def _split_box(sample: pa.Table) -> pa.Table:
    """Recursively split a box at the median, on the axis with the widest spread that gives a roughly balanced split."""
    splits = []
    stack = [(sample["box"][0].as_py(), to_matrix(sample.sort_by("lot")["vector"]))]
    while stack:
        box, points = stack.pop()
        if len(points) <= _SAMPLE_PER_BOX:
            continue
        medians = np.median(points, axis=0)
        positions = np.where(
            (points <= medians).mean(axis=0) > 0.75,
            np.nextafter(medians, -np.inf),
            medians,
        )
        is_balanced = np.abs((points <= positions).mean(axis=0) - 0.5) <= 0.25
        if is_balanced.any():
            axis = int(
                np.argmax(
                    np.where(is_balanced, np.abs(points - medians).mean(axis=0), -1)
                )
            )
            splits.append({"box": box, "axis": axis, "position": positions[axis]})
            is_left = points[:, axis] <= positions[axis]
            stack += [(2 * box, points[is_left]), (2 * box + 1, points[~is_left])]
    return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)
