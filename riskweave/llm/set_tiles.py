"""Exact Jaccard similarity links between the sets in each neighbourhood, computed in tiles of bounded size.

Each neighbourhood is partitioned into chunks, and a tile contains one or two chunks. A tile outputs at most one row
per set rather than one per pair. Large neighbourhoods consist mostly of near-duplicates, so a first pass connects
them using one tile per chunk. Only the sets outside the largest component are then compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import find_run_starts, iter_run_bounds, rebatch_by_key
from riskweave.llm.components import connected_components
from riskweave.llm.frames import Materializer

# A chunk is sized for ``chunk_sets`` sets of up to this many shingles; larger sets use proportionally more capacity.
_SHINGLES_PER_PLACE = 512
_SHORT_LIST_THRESHOLD = 12
_LONG_LISTS_PER_MATMUL = 1024


def find_similarity_components(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    chunk_sets: int,
    store: Materializer,
) -> DataFrame:
    """Return (node, root) for every node except the smallest in each connected component.

    ``members`` has columns (neighbourhood, node, size, is_core). Both endpoints of every link must share a
    neighbourhood in which at least one of them is a core member.
    """

    def find_links(tiles: DataFrame) -> DataFrame:
        tiled_sets = _partition_sets_by_tile(tiles.select("tile", "node"), sets)
        return store(
            tiled_sets.mapInArrow(
                partial(_find_spanning_links, threshold), "node long, root long"
            )
        )

    chunk_counts = store(
        members.groupBy("neighbourhood").agg(_count_chunks(chunk_sets).alias("chunks"))
    )
    n_chunks = F.col("chunks")
    chunk = _assign_chunk(n_chunks)
    partners = F.when((chunk > 0) | (n_chunks == 1), F.array(F.lit(0))).otherwise(
        _range_array(F.lit(1), n_chunks)
    )
    roots = connected_components(
        find_links(
            _assign_tiles(members.join(chunk_counts, "neighbourhood"), chunk, partners)
        ),
        store,
    )

    large_neighbourhoods = chunk_counts.where("chunks > 2")
    if large_neighbourhoods.isEmpty():
        return roots
    remaining = members.join(large_neighbourhoods, "neighbourhood", "left_semi")
    links = find_links(
        _build_cross_component_tiles(remaining, roots, chunk_sets, store)
    )
    return roots if links.isEmpty() else connected_components(roots.union(links), store)


def compute_link_counts(
    members: DataFrame,
    sets: DataFrame,
    copies: DataFrame,
    threshold: Fraction,
    chunk_sets: int,
    store: Materializer,
) -> DataFrame:
    """Return (node, n_links), where ``n_links`` sums ``copies`` over the other sets linked to the node.

    This evaluates every tile of every neighbourhood. Each pair is counted only in its first shared neighbourhood.
    """
    chunk_counts = store(
        members.groupBy("neighbourhood").agg(_count_chunks(chunk_sets).alias("chunks"))
    )
    memberships = (
        members.groupBy("node")
        .agg(F.collect_list("neighbourhood").alias("homes"))
        .join(copies, "node")
    )
    n_chunks = F.col("chunks")
    tiles = _assign_tiles(
        members.join(chunk_counts, "neighbourhood"),
        _assign_chunk(n_chunks),
        _range_array(F.lit(0), n_chunks),
    )
    earlier_neighbourhoods = F.filter(
        "homes", lambda neighbourhood: neighbourhood < F.col("neighbourhood")
    )
    tiles = tiles.join(memberships, "node").select(
        "tile",
        "node",
        "chunk",
        "partner",
        "copies",
        earlier_neighbourhoods.alias("earlier"),
    )
    counts = _partition_sets_by_tile(tiles, sets).mapInArrow(
        partial(_count_tile_links, threshold), "node long, n_links long"
    )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, chunk_sets: int, store: Materializer
) -> DataFrame:
    """Build the tiles needed to find the remaining links between components.

    Chunks are numbered consecutively across three classes: the largest component, other core members, and the rest.
    Pairs within the first class are already connected and pairs within the last have no core member, so both are
    skipped.
    """
    members = store(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_sizes = members.groupBy("neighbourhood", "root").count()
    largest = store(
        component_sizes.groupBy("neighbourhood").agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
    )
    kind = (
        F.when(F.col("root") == F.col("largest"), 0)
        .when(F.col("is_core"), 1)
        .otherwise(2)
    )
    members = store(members.join(largest, "neighbourhood").withColumn("kind", kind))
    names = ("linked", "core", "rest")
    chunk_counts = [
        _count_chunks(chunk_sets, F.col("kind") == i).alias(name)
        for i, name in enumerate(names)
    ]
    n_linked, n_core, n_rest = map(F.col, names)

    def select_by_kind(*values: Column) -> Column:
        return (
            F.when(F.col("kind") == 0, values[0])
            .when(F.col("kind") == 1, values[1])
            .otherwise(values[2])
        )

    chunk = select_by_kind(
        _assign_chunk(n_linked),
        n_linked + _assign_chunk(n_core),
        n_linked + n_core + _assign_chunk(n_rest),
    )
    n_chunks = n_linked + n_core + n_rest
    partners = select_by_kind(
        _range_array(n_linked, n_chunks),
        _range_array(F.lit(0), n_chunks),
        _range_array(F.lit(0), n_linked + n_core),
    )
    return _assign_tiles(
        members.join(
            store(members.groupBy("neighbourhood").agg(*chunk_counts)), "neighbourhood"
        ),
        chunk,
        partners,
    )


def _count_chunks(chunk_sets: int, condition: Column | None = None) -> Column:
    weight = F.greatest(F.col("size") / _SHINGLES_PER_PLACE, F.lit(1.0))
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight).otherwise(0.0))
        / chunk_sets
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("neighbourhood", "node"), n_chunks)


def _range_array(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1))


def _assign_tiles(members: DataFrame, chunk: Column, partners: Column) -> DataFrame:
    """Emit one row per member and ``partner`` chunk, with a ``tile`` id for the unordered pair of chunks."""
    paired = members.select(
        "neighbourhood",
        "node",
        chunk.alias("chunk"),
        F.explode(partners).alias("partner"),
    )
    tile = F.xxhash64(
        "neighbourhood", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    return paired.withColumn("tile", tile)


def _partition_sets_by_tile(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        tiles.join(sets.select("node", "size", "shared"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _find_spanning_links(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node in its connected component within the tile, omitting self-links."""
    for table in rebatch_by_key(batches, "tile"):
        nodes = table["node"].to_numpy()
        sizes = table["size"].to_numpy()
        roots = nodes.copy()
        for start, end in iter_run_bounds(table["tile"].to_numpy()):
            adjacency = _compute_similarity_mask(
                table["shared"][start:end], sizes[start:end], threshold
            )
            roots[start:end] = _find_component_roots(adjacency, nodes[start:end])
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _count_tile_links(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "tile"):
        sizes, chunks, partners, copies = (
            table[name].to_numpy() for name in ("size", "chunk", "partner", "copies")
        )
        counts = np.zeros(table.num_rows, np.int64)
        for tile in (
            slice(*bounds) for bounds in iter_run_bounds(table["tile"].to_numpy())
        ):
            adjacency = _compute_similarity_mask(
                table["shared"][tile], sizes[tile], threshold
            )
            adjacency &= (partners[tile, None] == chunks[tile]) & (
                _compute_intersection_sizes(table["earlier"][tile]) == 0
            )
            np.fill_diagonal(adjacency, False)
            counts[tile] = adjacency @ copies[tile]
        yield pa.record_batch({"node": table["node"].to_numpy(), "n_links": counts})


def _compute_similarity_mask(
    sets: pa.ChunkedArray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    scaled_sizes = threshold.numerator * sizes
    return (
        _compute_intersection_sizes(sets)
        * (threshold.numerator + threshold.denominator)
        - scaled_sizes
        >= scaled_sizes[:, None]
    )


def _compute_intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes using an inverted index.

    Short posting lists are scanned entry by entry; long ones are processed by matrix multiplication.
    """
    n_sets = len(sets)
    tokens = pc.list_flatten(sets).to_numpy()
    order = np.argsort(tokens)
    set_ids = np.repeat(np.arange(n_sets), pc.list_value_length(sets).to_numpy())[order]
    lengths = np.diff(find_run_starts(tokens[order]), append=len(tokens))
    in_long_list = np.repeat(lengths > _SHORT_LIST_THRESHOLD, lengths)

    pair_counts = np.zeros(n_sets * n_sets, np.int64)
    n_following = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(tokens)) - 1
    entries = np.flatnonzero(~in_long_list)
    for offset in range(1, min(_SHORT_LIST_THRESHOLD, n_sets)):
        entries = entries[n_following[entries] >= offset]
        np.add.at(pair_counts, set_ids[entries] * n_sets + set_ids[entries + offset], 1)
    overlaps = (
        pair_counts.reshape(n_sets, n_sets) + pair_counts.reshape(n_sets, n_sets).T
    )

    long_list_lengths = lengths[lengths > _SHORT_LIST_THRESHOLD]
    list_ids = np.repeat(np.arange(len(long_list_lengths)), long_list_lengths)
    set_ids = set_ids[in_long_list]
    for start, end in iter_run_bounds(list_ids // _LONG_LISTS_PER_MATMUL):
        incidence = np.zeros(
            (n_sets, list_ids[end - 1] - list_ids[start] + 1), np.float32
        )
        incidence[set_ids[start:end], list_ids[start:end] - list_ids[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
