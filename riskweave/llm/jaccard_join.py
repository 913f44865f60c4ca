"""Exact, size-aware Jaccard self-join on word shingles, based on Deng, Tao and Li (2018).

Identical texts are deduplicated, and each set is sorted rarest shingle first (see ``shingle_sets``). The join uses
prefix filtering: two similar sets have their first common shingle within a short prefix of both, and their first
two within a prefix one element longer.

- Small sets enumerate the two-shingle subsets of the longer prefix and are joined on those subsets.
- Large sets use an inverted index of single prefix shingles.
- The size boundary between the two minimises the estimated cost for the corpus.

Candidate pairs are never materialized. Posting lists with the same smallest member are merged into a candidate
group (``neighbourhood``), so each set is shuffled once per group rather than once per list. Groups are verified in
bounded tiles (see ``set_tiles``).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    Materializer,
    text_as_binary,
    column,
    content_digest,
    materialize,
    unique_column_name,
    join_lookup,
    working_tables,
)
from riskweave.llm.set_tiles import compute_link_counts, find_similarity_components
from riskweave.llm.shingle_sets import build_ordered_shingle_sets
from riskweave.runtime import ship_package

# Each signature adds a shuffled row, which costs about as much as scanning this many postings within a task.
_ENTRIES_PER_SIGNATURE = 1000
_MAX_SIZE_BOUNDARY = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard self-join.

    ``size_boundary``, ``chunk_sets`` and ``block_bytes`` affect performance only, never the result. If
    ``size_boundary`` is None, it is chosen by estimated cost.

    ``count_links`` compares every pair of near-duplicates, so its runtime is quadratic in the largest group size.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    count_links: bool = False
    size_boundary: int | None = None
    chunk_sets: int = 500
    block_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def near_duplicate_groups(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``component_size`` in rows.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct
    shingles, compared by 64-bit hash; a text shorter than the shingle size forms a single shingle. Two documents
    are linked if their Jaccard similarity is greater than or equal to the threshold. If ``count_links`` is set,
    ``n_links`` is the number of other rows linked to the document.

    Texts without words, including nulls, form singleton components. Long texts are not truncated. Duplicate rows
    and rows that share an id are separate documents. Null ids are ignored when choosing the smallest id. Empty
    input returns no rows. Other columns pass through unless overwritten by an output column.
    """

    def build_component_struct(match: Column) -> Column:
        has_words = match["size"] > 0
        link_count_cols = (
            [F.when(has_words, match["n_links"]).otherwise(0).alias("n_links")]
            if settings.count_links
            else []
        )
        return F.struct(
            match["size"].alias("n_shingles"),
            F.when(has_words, match["component_id"])
            .otherwise(column(id_col))
            .alias("component_id"),
            F.when(has_words, match["component_size"])
            .otherwise(1)
            .alias("component_size"),
            *link_count_cols,
        )

    return join_lookup(
        docs,
        content_digest(text_as_binary(text_col)),
        _cluster_texts(docs, settings, id_col, text_col),
        build_component_struct,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups`` to a single row, keeping the smallest id.

    Ties are broken by text hash, then by the other columns. All rows without words are kept.
    """
    key_col = unique_column_name(docs, "_digest")
    rank_col = unique_column_name(docs, "_place")
    has_words = column(text_col).rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
    representatives = _cluster_texts(docs, settings, id_col, text_col).where("is_first")
    representatives = representatives.select(
        F.struct("key", F.col("component_id").alias("id")).alias(key_col)
    )
    dedup_key = F.struct(
        content_digest(text_as_binary(text_col)).alias("key"),
        column(id_col).alias("id"),
    )
    tiebreaker = F.to_json(
        F.struct(*(column(name) for name in docs.drop(text_col).columns))
    )
    return (
        docs.where(has_words)
        .withColumn(key_col, dedup_key)
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .where(F.col(rank_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, rank_col)
        .unionByName(docs.where(~has_words))
    )


def _cluster_texts(
    docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per distinct text with its digest (``key``), set ``size``, and component id and size.

    ``is_first`` marks the representative text of each component.
    """
    ship_package(docs.sparkSession)
    with working_tables(docs.sparkSession, "shingles") as store:
        texts = store(
            docs.select(
                column(id_col).alias("id"), text_as_binary(text_col).alias("text")
            )
            .groupBy(content_digest(F.col("text")).alias("key"))
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.first("text").alias("text"),
            )
            .withColumns(
                {"node": F.monotonically_increasing_id(), "n_bytes": F.length("text")}
            )
        )
        sets = store(
            build_ordered_shingle_sets(
                texts, settings.shingle_words, settings.fraction, settings.block_bytes
            )
        )
        candidate_sets = sets.where("scan_cost > 0")
        members = store(_build_candidate_groups(candidate_sets, settings, store))
        roots = find_similarity_components(
            members, candidate_sets, settings.fraction, settings.chunk_sets, store
        )

        nodes = (
            texts.drop("text")
            .join(sets.select("node", "size"), "node")
            .join(roots, "node", "left")
        )
        nodes = store(nodes.withColumn("root", F.coalesce("root", "node")))
        components = nodes.groupBy("root").agg(
            F.min("id").alias("component_id"),
            F.sum("copies").alias("component_size"),
            F.min_by("key", F.struct(F.isnull("id"), "id", "key")).alias("first_key"),
        )
        groups = nodes.join(store(components), "root").withColumn(
            "is_first", F.col("key") == F.col("first_key")
        )
        output_cols = ["size", "component_id", "component_size", "is_first"]
        if settings.count_links:
            copies = texts.select("node", "copies")
            link_counts = compute_link_counts(
                members,
                candidate_sets,
                copies,
                settings.fraction,
                settings.chunk_sets,
                store,
            )
            groups = groups.join(link_counts, "node", "left")
            output_cols.append(
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
            )
        return materialize(groups.select("key", *output_cols), "text-groups")


def _prefix_lengths(threshold: Fraction) -> tuple[Column, Column]:
    """Return the full and core prefix lengths of the ``shared`` shingle array.

    The full prefix contains a set's first common shingle with any similar set. The core prefix contains its first
    common shingle with any similar set of equal or greater size.
    """

    def compute_length(overlap_ratio: Fraction) -> Column:
        min_overlap = F.ceil(
            F.col("size") * overlap_ratio.numerator / overlap_ratio.denominator
        )
        return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")

    return compute_length(threshold), compute_length(2 * threshold / (1 + threshold))


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Choose the maximum set size for subset enumeration, minimising estimated signature and posting scan cost."""
    prefix_len, core_len = (
        length.cast("double") for length in _prefix_lengths(threshold)
    )
    stats_by_size = sets.groupBy(
        F.least("size", F.lit(_MAX_SIZE_BOUNDARY + 1)).alias("size")
    ).agg(
        F.sum(prefix_len * (prefix_len + 1) / 2),
        F.sum(prefix_len),
        F.sum(core_len),
        F.sum("scan_cost"),
    )
    sizes, subsets, postings, core_postings, scan_costs = (
        np.array(stats_by_size.collect(), float).reshape(-1, 5).T
    )

    def estimate_cost(boundary: float) -> float:
        is_small = sizes <= boundary
        can_match_large = is_small & (sizes >= float(threshold) * (boundary + 1))
        n_signatures = (
            subsets[is_small].sum()
            + core_postings[can_match_large].sum()
            + postings[~is_small].sum()
        )
        return _ENTRIES_PER_SIGNATURE * n_signatures + scan_costs[~is_small].sum()

    return int(
        min([0, *np.sort(sizes[sizes <= _MAX_SIZE_BOUNDARY])], key=estimate_cost)
    )


def _build_candidate_groups(
    sets: DataFrame, settings: JoinSettings, store: Materializer
) -> DataFrame:
    """Return candidate group memberships as (neighbourhood, node, size, is_core) rows.

    ``is_core`` marks members that could be the smaller set of a similar pair within the group.
    """
    threshold = settings.fraction
    boundary = (
        choose_size_boundary(sets, threshold)
        if settings.size_boundary is None
        else settings.size_boundary
    )
    postings = sets.select(
        "node", "size", F.inline_outer(_build_signatures(threshold, boundary))
    )
    posting_lists = postings.groupBy("signature").agg(
        F.min("node").alias("neighbourhood"),
        ((F.count("*") > 1) & F.max("is_core") & F.max("probes")).alias("may_link"),
    )
    return (
        postings.join(
            store(posting_lists.where("may_link").drop("may_link")), "signature"
        )
        .groupBy("neighbourhood", "node", "size")
        .agg(F.max("is_core").alias("is_core"))
    )


def _build_signatures(threshold: Fraction, boundary: int) -> Column:
    """Build the array of (signature, is_core, probes) postings for each set.

    A small set that is big enough to match a large one is also added to the inverted index, but does not probe it.
    """
    prefix_len, core_len = _prefix_lengths(threshold)

    def build_posting(signature: Column, is_core: Column, probes: bool) -> Column:
        return F.struct(
            signature.alias("signature"),
            is_core.alias("is_core"),
            F.lit(probes).alias("probes"),
        )

    def build_shingle_postings(length: Column, probes: bool) -> Column:
        return F.transform(
            F.slice("shared", 1, length),
            lambda shingle, index: build_posting(shingle, index < core_len, probes),
        )

    # Past the end of the array the second shingle is null, which lets sets that need only one common shingle match.
    def build_pair_postings(end_index: Column) -> Column:
        preceding = F.slice("shared", 1, end_index)
        second = F.get("shared", end_index)
        return F.transform(
            preceding,
            lambda first: build_posting(
                F.xxhash64(first, second), end_index <= core_len, True
            ),
        )

    pair_postings = F.flatten(
        F.transform(F.sequence(F.lit(1), prefix_len), build_pair_postings)
    )
    can_match_large = (
        F.col("size") * threshold.denominator >= (boundary + 1) * threshold.numerator
    )
    return (
        F.when(F.col("size") > boundary, build_shingle_postings(prefix_len, True))
        .when(
            can_match_large,
            F.concat(pair_postings, build_shingle_postings(core_len, False)),
        )
        .otherwise(pair_postings)
    )
