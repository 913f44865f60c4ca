from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from riskweave.llm import queries
from riskweave.llm.components import connected_components
from riskweave.llm.frames import working_tables
from riskweave.llm.jaccard_join import (
    JoinSettings,
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
)
from riskweave.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    prose,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)


def make_near_duplicate_texts(rng: random.Random, max_edit_rate: float) -> list[str]:
    """Generate groups of edited copies above and below the similarity threshold, some with a shared header."""
    texts = []
    header = random_words(rng, 12)
    for n_copies in [70, 30, *[4] * 40]:
        length = rng.choice([1, 3, 8, 20, 50, 90]) if n_copies < 9 else 60
        original = header * rng.randrange(2) + random_words(rng, length)
        for _ in range(n_copies):
            edit_rate = rng.uniform(0, max_edit_rate)
            words = [
                prose(rng, 1) if rng.random() < edit_rate else word for word in original
            ]
            texts.append(
                " ".join(words + random_words(rng, rng.randrange(3), vocabulary=4))
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("settings", "edit_share"),
    [
        (JoinSettings(size_boundary=0, chunk_sets=4, block_bytes=9000), 0.06),
        (JoinSettings(size_boundary=55, shingle_words=2), 0.15),
        (
            JoinSettings(
                size_boundary=1000, threshold=0.5, shingle_words=1, chunk_sets=9
            ),
            0.5,
        ),
    ],
    ids=["inverted_lists", "both", "subsets"],
)
def test_components_and_link_counts_match_brute_force(spark, settings, edit_share):
    texts = make_near_duplicate_texts(random.Random(0), edit_share)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), replace(settings, count_links=True)
    )
    rows = groups_df.orderBy("doc_id").collect()
    jaccard_args = (settings.shingle_words, round(100 * settings.threshold))
    assert [
        (row.n_shingles, row.component_id) for row in rows
    ] == brute_force.find_jaccard_clusters(texts, *jaccard_args)
    degrees = Counter(
        node
        for edge in brute_force.find_jaccard_pairs(texts, *jaccard_args)
        for node in edge
    )
    assert [row.n_links for row in rows] == [
        degrees[doc_id] for doc_id in range(len(texts))
    ]
    component_sizes = Counter(row.component_id for row in rows)
    assert all(row.component_size == component_sizes[row.component_id] for row in rows)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = prose(random.Random(0), 120_000)
    texts = [*EDGE_CASE_TEXTS, "a b c d e f g", "A  B\nc d e f g h", "ONE", "É", "é"]
    texts += [long_text, f"{long_text} more", "", "one"]
    expected = dict(enumerate(brute_force.find_jaccard_clusters(texts)))
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*texts, "one", "one"], [*expected, 3, None]),
        "Component_id",
    )
    rows = collect_and_check_passthrough(near_duplicate_groups(docs_df))
    assert len(rows) == len(texts) + 2
    assert {
        row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows
    } == expected | {None: expected[3]}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    retained_ids = [
        row["doc_id"] for row in collect_and_check_passthrough(deduplicated_df)
    ]
    assert sorted(retained_ids) == sorted({root for _, root in expected.values()})


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_size_boundary_includes_sets_with_high_scan_cost(spark):
    sets = [
        (size, list(range(size)), cost)
        for size, cost in [(12, 1e7), (40, 1e7), (100, 50.0), (400, 1e5)]
    ]
    sets_df = create_small_dataframe(
        spark, sets, "size long, shared array<long>, scan_cost double"
    )
    assert choose_size_boundary(sets_df, Fraction(3, 4)) == 40


def test_connected_components_on_path_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((rng.randrange(40, 140), rng.randrange(40, 140)) for _ in range(60)),
    ]
    with working_tables(spark, "test") as store:
        roots = dict(
            connected_components(
                create_small_dataframe(spark, edges, "node long, root long"), store
            ).collect()
        )
    assert [roots.get(node, node) for node in range(140)] == brute_force.components(
        140, edges
    )


def test_report_matches_brute_force(spark, small_dir):
    docs = sorted(
        read_parquet_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    report = collect_by_id(queries.near_duplicates(spark, small_dir))
    for doc, (n_shingles, root) in zip(
        docs, brute_force.find_jaccard_clusters([doc["text"] for doc in docs])
    ):
        assert report[doc["doc_id"]][1:3] == (n_shingles, docs[root]["doc_id"])
