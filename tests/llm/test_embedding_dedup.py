"""Test the proximity graph and embedding deduplication against all-pairs comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from dimwright.llm import embedding_dedup, queries
from dimwright.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from dimwright.llm.vector_graph import (
    RangeSearch,
    build_graph,
    greedy_search,
    robust_prune,
)
from dimwright.llm.vector_shards import assign_overlapping_shards
from tests.llm.corpus import reference_connected_components, with_colliding_columns
from tests.support import assert_rows_equal, index_by_key, make_df_from_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
COMPONENT_COLUMNS = ("n_links", "component_id")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clusters(sizes, noise):
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0)
    return l2_normalize(
        rng.permutation(centroids + noise * rng.normal(size=centroids.shape))
    )


def true_links(vectors, labels, threshold=0.93):
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    ) & np.equal.outer(labels, labels)
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.radians([0, 10, 20, 30, -15, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        vectors, np.array([0]), np.array([[5, 4, 3, 2, 1, -1]]), 3
    )
    assert neighbours.tolist() == [[1, 4, -1]]


def reference_beam_search(vectors, graph, start, query, beam):
    nearest, seen, expanded = [start], {start, -1}, set()
    while frontier := [node for node in nearest if node not in expanded]:
        expanded.add(frontier[0])
        new_neighbours = set(graph[frontier[0]].tolist()) - seen
        seen |= new_neighbours
        nearest = sorted(
            [*nearest, *new_neighbours], key=lambda node: -vectors[node] @ query
        )[:beam]
    return nearest + [-1] * (beam - len(nearest))


@pytest.mark.parametrize("n_nodes", [1, 3, 120])
def test_batched_search_matches_per_query_beam_search(n_nodes):
    vectors = clusters([1] * n_nodes, 0)
    graph = build_graph(vectors, degree=4, beam=6)
    query_vectors = np.vstack([vectors, -vectors])
    expected = [
        reference_beam_search(vectors, graph, 0, query, 6) for query in query_vectors
    ]
    assert greedy_search(vectors, graph, 0, query_vectors, 6).tolist() == expected


def test_range_search_traverses_all_hub_edges_in_both_directions():
    vectors = clusters([71], 0.01)
    spokes = np.arange(1, 70)
    in_range = RangeSearch(vectors, spokes, 0 * spokes, beam=2).around(
        vectors[spokes], spokes, 0.9
    )
    assert in_range[:, :70].all() and not in_range[:, 70].any()


def test_range_search_from_medoid_expands_beyond_beam_width():
    vectors = clusters([300, *[3] * 200, *[1] * 600], 0.2).astype(np.float32)
    graph = build_graph(vectors, degree=16, beam=24)
    search = RangeSearch(vectors, np.nonzero(graph >= 0)[0], graph[graph >= 0], beam=24)
    in_range = search.around(vectors, np.full(len(vectors), -1), 0.93)
    similarities = vectors @ vectors.T
    assert similarities[in_range].min() > 0.9299 and in_range.sum(axis=1).max() > 280
    assert (in_range.sum(axis=1) / (similarities >= 0.93).sum(axis=1)).mean() > 0.95


def test_shards_respect_overlap_and_size_limit_with_identical_vectors(spark):
    vectors = np.vstack([clusters([1] * 100, 0), clusters([200], 0)])
    rows = [(0, vec_id, 1, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    input_df = make_df_from_tuples(
        spark, "space long, vec_id long, copies long, vector array<double>", rows
    )
    assignments = assign_overlapping_shards(
        input_df, shard_size=80, overlap=2
    ).collect()
    assert max(Counter(row.shard for row in assignments).values()) <= 80
    assert min(Counter(row.vec_id for row in assignments).values()) >= 2
    assert sorted(row.vec_id for row in assignments if row.is_home) == list(range(300))


def test_deduplicates_large_cluster_spanning_multiple_shards(spark, no_broadcast):
    vectors = clusters([500, 40, *[4] * 100, *[1] * 500], 0.22)
    vectors = np.vstack([vectors, np.repeat(vectors[:3], 20, axis=0)])
    labels = (np.arange(len(vectors)) % 10 == 1).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    input_df = make_df_from_tuples(spark, EMBEDDINGS_SCHEMA, rows)
    rows_by_id = index_by_key(
        near_duplicate_vectors(input_df, settings=GraphSettings(shard_size=300)),
        "vec_id",
    )
    n_links, component_ids = (
        np.array([rows_by_id[n][c] for n in sorted(rows_by_id)])
        for c in COMPONENT_COLUMNS
    )
    adjacency = true_links(vectors, labels)
    expected_n_links = adjacency.sum(axis=1)
    assert (n_links <= expected_n_links).all() and n_links.sum() % 2 == 0
    assert (
        n_links[expected_n_links > 0] / expected_n_links[expected_n_links > 0]
    ).mean() > 0.95
    expected_ids = np.array(
        list(
            reference_connected_components(
                range(len(vectors)), zip(*adjacency.nonzero())
            ).values()
        )
    )
    assert (expected_ids[component_ids] == expected_ids).all() and (
        component_ids == expected_ids
    ).mean() > 0.98
    assert 0.9 <= rows_by_id[0]["audited_recall"] <= 1


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(200, [1.0, 0.0], None), (201, [1.0, 0.0], None), (202, [1.0, 0.0], 2)]
    rows += [(203, [1.0, 0.0, 0.0], 1), (204, [0.79, -0.61], 1), (None, [1.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True, 1.0) for vec_id, _, _ in rows]
    rows += [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [1e300, 0.0], 1),
        (2, [4.0, 3.0], 1),
    ]
    rows += [(3, [1.0, 2.0], 1)]
    expected += [(n, n_links, 0, n == 0, 1.0) for n, n_links in enumerate([2, 2, 3, 1])]
    input_df = with_colliding_columns(
        make_df_from_tuples(spark, EMBEDDINGS_SCHEMA, rows)
    )
    assert_rows_equal(near_duplicate_vectors(input_df, threshold=0.8), expected)


def test_audit_recall_accounts_for_missed_links(spark):
    rows = [(0, n, 1, n == 0, [1.0, 0.0] if n < 5 else [0.0, 1.0]) for n in range(8)]
    schema = (
        "space long, vec_id long, copies long, audited boolean, vector array<double>"
    )
    link_counts_df = make_df_from_tuples(
        spark, "vec_id long, links long", [(0, 3), (1, 4)]
    )
    assert (
        embedding_dedup.audit_recall(
            make_df_from_tuples(spark, schema, rows), link_counts_df, 0.9
        )
        == 0.75
    )


def test_low_recall_fails_job(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", 1)
    monkeypatch.setattr(embedding_dedup, "audit_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="Recall is 0.5"):
        near_duplicate_vectors(
            make_df_from_tuples(spark, EMBEDDINGS_SCHEMA, [(0, [1.0], 1)])
        )


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicate_vectors(
            make_df_from_tuples(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )


def test_query_has_high_recall_without_overcounting_links(spark, small_dir):
    source = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    expected_n_links = true_links(
        np.array(source["embedding"]), source["label"], 0.3
    ).sum(axis=1)
    rows_by_id = index_by_key(
        queries.near_duplicate_embeddings(spark, small_dir, threshold=0.3), "vec_id"
    )
    n_links = np.array([rows_by_id[vec_id]["n_links"] for vec_id in source["vec_id"]])
    assert (
        n_links <= expected_n_links
    ).all() and n_links.sum() >= 0.98 * expected_n_links.sum() > 0
