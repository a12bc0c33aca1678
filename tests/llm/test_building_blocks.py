"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dimwright.llm import components
from dimwright.llm.arrays import find_component_roots, mix64
from dimwright.llm.bloom import bloom_join, might_contain, build_bloom_filter
from dimwright.llm.frames import map_groups
from dimwright.session import temporary_settings
from tests.llm.corpus import reference_connected_components
from tests.support import assert_rows_equal, make_df_from_tuples


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_component_root_is_minimum_node_id(edges):
    nodes, roots = find_component_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_components_are_independent_of_task_count(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges = [tuple(Random(seed).sample(range(60), 2)) for seed in range(30)]
    result_df = components.components(
        make_df_from_tuples(spark, components.EDGE_SCHEMA, edges), "node", "lowest"
    )
    assert_rows_equal(
        result_df,
        reference_connected_components(
            {n for edge in edges for n in edge}, edges
        ).items(),
    )


def test_small_graph_is_contracted_per_partition_then_merged_iteratively(
    spark, monkeypatch
):
    original_fn = components.connected_components
    partition_sizes = []

    def spy(edges_df):
        partition_sizes.extend(edges_df.rdd.glom().map(len).collect())
        return original_fn(edges_df)

    monkeypatch.setattr(components, "connected_components", spy)
    duplicated_chain_df = spark.range(80, numPartitions=4).selectExpr(
        "id DIV 2 AS src", "src + 1 AS dst"
    )
    assert_rows_equal(
        components.components(duplicated_chain_df, "node", "lowest"),
        [(n, 0) for n in range(41)],
    )
    assert partition_sizes == [10] * 4


def test_map_groups_reassembles_groups_split_across_batches(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        sizes_df = map_groups(
            df,
            ["key"],
            lambda g: {"key": g["key"][:1], "n": [g.num_rows]},
            "key long, n long",
        )
        assert_rows_equal(sizes_df, [(0, 34), (1, 33), (2, 33)])


@pytest.mark.parametrize("expected", [60_000, 2_000_000])
def test_duplicate_filter_contains_all_duplicates_with_few_false_positives(
    spark, expected
):
    across_tasks_df = spark.range(500)
    within_task_df = spark.range(1000).selectExpr("-1 - id DIV 2")
    df = spark.range(50_000).union(across_tasks_df).union(within_task_df)
    bloom = build_bloom_filter(
        df, lambda batch: mix64(batch[0].to_numpy()), times=2, expected=expected
    )
    assert might_contain(bloom.value, mix64(np.arange(-500, 500))).all()
    assert might_contain(bloom.value, mix64(np.arange(500, 50_000))).mean() < 0.01


def test_unique_keys_do_not_saturate_undersized_duplicate_filter(spark):
    df = spark.range(1_000_000).union(spark.range(500))
    bloom = build_bloom_filter(
        df,
        lambda batch: mix64(batch[0].to_numpy()),
        times=2,
        expected=1_000_000,
        max_bytes=4096,
    )
    assert bloom.value.nbytes == 4096
    assert might_contain(bloom.value, mix64(np.arange(500))).all()
    assert might_contain(bloom.value, mix64(np.arange(500, 1_000_000))).mean() < 0.01


def test_bloom_filter_respects_max_bytes(spark):
    bloom = build_bloom_filter(
        spark.range(10),
        lambda b: mix64(b[0].to_numpy()),
        times=1,
        expected=10**15,
        max_bytes=4096,
    )
    assert (
        bloom.value.nbytes == 4096
        and might_contain(bloom.value, mix64(np.arange(10))).all()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_join_matches_regular_join(spark, no_broadcast, how):
    large_df = spark.range(300).selectExpr("nullif(id, 7) AS doc_id", "id")
    small_df = spark.range(0, 400, 9).selectExpr("id AS doc_id", "-id AS note")
    assert_rows_equal(
        bloom_join(large_df, small_df, how),
        large_df.join(small_df, "doc_id", how).collect(),
    )
