"""Test the skew-safe operators against brute-force references and on inputs with a hot key."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dimwright.operators import graph, sequences
from dimwright.operators.latest import get_latest_n_rows
from dimwright.operators.numbering import number_rows
from dimwright.operators.skew import lookup_join, many_to_many_join
from dimwright.session import temporary_settings
from tests import plain_graphs
from tests.support import assert_rows_equal, get_executed_plan, make_df_from_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_partitions(df) -> None:
    with temporary_settings(df.sparkSession, NO_COALESCE_CONF):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2.5 * sum(sizes) / 8


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr("id * 7919 % 5000 AS value")
    with temporary_settings(spark, NO_COALESCE_CONF):
        numbered_df, count = number_rows(df, ["value"], "number", after=2**40)
    assert count == 5000
    assert_rows_equal(
        numbered_df, [(value, 2**40 + 1 + value) for value in range(5000)]
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, count = number_rows(spark.range(9).filter("id < 0"), ["id"], "number")
    assert (numbered_df.collect(), count) == ([], 0)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_balances_hot_and_null_keys(spark, no_broadcast, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", spread_by=["id"], how=how)
    assert_balanced_partitions(joined_df)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how).collect())


def test_many_to_many_join_balances_hot_keys_on_either_side(spark, no_broadcast):
    left_df = spark.range(3000).selectExpr("id AS a", "IF(id % 3 = 0, 1, id) AS key")
    right_df = spark.range(9000).selectExpr("id AS b", "IF(id % 3 = 0, id, 2) AS key")
    shared_key_df = spark.range(50).selectExpr("id", "-1")
    left_df = left_df.union(shared_key_df)
    right_df = right_df.union(shared_key_df)
    joined_df = many_to_many_join(left_df, right_df, "key")
    assert_balanced_partitions(joined_df)
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())


def test_latest_n_rows_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "nullif(id, 99) AS version")
    latest_df = get_latest_n_rows(df, ["key"], ["version"], 2)
    assert "Partial" in get_executed_plan(latest_df)
    assert_rows_equal(latest_df, [(0, 98, 1), (0, 96, 2), (1, 97, 1), (1, 95, 2)])


@pytest.fixture
def log(spark, monkeypatch):
    """Return a DataFrame with a few keys whose positions span many small blocks, some empty."""
    monkeypatch.setattr(sequences, "BLOCK_BITS", 3)
    rng = random.Random(7)
    positions = rng.sample(range(-300, 900), 400)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), position, rng.randrange(100))
        for position in positions
    ]
    return make_df_from_tuples(spark, "key long, at long, value long", rows)


@pytest.mark.parametrize("following", [False, True])
def test_nearest_non_null_crosses_block_boundaries(log, following):
    value_expr = "IF(value < 10, value, NULL)"
    window = f"PARTITION BY key ORDER BY at {'DESC' if following else 'ASC'}"
    assert_rows_equal(
        sequences.with_nearest_non_null(
            log, "key", "at", value_expr, "nearest", following=following
        ),
        log.selectExpr("*", f"last({value_expr}, true) OVER ({window})").collect(),
    )


def test_preceding_values_cross_block_boundaries(log):
    values_by_key, expected = defaultdict(list), []
    for key, position, value in sorted(log.collect()):
        expected.append((key, position, value, values_by_key[key][:-6:-1]))
        values_by_key[key].append(value)
    assert_rows_equal(
        sequences.with_preceding_values(log, "key", "at", "value", 5, "recent"),
        expected,
    )


def _make_complex_graph() -> list[tuple[int, int]]:
    """Build a long chain, a hub fanning out to it, diamonds, a downstream cycle and random edges."""
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(70)] + [(200, n) for n in range(70)]
    edges += [(n, n + step) for n in range(100, 108) for step in (1, 2)]
    edges += [(70, 300), (300, 301), (301, 302), (302, 300), (302, 303), (5, 6)]
    edges += [tuple(rng.sample(range(400, 440), 2)) for _ in range(35)]
    node_ids = rng.sample(range(-500, 500), 500)
    return [(node_ids[src], node_ids[dst]) for src, dst in edges]


@pytest.mark.parametrize(
    "name", ["connected_components", "fewest_hops", "longest_depths"]
)
@pytest.mark.parametrize("links", [_make_complex_graph(), []], ids=["tangle", "empty"])
def test_graph_algorithms_match_brute_force(spark, no_broadcast, name, links):
    actual_df = getattr(graph, name)(
        make_df_from_tuples(spark, "src long, dst long", links)
    )
    assert_rows_equal(actual_df, getattr(plain_graphs, name)(links))


@pytest.mark.parametrize(
    "algorithm", [graph.connected_components, graph.longest_depths]
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, algorithm):
    calls = []
    original_materialize = graph.materialize_measured
    monkeypatch.setattr(
        graph,
        "materialize_measured",
        lambda df, **kw: calls.append(1) or original_materialize(df, **kw),
    )
    algorithm(spark.range(1000).selectExpr("id AS src", "id + 1 AS dst"))
    assert len(calls) <= 13


def test_converged_depths_are_not_rewritten_every_iteration(spark, monkeypatch):
    edges = [(n, n + 1) for n in range(40)] + [(-n, -n - 1000) for n in range(1, 1000)]
    original_materialize = graph.materialize_measured
    row_counts = []

    def materialize_and_count(df, **metric_exprs):
        materialized_df, metrics = original_materialize(
            df, **metric_exprs, written=F.count("*")
        )
        row_counts.append(metrics["written"])
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_measured", materialize_and_count)
    depths_df = graph.longest_depths(
        make_df_from_tuples(spark, "src long, dst long", edges)
    )
    assert_rows_equal(depths_df, plain_graphs.longest_depths(edges))
    assert len(row_counts) > 4 and max(row_counts[2:]) < 100
