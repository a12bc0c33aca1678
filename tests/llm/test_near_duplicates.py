"""Test SetSketch and near-duplicate grouping against analytical and brute-force results."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dimwright.llm import duckdb_sql, queries, set_sketch
from dimwright.llm.arrays import mix64
from dimwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from dimwright.llm.set_links import link_sets
from dimwright.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, make_df_from_tuples


def build_sketches(*ranges, n_registers=1024):
    sizes = np.array([len(values) for values in ranges])
    elements = mix64(np.concatenate([np.array(values, np.int64) for values in ranges]))
    return set_sketch.compute_sketches(elements, sizes, n_registers), sizes


def reference_near_duplicates(rows, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n, _ in rows
    ]


def test_merged_sketches_equal_sketch_of_union():
    (first, second, union, empty), _ = build_sketches(
        range(3), range(2, 99_000), range(99_000), []
    )
    assert (set_sketch.merge(first, second) == union).all() and not empty.any()


@pytest.mark.parametrize("size", [1, 40, 100_000])
def test_registers_encode_exponential_minima(size):
    (registers,), _ = build_sketches(range(size))
    minima = set_sketch.BASE ** -registers.astype(float)
    assert 1 / (set_sketch.RATE * minima.mean()) == pytest.approx(size, rel=0.12)


@pytest.mark.parametrize(
    "other", [range(1000), range(100, 1100), range(700), range(900, 3000)]
)
def test_jaccard_estimate_matches_maximum_likelihood(other):
    sketches, sizes = build_sketches(range(1000), other)
    (first, second), (u, v) = sketches, sizes / sizes.sum()
    jaccard_grid = np.linspace(0, min(u / v, v / u), 5000)[1:-1]
    p_greater, p_less = (
        -np.log1p(-fraction * (1 - 1 / set_sketch.BASE)) / np.log(set_sketch.BASE)
        for fraction in (u - v * jaccard_grid, v - u * jaccard_grid)
    )
    counts = [(first > second).sum(), (first < second).sum(), (first == second).sum()]
    grid_mle = jaccard_grid[
        (counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])).argmax()
    ]
    estimate = set_sketch.estimate_jaccard(sketches, sizes)[0, 1]
    exact = len(set(other) & set(range(1000))) / len(set(other) | set(range(1000)))
    assert estimate == pytest.approx(grid_mle, abs=0.002)
    assert estimate == pytest.approx(exact, abs=0.04)


def test_handles_edge_case_rows_threshold_boundary_and_transitive_matches(spark):
    tokens = words(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "école",
        "École",
        generate_text(2, 80_000),
    ]
    texts += [
        replace_random_words(texts[-1], 1, 50),
        *(" ".join(tokens[n : n + 100]) for n in range(0, 60, 6)),
    ]
    at_threshold = words(3, 102)
    below_threshold = words(4, 102)
    texts += map(
        " ".join,
        [at_threshold, at_threshold[:87], below_threshold, below_threshold[:86]],
    )
    rows = [*enumerate(texts, -5), (-2, "one")]
    input_df = with_colliding_columns(documents(spark, [*rows, (None, "one")]))
    result_df = near_duplicate_groups(input_df, shingle_words=3, threshold=0.85)
    assert_rows_equal(
        result_df, [*reference_near_duplicates(rows, 3, 85), (None, 1, None, True)]
    )


def test_matches_reference_with_skewed_groups_and_shared_passages(spark, no_broadcast):
    original = generate_text(1, 120)
    passage = generate_text(2, 80)
    texts = [replace_random_words(original, n, n % 6) for n in range(500)]
    texts += [
        f"{generate_text(100 + n // 2, 5 + n % 40)} {passage}" for n in range(400)
    ]
    rows = list(enumerate(texts))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        result_df = near_duplicate_groups(documents(spark, rows), block_weight=60_000)
        assert_rows_equal(result_df, reference_near_duplicates(rows, 5, 80))


@pytest.mark.parametrize("block_weight", [3000, 8000])
def test_links_transitive_matches_across_neighbourhood_blocks(spark, block_weight):
    starts = [*range(0, 300, 5), 5000, 5005, 9000]
    rows = [(start, 0, 100, list(range(start, start + 100))) for start in starts]
    schema = "doc_id long, neighbourhood long, n_elements long, elements array<long>"
    sets_df = make_df_from_tuples(spark, schema, rows)
    expected = [*((start, 0) for start in starts[:-3]), (5000, 5000), (5005, 5000)]
    assert_rows_equal(link_sets(sets_df, Fraction(85, 100), block_weight), expected)


def test_drop_near_duplicates_keeps_minimum_doc_id_and_preserves_columns(spark):
    input_df = with_colliding_columns(
        documents(spark, [(2, "a b"), (1, "A  b"), (3, None), (4, None)])
    )
    assert_rows_equal(
        drop_near_duplicates(input_df), input_df.filter("doc_id <> 2").collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_groups_match_reference_sql(spark, data_dir):
    groups_df = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(groups_df, data_dir, duckdb_sql.NEAR_DUPLICATE_DOCUMENTS)
