"""Test fingerprints against exact Jaccard similarity and a reference one-permutation MinHash."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dimwright.llm import queries
from dimwright.llm.fingerprints import Fingerprinter, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support import get_executed_plan, make_df_from_tuples


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = make_df_from_tuples(spark, "a string, b string", pairs)
    similarity_expr = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    return np.array([row[0] for row in pairs_df.selectExpr(similarity_expr).collect()])


def test_non_empty_bin_stores_low_bits_of_minimum_hash(spark):
    tokens, min_hashes = words(1, 400), {}
    for start in range(len(tokens) - 4):
        hash_value = 42
        for word in tokens[start : start + 5]:
            hash_value = xxh64_intdigest(
                xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"), hash_value
            )
        bin_index = (hash_value >> 56) ^ 128
        min_hashes[bin_index] = min(hash_value, min_hashes.get(bin_index, hash_value))
    fingerprint = (
        fingerprint_documents(documents(spark, [(1, " ".join(tokens))]))
        .first()
        .fingerprint
    )
    assert len(fingerprint) == 256 and 150 < len(min_hashes) < 256
    assert all(
        int(fingerprint[bin_index ^ 7], 16) == hash_value % 16
        for bin_index, hash_value in min_hashes.items()
    )


@pytest.mark.parametrize(("shingles", "bits"), [(3, 4), (30, 1), (300, 4), (1500, 2)])
def test_similarity_is_unbiased_regardless_of_empty_bins(spark, shingles, bits):
    token_lists = [words(seed, 4 + shingles * 4 // 3) for seed in range(40)]
    overlapping_pairs = [
        (" ".join(tokens[: shingles + 4]), " ".join(tokens[-shingles - 4 :]))
        for tokens in token_lists
    ]
    similarities = compute_similarities(
        spark, overlapping_pairs, Fingerprinter(bits=bits)
    )
    assert (
        similarities.mean() == pytest.approx(0.5, abs=0.03)
        and similarities.std() < 0.08
    )


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [
        (generate_text(n, 1 + n % 9), generate_text(~n, 1 + n % 9)) for n in range(100)
    ]
    assert (
        0 <= min(similarities := compute_similarities(spark, pairs))
        and max(similarities) < 0.1
    )


def test_equivalent_texts_have_similarity_one(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, ""),
        ("Two  WORDS\n", "two words"),
    ]
    assert (compute_similarities(spark, pairs) == 1).all()
    null_similarity_expr = Fingerprinter().likeness("string(NULL)", "repeat('0', 256)")
    assert spark.sql(f"SELECT {null_similarity_expr}").first()[0] is None


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 100_000)
    similarities = compute_similarities(
        spark, [(prefix, f"{prefix} {generate_text(2, 100_000)}")]
    )
    assert similarities[0] == pytest.approx(0.5, abs=0.12)


def test_preserves_edge_case_rows_and_input_columns(spark):
    input_df = with_colliding_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")])
    )
    result_df = fingerprint_documents(input_df)
    assert result_df.columns == [*input_df.columns, "fingerprint"]
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert (
        len(fingerprints) == len(EDGE_CASE_TEXTS) + 2
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_query_runs_without_python_udfs(spark, small_dir):
    result_df = queries.document_fingerprints(spark, small_dir)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    assert result_df.filter("length(fingerprint) = 256").count() == 200
