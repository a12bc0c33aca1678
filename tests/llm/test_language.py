"""Tests for byte-level language identification, including gradients and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from dimwright.llm import queries
from dimwright.llm.byte_network import ByteNetwork, extract_windows, init_network
from dimwright.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support import (
    assert_rows_equal,
    index_by_key,
    get_executed_plan,
    make_df_from_tuples,
)

# Alphabets for two synthetic languages.
ALPHABETS = {"aa": "aeikmnst", "bb": "oubdgrüz"}
LABELLED_SCHEMA = "text string, lang string"


def make_labelled_rows():
    rows = [
        (generate_text(n, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(40)
    ]
    return [
        *rows,
        *rows[:1] * 10,
        (None, "aa"),
        ("", "bb"),
        ("123", "cc"),
        ("unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df_from_tuples(spark, LABELLED_SCHEMA, make_labelled_rows()),
        sample_size=60,
        steps=60,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(weights.astype(float) for weights in init_network(3, rng)))
    data = rng.integers(256, size=300).astype(np.uint8)
    windows = extract_windows(data, np.array([0, 100, 290]), np.array([128, 40, 10]))
    labels = [2, 0, 1]

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(3), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, np.array(labels))):
        max_grad_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_grad_index], rel=1e-3
        )


def test_handles_edge_case_rows_and_classifies_full_text(spark, model):
    aa_text, bb_text = (
        generate_text(99, 20_000, alphabet) for alphabet in ALPHABETS.values()
    )
    expected = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 34 = 46 🙂\n", "und"),
        (4, aa_text[:20], "aa"),
        (4, aa_text[:20], "aa"),
        (None, bb_text[:128], "bb"),
        (5, aa_text[:30_000] + bb_text, "bb"),
    ]
    input_df = with_colliding_columns(documents(spark, [row[:2] for row in expected]))
    result_df = identify_languages(input_df, model)
    assert model.languages == ("aa", "bb") and result_df.columns == [
        *input_df.columns,
        "lang_pred",
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "lang_pred"), expected)
    for row in result_df.collect():
        assert row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
    assert (
        get_executed_plan(result_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    shuffled_df = make_df_from_tuples(
        spark, LABELLED_SCHEMA, make_labelled_rows()[::-1]
    ).repartition(5)
    retrained_model = train_language_model(shuffled_df, sample_size=60, steps=60)
    assert all(map(np.array_equal, model.network, retrained_model.network))


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, ByteNetwork(*map(np.zeros_like, model.network))
    )
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "x")]), zero_weight_model),
        [(1, "x", "aa", 0.5)],
    )


def test_handles_empty_training_and_inference_input(spark, model):
    untrained_model = train_language_model(
        make_df_from_tuples(spark, LABELLED_SCHEMA, [])
    )
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "x")]), untrained_model),
        [(1, "x", "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_classifies_held_out_documents_accurately(spark, data_dir):
    predictions = index_by_key(queries.predicted_languages(spark, data_dir), "doc_id")
    source_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    held_out = [
        row for row in source_rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(source_rows)
    assert {n for n, row in predictions.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    labelled_rows = [row for row in held_out if row["text"] and row["lang"]]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in labelled_rows
            ]
        )
        > 0.97
    )
