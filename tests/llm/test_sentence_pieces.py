"""Test n-best segmentation against exhaustive enumeration and the sentencepiece library."""

from __future__ import annotations

from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dimwright.llm import queries
from dimwright.llm.byte_bpe import tokenizer_file
from dimwright.llm.piece_lattice import PieceLattice, to_log_probabilities
from dimwright.llm.sentence_pieces import decode_pieces, encode_n_best, nth_best
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, make_df_from_tuples

ALPHABET = "▁thean\né漢🙂𓀀"


@cache
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_MODEL_FILE))
    )


@cache
def lattice() -> PieceLattice:
    return PieceLattice(model())


def reference_nbest_scores(normalized_text: str, n_best: int) -> list[float]:
    """Return the top ``n_best`` segmentation scores, keeping that many per character position."""
    prefix_scores = [[0.0]]
    for end in range(1, len(normalized_text) + 1):
        candidates = []
        for start in range(max(end - 16, 0), end):
            piece = normalized_text[start:end].encode()
            if piece in lattice().pieces:
                candidates += (
                    score + lattice().pieces[piece][1] for score in prefix_scores[start]
                )
            elif start == end - 1:
                candidates += (
                    score + len(piece) * lattice().byte_score
                    for score in prefix_scores[start]
                )
        prefix_scores.append(sorted(candidates, reverse=True)[:n_best])
    return prefix_scores[-1]


def score_of(ids: list[int]) -> float:
    pieces = (model().id_to_piece(piece_id).encode() for piece_id in ids)
    return sum(
        lattice().pieces.get(piece, (0, lattice().byte_score))[1] for piece in pieces
    )


def test_converts_ranks_and_preserves_existing_log_probabilities():
    probabilities = np.exp(to_log_probabilities(np.array([-1e9, 0, -5])))
    assert np.allclose(probabilities, np.array([2, 6, 3]) / 11, atol=1e-4)
    assert to_log_probabilities(np.array([-1.5, -2.0])).tolist() == [-1.5, -2.0]


@settings(deadline=None)
@given(st.text(ALPHABET, max_size=9))
def test_best_paths_enumerates_all_segmentations_in_score_order(text):
    paths = list(lattice().best_paths(text.encode()))
    assert [path.score for path in paths] == reference_nbest_scores(text, 1000)
    assert len({tuple(path.steps) for path in paths}) == len(paths)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text(ALPHABET, min_size=1, max_size=40).map(str.encode)))
def test_batch_viterbi_matches_best_paths(words):
    ids, scores, margins = lattice().viterbi(pa.array(words, pa.binary()))
    for word, piece_ids, score, margin in zip(
        words, ids.to_pylist(), scores, margins, strict=True
    ):
        paths = islice(lattice().best_paths(word), 2)
        best, second_best, *_ = *(path.score for path in paths), -np.inf
        assert (score, score_of(piece_ids), margin) == (best, best, best - second_best)


@settings(deadline=None)
@given(st.text(ALPHABET + ".”1", max_size=12))
def test_word_splitting_preserves_all_segmentations(text):
    data = np.frombuffer(text.encode(), np.uint8)
    words = list(
        map(bytes, np.split(data, np.flatnonzero(lattice().word_starts(data))))
    )
    assert not any("漢漢".encode() in word for word in words)
    assert [
        path.score for path in lattice().best_paths(*words)
    ] == reference_nbest_scores(text, 5000)


def test_encode_n_best_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        "the " * 50,
        "a",
        "Tokenization of internationalization",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    path = tokenizer_file(queries.PIECE_MODEL_FILE)
    encoded_df = encode_n_best(
        with_colliding_columns(documents(spark, rows)), path, n_best=6
    )
    ranked_expr = (
        f"array_compact(array({', '.join(map(nth_best, range(1, 8)))})) AS ranked"
    )
    actual_rows = encoded_df.selectExpr("*", ranked_expr).collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        text = dict(rows)[row.doc_id] or ""
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert (
            scores
            == reference_nbest_scores(model().normalize(text), 6)
            == list(map(score_of, row.ranked))
        )
        assert len(set(map(tuple, row.ranked))) == len(scores)
        assert row.lossless and all(model().decode(ids) == text for ids in row.ranked)


def test_decoding_matches_sentencepiece_library(spark):
    path = tokenizer_file(queries.PIECE_MODEL_FILE)
    valid_sequences = [model().encode(text or "") for text in EDGE_CASE_TEXTS] + [
        [500, 0, 2],
        [3 + 0xFF],
    ]
    rows = [*((ids, model().decode(ids)) for ids in valid_sequences), (None, None)]
    rows.append(([500, None, 10**6], model().decode([500, 0, 0])))
    input_df = make_df_from_tuples(
        spark, "piece_ids array<int>, text int", [(ids, 1) for ids, _ in rows]
    )
    assert_rows_equal(decode_pieces(input_df, path), rows)


def test_flags_lossy_normalization(spark):
    path = tokenizer_file(queries.PIECE_MODEL_FILE)
    row = encode_n_best(documents(spark, [(1, "a▁b")]), path, n_best=1).first()
    assert not row.lossless and row.alternatives == []
    assert encode_n_best(documents(spark, []), path).collect() == []


def test_corpus_round_trips_through_lowest_ranked_segmentation(spark, data_dir):
    encoded_df = queries.best_segmentations(spark, data_dir)
    lowest_ranked_expr = f"coalesce({', '.join(map(nth_best, (4, 3, 2, 1)))})"
    decoded_df = decode_pieces(
        encoded_df,
        tokenizer_file(queries.PIECE_MODEL_FILE),
        piece_ids=lowest_ranked_expr,
    )
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = source_df.selectExpr("doc_id", "coalesce(text, '')", "true").collect()
    assert_rows_equal(decoded_df.select("doc_id", "text", "lossless"), expected)
