"""Test tokenization and sequence packing against the tokenizers library and a naive first-fit."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimwright.llm import packing, queries
from dimwright.llm.byte_bpe import Encoder, read_vocabulary, tokenizer_file
from dimwright.llm.packing import (
    FirstFit,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal

FRAGMENTS = [*" \n\t\r\x1c\x85  'aé漢1.￿", "  ", "'s", "the", "<|endoftext|>"]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(queries.BYTE_BPE_FILE)))


@cache
def encoder() -> Encoder:
    return Encoder(read_vocabulary(tokenizer_file(queries.BYTE_BPE_FILE)))


def ids_of(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def filled(chunks, capacity) -> dict[int, int]:
    """Return the token count per sequence, asserting that none has gaps or exceeds the capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
)
def test_token_ids_match_tokenizers_library(texts):
    ids, offsets = encoder().encode(pa.array(texts, pa.string()), 0)
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(tokenizer_file("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 20), max_size=80))
def test_first_fit_tree_matches_linear_scan(lengths):
    tree, bin_loads = FirstFit(20), [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        " the" * 63,
        " the" * 64,
        *["a tie"] * 30,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    path = tokenizer_file(queries.BYTE_BPE_FILE)
    chunks_df = chunk_documents(
        with_colliding_columns(documents(spark, rows)), path, capacity=64
    )
    packed_df = pack_pieces(
        with_colliding_columns(chunks_df), len(rows), capacity=64, group_size=16
    )
    assert_rows_equal(
        packed_df.select("doc_id", "start", "token_ids", "doc_tokens", "group"),
        [
            (
                doc_id,
                start,
                np.array(ids[start : start + 64], "<u4").tobytes(),
                len(ids),
                "group",
            )
            for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
            for start in range(0, len(ids), 64)
        ],
    )
    packed_chunks = packed_df.collect()
    sequence_lengths = filled(packed_chunks, 64)
    sequences_df = assemble_sequences(packed_df, capacity=64, pad_id=9).select(
        "sequence_id", "token_ids"
    )
    tokens = dict(sequences_df.collect())
    assert all(
        tokens[c.sequence_id][4 * c.offset :].startswith(c.token_ids)
        for c in packed_chunks
    )
    assert all(
        tokens[seq_id][4 * length :] == b"\x09\0\0\0" * (64 - length)
        for seq_id, length in sequence_lengths.items()
    )
    repacked_df = pack_pieces(
        with_colliding_columns(chunks_df).repartition(3),
        len(rows),
        capacity=64,
        group_size=16,
    )
    assert_rows_equal(repacked_df, packed_chunks)


def test_groups_are_evenly_distributed_across_tasks(spark):
    chunks_df = spark.range(1600).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 900 AS length"
    )
    packed_df = pack_pieces(chunks_df, 1600, group_size=100)
    task_groups_df = packed_df.selectExpr(
        "spark_partition_id() AS task", "sequence_id % 16"
    ).distinct()
    assert_rows_equal(
        task_groups_df.groupBy("task").count(), [(task, 2) for task in range(8)]
    )


def test_task_count_scales_with_corpus_without_changing_packing_plan(
    spark, monkeypatch
):
    chunks_df = spark.range(1600).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 900 AS length"
    )
    baseline_rows = pack_pieces(chunks_df, 1600, group_size=50).collect()
    monkeypatch.setattr(packing, "DOCUMENTS_PER_TASK", 100)
    packed_df = pack_pieces(chunks_df, 1600, group_size=50)
    assert packed_df.selectExpr("spark_partition_id()").distinct().count() == 16
    assert_rows_equal(packed_df, baseline_rows)


def test_empty_input_produces_no_chunks(spark):
    chunks_df = chunk_documents(
        documents(spark, []), tokenizer_file(queries.BYTE_BPE_FILE)
    )
    assert pack_pieces(chunks_df, 0).collect() == []


def test_packing_plan_covers_corpus_with_little_padding(spark, data_dir):
    source_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in source_rows
    }
    chunks = queries.packing_plan(spark, data_dir).collect()
    covered = dict.fromkeys(ids_by_doc, 0)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            covered[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        covered[chunk.doc_id] += chunk.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(covered.values()) > 0.98 * 1024 * len(filled(chunks, 1024))
