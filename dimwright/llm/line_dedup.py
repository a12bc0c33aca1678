"""Deduplicate boilerplate lines across documents, such as menus, footers and cookie notices.

Most lines are unique, and counting them all would shuffle the whole corpus. Instead, a first pass
builds Bloom filters of lines seen once and seen twice, and a second emits only the candidates that
match the seen-twice filter. These are counted exactly by SHA-256, and one document is chosen to
retain each duplicated line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, expr
from xxhash import xxh3_64_intdigest

from dimwright.functions.sql import literal
from dimwright.llm.arrays import split_by_text_bytes
from dimwright.llm.bloom import (
    MAX_FILTER_BYTES,
    bloom_join,
    might_contain,
    build_bloom_filter,
)
from dimwright.llm.frames import Batches, Columns, select_id_and_bytes, let, map_batches
from dimwright.operators.sizing import input_bytes
from dimwright.operators.skew import lookup_join
from dimwright.sources.scratch import materialize

_STORED_BYTES_PER_LINE = 100
_BYTES_PER_BATCH = 2 * 2**20
_LINE_FEED = literal("\n")


def _long_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Return the (row, line number), key and hash of each line whose key meets ``min_chars``."""
    positions, keys = [], []
    for row, text in enumerate(texts.to_pylist()):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions += row, line_number
                keys.append(key)
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.array(positions, np.int32).reshape(-1, 2), keys, hashes


def _line_hashes(batch: pa.RecordBatch, min_chars: int) -> np.ndarray:
    chunks = split_by_text_bytes([batch], _BYTES_PER_BATCH)
    return np.concatenate(
        [_long_lines(chunk["text"], min_chars)[2] for chunk in chunks]
    )


def _filter_candidates(
    batches: Batches, seen_twice: Broadcast, min_chars: int
) -> Iterator[Columns]:
    for batch in split_by_text_bytes(batches, _BYTES_PER_BATCH):
        positions, keys, hashes = _long_lines(batch["text"], min_chars)
        is_candidate = might_contain(seen_twice.value, hashes)
        row_indices, line_numbers = positions[is_candidate].T
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "line": line_numbers,
            "key_hash": hashes[is_candidate].view(np.int64),
            "key_digest": [
                sha256(key).digest() for key in compress(keys, is_candidate)
            ],
        }


def find_candidate_lines(
    documents: DataFrame, min_chars: int, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return every line with a duplicate key, plus a few Bloom filter false positives."""
    texts = select_id_and_bytes(documents, "xxhash64(text) AS text_hash").filter(
        "doc_id IS NOT NULL"
    )
    seen_twice = build_bloom_filter(
        texts.select("text"),
        partial(_line_hashes, min_chars=min_chars),
        times=2,
        expected=input_bytes(texts) // _STORED_BYTES_PER_LINE,
        max_bytes=max_filter_bytes,
    )
    return map_batches(
        texts,
        partial(_filter_candidates, seen_twice=seen_twice, min_chars=min_chars),
        "doc_id long, text_hash long, line int, key_hash long, key_digest binary",
    )


def _lines_to_drop(candidates: DataFrame, min_documents: int, keep: str) -> DataFrame:
    keep_agg = {"first": F.min, "last": F.max}[keep]
    duplicate_keys = materialize(
        candidates.groupBy("key_hash", col("key_digest").alias("confirmed_digest"))
        .agg(
            count_distinct("doc_id").alias("holders"),
            keep_agg("doc_id").alias("keeper"),
        )
        .filter(col("holders") >= min_documents)
    )
    return (
        lookup_join(
            candidates, duplicate_keys, "key_hash", spread_by=["doc_id"], how="inner"
        )
        .filter("key_digest = confirmed_digest AND doc_id <> keeper")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line").alias("dropped"))
    )


def drop_repeated_lines(
    documents: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, it is kept only in the one with the lowest ``doc_id`` (the highest
    if ``keep`` is "last"), which retains every occurrence. ``max_filter_bytes`` affects only
    performance, not the result.

    All rows are returned, and empty input gives empty output. Null or empty text counts as one
    empty line and is left unchanged; long text is not truncated. Rows with the same id count as
    one document, and rows with a null id are neither counted nor modified. Existing ``n_lines``
    and ``n_dropped`` columns are overwritten; other columns pass through unchanged.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents")
    candidates = materialize(
        find_candidate_lines(documents, min_chars, max_filter_bytes)
    )
    duplicate_lines = materialize(_lines_to_drop(candidates, min_documents, keep))
    keyed = documents.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS document"
    )
    deduplicated_text = let(
        {
            "lines": f"split(document.text, {_LINE_FEED})",
            "staying": "array_except(sequence(0, size(lines) - 1), dropped)",
        },
        f"array_join(transform(staying, line -> lines[line]), {_LINE_FEED})",
    )
    n_newlines = f"octet_length(document.text) - octet_length(replace(document.text, {_LINE_FEED}))"
    updated_document = (
        col("document")
        .withField(
            "text", expr(f"IF(dropped IS NULL, document.text, {deduplicated_text})")
        )
        .withField("n_lines", expr(f"1L + coalesce({n_newlines}, 0)"))
        .withField("n_dropped", expr("coalesce(array_size(dropped), 0L)"))
    )
    joined = bloom_join(keyed, duplicate_lines, "left", on=["doc_id", "text_hash"])
    return joined.select(updated_document.alias("document")).select("document.*")
