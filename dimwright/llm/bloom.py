"""Distributed Bloom filters for hashes seen at least once and at least twice.

Each hash sets one bit in each 16-bit lane of a 64-bit word. Each task builds both filters for its
partition and emits only the words it modified. The partial filters are merged per shard: a bit is
seen twice if either side saw it twice or both saw it once.

The sharded filters scale with the input and stay on the executors. Only the requested filter is
folded to a bounded size and collected, so hashes that occur once use no space in a seen-twice
filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from dimwright.llm.arrays import (
    pack_lists,
    mix64,
    find_runs,
    unpack_binaries,
    unpack_lists,
)
from dimwright.llm.frames import Batches, Columns, map_batches, stream_groups
from dimwright.operators.sizing import get_broadcast_threshold, estimate_bytes

MAX_FILTER_BYTES = 64 * 2**20
"""Maximum broadcast size. Capping a filter adds false positives but never false negatives."""

# Merge oversized filters to limit hash collisions, then fold them to 1/16 of the size or less.
_WORDS_PER_HASH = 2
_MIN_FOLD_BITS = 4
_SHARD_BITS = 20


def _words_and_masks(
    hashes: np.ndarray, word_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask in a filter of ``2 ** word_bits`` words."""
    masks = np.zeros_like(hashes)
    for lane in range(4):
        masks |= np.uint64(1 << 16 * lane) << ((hashes >> 4 * lane) & 15)
    return (hashes >> 1 >> (63 - word_bits)).view(np.int64), masks


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False means it is definitely not in the filter."""
    words, masks = _words_and_masks(hashes, len(bloom).bit_length() - 1)
    return bloom[words] & masks == masks


def _merge_words(
    words: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> Sequence[np.ndarray]:
    """Merge the bit masks of entries that share a word index."""
    order = np.argsort(words)
    words, seen_once, seen_twice = words[order], seen_once[order], seen_twice[order]
    lag = 1
    while len(duplicate_idx := lag + np.flatnonzero(words[lag:] == words[:-lag])):
        seen_twice[duplicate_idx] |= seen_twice[duplicate_idx - lag] | (
            seen_once[duplicate_idx] & seen_once[duplicate_idx - lag]
        )
        seen_once[duplicate_idx] |= seen_once[duplicate_idx - lag]
        lag *= 2
    starts, lengths = find_runs(words)
    return [values[starts + lengths - 1] for values in (words, seen_once, seen_twice)]


def _build_partial_filters(
    batches: Batches, hashes_of: Callable[[pa.RecordBatch], np.ndarray], word_bits: int
) -> Iterator[Columns]:
    for batch in batches:
        words, masks = _words_and_masks(hashes_of(batch), word_bits)
        words, seen_once, seen_twice = _merge_words(words, masks, np.zeros_like(masks))
        starts, _ = find_runs(words >> _SHARD_BITS)
        offsets = np.append(starts, len(words))
        yield {
            "shard": words[starts] >> _SHARD_BITS,
            "words": pack_lists((words % 2**_SHARD_BITS).astype(np.int32), offsets),
            "once": pack_lists(seen_once.view(np.int64), offsets),
            "twice": pack_lists(seen_twice.view(np.int64), offsets),
        }


def _merge_shard(
    parts: Batches, word_bits: int, fold_bits: int, times: int
) -> Iterator[Columns]:
    seen_once, seen_twice = filters = np.zeros(
        (2, 2 ** min(word_bits, _SHARD_BITS)), np.int64
    )
    for batch in parts:
        words, batch_once, batch_twice = _merge_words(
            *(unpack_lists(batch[c])[0] for c in ("words", "once", "twice"))
        )
        seen_twice[words] |= batch_twice | (seen_once[words] & batch_once)
        seen_once[words] |= batch_once
    bloom = filters[times - 1]
    # A word with an empty lane cannot match any hash; its bits come only from collisions.
    bloom[~bloom.view(np.uint16).reshape(-1, 4).all(axis=1)] = 0
    folded = np.bitwise_or.reduce(bloom.reshape(-1, 2**fold_bits), axis=1)
    yield {"shard": batch["shard"][:1], "words": [folded.tobytes()]}


def build_bloom_filter(
    df: DataFrame,
    hashes_of: Callable[[pa.RecordBatch], np.ndarray],
    *,
    times: int,
    expected: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Broadcast:
    """Build and broadcast a filter of the hashes that occur at least ``times`` (1 or 2) in ``df``.

    ``expected`` is the approximate number of distinct hashes. The broadcast is capped at
    ``max_bytes``; allow about one byte per hash that meets the ``times`` threshold.
    """
    max_word_bits = max(max_bytes // 8, 1).bit_length() - 1
    word_bits = min(
        max((expected * _WORDS_PER_HASH).bit_length(), 14), max_word_bits + _SHARD_BITS
    )
    fold_bits = max(word_bits - max_word_bits, _MIN_FOLD_BITS)
    partial_filters = map_batches(
        df,
        partial(_build_partial_filters, hashes_of=hashes_of, word_bits=word_bits),
        "shard long, words array<int>, once array<long>, twice array<long>",
    )
    merge = partial(_merge_shard, word_bits=word_bits, fold_bits=fold_bits, times=times)
    shards = stream_groups(
        partial_filters, ["shard"], merge, "shard long, words binary"
    )
    bloom = np.zeros(2 ** (word_bits - fold_bits), np.uint64)
    for batch in filter(len, shards.toArrow().to_batches()):
        words = (
            unpack_binaries(batch["words"])[0]
            .view(np.uint64)
            .reshape(batch.num_rows, -1)
        )
        bloom.reshape(-1, words.shape[1])[batch["shard"].to_numpy()] = words
    return df.sparkSession.sparkContext.broadcast(bloom)


def _id_hashes(ids: pa.Array) -> np.ndarray:
    return mix64(ids.cast(pa.int64()).fill_null(0).to_numpy())


def bloom_join(
    documents: DataFrame,
    lookup_df: DataFrame,
    how: str,
    on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Inner, left or anti join to a materialized lookup table, shuffling only possible matches.

    ``lookup_df`` is broadcast if it fits within the session's broadcast threshold. Otherwise, a
    Bloom filter on its ``doc_id`` lets documents that cannot match bypass the join.
    """
    if estimate_bytes(lookup_df) <= get_broadcast_threshold(documents.sparkSession):
        return documents.join(broadcast(lookup_df), list(on), how)
    bloom = build_bloom_filter(
        lookup_df.select("doc_id"),
        lambda batch: _id_hashes(batch[0]),
        times=1,
        expected=lookup_df.count(),
    )

    @arrow_udf("boolean")
    def may_match(ids: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom.value, _id_hashes(ids)))

    joined = documents.filter(may_match("doc_id")).join(lookup_df, list(on), how)
    if how == "inner":
        return joined
    return joined.unionByName(
        documents.filter(~may_match("doc_id")), allowMissingColumns=True
    )
