"""Near-duplicate document detection using word shingles and SetSketch LSH.

Documents that match on a band of registers share an LSH bucket. Within each bucket, similarity is
estimated from the full sketches, and the connected components of candidate pairs form
neighbourhoods. Only documents in a neighbourhood are reread to verify edges on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil, log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from dimwright.llm import set_sketch
from dimwright.llm.arrays import (
    pack_binaries,
    split_by_text_bytes,
    columns,
    pack_lists,
    mix64,
    lengths_to_offsets,
    find_runs,
    spanning_edges,
    unpack_binaries,
)
from dimwright.llm.bloom import bloom_join
from dimwright.llm.components import EDGE_SCHEMA, components
from dimwright.llm.frames import (
    Batches,
    Columns,
    select_id_and_bytes,
    map_batches,
    map_groups,
    repartition_if_small,
)
from dimwright.llm.set_links import BLOCK_WEIGHT, link_sets
from dimwright.sources.scratch import materialize

BAND_SIZE = 5

LARGE_BUCKET_SIZE = 256
"""Larger buckets skip estimation and go straight to exact verification, which handles any size."""

_LARGE_BATCH_BUCKET_SIZE = 32
_STANDARD_ERRORS = 5.5
_BYTES_PER_BATCH = 2**19


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return distinct 64-bit shingle hashes. A text under ``words`` words is a single shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(words, len(word_hashes))):
        shingles = shingles[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[offset:]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _shingle_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
    return np.concatenate(sets), np.array(list(map(len, sets)))


def _sketch_batches(
    batches: Batches, words: int, n_registers: int
) -> Iterator[Columns]:
    for batch in split_by_text_bytes(batches, _BYTES_PER_BATCH):
        elements, sizes = _shingle_sets(batch, words)
        sketches = set_sketch.compute_sketches(elements, sizes, n_registers)
        registers = pack_binaries(
            sketches.ravel(), np.arange(len(sizes) + 1) * n_registers
        )
        yield {"doc_id": batch["doc_id"], "n_shingles": sizes, "registers": registers}


def sketch_documents(
    documents: DataFrame, shingle_words: int, n_registers: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and two-byte SetSketch ``registers`` for each row."""
    return map_batches(
        repartition_if_small(select_id_and_bytes(documents)),
        partial(_sketch_batches, words=shingle_words, n_registers=n_registers),
        "doc_id long, n_shingles long, registers binary",
    )


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    data, _ = unpack_binaries(batch["registers"])
    return data.view(set_sketch.REGISTER_TYPE).reshape(batch.num_rows, -1)


class _BucketMembers(NamedTuple):
    """Documents sorted by bucket. ``crowded`` flags the representative of an oversized bucket."""

    bucket: np.ndarray
    doc_id: np.ndarray
    crowded: np.ndarray

    def at(self, rows: np.ndarray) -> _BucketMembers:
        return _BucketMembers(*(values[rows] for values in self))

    def thinned(self, max_size: int) -> tuple[_BucketMembers, Columns]:
        """Keep one representative per oversized bucket and return edges from the others to it."""
        starts, sizes = find_runs(self.bucket)
        oversized = np.repeat(
            (sizes > max_size) | np.logical_or.reduceat(self.crowded, starts), sizes
        )
        edges = spanning_edges(
            self.doc_id[oversized], np.repeat(self.doc_id[starts], sizes)[oversized]
        )
        keep_mask = ~oversized
        keep_mask[starts] = True
        # Edges do not belong to a bucket; this key only distributes them across partitions.
        partition_keys = mix64(edges["src"]).view(np.int64)
        leader_edges = {
            "bucket": partition_keys,
            "doc_id": edges["src"],
            "leader": edges["dst"],
        }
        return self._replace(crowded=oversized).at(keep_mask), leader_edges

    def meetings(self) -> Columns:
        """Return multi-member buckets, keyed by a hash of their members for deduplication."""
        starts, sizes = find_runs(self.bucket)
        bucket_keys = np.repeat(
            np.add.reduceat(mix64(self.doc_id), starts), sizes
        ).view(np.int64)
        has_collision = np.repeat(sizes > 1, sizes)
        return {
            "bucket": bucket_keys[has_collision],
            "doc_id": self.doc_id[has_collision],
        }


def _assign_lsh_buckets(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        keys = set_sketch.compute_band_keys(_unpack_sketches(batch), BAND_SIZE)
        ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        members = _BucketMembers(keys.ravel(), ids, np.zeros(keys.size, bool))
        members, leader_edges = members.at(np.argsort(members.bucket)).thinned(
            _LARGE_BATCH_BUCKET_SIZE
        )
        yield from (leader_edges, members._asdict())


def _gather_buckets(batches: Batches) -> Iterator[Columns]:
    pending = _BucketMembers(
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    )
    for batch in batches:
        is_edge = batch["leader"].is_valid()
        yield {name: batch[name].filter(is_edge) for name in ("doc_id", "leader")}
        if (batch := batch.filter(batch["leader"].is_null())).num_rows:
            column_pairs = zip(pending, columns(batch, *_BucketMembers._fields))
            members, leader_edges = _BucketMembers(
                *map(np.concatenate, column_pairs)
            ).thinned(LARGE_BUCKET_SIZE)
            in_last_bucket = members.bucket == members.bucket[-1]
            pending = members.at(in_last_bucket)
            yield from (leader_edges, members.at(~in_last_bucket).meetings())
    yield pending.meetings()


def _candidate_edges(bucket: pa.RecordBatch, least: float) -> Columns:
    ids, sizes = columns(bucket, "doc_id", "n_shingles")
    left, right = np.nonzero(
        set_sketch.estimate_jaccard(_unpack_sketches(bucket), sizes) >= least
    )
    return spanning_edges(ids[left], ids[right])


def _candidate_neighbourhoods(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``neighbourhood`` of each ``doc_id`` that is a near-duplicate candidate."""
    sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    banded = map_batches(
        sketches,
        _assign_lsh_buckets,
        "bucket long, doc_id long, crowded boolean, leader long",
    )
    by_bucket = banded.repartition("bucket").sortWithinPartitions("bucket")
    collisions = materialize(
        map_batches(by_bucket, _gather_buckets, "bucket long, doc_id long, leader long")
    )
    members = (
        collisions.filter("leader IS NULL")
        .drop("leader")
        .join(sketches, "doc_id")
        .distinct()
    )
    find_edges = partial(_candidate_edges, least=min_similarity)
    leader_edges = collisions.filter("leader IS NOT NULL").select("doc_id", "leader")
    edges = map_groups(members, ["bucket"], find_edges, EDGE_SCHEMA).union(leader_edges)
    return components(edges, "doc_id", "neighbourhood")


def _full_shingle_sets(batches: Batches, words: int) -> Iterator[Columns]:
    for batch in split_by_text_bytes(batches, _BYTES_PER_BATCH):
        elements, sizes = _shingle_sets(batch, words)
        yield {
            "doc_id": batch["doc_id"],
            "neighbourhood": batch["neighbourhood"],
            "n_elements": sizes,
            "elements": pack_lists(elements.view(np.int64), lengths_to_offsets(sizes)),
        }


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The full ``text`` is split on ASCII whitespace, with A-Z lowercased. An edge connects documents
    whose shingle sets have a Jaccard similarity of at least ``threshold``. ``component_id`` is the
    minimum id in the connected component, and that document is ``kept``. No edge is below the
    threshold. The band count is chosen so that LSH misses a pair exactly at the threshold with
    probability ``miss_rate``; similarity estimation has a comparable false negative rate.

    Null or blank text has no shingles or edges. Rows with the same id share a component. Rows
    with a null id have no component and are kept. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must be between 0.5 and 1")
    n_registers = BAND_SIZE * ceil(
        log(miss_rate) / log(1 - min(threshold, 0.85) ** BAND_SIZE)
    )
    margin = _STANDARD_ERRORS * sqrt(
        max(threshold * (1 - threshold), 0.1) / n_registers
    )
    sketches = materialize(sketch_documents(documents, shingle_words, n_registers))
    neighbourhoods = _candidate_neighbourhoods(sketches, threshold - margin)
    candidate_sets = map_batches(
        bloom_join(select_id_and_bytes(documents), neighbourhoods, "inner"),
        partial(_full_shingle_sets, words=shingle_words),
        "doc_id long, neighbourhood long, n_elements long, elements array<long>",
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    labels = link_sets(
        materialize(candidate_sets.filter("n_elements > 0")),
        exact_threshold,
        block_weight,
    )
    return sketches.join(labels, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns unchanged."""
    duplicate_ids = (
        near_duplicate_groups(documents, **options).filter("NOT kept").select("doc_id")
    )
    rows = documents.selectExpr("doc_id", "struct(*) AS document")
    return bloom_join(rows, materialize(duplicate_ids), "left_anti").select(
        "document.*"
    )
