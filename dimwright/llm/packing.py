"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are chunked only when they exceed the sequence length. The pieces are hashed into groups,
each a representative sample of the length distribution. Packing groups independently is therefore
almost as efficient as global packing, and no source or run of similar documents can cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from dimwright.llm.arrays import pack_binaries, split_by_text_bytes, lengths_to_offsets
from dimwright.llm.byte_bpe import TEXT_BYTES_PER_BATCH, Encoder, read_vocabulary
from dimwright.llm.frames import (
    Batches,
    Columns,
    select_id_and_bytes,
    map_batches,
    repartition_if_small,
    stream_groups,
)
from dimwright.session import get_shuffle_partitions

DOCUMENTS_PER_TASK = 65_536
"""Approximate cap on documents per sort task, regardless of the shuffle partition setting."""


class FirstFit:
    """First-fit packer over an unbounded number of equal-capacity bins.

    A tournament tree tracks each subtree's maximum free space, so lookup and update are O(log n).
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._room = [0, capacity]

    def _double(self) -> None:
        n_bins = len(self._room) // 2
        tree = self._room = (
            [0] * 2 * n_bins + self._room[n_bins:] + [self._capacity] * n_bins
        )
        for node in reversed(range(1, 2 * n_bins)):
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits and return the bin index and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._room[1] < length:
            self._double()
        tree = self._room
        n_bins = len(self._room) // 2
        node = 1
        while node < n_bins:
            node = 2 * node + (tree[2 * node] < length)
        placement = node - n_bins, self._capacity - tree[node]
        tree[node] -= length
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return placement


def _tokenize_and_chunk(
    batches: Batches, vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    encoder = None
    for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(vocabulary.value)
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "token_ids": pack_binaries(
                token_ids.astype("<u4"), lengths_to_offsets(lengths)
            ),
            "doc_tokens": doc_tokens[doc_indices],
        }


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``token_ids``
    (little-endian unsigned 32-bit integers) and ``doc_tokens``. Null or empty text yields only
    ``end_id``. Each row is a separate document, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )
    return map_batches(
        repartition_if_small(select_id_and_bytes(documents)),
        partial(
            _tokenize_and_chunk, vocabulary=vocabulary, capacity=capacity, end_id=end_id
        ),
        "doc_id long, start long, length long, token_ids binary, doc_tokens long",
    )


def _pack_group(parts: Batches, capacity: int, groups: int) -> Iterator[Columns]:
    packer = FirstFit(capacity)
    for batch in parts:
        bin_indices, offsets = np.array(
            list(map(packer.place, batch["length"].to_pylist()))
        ).T
        sequence_ids = bin_indices * groups + batch["group"].to_numpy()
        yield {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    *,
    capacity: int = 1024,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece from ``chunk_documents`` a ``sequence_id`` and an ``offset`` within it.

    Each group covers about ``group_size`` of the ``n_documents``. Full-length pieces, which fill a
    sequence, are hashed individually so that very long documents are also distributed. Spark sorts
    each group, and a task keeps only the remaining capacity of its sequences in memory.

    Sequence ids are unique but may have gaps. Length ties are broken by the pieces' column values,
    so the result is independent of partitioning. All columns pass through, but any existing
    ``sequence_id`` or ``offset`` is overwritten. Drop ``token_ids`` first to shuffle only metadata.
    """
    n_groups = max(1, ceil(n_documents / group_size))
    n_tasks = max(
        get_shuffle_partitions(pieces.sparkSession),
        ceil(n_documents / DOCUMENTS_PER_TASK),
    )
    grouped = pieces.select(
        pmod(xxhash64("doc_id", "start", "length", lit(seed)), n_groups).alias("group"),
        "length",
        struct("*").alias("piece"),
    )
    packed = stream_groups(
        grouped,
        ["group"],
        partial(_pack_group, capacity=capacity, groups=n_groups),
        f"{grouped.select('piece').schema.toDDL()}, sequence_id long, offset long",
        order=[desc("length"), "piece"],
        tasks=min(n_groups, n_tasks),
    )
    piece = col("piece").withField("sequence_id", col("sequence_id"))
    return packed.select(piece.withField("offset", col("offset")).alias("p")).select(
        "p.*"
    )


def assemble_sequences(
    packed: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``lengths`` and padded ``token_ids``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    concat_expr = "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more))"
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad({concat_expr}, {4 * capacity}, X'{pad_id.to_bytes(4, 'little').hex()}') AS token_ids",
        )
    )
