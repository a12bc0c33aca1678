"""Small numpy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_ROW = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which all keys stay the same."""
    begins = np.ones(len(keys[0]), bool)
    begins[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values in one array, and how many belong to each row."""
    return rows.flatten().to_numpy(), pc.list_value_length(rows).fill_null(0).to_numpy()


def pack_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` cut at ``offsets``, which count its elements."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binaries(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column in one array, and the offsets of its rows."""
    rows = rows.cast(pa.binary()).fill_null(b"")
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows of about ``limit`` in all."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about ``limit`` bytes of ``text``, so that work arrays stay small."""
    for batch in batches:
        for rows in slice_by_size(
            _BYTES_PER_ROW + pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[rows]


def dictionary_encode_words(
    data: np.ndarray, offsets: np.ndarray, begins: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before each byte marked in ``begins``; also return each text's first word."""
    begins = np.append(begins, True)
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    return pack_binaries(data, cuts).dictionary_encode(), np.searchsorted(cuts, offsets)


def concat_word_lists(
    per_word: pa.ListArray, words: pa.Array, first_words: np.ndarray
) -> pa.ListArray:
    """For each text, the lists of its ``words``, which are rows of ``per_word``, end to end."""
    in_order = per_word.take(words)
    return pack_lists(in_order.values, in_order.offsets.to_numpy()[first_words])


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links, and the lowest node that it is connected to."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        ends = parent[ends]
        ends = ends[:, ends[0] != ends[1]]
    return nodes, nodes[parent]


def spanning_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Links, fewer than there are nodes, that connect exactly what the given ones connect."""
    nodes, lowest = find_component_roots(left, right)
    return {"src": nodes[nodes != lowest], "dst": lowest[nodes != lowest]}
