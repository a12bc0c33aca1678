"""N-best SentencePiece encoding of whole documents, and decoding back to text.

Training on multiple segmentations of a text makes a model robust to how words are split (Kudo,
"Subword Regularization", 2018). The forward Viterbi pass runs once per distinct word in a batch.
A document's N best paths differ from the best path only in the N - 1 words with the smallest score
margins, so the backward A* search is restricted to the lattice of those words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from sentencepiece import SentencePieceProcessor

from dimwright.functions.sql import Sql
from dimwright.llm.arrays import (
    pack_binaries,
    split_by_text_bytes,
    dictionary_encode_words,
    concat_word_lists,
    lengths_to_offsets,
    unpack_binaries,
)
from dimwright.llm.frames import (
    Batches,
    Columns,
    select_id_and_bytes,
    map_batches,
    repartition_if_small,
)
from dimwright.llm.piece_lattice import WORD_MARK, PieceLattice

_MAX_BATCH_BYTES = 6 * 2**20
_SEGMENTATION_SCHEMA = (
    "doc_id long, piece_ids array<int>, score double, alternatives array<struct<score: double,"
    " edits: array<struct<start: int, length: int, piece_ids: array<int>>>>>, lossless boolean"
)


class Decoder:
    """Decodes lists of piece ids to bytes."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        def piece_to_bytes(piece_id: int, piece: str) -> bytes:
            if piece.startswith("<") and model.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return piece.replace(WORD_MARK, " ").encode()

        pieces = model.id_to_piece(list(range(len(model))))
        self._surfaces = pa.array(
            map(piece_to_bytes, range(len(model)), pieces), pa.binary()
        )
        self._unknown_id = model.unk_id()
        adds_space = model.normalize("a").startswith(WORD_MARK)
        self._adds_space = np.array(
            [adds_space and p.startswith(WORD_MARK) for p in pieces]
        )

    def decode(self, piece_ids: pa.ListArray) -> list[bytes]:
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        row_offsets = lengths_to_offsets(
            piece_ids.value_lengths().fill_null(0).to_numpy()
        )
        data, offsets = unpack_binaries(self._surfaces.take(ids))
        return [
            text[1:] if text and self._adds_space[ids[start]] else text
            for text, start in zip(
                pack_binaries(data, offsets[row_offsets]).to_pylist(), row_offsets
            )
        ]


def _build_alternatives(
    lattice: PieceLattice,
    words: list[bytes],
    piece_offsets: list[int],
    doc_score: float,
    wanted: int,
) -> list[dict]:
    """Return the next-best segmentations as edits to the best path, varying only ``words``."""
    word_ends = list(accumulate(map(len, words)))
    segmentations = []
    for path in islice(lattice.best_paths(*words), 1 + wanted):
        ids_by_word = [[] for _ in words]
        for start, piece_id in path.steps:
            ids_by_word[bisect_right(word_ends, start)].append(piece_id)
        segmentations.append((path.score, ids_by_word))
    (best_score, best_ids), *alternatives = segmentations
    return [
        {
            "score": doc_score - best_score + alternative_score,
            "edits": [
                {"start": start, "length": len(old_ids), "piece_ids": new_ids}
                for start, old_ids, new_ids in zip(piece_offsets, best_ids, ids_by_word)
                if old_ids != new_ids
            ],
        }
        for alternative_score, ids_by_word in alternatives
    ]


def _segment(
    lattice: PieceLattice, normalised: pa.Array, n_best: int
) -> dict[str, object]:
    data, offsets = unpack_binaries(normalised)
    words, doc_offsets = dictionary_encode_words(
        data, offsets, lattice.word_starts(data)
    )
    best_ids, word_scores, margins = lattice.viterbi(words.dictionary)
    n_pieces = best_ids.value_lengths().to_numpy()
    scores = []
    alternatives = []
    for word_ids in np.split(words.indices.to_numpy(), doc_offsets[1:-1]):
        candidates = np.sort(np.argsort(margins[word_ids], kind="stable")[: n_best - 1])
        candidate_words = [
            words.dictionary[word_id].as_py()
            for word_id in word_ids[candidates].tolist()
        ]
        piece_offsets = lengths_to_offsets(n_pieces[word_ids])[candidates].tolist()
        scores.append(float(word_scores[word_ids].sum()))
        alternatives.append(
            _build_alternatives(
                lattice, candidate_words, piece_offsets, scores[-1], n_best - 1
            )
        )
    piece_ids = concat_word_lists(best_ids, words.indices, doc_offsets)
    return {"piece_ids": piece_ids, "score": scores, "alternatives": alternatives}


def _encode_batches(
    batches: Batches, model_bytes: Broadcast, n_best: int
) -> Iterator[Columns]:
    model = None
    for batch in split_by_text_bytes(batches, _MAX_BATCH_BYTES):
        if model is None:
            model = SentencePieceProcessor(model_proto=model_bytes.value)
            lattice = PieceLattice(model)
            decoder = Decoder(model)
        texts = batch["text"].to_pylist()
        encoded = _segment(
            lattice, pa.array(map(model.normalize, texts), pa.binary()), n_best
        )
        lossless = list(map(bytes.__eq__, decoder.decode(encoded["piece_ids"]), texts))
        yield {"doc_id": batch["doc_id"], **encoded, "lossless": lossless}


def _broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def encode_n_best(
    documents: DataFrame, model_path: str | Path, *, n_best: int = 4
) -> DataFrame:
    """Return ``doc_id`` and the ``n_best`` segmentations of the full ``text`` for each row.

    ``piece_ids`` is the best segmentation and ``score`` its log probability. ``alternatives`` lists
    the rest, best first, each with a score and the ``edits`` applied by ``nth_best``. A text may
    have fewer than ``n_best`` segmentations. Tie-breaking depends only on the text. ``lossless``
    indicates whether the text round-trips, which the model's normalisation can prevent.

    Null or empty text yields no pieces, a score of 0 and no alternatives. Rows are encoded
    independently, even if their ids are null or duplicated. Other columns are ignored, and empty
    input returns no rows. The model must support byte fallback.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode = partial(
        _encode_batches,
        model_bytes=_broadcast_model(documents, model_path),
        n_best=n_best,
    )
    return map_batches(
        repartition_if_small(select_id_and_bytes(documents)),
        encode,
        _SEGMENTATION_SCHEMA,
    )


def nth_best(rank: int) -> Sql:
    """Build SQL for an ``encode_n_best`` row's piece ids at 1-based ``rank`` (null if absent)."""
    if rank == 1:
        return "piece_ids"
    suffix_expr = "slice(ids, 1 + edit.start + edit.length, size(ids))"
    return (
        f"aggregate(reverse(get(alternatives, {rank - 2}).edits), piece_ids,"
        f" (ids, edit) -> concat(slice(ids, 1, edit.start), edit.piece_ids, {suffix_expr}))"
    )


def decode_pieces(
    df: DataFrame,
    model_path: str | Path,
    *,
    piece_ids: Sql = "piece_ids",
    name: str = "text",
) -> DataFrame:
    """Decode ``piece_ids`` into the text column ``name``, overwriting it if it exists.

    Null input returns null. Control pieces decode to an empty string, null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bytes = _broadcast_model(df, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(SentencePieceProcessor(model_proto=model_bytes.value))
        for ids in batches:
            texts = [text.decode(errors="replace") for text in decoder.decode(ids)]
            yield pa.array(
                texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
            )

    return df.withColumn(name, decode(expr(piece_ids)))
