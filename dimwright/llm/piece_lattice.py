"""Lattice of all possible segmentations of a text under a SentencePiece model.

Nodes are byte offsets in the normalised text, and each matching piece is an edge. Out-of-vocabulary
characters use byte fallback. A *word* ends at any boundary that no piece can span: before a space,
or between characters that are never adjacent in a piece, which also splits scripts written without
spaces. The lattice of a text is the concatenation of its word lattices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from dimwright.llm.arrays import (
    pack_lists,
    lengths_to_offsets,
    find_runs,
    unpack_binaries,
)

WORD_MARK = "▁"

_BYTE_PENALTY = 10.0
# Scores are rounded to multiples of this value so that sums and tie comparisons are exact.
_SCORE_PRECISION = 2.0**-16
_MAX_BULK_WORD_LENGTH = 48
_UTF8_CHAR_PATTERN = re.compile(rb"[\x00-\xff][\x80-\xbf]*")


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return scores as log probabilities, converting a BPE model's merge ranks with Zipf's law."""
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return (scores / _SCORE_PRECISION).round() * _SCORE_PRECISION


class Path(NamedTuple):
    score: float
    steps: list[tuple[int, int]]
    """The start offset and id of each piece."""


class PieceLattice:
    """Trie of a model's pieces, with vectorized Viterbi search and lazy N-best search."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        tokens = model.id_to_piece(ids)
        if not model.is_byte(self.byte_ids[0]):
            raise ValueError("The model has no byte fallback")
        if any(WORD_MARK in token.lstrip(WORD_MARK) for token in tokens):
            raise ValueError("The model has pieces that span words")
        scores = to_log_probabilities(np.array(model.get_score(ids)))
        self.byte_score = float(scores.min()) - _BYTE_PENALTY
        self.pieces = dict(zip(map(str.encode, tokens), zip(ids, scores.tolist())))

        # State 0 is the dead state, state 1 is the root, and every other state is a piece prefix.
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        self._states = states = dict(zip(sorted(prefixes), count(1)))
        self._next = np.zeros((len(states) + 1) * 256, np.min_scalar_type(len(states)))
        transitions = [
            states[prefix[:-1]] * 256 + prefix[-1] for prefix in islice(states, 1, None)
        ]
        self._next[transitions] = np.arange(2, len(states) + 1)
        self._id = np.zeros(len(states) + 1, np.int32)
        self._score = np.full(len(states) + 1, -np.inf)
        terminal_states = [states[piece] for piece in self.pieces]
        self._id[terminal_states], self._score[terminal_states] = ids, scores
        self._never_adjacent = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._never_adjacent[
            [int.from_bytes(p[-2:]) for p in prefixes if len(p) > 1]
        ] = False

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a byte mask of word starts in normalised text: boundaries no piece can span."""
        first, second, third = WORD_MARK.encode()
        starts = np.zeros(len(data), bool)
        starts[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        starts[3:] &= ~starts[:-3]
        starts[1:] |= self._never_adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return starts

    def _edges_by_end(
        self, words: Sequence[bytes]
    ) -> list[list[tuple[int, int, float]]]:
        """Return the (start, id, score) of the pieces ending at each byte offset in the words."""
        edges = [[] for _ in range(sum(map(len, words)) + 1)]
        for word, word_offset in zip(words, accumulate(map(len, words), initial=0)):
            for char_match in _UTF8_CHAR_PATTERN.finditer(word):
                start, end = char_match.span()
                if char_match[0] not in self.pieces:
                    for position, byte in enumerate(char_match[0], word_offset + start):
                        edges[position + 1].append(
                            (position, self.byte_ids[byte], self.byte_score)
                        )
                while end <= len(word) and (prefix := word[start:end]) in self._states:
                    if piece := self.pieces.get(prefix):
                        edges[word_offset + end].append((word_offset + start, *piece))
                    end += 1
        return edges

    def best_paths(self, *words: bytes) -> Iterator[Path]:
        """Yield all segmentations by descending score, breaking ties by longest trailing pieces.

        A forward Viterbi pass computes the best score from the start to each position. A* then
        searches backward from the end. The forward scores are an exact heuristic for the remaining
        prefix, so the search only expands paths that lead to the next result.
        """
        edges, forward = self._edges_by_end(words), [0.0]
        for incoming in edges[1:]:
            forward.append(
                max(
                    [forward[start] + score for start, _, score in incoming]
                    or [-np.inf]
                )
            )
        tiebreaker = count()
        queue = [(-forward[-1], len(edges) - 1, next(tiebreaker), 0.0, None)]
        while queue:
            _, position, _, tail_score, tail = heappop(queue)
            for start, piece_id, score in edges[position]:
                priority = -(forward[start] + score + tail_score)
                new_tail = (start, piece_id, tail)
                heappush(
                    queue,
                    (priority, start, next(tiebreaker), score + tail_score, new_tail),
                )
            if position == 0:
                steps = []
                while tail:
                    steps.append(tail[:2])
                    tail = tail[2]
                yield Path(tail_score, steps)

    def _bulk_edges(self, words: np.ndarray) -> Iterator[tuple]:
        """Yield (start, end, word indices, ids, scores) in start order, one word per column."""
        length, n_words = words.shape
        char_continues = np.vstack([words[1:] & 0xC0 == 0x80, np.zeros(n_words, bool)])
        needs_fallback = np.zeros(n_words, bool)
        for start in range(length):
            active = np.flatnonzero(~char_continues[start - 1])
            needs_fallback[active] = True
            state = np.ones(len(active), int)
            in_first_char = np.ones(len(active), bool)
            for last in range(start, length):
                state = self._next.take(state * 256 + words[last].take(active))
                if not len(matched := np.flatnonzero(state)):
                    break
                state = state[matched].astype(int)
                active = active[matched]
                in_first_char = in_first_char[matched]
                scores = self._score.take(state)
                yield start, last + 1, active, self._id.take(state), scores
                needs_fallback[active[in_first_char & (scores > -np.inf)]] = False
                in_first_char &= char_continues[last].take(active)
            if len(active := np.flatnonzero(needs_fallback)):
                ids = np.take(self.byte_ids, words[start, active])
                yield start, start + 1, active, ids, self.byte_score

    def _bulk_viterbi(self, words: np.ndarray) -> tuple[np.ndarray, ...]:
        length, n_words = words.shape
        best, second_best = np.full((2, length + 1, n_words), -np.inf)
        backpointers, best_ids = np.zeros((2, length + 1, n_words), np.int32)
        best[0] = 0
        for start, end, active, ids, scores in self._bulk_edges(words):
            current = best[end].take(active)
            candidate = best[start].take(active) + scores
            runner_up = np.maximum(
                second_best[end].take(active), second_best[start].take(active) + scores
            )
            second_best[end][active] = np.maximum(
                runner_up, np.minimum(current, candidate)
            )
            improved = np.flatnonzero(candidate > current)
            active = active[improved]
            best[end][active], best_ids[end][active] = (
                candidate[improved],
                ids[improved],
            )
            backpointers[end][active] = start
        on_path = np.zeros(best.shape, bool)
        positions = np.full(n_words, length)
        word_indices = np.arange(n_words)
        while len(word_indices):
            on_path[positions, word_indices] = True
            positions = backpointers[positions, word_indices]
            positions, word_indices = (
                positions[positions > 0],
                word_indices[positions > 0],
            )
        return (
            best_ids.T[on_path.T],
            on_path.sum(axis=0),
            best[-1],
            best[-1] - second_best[-1],
        )

    def _long_viterbi(self, word: bytes) -> tuple[list, ...]:
        best, *alternatives = islice(self.best_paths(word), 2)
        margin = best.score - alternatives[0].score if alternatives else np.inf
        return (
            [piece_id for _, piece_id in best.steps],
            [len(best.steps)],
            [best.score],
            [margin],
        )

    def viterbi(
        self, words: pa.BinaryArray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best piece ids, their score and the margin over the second best."""
        data, offsets = unpack_binaries(words)
        sizes = np.diff(offsets)
        size_order = np.argsort(sizes)
        results = [np.empty((4, 0), np.int32)]
        for run_start, run_length in zip(*find_runs(sizes[size_order])):
            word_indices = size_order[run_start : run_start + run_length]
            if (size := sizes[word_indices[0]]) <= _MAX_BULK_WORD_LENGTH:
                results.append(
                    self._bulk_viterbi(
                        data[offsets[word_indices] + np.arange(size)[:, None]]
                    )
                )
            else:
                results.extend(
                    map(self._long_viterbi, words.take(word_indices).to_pylist())
                )
        ids, counts, scores, margins = map(np.concatenate, zip(*results))
        inverse = np.argsort(size_order)
        return (
            pack_lists(ids.astype(np.int32), lengths_to_offsets(counts)).take(inverse),
            scores[inverse],
            margins[inverse],
        )
