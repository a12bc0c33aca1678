"""Batch tokenization of text columns using a byte-level BPE file from the tokenizers library.

Tokens never span the boundary between a word and the whitespace that follows it, so texts are
split at those boundaries and each distinct word is encoded once per batch.
"""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from dimwright.llm.arrays import (
    dictionary_encode_words,
    concat_word_lists,
    pack_lists,
    unpack_binaries,
)

TEXT_BYTES_PER_BATCH = 8 * 2**20

# The split pattern of the byte-level pre-tokenizer.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words in scripts whose character classes are stable across recent Unicode versions.
_COMMON_WORD = r"^[\x00-\x{7FF}]{0,100}$"
_WORD_END = "\uffff"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class Vocabulary(TypedDict):
    """Tokenizer data serialized with each task, so executors do not need the file."""

    definition: str
    ranks: dict[bytes, int]
    added_tokens: list[str]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a tokenizer file, which must be plain byte-level BPE with token ids in merge order."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    merge_ids = [
        model["vocab"].get("".join(m).replace(" ", ""), 0)
        for m in model.get("merges", [])
    ]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not merge_ids
        or merge_ids != sorted(merge_ids)
        or any(len(token.split()) != 1 for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    )
    unicode_to_byte = dict(enumerate(escaped_bytes, 256))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    return Vocabulary(definition=definition, ranks=ranks, added_tokens=added_tokens)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag whitespace after a known non-whitespace character. Misses only affect performance."""
    follows_word = np.zeros(len(data), bool)
    follows_word[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_word[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return follows_word & ((data == 0x20) | (data == 0x0A))


class Encoder:
    """BPE encoder that matches the tokenizers library with ``add_special_tokens=False``.

    Common words are encoded with tiktoken, which applies the same merges several times faster.
    Special token strings in a text are encoded as special tokens unless ``special_as_text`` is set.
    """

    def __init__(self, vocabulary: Vocabulary, special_as_text: bool = False) -> None:
        self._vocabulary = vocabulary
        self._special_as_text = special_as_text
        self._end_id = max(vocabulary["ranks"].values()) + 1
        self._fast = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=vocabulary["ranks"],
            special_tokens={_WORD_END: self._end_id},
        )
        self._general: Tokenizer | None = None

    def _common(self, words: pa.Array) -> pa.ListArray:
        text = _WORD_END.join([*words.to_pylist(), ""])
        ids = self._fast.encode_to_numpy(text, allowed_special="all").view(np.int32)
        separator_idx = np.flatnonzero(ids == self._end_id)
        return pack_lists(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )

    def _rare(self, word: str) -> list[int]:
        if self._general is None:
            self._general = Tokenizer.from_str(self._vocabulary["definition"])
            self._general.encode_special_tokens = self._special_as_text
            self._general.no_truncation()
            self._general.no_padding()
        return self._general.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text."""
        data, offsets = unpack_binaries(texts)
        words, word_offsets = dictionary_encode_words(data, offsets, _word_ends(data))
        try:
            unique_words = words.dictionary.cast(pa.string())
        except pa.ArrowInvalid:
            unique_words = pa.array(
                [w.decode(errors="replace") for w in words.dictionary.to_pylist()]
            )
        is_rare = pc.invert(pc.match_substring_regex(unique_words, _COMMON_WORD))
        for token in self._vocabulary["added_tokens"]:
            is_rare = pc.or_(is_rare, pc.match_substring(unique_words, token))
        common_ids = self._common(unique_words.filter(pc.invert(is_rare)))
        rare_ids = pa.array(
            map(self._rare, unique_words.filter(is_rare).to_pylist()), common_ids.type
        )
        word_idx = pc.sort_indices(pc.sort_indices(is_rare)).take(words.indices)
        encoded = concat_word_lists(
            pa.concat_arrays([common_ids, rare_ids]), word_idx, word_offsets
        )
        token_offsets = encoded.offsets.to_numpy().astype(np.int64)
        return np.insert(
            encoded.values.to_numpy(), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))
