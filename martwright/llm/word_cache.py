"""Tokenize each distinct word once, for tokenizers that first split text by ``SPLIT_PATTERN``."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import unflatten_bytes, flatten_bytes, text_slices

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 128 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def merge_adjacent_words(words: pa.Array) -> pa.Array:
    """Concatenate adjacent words wherever ``SPLIT_PATTERN`` is guaranteed to split them again."""
    data, offsets = flatten_bytes(words)
    endpoints = offsets[[0, -1]]
    ambiguous_offsets = offsets[~np.isin(offsets, _word_bounds(data, endpoints))]
    return unflatten_bytes(data, np.union1d(ambiguous_offsets, endpoints)).cast(
        pa.large_string()
    )


class WordCache:
    """Encodes texts using a per-word token cache that is cleared when it exceeds its size limit.

    No match of the pattern continues from non-whitespace into whitespace, so a text can safely be
    split there. Concatenating the token ids of its words, each with its leading whitespace, gives
    the token ids of the whole text.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[Sequence[int]] | pa.ListArray]
    ):
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, offsets)
        dict_array = unflatten_bytes(data, word_offsets).dictionary_encode()
        token_ids = self._look_up(dict_array.dictionary).take(dict_array.indices)
        first_word_idx = np.searchsorted(word_offsets, offsets)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(first_word_idx), token_ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            pa.array(
                self._encode_words(misses[batch].cast(pa.large_string()).to_pylist()),
                _TOKEN_IDS_TYPE,
            )
            for batch in text_slices(misses, _BYTES_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces or newlines known to follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    for byte in _UNICODE_SPACE_PENULTIMATE_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
