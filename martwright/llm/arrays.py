"""Vectorized helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch. A document larger than this is still processed whole.
BATCH_BYTES = 4 << 20


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split consecutive items into slices whose sizes sum to about ``target_size``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes`` each. Texts must not be null."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, as Spark sizes them by row count."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of ``data`` split at ``offsets``. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group id, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum integer values over contiguous groups of the given sizes. Groups may be empty."""
    sums = np.zeros((len(sizes), *values.shape[1:]), np.int64)
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=np.int64
    )
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the dictionary, the dictionary index of each word in order, and the word count per text.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return (
        encoded.dictionary,
        indices[is_nonempty],
        sum_by_group(is_nonempty, word_lists.value_lengths().to_numpy()),
    )
