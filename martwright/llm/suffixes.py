"""Array operations for suffix deduplication: anchors, suffix sorting and longest previous factors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    flatten_bytes,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
)

_WORD_BYTES = 8
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Number of positions hashed per chunk, small enough to fit in the CPU cache.
_STRIDE = 1 << 15

# Periodic text has a constant anchor. Capping run length keeps the run count proportional to work.
_MAX_RUN_LENGTH = 64


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any at a smaller position.

    Each suffix is a row of bytes. Among suffixes at smaller positions, the best match is the nearest
    predecessor or successor in suffix order (Crochemore and Ilie, "Computing Longest Previous Factor
    in Linear Time and Applications", 2008).
    """
    count, depth = suffixes.shape
    values = pa.Array.from_buffers(
        pa.binary(depth), count, [None, pa.py_buffer(suffixes)]
    )
    suffix_array = pc.sort_indices(values).to_numpy().astype(np.int64)
    suffixes = suffixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]

    mismatches = np.ones((count + 1, depth + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[1:-1, :-1])
    lcp = mismatches.argmax(axis=1)

    previous_lcp = _match_previous_smaller(positions, lcp[:-1])
    next_lcp = _match_previous_smaller(positions[::-1], lcp[:0:-1])[::-1]
    factors = np.empty(count, np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP length with the nearest preceding entry that has a smaller position.

    ``lcp`` holds each entry's LCP length with its predecessor, and 0 for the first. The search uses
    vectorized pointer jumping: each entry skips the range its candidate has already ruled out.
    """
    match_lengths = lcp.copy()
    candidates = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(match_lengths)
    while len(active):
        active = active[positions[candidates[active]] >= positions[active]]
        skipped = candidates[active]
        match_lengths[active] = new_lengths = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        candidates[active] = candidates[skipped]
        active = active[new_lengths > 0]
    return match_lengths


def anchor_runs(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Group suffixes of at least ``length`` bytes into consecutive runs with the same anchor.

    The anchor is the minimizer (Roberts et al., 2004): the smallest k-gram hash in a suffix's first
    ``length`` bytes, with k about ``length / 2``. Suffixes with the same prefix always share an
    anchor, and adjacent ones usually do. Returns each run's row, anchor, ``start`` and ``count``.
    """
    data, offsets = flatten_bytes(texts)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, _STRIDE):
        minimizers = _minimizers(
            data[chunk_start : chunk_start + _STRIDE + length - 1], length
        )
        change_points = find_run_starts(minimizers)
        starts.append(change_points + chunk_start)
        anchors.append(minimizers[change_points])
    change_points = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    bounds = np.sort(np.concatenate([change_points, offsets]), kind="stable")
    rows = (
        np.minimum(np.searchsorted(offsets, bounds[:-1], side="right"), len(texts)) - 1
    )
    counts = np.minimum(bounds[1:], offsets[rows + 1] - length + 1) - bounds[:-1]
    rows = rows[counts > 0]
    starts = bounds[:-1][counts > 0]
    counts = counts[counts > 0]
    n_splits = -(-counts // _MAX_RUN_LENGTH)
    run_ids = sizes_to_group_ids(n_splits)
    split_offsets = concat_ranges(np.zeros_like(n_splits), n_splits) * _MAX_RUN_LENGTH
    rows = rows[run_ids]
    starts = starts[run_ids] + split_offsets
    counts = np.minimum(counts[run_ids] - split_offsets, _MAX_RUN_LENGTH)
    keys = mix64(anchors[np.searchsorted(change_points, starts, side="right") - 1])
    metadata = {
        "start": (starts - offsets[rows]).astype(np.int32),
        "count": counts.astype(np.int32),
    }
    return rows, keys, metadata


def hash_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    words = _words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    kgram_bytes = length // (2 * _WORD_BYTES) * _WORD_BYTES
    words = _words(data) * _GOLDEN_RATIO
    words ^= words >> 32
    hashes = np.zeros(len(data) - kgram_bytes + 1, np.uint64)
    for offset in range(0, kgram_bytes, _WORD_BYTES):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO
    window_size = 1
    n_kgrams = length - kgram_bytes + 1
    while window_size < n_kgrams:
        step = min(window_size, n_kgrams - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at every offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))
