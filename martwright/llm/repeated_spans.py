"""Deduplicate substrings across documents using longest-previous-factor arrays.

A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with
a smaller ``doc_id``. The first occurrence is kept, and repeats within one document are ignored.

The corpus suffix array is built in shards and sorted to depth ``length``. Suffixes with the same
prefix are always routed to the same shard:

1. Exact duplicates of an earlier document are handled separately.
2. Suffixes are partitioned by anchor (minimizer). A suffix whose anchor occurs in no other text
   cannot match, so only its fingerprint is shuffled and it is never sorted.
3. The rest are shuffled as text fragments. Suffixes with a hot anchor are first matched within
   their batch, and unmatched ones are routed individually so common phrases do not cause skew.
4. Each shard sorts its suffixes. The previous and next smaller ``doc_id`` in that order give each
   suffix's longest earlier match.

Hashes are used only for routing; matching compares the actual bytes.

Edge cases: null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with
the same id are not deduplicated against each other. Rows with a null id are excluded from matching.
Every input row produces one output row, and an empty table produces none. Task memory is bounded by
a batch or a shard, or is proportional to a single document if that is larger.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    chunk_by_size,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from martwright.llm.documents import (
    ROW_KEY,
    find_exact_duplicates,
    select_keyed_texts,
    row_key_join_condition,
    settle,
    sanitize_text,
)
from martwright.llm.shards import apply_by_shard, estimate_shard_count
from martwright.llm.shared_keys import find_shared_keys
from martwright.llm.suffixes import anchor_runs, hash_prefixes, longest_previous_factors

MIN_MATCH_BYTES = 50

_MIN_SUPPORTED_MATCH_BYTES = 16
_SUFFIXES_PER_SORT = 1 << 15

# ``bytes`` occurs in the document at each offset in ``starts``. It is null for a known repeat.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "route": pa.int32(),
        "size": pa.int32(),
        "starts": pa.list_(pa.int32()),
        "bytes": pa.binary(),
        "shard": pa.int32(),
    }
)
_SPANS_SCHEMA = (
    "doc_id bigint, text_hash bigint, spans array<struct<start: int, end: int>>"
)


def find_repeated_spans(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Return ``ROW_KEY`` and ``spans`` for each row that repeats text from an earlier document.

    Spans are the maximal ranges of repeated bytes, as sorted half-open ``[start, end)`` intervals.
    """
    if length < _MIN_SUPPORTED_MATCH_BYTES:
        raise ValueError(f"length must be at least {_MIN_SUPPORTED_MATCH_BYTES} bytes")
    texts = select_keyed_texts(docs)
    exact_duplicates, corpus_bytes = find_exact_duplicates(texts)
    shards = estimate_shard_count(docs.sparkSession, corpus_bytes)
    shared_runs = settle(
        find_shared_keys(
            texts, partial(anchor_runs, length=length), shards, ("start", "count")
        )
        .join(exact_duplicates, list(ROW_KEY), "left_anti")
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list(F.struct("key", "crowded", "start", "count")).alias("runs")
        ),
        "anchor-runs",
    )
    matches = apply_by_shard(
        texts.join(shared_runs, list(ROW_KEY)),
        partial(_extract_shared_fragments, length=length, shards=shards),
        _FRAGMENT_SCHEMA,
        shards,
        partial(_match_shard, length=length),
        "doc_id bigint, text_hash bigint, start int, end int",
    )
    partial_repeats = (
        matches.groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .mapInArrow(_merge_spans, _SPANS_SCHEMA)
    )
    full_repeats = exact_duplicates.filter(F.col("n_bytes") >= length).selectExpr(
        *ROW_KEY, "array(struct(0 AS start, n_bytes AS end)) AS spans"
    )
    return settle(partial_repeats.unionByName(full_repeats), "repeated-spans")


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining ``kept`` bytes."""
    repeats = find_repeated_spans(docs, length)
    text = sanitize_text(docs["text"]).cast("binary")
    return docs.join(repeats, row_key_join_condition(docs, repeats), "left").select(
        docs["doc_id"],
        F.length(text).cast("bigint").alias("n_bytes"),
        F.coalesce(repeats["spans"], F.array()).alias("spans"),
        F.coalesce(
            _remove_spans(text, repeats["spans"], whole_characters=False), text
        ).alias("kept"),
    )


def remove_repeated_text(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    A character is removed entirely if any of its bytes is in a span. Text without repeats, including
    null, is unchanged, and fully repeated text becomes empty.
    """
    repeats = find_repeated_spans(docs, length)
    deduped = _remove_spans(
        sanitize_text(docs["text"]).cast("binary"),
        repeats["spans"],
        whole_characters=True,
    )
    columns = {name: docs[f"`{name.replace('`', '``')}`"] for name in docs.columns}
    columns["text"] = F.coalesce(deduped.cast("string"), docs["text"]).alias("text")
    return docs.join(repeats, row_key_join_condition(docs, repeats), "left").select(
        *columns.values()
    )


def _extract_shared_fragments(
    batch: pa.RecordBatch, length: int, shards: int
) -> pa.RecordBatch:
    """Extract text fragments for a batch's shared ``runs``, matching hot-key runs locally first."""
    data, offsets = flatten_bytes(batch["text"])
    keys, is_hot, starts, counts = (
        column.to_numpy(zero_copy_only=False)
        for column in batch["runs"].flatten().flatten()
    )
    starts = starts + np.repeat(offsets[:-1], batch["runs"].value_lengths())
    build_fragments = partial(_build_fragment_table, data, offsets)

    cold_runs = np.flatnonzero(~is_hot)
    sizes = counts + length - 1
    tables = [
        build_fragments(
            starts[cold_runs[chunk]], sizes[cold_runs[chunk]], keys[cold_runs[chunk]]
        )
        for chunk in chunk_by_size(sizes[cold_runs], length * _SUFFIXES_PER_SORT)
    ]
    hot_runs = np.flatnonzero(is_hot)[np.argsort(keys[is_hot], kind="stable")]
    for chunk in chunk_by_size(counts[hot_runs], _SUFFIXES_PER_SORT):
        suffixes = concat_ranges(starts[hot_runs[chunk]], counts[hot_runs[chunk]])
        rows = np.searchsorted(offsets, suffixes, side="right") - 1
        repeated = _is_repeated(
            data, suffixes, batch["doc_id"].to_numpy()[rows], length
        )
        matched = suffixes[repeated]
        unmatched = suffixes[~repeated]
        _, span_starts, span_ends = _merge(rows[repeated], matched, matched + length)
        tables.append(
            build_fragments(
                span_starts, span_ends - span_starts, span_starts, settled=True
            )
        )
        tables.append(
            build_fragments(
                unmatched,
                np.full(len(unmatched), length),
                hash_prefixes(data, unmatched, length),
            )
        )

    (fragments,) = pa.concat_tables(tables).combine_chunks().to_batches()
    for name in ROW_KEY:
        fragments = fragments.append_column(name, batch[name].take(fragments["row"]))
    shard_ids = pa.array(fragments["route"].to_numpy() % shards)
    return fragments.append_column("shard", shard_ids).select(_FRAGMENT_SCHEMA.names)


def _build_fragment_table(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    routes: np.ndarray,
    settled: bool = False,
) -> pa.Table:
    """Slice fragments from a batch, grouping a document's identical fragments into one row."""
    rows = np.searchsorted(offsets, starts, side="right") - 1
    if settled:
        fragment_bytes = pa.nulls(len(rows))
    else:
        fragment_bytes = unflatten_bytes(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
    group_columns = {
        "row": rows,
        "route": routes.astype(np.int32),
        "size": sizes.astype(np.int32),
        "bytes": fragment_bytes.cast(pa.binary()),
    }
    return (
        pa.table({**group_columns, "start": (starts - offsets[rows]).astype(np.int32)})
        .group_by(list(group_columns), use_threads=False)
        .aggregate([("start", "list")])
        .rename_columns({"start_list": "starts"})
    )


def _match_shard(fragments: pa.Table, length: int) -> pa.Table:
    """Find the spans in a shard's fragments that repeat a fragment from an earlier document."""
    data, offsets = flatten_bytes(fragments["bytes"].combine_chunks())
    doc_ids, text_hashes, routes, sizes = (
        fragments[name].to_numpy() for name in (*ROW_KEY, "route", "size")
    )
    prematched = fragments["bytes"].is_null().to_numpy()
    matches = [
        (
            np.flatnonzero(prematched),
            np.zeros(prematched.sum(), np.int64),
            sizes[prematched],
        )
    ]

    # Suffixes with different routing keys cannot match, so sort only a few keys at a time.
    pending = np.flatnonzero(~prematched)[np.argsort(routes[~prematched])]
    counts = sizes - length + 1
    bounds = np.append(find_run_starts(routes[pending]), len(pending))
    for chunk in chunk_by_size(
        np.diff(sizes_to_offsets(counts[pending])[bounds]), _SUFFIXES_PER_SORT
    ):
        chunk_fragments = pending[bounds[chunk.start] : bounds[chunk.stop]]
        fragment_ids = np.repeat(chunk_fragments, counts[chunk_fragments])
        suffixes = concat_ranges(offsets[chunk_fragments], counts[chunk_fragments])
        repeated = _is_repeated(data, suffixes, doc_ids[fragment_ids], length)
        starts = (suffixes - offsets[fragment_ids])[repeated]
        matches.append(_merge(fragment_ids[repeated], starts, starts + length))

    fragment_ids, starts, ends = map(np.concatenate, zip(*matches))
    occurrences = fragments["starts"].take(fragment_ids).combine_chunks()
    span_ids = pc.list_parent_indices(occurrences).to_numpy()
    shifts = occurrences.flatten().to_numpy()
    order = np.lexsort((text_hashes, doc_ids))
    group_starts = find_run_starts(doc_ids[order], text_hashes[order])
    canonical_rows = np.empty(len(order), np.int64)
    canonical_rows[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=len(order))
    )
    rows, starts, ends = _merge(
        canonical_rows[fragment_ids[span_ids]],
        starts[span_ids] + shifts,
        ends[span_ids] + shifts,
    )
    columns = [
        doc_ids[rows],
        text_hashes[rows],
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.table(columns, names=[*ROW_KEY, "start", "end"])


def _is_repeated(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    return (
        longest_previous_factors(sliding_window_view(data, length)[starts], doc_ids)
        >= length
    )


def _merge(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent spans within each group and return them sorted."""
    base = group_ids.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] & 0xFFFFFFFF,
        ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's spans across shards."""
    for batch in batches:
        starts, ends = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        rows, *bounds = _merge(
            sizes_to_group_ids(batch["spans"].value_lengths().to_numpy()), starts, ends
        )
        spans = pa.StructArray.from_arrays(
            [b.astype(np.int32) for b in bounds], ["start", "end"]
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch))).astype(
            np.int32
        )
        merged_spans = pa.ListArray.from_arrays(offsets, spans)
        yield batch.select(list(ROW_KEY)).append_column("spans", merged_spans)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside ``spans``, or null if ``spans`` is null."""

    def remove_ranges(data: bytes, ranges: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in ranges)]
        ends = [*(span["start"] for span in ranges), None]
        segments = (data[start:end] for start, end in zip(starts, ends))
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            (ranges and remove_ranges(text.as_py(), ranges) for text, ranges in pairs),
            pa.binary(),
        )

    return remove_spans_udf(F.when(spans.isNotNull(), text), spans)
