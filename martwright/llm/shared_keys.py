"""Find fingerprints that occur in more than one text by sorting them within each shard."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.arrays import find_run_starts
from martwright.llm.documents import ROW_KEY
from martwright.llm.shards import apply_by_shard

# A key is hot (``crowded``) if it occurs this often in one batch, which then sends only one entry
# to the key's shard, or if it has too many occurrences globally to process together.
HOT_KEY_THRESHOLD = 64
_GLOBAL_HOT_KEY_THRESHOLD = 1 << 14

_RESULT_FIELDS = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "key": pa.int32(),
    "crowded": pa.bool_(),
}

# Maps texts to each fingerprint's row index, 64-bit value and int32 metadata columns.
Fingerprinter = Callable[
    [pa.Array], tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]
]


def find_shared_keys(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    shards: int,
    metadata_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per occurrence of a fingerprint that is hot or also occurs in a different text.

    Columns: ``ROW_KEY``, ``key`` (32 bits of the fingerprint), ``crowded`` (the hot-key flag) and
    ``metadata_columns``. All occurrences of a fingerprint have the same ``crowded`` value. Key
    collisions can cause false positives but never false negatives.
    """
    columns = _RESULT_FIELDS | dict.fromkeys(metadata_columns, pa.int32())
    schema = pa.schema(columns | {"shard": pa.uint32()})

    def make_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, keys, metadata = fingerprinter(batch["text"])
        is_hot, shard_ids = _assign_shards(keys, shards)
        row_keys = {name: batch[name].take(rows) for name in ROW_KEY}
        entries = {
            **row_keys,
            "key": keys.astype(np.int32),
            "crowded": is_hot,
            **metadata,
        }
        return pa.record_batch(
            entries | {"shard": shard_ids.astype(np.uint32)}, schema=schema
        )

    texts_with_id = texts.where("doc_id IS NOT NULL")
    result_schema = from_arrow_schema(pa.schema(columns))
    return apply_by_shard(
        texts_with_id,
        make_entries,
        schema,
        shards,
        _filter_shared_entries,
        result_schema,
    )


def _assign_shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that are hot within this batch, and each occurrence's shard id.

    One occurrence of each hot key goes to the key's own shard to flag it as hot there. The rest are
    already flagged, so they are spread evenly across shards.
    """
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[HOT_KEY_THRESHOLD - 1 :]
    hot_keys = np.unique(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    shard_ids = (keys >> 32) % shards
    if not len(hot_keys):
        return np.zeros(len(keys), bool), shard_ids
    is_hot = hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
    hot_indices = np.flatnonzero(is_hot)
    salted_indices = np.delete(
        hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
    )
    shard_ids[salted_indices] = (
        shard_ids[salted_indices] + salted_indices.astype(np.uint64)
    ) % shards
    return is_hot, shard_ids


def _filter_shared_entries(entries: pa.Table) -> pa.Table:
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    sizes = np.diff(starts, append=len(keys))
    text_hashes, hot_flags = (
        entries[name].to_numpy()[order] for name in ("text_hash", "crowded")
    )
    is_hot = (sizes >= _GLOBAL_HOT_KEY_THRESHOLD) | np.logical_or.reduceat(
        hot_flags, starts
    )
    is_shared = is_hot | np.logical_or.reduceat(
        text_hashes != np.repeat(text_hashes[starts], sizes), starts
    )
    filtered = entries.take(order[np.repeat(is_shared, sizes)])
    hot_column = pa.array(np.repeat(is_hot[is_shared], sizes[is_shared]))
    return filtered.set_column(
        filtered.column_names.index("crowded"), "crowded", hot_column
    )
