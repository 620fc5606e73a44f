"""Shuffle many small entries derived from text, such as fingerprints, into bounded-size shards.

With one row per entry, the shuffle would be several times larger than the text. Instead, a batch
sends each shard a single row holding a compressed block of entries. The shard count grows with the
corpus; when that would make blocks tiny, entries are shuffled in multiple passes like a radix sort.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.types import StructType

from martwright.llm.arrays import BATCH_BYTES, rebatch, find_run_starts
from martwright.llm.documents import ROW_KEY

# Maximum blocks per batch. At this value, one shuffle handles 32 GB of text and two handle 128 TB.
FAN_OUT = 4096

_PACKED_SCHEMA = "stop int, parcel binary"


def estimate_shard_count(spark: SparkSession, corpus_bytes: int) -> int:
    """Return a shard count that fills every shuffle partition and limits shards to a few batches."""
    return max(get_shuffle_partitions(spark), corpus_bytes // (2 * BATCH_BYTES))


def apply_by_shard(
    texts: DataFrame,
    make_entries: Callable[[pa.RecordBatch], pa.RecordBatch],
    entry_schema: pa.Schema,
    shards: int,
    process_shard: Callable[[pa.Table], pa.Table],
    result_schema: StructType | str,
) -> DataFrame:
    """Map batches of keyed texts to entries, then group by ``shard`` and process each group."""
    strides = [1]
    while strides[0] * FAN_OUT < shards:
        strides.insert(0, strides[0] * FAN_OUT)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            salt = sum(batch[name][0].as_py() for name in ROW_KEY)
            yield _serialize_entries(make_entries(batch), strides[0], salt)

    def reshuffle(blocks: DataFrame, stride: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            (entries,) = _deserialize_entries(group, entry_schema).to_batches()
            return pa.table(
                _serialize_entries(entries, stride, group["stop"][0].as_py())
            )

        return _group_by_destination(blocks).applyInArrow(repack, _PACKED_SCHEMA)

    # Routing depends on batch composition, so a retried task must see rows in the same order.
    blocks = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        pack_batches, _PACKED_SCHEMA
    )
    for stride in strides[1:]:
        blocks = reshuffle(blocks, stride)
    return _group_by_destination(blocks).applyInArrow(
        lambda group: process_shard(
            _deserialize_entries(group, entry_schema).drop_columns("shard")
        ),
        result_schema,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _group_by_destination(blocks: DataFrame) -> GroupedData:
    """Group by destination, partitioned round-robin: hashing a few equal-size shards causes skew."""
    repartitioned = blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), "stop"
    )
    return repartitioned.groupBy("stop")


def _serialize_entries(
    entries: pa.RecordBatch, stride: int, salt: int
) -> pa.RecordBatch:
    """Build one compressed block per ``stride`` shards; ``salt`` picks its next hop (``stop``)."""
    buckets = entries["shard"].to_numpy() // stride
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    entries, buckets = entries.take(order), buckets[order]
    bucket_starts = find_run_starts(buckets)
    codec = zstandard.ZstdCompressor(level=1)
    blocks = (
        codec.compress(entries[start:end].serialize())
        for start, end in pairwise([*bucket_starts.tolist(), len(order)])
    )
    destinations = buckets[bucket_starts].astype(np.int32) * stride + salt % stride
    return pa.record_batch(
        {"stop": destinations, "parcel": pa.array(blocks, pa.binary())}
    )


def _deserialize_entries(blocks: pa.Table, schema: pa.Schema) -> pa.Table:
    codec = zstandard.ZstdDecompressor()
    buffers = (codec.decompress(block.as_buffer()) for block in blocks["parcel"])
    batches = (pa.ipc.read_record_batch(buffer, schema) for buffer in buffers)
    return pa.Table.from_batches(batches, schema).combine_chunks()
