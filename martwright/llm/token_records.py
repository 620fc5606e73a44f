"""Write token ids as length-delimited binary records, and read them back in any order.

A dataset is a folder with ``records/part-<n>.tfrecord`` and a Parquet table ``index``. A record's
payload is the ``doc_id`` (8 bytes), its null flag (1 byte), the token id width (1 byte: 2 if the
vocabulary fits, otherwise 4) and the unsigned token ids, all little-endian. ``framing`` adds lengths
and checksums. Reading the files in name order yields documents in ascending ``doc_id`` order.

Each task writes a hidden temporary file and renames it, so task retries are idempotent. The index
is committed last, and a folder without one is not a valid dataset. Tasks access the folder through
PyArrow, which supports shared local paths, HDFS, S3, GCS and Azure.

Edge cases: null text is treated as empty, so its record contains only the end token. Null ids sort
first. Rows with the same id each get a record, ordered deterministically by their text. Text is
never truncated, and strings that look like special tokens are encoded as ordinary text. Other
columns are ignored. An empty table produces an empty index and no record files.
"""

import json
import struct
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import (
    BATCH_BYTES,
    chunk_by_size,
    sizes_to_offsets,
    rebatch,
    find_run_starts,
)
from martwright.llm.documents import ROW_KEY, broadcast_model, select_keyed_texts
from martwright.llm.framing import encode_frames, decode_frames
from martwright.llm.word_cache import WordCache, merge_adjacent_words
from martwright.operators.joins import lookup
from martwright.sources.folders import Folder, escape_glob_paths

_PREFIX_FORMAT = "<q?B"
_PREFIX_BYTES = struct.calcsize(_PREFIX_FORMAT)
_INDEX_SCHEMA = "doc_id long, file string, offset long, length long, n_tokens long, start_in_file long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Shuffled reads are I/O-bound, so each task reads this many files concurrently.
_MAX_OPEN_FILES = 16

# Maps Hadoop URI schemes to their PyArrow equivalents.
_URI_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class TextEncoder:
    """Encode text to token ids with the ``tokenizers`` library, without special tokens."""

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        use_word_cache = _is_plain_byte_level(json.loads(self._tokenizer.to_str()))
        self._cache = WordCache(self._encode_words) if use_word_cache else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts)
        return pa.array(self._encode_each(texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, concatenating them to amortize the tokenizer's per-text overhead."""
        word_array = pa.array(words, pa.large_string())
        encoded = self._encode_each(merge_adjacent_words(word_array).to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        word_starts = sizes_to_offsets(pc.binary_length(word_array).to_numpy())
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_starts
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        # This setting is lost when the tokenizer is serialized to an executor.
        self._tokenizer.encode_special_tokens = True
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str | Path, end_id: int
) -> None:
    """Encode every text, append ``end_id`` and write the dataset to a new or empty folder."""
    target = Folder(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    encoder = TextEncoder(tokenizer_file)
    write_partition = partial(
        _write_file,
        folder=Folder(docs.sparkSession, f"{target.path}/records").create().path,
        encoder=broadcast_model(docs.sparkSession, encoder),
        end_id=end_id,
        width=2 if max(encoder.largest_id, end_id) < 1 << 16 else 4,
    )
    index = (
        select_keyed_texts(docs)
        .orderBy(*ROW_KEY)
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
    index.write.parquet(f"{target.path}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset``, ``length``, ``doc_id``, ``n_tokens`` and ``start``.

    ``start`` is the global token offset. The unpartitioned window processes only one row per file.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(
        *escape_glob_paths([f"{folder}/index"])
    )
    preceding_tokens = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    return lookup(
        index, file_totals.select("file", preceding_tokens.alias("before")), "file"
    ).selectExpr(
        "file",
        "offset",
        "length",
        "doc_id",
        "n_tokens",
        "before + start_in_file AS start",
    )


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records and validate their frames, in file order or shuffled by ``shuffle_seed``.

    Columns: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit
    integers). Only the index is shuffled. A corrupt record fails the read.
    """
    records_folder = Folder(spark, f"{folder}/records")
    shuffle_key = F.xxhash64("start", F.lit(shuffle_seed))
    sort_keys = ["start"] if shuffle_seed is None else [shuffle_key, "start"]
    index = read_index(spark, folder)
    # The index is tiny relative to the records, so derive the partition count from the file count.
    n_partitions = max(index.select("file").distinct().count(), 1)
    return (
        index.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_fetch_records, folder=records_folder.path), _RECORD_SCHEMA)
    )


def to_arrow_uri(folder: str) -> str:
    """Convert a fully qualified, unescaped Hadoop path to a PyArrow URI."""
    scheme, _, path = folder.partition(":")
    authority = path[2:].partition("/")[0] if path.startswith("//") else ""
    path = path.removeprefix(f"//{authority}")
    return f"{_URI_SCHEME_ALIASES.get(scheme, scheme)}://{authority}{quote(path)}"


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    end_id: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a single file and yield its index entries."""
    batches = rebatch(batches)
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(folder))
    file_name = f"part-{TaskContext.get().partitionId():08d}.tfrecord"
    temp_path = f"{path}/.{file_name}.{uuid4().hex}"
    end_token = end_id.to_bytes(width, "little")
    bytes_written = 0
    tokens_written = 0
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            ids = encoder.value.encode(batch["text"])
            counts = ids.value_lengths().to_numpy().astype(np.int64)
            packed = ids.flatten().to_numpy().astype(f"<u{width}")
            sequences = np.split(packed, np.cumsum(counts[:-1]))
            payloads = [
                struct.pack(_PREFIX_FORMAT, doc_id or 0, doc_id is None, width)
                + sequence.tobytes()
                + end_token
                for doc_id, sequence in zip(batch["doc_id"].to_pylist(), sequences)
            ]
            frames = encode_frames(payloads)
            stream.write(b"".join(frames))
            offsets = bytes_written + sizes_to_offsets([len(frame) for frame in frames])
            starts = tokens_written + sizes_to_offsets(counts + 1)
            bytes_written, tokens_written = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": counts + 1,
                    "start_in_file": starts[:-1],
                }
            )
    filesystem.move(temp_path, f"{path}/{file_name}")


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(folder))
    for batch in batches:
        for chunk in chunk_by_size(batch["length"].to_numpy(), BATCH_BYTES):
            entries = batch[chunk]
            doc_ids, sequences = [], []
            for row, payload in enumerate(
                decode_frames(_read_frames(entries, filesystem, path))
            ):
                if payload is None:
                    location = (
                        f"{entries['file'][row]} at byte {entries['offset'][row]}"
                    )
                    raise OSError(f"damaged record in {folder}/{location}")
                doc_id, is_null, width = struct.unpack_from(_PREFIX_FORMAT, payload)
                doc_ids.append(None if is_null else doc_id)
                sequences.append(
                    np.frombuffer(payload, f"<u{width}", offset=_PREFIX_BYTES)
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "n_tokens": [len(sequence) for sequence in sequences],
                    "ids": [sequence.astype("<u4").tobytes() for sequence in sequences],
                }
            )


def _read_frames(
    entries: pa.RecordBatch, filesystem: fs.FileSystem, path: str
) -> list[bytes]:
    """Read the frame for each index entry. Each file is opened once and read in offset order."""

    def read_file(file_entries: pa.RecordBatch) -> list[bytes]:
        offsets = file_entries["offset"].to_numpy()
        lengths = file_entries["length"].to_numpy()
        bounds, frames = sizes_to_offsets(lengths), []
        with filesystem.open_input_file(f"{path}/{file_entries['file'][0]}") as file:
            # Coalesce contiguous records into a single read.
            for start, stop in pairwise(
                [*find_run_starts(offsets - bounds[:-1]), len(file_entries)]
            ):
                buffer = file.read_at(bounds[stop] - bounds[start], offsets[start])
                frames += map(
                    pa.BufferReader(buffer).read, lengths[start:stop].tolist()
                )
        return frames

    order = pc.sort_indices(entries, [("file", "ascending"), ("offset", "ascending")])
    entries = entries.take(order)
    file_starts = find_run_starts(
        entries["file"].to_numpy(zero_copy_only=False)
    ).tolist()
    entries_by_file = (
        entries[start:stop] for start, stop in pairwise([*file_starts, len(entries)])
    )
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        sorted_frames = list(chain.from_iterable(pool.map(read_file, entries_by_file)))
    return [sorted_frames[i] for i in np.argsort(order.to_numpy()).tolist()]


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer splits text as ``WordCache`` requires and preserves every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
