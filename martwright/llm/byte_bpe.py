"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. A piece is
therefore encoded by encoding its halves and joining them, with repeated halves served from a cache.

A join only needs to inspect tokens near the boundary. A token sequence is the encoding of its bytes
if and only if every adjacent pair is the encoding of its own bytes, because a merge across a
boundary would also occur between those two tokens in isolation. The join re-encodes a window around
the boundary and doubles it until the token pair spanning each edge of the window is stable.

Edge cases: null text is treated as empty and yields no ids. Each row is encoded in full and
independently, regardless of its id or any duplicates. Other columns are ignored, and an empty table
yields no rows. Strings that look like special tokens are encoded as ordinary text.
"""

from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from martwright.llm.arrays import rebatch
from martwright.llm.documents import broadcast_model, select_texts
from martwright.llm.word_cache import SPLIT_PATTERN, WordCache

Tokens = tuple[int, ...]

# Halves and windows repeat, so cache the encodings of about this many bytes of text.
_CACHE_BYTES = 3 << 20
_TOKENS_PER_LEAF = 4096


class BytePairCodec:
    """Byte-level BPE codec in which a token's id is its merge rank. Lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        self._ranks = ranks
        self._known: dict[bytes, Tokens] = {}
        self._known_bytes = 0
        # This regex engine uses the same Unicode tables as tiktoken; the regex module's are newer.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated")

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: str) -> list[int]:
        """Pre-tokenize and encode text. Pieces already in the vocabulary skip merging."""
        ids = []
        for piece in (
            match.encode() for match, _ in self._split.pre_tokenize_str(text)
        ):
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return ids

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes. Long inputs are decoded in halves and concatenated."""
        if len(ids) > _TOKENS_PER_LEAF:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        return b"".join(map(self._bytes_of.__getitem__, np.asarray(ids).tolist()))

    def reduce(self, data: bytes) -> Tokens:
        """Encode one piece by recursively encoding and joining its halves."""
        if len(data) <= 2:
            return self._merge(data)
        if data in self._known:
            return self._known[data]
        middle = len(data) // 2
        halves = self.reduce(data[:middle]), self.reduce(data[middle:])
        return self._remember(data, self.join(*halves))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        n_left = n_right = 1
        while left and right:
            head = left[:-n_left]
            window = left[-n_left:] + right[:n_right]
            tail = right[n_right:]
            merged = self._merge(b"".join(map(self._bytes_of.__getitem__, window)))
            if merged == window:
                break
            if head and not self._is_stable(head[-1], merged[0]):
                n_left *= 2
            elif tail and not self._is_stable(merged[-1], tail[0]):
                n_right *= 2
            else:
                return head + merged + tail
        return left + right

    @cached_property
    def _bytes_of(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    def _is_stable(self, first: int, second: int) -> bool:
        return self._merge(self._bytes_of[first] + self._bytes_of[second]) == (
            first,
            second,
        )

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a window: repeatedly merge the leftmost lowest-rank pair."""
        if data in self._known:
            return self._known[data]
        size, pair_heap = len(data), []
        # Linked list of segments by start offset: end offset (0 once merged) and previous start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_pair(start: int, end: int) -> None:
            if (rank := self._ranks.get(data[start:end])) is not None:
                heappush(pair_heap, (rank, start, end))

        for start in range(size - 1):
            push_pair(start, start + 2)
        while pair_heap:
            _, start, end = heappop(pair_heap)
            if start < (middle := ends[start]) < end == ends[middle]:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_pair(prev_starts[start], end)
                if end < size:
                    push_pair(start, ends[end])
        tokens = [self._ranks[data[start:end]] for start, end in enumerate(ends) if end]
        return self._remember(data, tuple(tokens))

    def _remember(self, data: bytes, tokens: Tokens) -> Tokens:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._known[data] = tokens
        self._known_bytes += len(data)
        return tokens


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document. Only the vocabulary is broadcast."""
    cache = WordCache(lambda words: [codec.encode(word) for word in words])
    cache_bc = broadcast_model(docs_df.sparkSession, cache)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            ids = cache_bc.value.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_texts(docs_df).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(spark: SparkSession, ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token id arrays to bytes. Nulls are preserved; unknown ids raise."""
    codec_bc = broadcast_model(spark, codec)

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        texts = (
            codec_bc.value.decode(row.values.to_numpy()) if row.is_valid else None
            for row in arrays
        )
        return pa.array(texts, pa.binary())

    return decode(ids)
