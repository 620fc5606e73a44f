"""Test token records against the reference tokenizer and a bitwise CRC reader on synthetic text."""

import struct
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from martwright.llm.framing import crc32c, encode_frames, decode_frames
from martwright.llm.jobs import RECORD_TOKENIZER, export_token_records
from martwright.llm.token_records import (
    TextEncoder,
    to_arrow_uri,
    read_token_records,
    write_token_records,
)
from martwright.llm.word_cache import resolve_vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_words,
    stored,
    to_multiset,
)


def get_reference_token_ids(
    texts: list[str | None], name: str = RECORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_bitwise_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def scan_payloads(file: Path) -> list[bytes]:
    """Read all payloads from a file sequentially, without using the index."""

    def read_and_verify(size: int) -> bytes:
        data, (masked_crc,) = stream.read(size), struct.unpack("<I", stream.read(4))
        rotated_crc = (masked_crc - 0xA282EAD8) % 2**32
        assert (rotated_crc >> 17 | rotated_crc << 15) % 2**32 == compute_bitwise_crc(
            data
        )
        return data

    with file.open("rb") as stream:
        payloads = []
        while stream.peek(1):
            payloads.append(
                read_and_verify(int.from_bytes(read_and_verify(8), "little"))
            )
        return payloads


def test_crc32c_matches_reference_across_lengths():
    messages = [Random(size).randbytes(size) for size in (*range(260), 5000)]
    assert crc32c(messages) == [compute_bitwise_crc(message) for message in messages]
    assert crc32c([b"123456789"]) == [0xE3069283]


def test_detects_corrupted_and_truncated_frames():
    (frame,) = encode_frames([b"payload"])
    corrupted = [
        frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :] for i in range(len(frame))
    ]
    truncated = [frame[:i] for i in range(len(frame))]
    assert decode_frames([frame, *corrupted, *truncated]) == [
        b"payload",
        *[None] * 2 * len(frame),
    ]


@pytest.mark.parametrize("name", [RECORD_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ids = TextEncoder(resolve_vocabulary_file(name)).encode(pa.array(texts))
    assert ids.to_pylist() == get_reference_token_ids(texts, name)


def test_concatenating_words_preserves_token_ids():
    vocab_file = resolve_vocabulary_file(RECORD_TOKENIZER)
    encoder = TextEncoder(vocab_file)
    tokenizer = Tokenizer.from_file(str(vocab_file))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.text(" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'staé1.’😀", max_size=25)
        )
    )
    def assert_ids_match(texts: list[str]) -> None:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_sorted_and_shuffled_order(
    spark, tmp_path, configure, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    output_dir = tmp_path / "100% odd [name]"
    rows = [
        (7, " ".join(generate_words(Random(1), 20_000))),
        *make_edge_case_documents(),
    ]
    write_token_records(
        documents(spark, rows),
        str(output_dir),
        resolve_vocabulary_file(RECORD_TOKENIZER),
        end_id,
    )

    records = read_token_records(spark, str(output_dir)).collect()
    doc_ids, texts = zip(*rows)
    sequences = (
        pack_token_ids([*ids, end_id]) for ids in get_reference_token_ids(texts)
    )
    assert Counter((row.doc_id, row.ids) for row in records) == Counter(
        zip(doc_ids, sequences)
    )
    end_offsets = [row.start + row.n_tokens for row in records]
    assert [row.start for row in records] == [0, *end_offsets[:-1]]

    files = sorted(output_dir.glob("records/*"))
    headers = [
        struct.unpack_from("<q?", payload)
        for file in files
        for payload in scan_payloads(file)
    ]
    sorted_non_null_headers = sorted(
        (doc_id, False) for doc_id in doc_ids if doc_id is not None
    )
    assert len(files) > 1
    assert headers == [(0, True)] * doc_ids.count(None) + sorted_non_null_headers

    shuffled = read_token_records(spark, str(output_dir), shuffle_seed=1).collect()
    assert shuffled != records
    assert sorted(shuffled, key=lambda row: row.start) == records


@pytest.mark.parametrize(
    ("folder", "uri"),
    [
        ("file:/shared/50% of #1?", "file:///shared/50%25%20of%20%231%3F"),
        (
            "hdfs://names.example:8020/my tokens",
            "hdfs://names.example:8020/my%20tokens",
        ),
        ("s3a://example-bucket/tokens", "s3://example-bucket/tokens"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(folder, uri):
    # These paths are test placeholders, not real locations.
    assert to_arrow_uri(folder) == uri


def test_raises_on_overwrite_and_corrupted_record(spark, tmp_path):
    def write_records() -> None:
        write_token_records(
            docs_df, str(tmp_path), resolve_vocabulary_file(RECORD_TOKENIZER), 2
        )

    docs_df = documents(spark, [(1, "some words")])
    write_records()
    with pytest.raises(FileExistsError):
        write_records()
    (file,) = tmp_path.glob("records/*")
    # Truncate the record to simulate corruption.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(
        PythonException, match=f"damaged record .*{file.name} at byte 0"
    ):
        read_token_records(spark, str(tmp_path)).collect()


def test_job_checksums_match_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(*sorted(stored(sample, "documents", "doc_id", "text")))
    expected, start = Counter(), 0
    for doc_id, ids in zip(doc_ids, get_reference_token_ids(texts)):
        expected[
            doc_id, start, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 2]))
        ] += 1
        start += len(ids) + 1
    assert to_multiset(export_token_records(spark, sample)) == expected
