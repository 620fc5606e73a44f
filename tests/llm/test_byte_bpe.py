"""Test tree-reduced BPE against tiktoken. The texts and small vocabularies are synthetic."""

from base64 import b64decode
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.byte_bpe import BytePairCodec, decode_ids, encode_documents
from martwright.llm.jobs import (
    MULTILINGUAL_RANKS,
    load_multilingual_codec,
    round_trip_byte_pairs,
)
from martwright.llm.word_cache import SPLIT_PATTERN, WordCache, resolve_vocabulary_file
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_words,
    stored,
    to_multiset,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        resolve_vocabulary_file(MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    return make_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def codec():
    return load_multilingual_codec()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=40),
    st.text("abc", max_size=40),
)
def test_join_matches_encoding_of_concatenation_for_any_vocabulary(tokens, left, right):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    small_codec = BytePairCodec(ranks)
    encoded_parts = small_codec.reduce(left.encode()), small_codec.reduce(
        right.encode()
    )
    assert small_codec.join(*encoded_parts) == small_codec.reduce(
        (left + right).encode()
    )
    assert small_codec.encode(left + right) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(left + right)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(
            " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000'staé1.’—", max_size=25
        )
    )
)
def test_word_cache_preserves_token_ids(codec, library, texts):
    cache = WordCache(lambda words: [codec.encode(word) for word in words])
    for _ in range(2):
        ids = cache.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode():
    # In this vocabulary a probe merges with the next byte only when both are in the same pre-token.
    pairs = [probe + byte for probe in (b"a", b"1", b".") for byte in SINGLE_BYTES]
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, *pairs])}
    probe_codec = BytePairCodec(ranks)
    reference = make_tiktoken_encoding(ranks)
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    texts = (
        f"a{character}\n1{character}\n.{character}"
        for character in map(chr, code_points)
    )
    assert [
        text
        for text in texts
        if probe_codec.encode(text) != reference.encode_ordinary(text)
    ] == []


def test_encodes_long_repeated_text_with_cascading_boundary_merges(codec, library):
    text = " " + "ha" * 300_000
    ids = codec.encode(text)
    assert ids[:500] == library.encode_ordinary(text[:10_000])[:500]
    assert codec.decode(ids) == text.encode()


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec, library):
    words = generate_words(Random(1), 30_000)
    long_texts = [
        " ".join(words),
        "".join(words[:4000]),
        "a" * 20_001,
        " " * 5000,
        "=" * 9999,
    ]
    rows = [*enumerate(long_texts), *make_edge_case_documents()]
    encoded_df = encode_documents(documents(spark, rows), codec)
    assert to_multiset(
        encoded_df.withColumn("bytes", decode_ids(spark, "ids", codec))
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_round_trip_job_digests_match_tiktoken(spark, sample, library):
    expected = Counter()
    for doc_id, text in stored(sample, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(data.encode()).hexdigest()
            for data in (",".join(map(str, ids)), text)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert to_multiset(round_trip_byte_pairs(spark, sample)) == expected
