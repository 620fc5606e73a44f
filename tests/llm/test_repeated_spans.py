"""Test suffix-based deduplication against a brute-force window index on synthetic texts."""

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import shards
from martwright.llm.jobs import measure_repeated_bytes
from martwright.llm.repeated_spans import remove_repeated_bytes, remove_repeated_text
from martwright.llm.shared_keys import HOT_KEY_THRESHOLD
from martwright.llm.suffixes import anchor_runs, longest_previous_factors
from tests.llm.corpora import (
    Document,
    documents,
    make_edge_case_documents,
    generate_words,
    stored,
    to_multiset,
)


def remove_spans_by_brute_force(rows: list[Document], length: int = 50) -> list[tuple]:
    """Return the document ID, total byte count, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if first_seen[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, remaining))
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=5, max_size=5), st.integers(0, 9)), min_size=1
    )
)
def test_longest_previous_factors_match_brute_force(entries):
    suffixes = np.array([list(text.encode()) for text, _ in entries], np.uint8)
    factors = longest_previous_factors(suffixes, np.array([pos for _, pos in entries]))
    assert factors.tolist() == [
        max(
            (
                len(commonprefix([text, other]))
                for other, other_pos in entries
                if other_pos < pos
            ),
            default=0,
        )
        for text, pos in entries
    ]


def test_identical_windows_share_an_anchor_regardless_of_position():
    passage = " ".join(generate_words(Random(1), 9000))
    texts = ["", passage, "short", f"shifted {passage}", passage[777:900], ""]
    rows, keys, runs = anchor_runs(pa.array(texts), 50)
    anchors, covered = {}, []
    for row, key, start, count in zip(rows, keys, runs["start"], runs["count"]):
        data = texts[row].encode()
        for offset in range(start, start + count):
            assert anchors.setdefault(data[offset : offset + 50], key) == key
            covered.append((row, offset))
    sizes = [len(text.encode()) for text in texts]
    assert covered == [
        (row, offset) for row, size in enumerate(sizes) for offset in range(size - 49)
    ]


@pytest.mark.parametrize(("length", "fan_out"), [(16, 2), (50, shards.FAN_OUT)])
def test_removes_exactly_the_spans_seen_in_earlier_documents(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    rng = Random(length)

    def generate_text(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    shared_line = generate_text(12)
    long_text = generate_text(40_000)
    duplicate_text = generate_text(40)
    texts = [
        f"{generate_text(rng.randrange(6))} {shared_line} {generate_text(3)}"
        for _ in range(5 * HOT_KEY_THRESHOLD)
    ]
    texts += [duplicate_text] * (2 * HOT_KEY_THRESHOLD) + [
        long_text,
        f"{long_text[500:150_000]}|{long_text[:70]}",
    ]
    texts += [
        "ab " * 30_000,
        "b " + "ab " * 40,
        "z" * 70_000,
        "z" * length,
        "z" * (length - 1),
    ]
    texts += [
        f"<{'0123456789' * 5:.{length}}>",
        f"[{'0123456789' * 5:.{length - 1}}]",
        generate_text(30) * 3,
    ]
    rows = [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    deduplicated_df = remove_repeated_bytes(documents(spark, rows), length)
    assert to_multiset(deduplicated_df) == Counter(
        remove_spans_by_brute_force(rows, length)
    )


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = "s" * 30 + "t" * 30
    docs_df = documents(
        spark, [(1, f"é{shared}é"), (2, f"aũ{shared}èb"), (3, shared), (4, None)]
    )
    deduplicated_df = remove_repeated_text(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(to_multiset(deduplicated_df, "doc_id", "text", "spans")) == {
        (1, f"é{shared}é", "extra"),
        (2, "ab", "extra"),
        (3, "", "extra"),
        (4, None, "extra"),
    }


def test_job_counts_and_digests_match_brute_force(spark, sample):
    expected = remove_spans_by_brute_force(
        stored(sample, "documents", "doc_id", "text")
    )
    assert to_multiset(measure_repeated_bytes(spark, sample)) == Counter(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in expected
    )
