"""Test the fingerprint filter against expected key counts, using numbers as document text."""

from collections import Counter

import numpy as np
import pytest

from martwright.llm import shards
from martwright.llm.arrays import mix64, sizes_to_group_ids
from martwright.llm.documents import select_keyed_texts
from martwright.llm.shared_keys import HOT_KEY_THRESHOLD, find_shared_keys
from tests.llm.corpora import documents, to_multiset


@pytest.mark.parametrize(("fan_out", "shuffles"), [(shards.FAN_OUT, 1), (3, 3)])
def test_finds_shared_and_hot_keys_regardless_of_shuffle_count(
    spark, monkeypatch, capsys, fan_out, shuffles
):
    def compute_fingerprints(texts):
        numbers = [np.array(text.split(), np.uint64) for text in texts.to_pylist()]
        values = np.concatenate(numbers)
        row_indices = sizes_to_group_ids(np.array(list(map(len, numbers))))
        return row_indices, mix64(values), {"number": values.astype(np.int32)}

    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    rows = [(doc_id, f"{doc_id} {doc_id + 1}") for doc_id in range(100, 200)]
    rows += [
        (1, "1 2"),
        (2, "1 2"),
        (3, "3 3"),
        (4, "7 " * HOT_KEY_THRESHOLD),
        (5, "7"),
        (None, "1 3"),
    ]
    shared_keys_df = find_shared_keys(
        select_keyed_texts(documents(spark, rows)),
        compute_fingerprints,
        20,
        ("number",),
    )

    expected = Counter(
        (number - offset, number, False)
        for number in range(101, 200)
        for offset in (0, 1)
    )
    expected += {(4, 7, True): HOT_KEY_THRESHOLD, (5, 7, True): 1}
    assert to_multiset(shared_keys_df, "doc_id", "number", "crowded") == expected
    shared_keys_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
