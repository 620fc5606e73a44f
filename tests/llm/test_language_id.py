"""Test the language filter against exact sets and on held-out text, using synthetic languages."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.jobs import predict_languages
from martwright.llm.language_id import (
    LanguageFilter,
    identify_languages,
    fit_language_model,
)
from tests.llm.corpora import documents, stored, table, to_multiset


def test_lookup_has_no_false_negatives_and_expected_false_positive_rate():
    hashes = np.random.default_rng(1).integers(2**64, size=60_000, dtype=np.uint64)
    hashes_by_lang = {
        f"l{n}": hashes[100 * n : 100 * n + 1000 + 20 * n] for n in range(70)
    }
    model = LanguageFilter.of(hashes_by_lang, slots_per_ngram=2)
    bits = np.unpackbits(model.masks(hashes), axis=0, bitorder="little")
    for hits, lang_hashes, rate in zip(
        bits, hashes_by_lang.values(), model.false_positive_rates
    ):
        assert hits[np.isin(hashes, lang_hashes)].all()
        assert hits[~np.isin(hashes, lang_hashes)].mean() == pytest.approx(
            rate, abs=0.01
        )


def test_high_false_positive_rate_does_not_inflate_score():
    noise = np.random.default_rng(1).integers(2**64, size=4000, dtype=np.uint64)
    model = LanguageFilter.of({"crowded": noise}, slots_per_ngram=2)
    text = "".join(
        Random(1).choices("abcdefghijklmnopqrstuvwxyzαβγδεζηθικλμνξ ", k=50_000)
    )
    assert model.false_positive_rates[0] > 0.4
    assert model.identify(pa.array([text]))[1][0] < 0.1


def test_classifies_edge_case_rows_using_full_text(spark):
    training_rows = [
        ("abab baba", "ab"),
        ("яюяю юя", "ru"),
        ("語語 本", "ja"),
        (None, "xx"),
        ("zz", None),
    ]
    model = fit_language_model(
        table(spark, training_rows, text=pa.string(), lang=pa.string())
    )
    cases = {
        (1, "BABA!"): "ab",
        (None, "юя"): "ru",
        (2, "本語"): "ja",
        (3, "abab " * 1000 + "яюяю " * 300_000): "ru",
        (4, None): "und",
        (5, ""): "und",
        (6, "12 + 3 😀 ²"): "und",
    }
    predictions_df = identify_languages(documents(spark, [*cases, *cases]), model)
    assert model.languages == ("ab", "ru", "ja")
    assert to_multiset(predictions_df, "doc_id", "lang_pred") == {
        (row[0], cases[row]): 2 for row in cases
    }
    assert all(
        (row.score == 0) == (row.lang_pred == "und") for row in predictions_df.collect()
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], text=pa.string(), lang=pa.string()))
    assert to_multiset(identify_languages(documents(spark, [(1, "words")]), model)) == {
        (1, "und", 0): 1
    }


def test_job_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(stored(sample, "documents", "doc_id", "lang"))
    rows = predict_languages(spark, sample).collect()
    assert Counter(row[:2] for row in rows) == {
        (doc_id, crc32(str(doc_id).encode()) % 4 == 2): 1 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )
