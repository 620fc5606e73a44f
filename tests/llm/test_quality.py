"""Test positive-unlabelled learning on a known mixture and held-out labels of synthetic texts."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from martwright.llm.jobs import score_document_quality
from martwright.llm.quality import fit_quality_model, filter_by_quality
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_words,
    stored,
    to_multiset,
)


@pytest.mark.parametrize("good", [300, 800])
def test_estimates_prior_and_filters_spam_without_negative_labels(spark, good):
    rng = Random(good)
    corruptions = (
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:3] * 20),
    )
    texts = [generate_words(rng, rng.randint(20, 200)) for _ in range(1000)]
    rows = [
        (n, (" ".join if n < good else corruptions[n % 3])(text))
        for n, text in enumerate(texts)
    ]
    docs_df = documents(spark, rows)
    trusted_df = documents(spark, [*rows[:150], *rows[:10], (None, None), (-1, None)])
    model = fit_quality_model(docs_df, trusted_df, fitted_rows=600)
    assert model.prior == pytest.approx(good / 1000, abs=0.05)
    assert {row.doc_id for row in filter_by_quality(docs_df, model).collect()} == set(
        range(good)
    )

    text_with_spam_suffix = " ".join(generate_words(rng, 5000)) + " | spam" * 200_000
    scored_df = documents(
        spark, [*make_edge_case_documents(), (1, text_with_spam_suffix)]
    ).select("text", model.score())
    scores = dict(scored_df.collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == scores[" "] == 0
    assert scores[text_with_spam_suffix] < 0.3


def test_rare_spam_outside_sample_influences_fit(spark):
    rng = Random(1)
    texts = [generate_words(rng, rng.randint(20, 200)) for _ in range(1000)]
    rows = [(n, (" " if n < 700 else " | ").join(text)) for n, text in enumerate(texts)]
    trusted_df = documents(spark, rows[:50])
    rare_spam = " ".join(texts[0][:3] * 20)

    def score_rare_spam(added: str) -> float:
        docs_df = documents(spark, [*rows, *((n, added) for n in range(1000, 1005))])
        model = fit_quality_model(docs_df, trusted_df, prior=0.65, fitted_rows=50)
        return documents(spark, [(1, rare_spam)]).select(model.score()).first()[0]

    assert score_rare_spam(added=rare_spam) < score_rare_spam(added=rows[0][1])


def test_empty_trusted_set_keeps_all_non_blank_documents(spark):
    docs_df = documents(
        spark, [(1, "$$$"), (1, "$$$"), (None, "words"), (2, None), (3, " ")]
    )
    filtered_df = filter_by_quality(
        docs_df, fit_quality_model(docs_df, documents(spark, []))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "text", "score") == {
        (1, "$$$", "extra"): 2,
        (None, "words", "extra"): 1,
    }


def test_job_predicts_held_out_labels(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    labels = dict(stored(source_dir, "labels", "doc_id", "quality"))
    rows = score_document_quality(spark, source_dir).collect()
    assert len(rows) == len(stored(source_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.98
