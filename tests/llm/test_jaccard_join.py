"""Test the Jaccard join against a brute-force pairwise comparison on synthetic texts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.divide_skip import PostingList, divide_skip
from martwright.llm.equivalent_sql import SIMILAR_DOCUMENT_GROUPS
from martwright.llm.jaccard_join import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    group_near_duplicates,
)
from martwright.llm.jobs import group_similar_documents
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    Document,
    documents,
    make_edge_case_documents,
    generate_words,
    to_multiset,
)


def group_by_brute_force(rows: list[Document], width: int, percent: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and 100 * len(left & right) >= percent * len(left | right) > 0
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 15), min_size=1), st.integers(1, 4)),
        min_size=1,
    ),
    st.integers(1, 20),
    st.sets(st.integers(0, 15)),
)
def test_divide_skip_returns_exactly_the_candidates_meeting_threshold(
    weighted_sets, threshold, candidates
):
    weighted_sets = sorted(weighted_sets, key=lambda entry: -len(entry[0]))
    weights = {
        doc_id: sum(weight for ids, weight in weighted_sets if doc_id in ids)
        for doc_id in sorted(candidates)
    }
    postings = [PostingList(sorted(ids), weight) for ids, weight in weighted_sets]
    assert list(divide_skip(postings, threshold, sorted(candidates))) == [
        entry for entry in weights.items() if entry[1] >= threshold
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(5, 80, BLOCK_SHINGLES), (5, 80, 1500), (2, 55, 1500)],
)
def test_groups_match_brute_force(spark, width, percent, block_shingles):
    rng = Random(percent)

    def replace_words(words: list[str], n_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
        )
        return [replacements.get(i, word) for i, word in enumerate(words)]

    cluster_base, chain, boundary, long_text = (
        generate_words(rng, size) for size in (90, 300, 104, 30_000)
    )
    texts = [replace_words(cluster_base, rng.randrange(5)) for _ in range(250)] + [
        cluster_base
    ] * 70
    texts += [chain[start : start + 70] for start in range(0, 200, 7)]
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        long_text,
        replace_words(long_text, 200),
    ]
    texts += [
        ["Few", "WORDS"],
        ["few\t", "words"],
        ["few"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 900,
    ]
    ids = rng.sample(range(5000), len(texts))
    rows = [*zip(ids, map(" ".join, texts)), *make_edge_case_documents()]
    groups_df = group_near_duplicates(
        documents(spark, rows), width, percent, block_shingles
    )
    actual = to_multiset(groups_df, "doc_id", "n_shingles", "component_id")
    assert actual == group_by_brute_force(rows, width, percent)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(generate_words(Random(1), 60))
    expected = [(1, text), (4, "other"), (5, ""), (6, ""), (7, None), (None, text)]
    docs_df = documents(spark, [*expected, (1, text), (2, text), (3, f"{text} more")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_job_matches_equivalent_sql(spark, sample):
    assert_matches_sql(
        group_similar_documents(spark, sample), sample, SIMILAR_DOCUMENT_GROUPS
    )
