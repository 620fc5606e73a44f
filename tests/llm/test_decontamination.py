"""Test spaced-seed matching against a brute-force window comparison on synthetic data."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from martwright.llm.decontamination import (
    MAX_BROADCAST_SEEDS,
    SeedScheme,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from martwright.llm.jobs import flag_benchmark_overlaps
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_words,
    stored,
    table,
    to_multiset,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_overlaps_by_brute_force(
    doc: list[str], item: list[str]
) -> list[tuple[int, int, int, int]]:
    width, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
    )
    overlaps = []
    for shift in range(-len(item), len(doc)):
        positions = range(max(0, -shift), min(len(item), len(doc) - shift))
        mismatches = [item[i] != doc[i + shift] for i in positions]
        starts = range(len(mismatches) - width + 1)
        mismatch_counts = {positions[i]: sum(mismatches[i : i + width]) for i in starts}
        if matches := [
            start for start, count in mismatch_counts.items() if count <= max_mismatches
        ]:
            length = matches[-1] + width - matches[0]
            overlaps.append(
                (matches[0] + shift, matches[0], length, min(mismatch_counts.values()))
            )
    return overlaps


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedScheme(("11111111",))


@pytest.mark.parametrize("broadcast_seeds", [MAX_BROADCAST_SEEDS, 100])
def test_overlaps_match_brute_force(spark, configure, broadcast_seeds):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(1)
    items = [generate_words(rng, size) for size in (5, 8, 12, 13, 14, 30, 60)] + [
        ["ha", "ho"] * 9
    ]
    texts = []
    for item in items * 15:
        start = rng.choice([0, 0, rng.randrange(len(item))])
        excerpt = item[start : start + rng.choice([12, 13, 20, 99])]
        excerpt = ["changed" if rng.random() < 0.12 else word for word in excerpt]
        padding = [generate_words(rng, rng.choice([0, 1, 9])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n"]).join([*padding[0], *excerpt, *padding[1]]).upper()
        )
    rows = [*enumerate(texts), *make_edge_case_documents()]
    benchmark_rows = [
        *enumerate(map(" ".join, items)),
        (6, " ".join(items[6])),
        (20, None),
        (21, ""),
    ]

    overlaps_df = find_overlaps(
        documents(spark, rows),
        benchmark(spark, benchmark_rows),
        SeedScheme(),
        broadcast_seeds,
    )
    expected = Counter(
        (doc_id, item_id, *overlap)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
        for overlap in find_overlaps_by_brute_force(split_words(text), item)
    )
    assert to_multiset(overlaps_df.drop("text_hash")) == expected
    assert {mismatches for *_, mismatches in expected} >= {0, 1, 2}


def test_short_items_match_in_full_within_mismatch_tolerance(spark):
    items = {size: [f"item{size}word{i}" for i in range(size)] for size in range(1, 14)}
    texts = [
        [
            *padding,
            *("changed" if i in positions else word for i, word in enumerate(item)),
            *padding,
        ]
        for size, item in items.items()
        for positions in [(), *((i,) for i in range(size)), (0, size - 1)]
        for padding in ([], ["filler"] * 15)
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, [(size, " ".join(item)) for size, item in items.items()]),
    )
    expected = Counter(
        (doc_id, size, *overlap)
        for doc_id, text in enumerate(texts)
        for size, item in items.items()
        for overlap in find_overlaps_by_brute_force(text, item)
    )
    assert to_multiset(overlaps_df.drop("text_hash")) == expected
    assert {size for _, size, *_, mismatches in expected if mismatches == 0} == set(
        items
    )
    assert {size for _, size, *_, mismatches in expected if mismatches == 1} == set(
        range(7, 14)
    )


def test_classifies_edge_case_rows_and_preserves_schema_of_clean_rows(spark):
    passage, filler = (
        " ".join(generate_words(Random(size), size)) for size in (20, 100_000)
    )
    contaminated = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, f"{filler} {passage}"),
    ]
    clean = [
        (1, "the same id with another text"),
        (3, filler),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, contaminated + clean)
    items_df = benchmark(spark, [(None, passage), (1, passage)])
    assert to_multiset(mark_contaminated(docs_df, items_df)) == Counter(
        [(doc_id, True, 2, 20) for doc_id, _ in contaminated]
        + [(doc_id, False, 0, 0) for doc_id, _ in clean]
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df, "doc_id", "text") == Counter(clean)


def test_job_flags_sample_documents_containing_a_benchmark_item(spark, sample):
    items = [
        " ".join(split_words(text)) for (text,) in stored(sample, "benchmark", "text")
    ]
    texts = stored(sample, "documents", "doc_id", "text")
    normalized = {doc_id: " ".join(split_words(text)) for doc_id, text in texts}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    flagged_df = flag_benchmark_overlaps(spark, sample).select("doc_id", "contaminated")
    assert dict(flagged_df.collect()) == expected
    assert any(expected.values())
