"""Test the pipeline end to end on injected synthetic documents, and every job on empty tables."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import run
from martwright.llm import jobs
from tests.llm.corpora import stored

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


@pytest.fixture(scope="module")
def no_rows(sample, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("no_rows")
    for table in TABLES:
        schema = pq.read_schema(f"{sample}/{table}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{table}.parquet")
    return str(tables_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_text(
    spark, data_dir, tmp_path
):
    source_dir, rng = data_dir / "sf0.001", Random(1)
    (item,), *_ = items = stored(source_dir, "benchmark", "text")
    vocabulary = [word for (text,) in items for word in text.split()]
    clean, original, shared_passage, text_a, text_b, text_c = (
        " ".join(rng.choices(vocabulary, k=150)) for _ in range(6)
    )
    injected_texts = {
        1000: clean,
        1001: " | ".join(text_c.split()),
        1002: original,
        1003: original,
        1004: f"{original} And more.",
        1005: f"{text_a}\n{shared_passage}",
        1006: f"{text_b}\t{shared_passage}",
        1007: f"{text_c} {item.swapcase().lower().replace(' ', '  ')}",
        1008: None,
    }
    docs = pq.read_table(source_dir / "documents.parquet")
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(injected_rows, docs.schema)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(source_dir / f"{table}.parquet"),
            tmp_path / f"{table}.parquet",
        )

    codec = jobs.load_multilingual_codec()
    result = run(spark, str(tmp_path)).filter("doc_id >= 1000").collect()
    assert {row.doc_id: codec.decode(row.ids).decode() for row in result} == {
        1000: clean,
        1002: original,
        1005: injected_texts[1005],
        1006: f"{text_b}\t",
    }


def test_pipeline_returns_no_rows_for_empty_input(spark, no_rows):
    assert run(spark, no_rows).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.extract_page_texts,
        jobs.predict_languages,
        jobs.flag_benchmark_overlaps,
        jobs.export_token_records,
        jobs.find_nearest_embeddings,
        jobs.score_document_quality,
        jobs.measure_repeated_bytes,
        jobs.render_dialogue_perspectives,
        jobs.round_trip_byte_pairs,
        jobs.group_similar_documents,
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []
