"""Pipeline stages that turn raw documents into token ids, and a runner for them.

A stage takes (``spark``, ``docs``, ``source``), where ``source`` is the folder containing the labels
and the benchmark. Edge cases are documented in the module of each stage's operator. Every stage but
the last preserves all columns of ``docs``, and empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.byte_bpe import encode_documents
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.documents import settle
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.jobs import (
    train_quality_classifier,
    load_multilingual_codec,
    read_table,
)
from martwright.llm.quality import filter_by_quality
from martwright.llm.repeated_spans import remove_repeated_text

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``source``, including null or blank ones."""
    return filter_by_quality(docs, train_quality_classifier(spark, source))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove passages that occur in a document with a smaller id, and recompute ``n_chars``."""
    deduped = remove_repeated_text(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``source``."""
    return drop_contaminated(docs, read_table(spark, source, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE ``ids`` and ``n_tokens`` per row. Null text has no ids."""
    encoded = encode_documents(docs, load_multilingual_codec())
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


def run_stages(
    spark: SparkSession, source: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to ``documents``, materializing each result in the shared folder."""
    docs = read_table(spark, source, "documents")
    for name, stage in stages:
        docs = settle(stage(spark, docs, source), name)
    return docs
