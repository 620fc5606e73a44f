"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import stages

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("ngram_jaccard_join", stages.deduplicate_documents),
    ("suffix_array_dedup", stages.remove_repeated_passages),
    ("benchmark_decontamination", stages.decontaminate),
    ("byte_level_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the token ids."""
    return stages.run_stages(spark, sf_dir, STAGES)
