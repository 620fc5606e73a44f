"""Jobs that run each operator with default settings on a folder of ``<table>.parquet`` tables.

The jobs report on every row, with digests in place of large outputs. To get the texts, spans, ids
or files themselves, call the operators directly. Each operator's module documents its edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.byte_bpe import BytePairCodec, decode_ids, encode_documents
from martwright.llm.decontamination import mark_contaminated
from martwright.llm.host_paths import extract_main_text
from martwright.llm.jaccard_join import group_near_duplicates
from martwright.llm.language_id import identify_languages, fit_language_model
from martwright.llm.perspectives import rotate_perspectives
from martwright.llm.quality import MIN_QUALITY_SCORE, QualityModel, fit_quality_model
from martwright.llm.repeated_spans import remove_repeated_bytes
from martwright.llm.token_records import read_token_records, write_token_records
from martwright.llm.vantage_trees import build_forest, search_forest
from martwright.llm.word_cache import resolve_vocabulary_file
from martwright.sources.folders import escape_glob_paths, new_work_path

RECORD_TOKENIZER = "byte_bpe_50k.json"
RECORD_END_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

QUERY_ID_DIVISOR = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(*escape_glob_paths([f"{source}/{table}.parquet"]))


def extract_page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, source, "pages"))


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def flag_benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item."""
    docs = read_table(spark, source, "documents")
    return mark_contaminated(docs, read_table(spark, source, "benchmark"))


def export_token_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records (to a work folder by default) and return checksums."""
    target = target or new_work_path(spark, "token-records")
    tokenizer_path = resolve_vocabulary_file(RECORD_TOKENIZER, tokenizer_dir)
    write_token_records(
        read_table(spark, source, "documents"), target, tokenizer_path, RECORD_END_ID
    )
    records = read_token_records(spark, target)
    return records.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def find_nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return search_forest(build_forest(vectors), queries, NUM_NEIGHBOURS)


def score_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the threshold."""
    score = train_quality_classifier(spark, source).score()
    return (
        read_table(spark, source, "documents")
        .select("doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))
    )


def train_quality_classifier(spark: SparkSession, source: str) -> QualityModel:
    """Train with documents labelled good as positives, holding out 20% of labels for testing."""
    labels = read_table(spark, source, "labels")
    positives = labels.filter((F.col("quality") == 1) & ~_in_fold(0, of=5))
    return fit_quality_model(read_table(spark, source, "documents"), positives)


def measure_repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Count the bytes in each document that repeat earlier documents, and hash the remainder."""
    return remove_repeated_bytes(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def render_dialogue_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as one training example per speaker."""
    return rotate_perspectives(read_table(spark, source, "conversations"))


def round_trip_byte_pairs(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = load_multilingual_codec(tokenizer_dir)
    return encode_documents(read_table(spark, source, "documents"), codec).select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        F.expr("sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256"),
        F.sha2(decode_ids(spark, "ids", codec), 256).alias("decoded_sha256"),
    )


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_file(
        resolve_vocabulary_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )


def group_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
