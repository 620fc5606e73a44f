"""Shared helpers for corpus-level operators: row keys, exact duplicates and checkpointing.

A row is keyed by its ``doc_id`` and a hash of its text. Results therefore join back to the correct
row even when an id is null or shared by several texts, and such ids do not become hot keys.
"""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.sources.snapshots import materialize

ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized text, avoiding clashes with operator columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def row_key_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition joining input documents to materialized results keyed by ``ROW_KEY``."""
    same_id = docs["doc_id"].cast("bigint").eqNullSafe(results["doc_id"])
    return same_id & (F.xxhash64(sanitize_text(docs["text"])) == results["text_hash"])


def settle(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files.

    Later steps then survive executor loss, and local disks hold one step's shuffle files at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, step_name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object and its code, to be loaded once per Python worker."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows whose text also appears under a smaller id, and the corpus size in bytes.

    Columns: ``ROW_KEY``, ``n_bytes`` and ``original_id``, the smallest id with that text. Only
    digests are shuffled.
    """
    digest_exprs = ("unhex(sha2(text, 256)) AS digest", "octet_length(text) AS n_bytes")
    digests = settle(texts.selectExpr(*ROW_KEY, *digest_exprs), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id"))
        .filter("original_id < last_id")
    )
    duplicates = lookup(
        digests, originals, "digest", how="inner", where="doc_id > original_id"
    )
    corpus_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
    return (
        settle(duplicates.drop("digest", "last_id").distinct(), "copies"),
        corpus_bytes,
    )
