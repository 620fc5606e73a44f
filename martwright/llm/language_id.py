"""Identify languages with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so ANDing an n-gram's slots returns all
languages that contain it at once. The predicted language is the one with the highest hit rate,
after correcting for its filter's false positive rate.

Edge cases: a text that is null or has no letters is ``und`` with score 0, as is every text if the
model has no languages. Training ignores rows with a null text or language. Ties go to the language
with more training text, then to the name that sorts first. Every row, including duplicates, is
classified independently on its full text. Other columns are ignored, and an empty table returns no
rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    mix64,
    sizes_to_group_ids,
    rebatch,
    split_words,
    sum_by_group,
)
from martwright.llm.documents import (
    broadcast_model,
    settle,
    select_texts,
    sanitize_text,
)
from martwright.operators.joins import lookup

UNDETERMINED = "und"

# Minimum frequency of an n-gram within a language. This bounds each filter to 1 / MIN_RATE entries,
# regardless of corpus size.
MIN_RATE = 1e-6

# Minimum frequency relative to the language that uses the n-gram most. Without it, quotations and
# foreign boilerplate would eventually add every n-gram to every filter.
MIN_RELATIVE_RATE = 0.3

_MAX_NGRAM_LENGTH = 4
_NUM_PROBES = 3
_SLOTS_PER_NGRAM = 8


@dataclass(frozen=True)
class LanguageFilter:
    """A bit-sliced Bloom filter. ``slots[byte, slot]`` packs eight ``languages``, LSB first."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, ngrams: dict[str, np.ndarray], slots_per_ngram: float
    ) -> "LanguageFilter":
        max_ngrams = max(map(len, ngrams.values()), default=0)
        width = 1 << int(slots_per_ngram * max_ngrams).bit_length()
        slots = np.zeros((-(-len(ngrams) // 8), width), np.uint8)
        fp_rates = []
        for lang_index, hashes in enumerate(ngrams.values()):
            occupied_slots = np.unique(
                np.concatenate(list(_probe_indices(hashes, width)))
            )
            slots[lang_index // 8, occupied_slots] |= 1 << lang_index % 8
            fp_rates.append((len(occupied_slots) / width) ** _NUM_PROBES)
        return cls(tuple(ngrams), slots, np.array(fp_rates))

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages that contain each n-gram."""
        probes = _probe_indices(hashes, self.slots.shape[1])
        return np.bitwise_and.reduce(
            [self.slots.take(probe, axis=1) for probe in probes]
        )

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's language and the estimated fraction of its n-grams that match it."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vocabulary, word_ids, n_words = split_words(pc.utf8_lower(texts))
        ngrams_per_word = np.zeros(len(vocabulary), np.int64)
        hits_per_word = np.zeros((len(self.languages), len(vocabulary)), np.int32)
        for sizes, hashes in _hash_ngrams(vocabulary):
            masks = self.masks(hashes)
            ngrams_per_word += sizes
            for lang_index, hits in enumerate(hits_per_word):
                hits += sum_by_group(
                    masks[lang_index // 8] >> lang_index % 8 & 1, sizes
                )

        ngrams_per_text = sum_by_group(ngrams_per_word[word_ids], n_words)
        hits_per_text = np.stack(
            [sum_by_group(hits[word_ids], n_words) for hits in hits_per_word], axis=1
        )
        fp_rates = self.false_positive_rates
        scores = (
            hits_per_text / np.maximum(ngrams_per_text, 1)[:, None] - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        predictions = np.where(
            ngrams_per_text > 0,
            np.array(self.languages)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions.tolist(), scores.max(axis=1).clip(0, 1)


def fit_language_model(
    docs: DataFrame,
    min_rate: float = MIN_RATE,
    min_relative_rate: float = MIN_RELATIVE_RATE,
    slots_per_ngram: float = _SLOTS_PER_NGRAM,
) -> LanguageFilter:
    """Count the n-grams in ``text`` by ``lang`` and build each language's Bloom filter."""
    labelled_docs = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    counts = settle(
        labelled_docs.mapInArrow(
            _count_ngrams, "lang string, ngram bigint, count bigint"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    profiles = (
        lookup(counts, totals, "lang", how="inner")
        .withColumn("rate", F.col("count") / F.col("total"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.expr("max(rate) OVER (PARTITION BY ngram)"))
        .filter(F.col("rate") >= min_relative_rate * F.col("top_rate"))
        .groupBy("lang", "total")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .toArrow()
        .sort_by([("total", "descending"), ("lang", "ascending")])
    )
    hashes = (ngrams.values.to_numpy().view(np.uint64) for ngrams in profiles["ngrams"])
    return LanguageFilter.of(
        dict(zip(profiles["lang"].to_pylist(), hashes)), slots_per_ngram
    )


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, without a shuffle."""
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            languages, scores = model_broadcast.value.identify(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return select_texts(docs).mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            vocabulary, word_ids, _ = split_words(pc.utf8_lower(texts))
            word_counts = np.bincount(word_ids, minlength=len(vocabulary))
            for sizes, hashes in _hash_ngrams(vocabulary):
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices, np.repeat(word_counts, sizes)
                ).astype(np.int64)
                languages = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"lang": languages, "ngram": encoded.dictionary, "count": counts}
                )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-word n-gram counts and the n-gram hashes for each n-gram length.

    Non-letters are treated as spaces, which may only appear at the start or end of an n-gram.
    """
    joined = " ".join(["", *words.to_pylist(), " " * _MAX_NGRAM_LENGTH])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
    word_ids = sizes_to_group_ids(pc.utf8_length(words).to_numpy() + 1)
    n_positions = len(word_ids)
    hashes = np.zeros(n_positions, np.uint64)
    is_contiguous = np.ones(n_positions, bool)
    has_letter = np.zeros(n_positions, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = mix64(hashes + code_points[offset : offset + n_positions])
        has_letter |= is_letter[offset : offset + n_positions]
        if offset >= 2:
            is_contiguous &= is_letter[offset - 1 : offset - 1 + n_positions]
        is_valid = is_contiguous & has_letter
        yield np.bincount(word_ids[is_valid], minlength=len(words)), hashes[is_valid]


def _probe_indices(hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    step = hashes >> 32 | 1
    return (
        (hashes + probe * step & width - 1).view(np.int64)
        for probe in range(_NUM_PROBES)
    )
