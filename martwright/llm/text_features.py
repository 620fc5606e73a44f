"""Document-level features measuring how closely text resembles prose in space-delimited languages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    mix64,
    sizes_to_group_ids,
    split_words,
    sum_by_group,
    text_slices,
)

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_SHAPE_PATTERNS = {
    "odd_words": r"[^\pL\pM.,;:!?'’\"()-]|[.,;:!?]\pL",
    "words_without_letters": r"^\PL+$",
    "words_with_digits": r"\pN",
    "words_with_runs_of_symbols": r"[\pP\pS]{2}",
    "upper_case_words": r"\p{Lu}{2}",
    "capitalised_words": r"^\p{Lu}",
    "sentence_ends": r"[.!?]$",
    "short_words": r"^.{1,3}$",
    "long_words": r".{20}",
}

FEATURES = (
    *_WORD_SHAPE_PATTERNS,
    "stuttered_words",
    "repeated_trigrams",
    "line_breaks",
    "brevity",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, each in [0, 1], or NaN if the text has no words."""
    feature_chunks = [_compute_features(texts[chunk]) for chunk in text_slices(texts)]
    return np.vstack([np.zeros((0, len(FEATURES))), *feature_chunks])


def _compute_features(texts: pa.Array) -> np.ndarray:
    vocabulary, words, n_words = split_words(texts)
    shape_masks = (
        pc.match_substring_regex(vocabulary, pattern)
        for pattern in _WORD_SHAPE_PATTERNS.values()
    )
    counts = [
        sum_by_group(mask.to_numpy(zero_copy_only=False)[words], n_words)
        for mask in shape_masks
    ]

    rows = sizes_to_group_ids(n_words)
    is_consecutive_repeat = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    counts.append(np.bincount(rows[1:][is_consecutive_repeat], minlength=len(texts)))
    counts.append(_count_repeated_trigrams(words.astype(np.uint64), rows, len(texts)))
    counts.append(np.minimum(pc.count_substring(texts, "\n").to_numpy(), n_words))
    counts.append(np.sqrt(n_words))
    return np.stack(counts, axis=1) / np.where(n_words > 0, n_words, np.nan)[:, None]


def _count_repeated_trigrams(
    words: np.ndarray, rows: np.ndarray, n_texts: int
) -> np.ndarray:
    same_text = rows[2:] == rows[:-2]
    trigrams = (mix64(words[:-2] << 32 | words[1:-1]) + words[2:])[same_text]
    rows = rows[2:][same_text]
    for text_trigrams in np.split(
        trigrams, np.searchsorted(rows, np.arange(1, n_texts))
    ):
        text_trigrams.sort()
    is_repeat = (trigrams[1:] == trigrams[:-1]) & (rows[1:] == rows[:-1])
    return np.bincount(rows[1:][is_repeat], minlength=n_texts)
