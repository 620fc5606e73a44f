"""Detect benchmark contamination in training documents by approximate matching with spaced seeds.

A document overlaps a benchmark item if ``window`` consecutive words of the two differ in at most
``substitutions`` positions. Both sides are hashed at every word using fixed masks that skip some
positions, chosen so that any allowed set of substitutions falls in the gaps of at least one mask.
The two sides are joined on these hashes, and each hit is verified against the surrounding words.
Only built-in Spark functions are used.

Words are lowercased runs of letters and digits, so case, punctuation and line breaks are ignored.

An item shorter than the window must match over its full length, with a proportional number of
substitutions, rounded down: by default, one for items of seven or more words. It uses its own
shorter mask. There is no minimum item length, so an item consisting of one common word flags every
document that contains that word.

Edge cases: null texts and texts without words never match. Null ids are matched and reported like
any other id. Duplicate items count once, and duplicate documents each get the same result. Extra
columns are ignored, either table may be empty, and texts are never truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    row_key_join_condition,
    settle,
    sanitize_text,
)
from martwright.operators.joins import lookup
from martwright.operators.layouts import union_all

# Maximum number of benchmark seeds per broadcast (about 200 MB). Larger benchmarks are split into
# batches, each of which requires another scan of the documents.
MAX_BROADCAST_SEEDS = 4_000_000


@dataclass(frozen=True)
class SeedScheme:
    """Equal-length seed masks (1 marks a hashed word) and the match criteria they must cover."""

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(len(mask) != self.span for mask in self.masks):
            raise ValueError("all masks must be equally long")
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - self.span + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {substituted} are replaced"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    def tolerance(self, width: int) -> int:
        """Return the number of substitutions allowed in ``width`` words (at most ``window``)."""
        return self.substitutions * width // self.window

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the seed masks for matching ``width`` words.

        A short item needs only one contiguous mask: it splits into more segments than it has
        allowed substitutions, so at least one segment matches exactly.
        """
        if width == self.window:
            return self.masks
        return ("1" * (width // (self.tolerance(width) + 1)),)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item.

    Columns: ``ROW_KEY``, ``item_id``, ``doc_word`` and ``item_word`` (zero-based start offsets),
    ``n_words`` (overlap length) and ``n_replaced`` (minimum substitutions in any matching window).
    """
    items = settle(
        benchmark.select("item_id", _words(sanitize_text()))
        .distinct()
        .withColumn("width", F.expr(f"least(size(words), {scheme.window})"))
        .filter("width > 0")
        .withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        scheme.window
    ]
    seeded_items = union_all(
        _with_seeds(items.filter(F.col("width") == width), scheme.masks_for(width))
        for width in widths
    )
    item_seeds = settle(
        seeded_items.selectExpr("seed", "item", "at AS item_at"), "seeds"
    )
    num_batches = -(-item_seeds.count() // max_broadcast_seeds) or 1
    batch_id = F.pmod(F.xxhash64("item", "item_at"), num_batches)

    # Each hit carries only the words of the windows containing its seed, to avoid shuffling texts.
    masks = sorted({mask for width in widths for mask in scheme.masks_for(width)})
    lookback = f"least(at, {scheme.window - min(map(len, masks))})"
    doc_seeds = _with_seeds(
        select_keyed_texts(docs).select(*ROW_KEY, _words(F.col("text"))), masks
    )
    hits = union_all(
        doc_seeds.join(
            F.broadcast(item_seeds.filter(batch_id == batch)), "seed"
        ).selectExpr(
            *ROW_KEY,
            "item",
            "at - item_at AS shift",
            f"item_at - {lookback} AS first",
            f"slice(words, at - {lookback} + 1, {lookback} + {scheme.window}) AS around",
        )
        for batch in range(num_batches)
    )
    return (
        _verify_hits(lookup(hits, items, "item", how="inner"), scheme)
        .groupBy(*ROW_KEY, "item", "item_id", "shift")
        .agg(
            F.expr("min(start + shift) AS doc_word"),
            F.expr("min(start) AS item_word"),
            F.expr("max(start + width) - min(start) AS n_words"),
            F.expr("min(replaced) AS n_replaced"),
        )
        .drop("item", "shift")
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Flag the documents that overlap a benchmark item, returning one row per input row.

    Columns: ``doc_id``, ``contaminated``, ``n_items`` (items matched) and ``longest_overlap``.
    """
    overlap_stats = _summarize_overlaps(docs, benchmark, scheme)
    doc_keys = select_keyed_texts(docs).select(*ROW_KEY)
    return lookup(doc_keys, overlap_stats, *ROW_KEY, null_safe=True).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(longest_overlap, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return the documents that overlap no benchmark item, preserving all columns."""
    overlap_stats = _summarize_overlaps(docs, benchmark, scheme)
    return docs.join(
        overlap_stats, row_key_join_condition(docs, overlap_stats), "left_anti"
    )


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    agg_exprs = (
        "count(DISTINCT struct(item_id)) AS n_items",
        "max(n_words) AS longest_overlap",
    )
    overlaps = find_overlaps(docs, benchmark, scheme)
    return settle(
        overlaps.groupBy(*ROW_KEY).agg(*map(F.expr, agg_exprs)), "contaminated"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _with_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode to one ``seed`` hash per mask and word offset ``at``, null if the mask overruns."""
    min_span = min(map(len, masks))

    def hash_seed(mask: str) -> Column:
        words = (
            F.expr(f"words[at + {offset}]")
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        seed = F.xxhash64(F.lit(mask), *words)
        in_bounds = F.col("at") + len(mask) <= F.size("words")
        return seed if len(mask) == min_span else F.when(in_bounds, seed)

    last_position = F.size("words") - min_span
    positions = F.when(last_position >= 0, F.sequence(F.lit(0), last_position))
    exploded = df.select("*", F.explode(positions).alias("at"))
    return exploded.select(
        "*", F.explode(F.array(*map(hash_seed, masks))).alias("seed")
    )


def _verify_hits(hits: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Expand hits into candidate windows and keep those within the substitution tolerance.

    Each window of ``around`` is compared with the item's ``words`` at offset ``start``.
    """
    mismatches = """zip_with(slice(around, start - first + 1, width), slice(words, start + 1, width),
        (found, expected) -> found != expected)"""
    min_start = "greatest(first, 0)"
    max_start = "least(first + size(around), size(words)) - width"
    starts = f"IF({min_start} <= {max_start}, sequence({min_start}, {max_start}), NULL)"
    tolerances = F.lit([scheme.tolerance(width) for width in range(scheme.window + 1)])
    return (
        hits.selectExpr("*", f"explode({starts}) AS start")
        .selectExpr("*", f"size(array_remove({mismatches}, false)) AS replaced")
        .filter(F.col("replaced") <= tolerances[F.col("width")])
    )
