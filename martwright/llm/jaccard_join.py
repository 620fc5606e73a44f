"""Group near-duplicate documents by word shingles, using exact T-occurrence search (DivideSkip).

A document with n shingles shares at least T = ceil(n * threshold_pct / 100) of them with any
document it matches. This bound lets the search be partitioned across tasks without missing a match:

1. Exact duplicates inherit the component of their original. Documents with fewer than T shingles
   that occur in any other text are pruned.
2. Each remaining document skips its T - 1 longest posting lists (prefix filtering). Matching
   documents still share a list, so both land in the *cell* keyed by that list's smallest doc id.
3. Each task indexes and searches a size-bounded *pack* of cells, merging short posting lists and
   probing long ones.
4. A cell too large for one task is split into random blocks in two independent rounds, which
   connects a large cluster of near duplicates in linear time. Documents outside the cell's largest
   component are then searched against all of its blocks. Pairs are never materialized and
   candidates are never capped.

Text is tokenized on ASCII whitespace after lowercasing A-Z. Shingles are compared by 64-bit hash.

Edge cases: a text shorter than the shingle size yields one shingle. A null or blank text has no
shingles and matches nothing. A row with a null id also matches nothing. Rows that share an id are
shingled separately but form one node in the similarity graph. An empty table returns no rows. Texts
are never truncated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    rebatch,
    find_run_starts,
    split_words,
)
from martwright.llm.divide_skip import merge_similar
from martwright.llm.documents import (
    ROW_KEY,
    find_exact_duplicates,
    select_keyed_texts,
    row_key_join_condition,
    settle,
    sanitize_text,
)
from martwright.llm.shards import estimate_shard_count
from martwright.llm.shared_keys import find_shared_keys
from martwright.operators.components import find_connected_components
from martwright.operators.joins import lookup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Maximum shingles per block. A fixed overhead per document also bounds the documents per block.
BLOCK_SHINGLES = 200_000
_DOC_COST_EXPR = "n_shingles + 100"


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_shingles`` and ``component_id`` (smallest connected id) for each row.

    Two documents match if the Jaccard similarity of their sets of ``shingle_size``-word shingles is
    at least ``threshold_pct``. ``block_shingles`` controls task size and never affects the result.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    shingled_docs = _compute_shingles(
        select_keyed_texts(docs), shingle_size, threshold_pct
    )
    shingle_df = (
        shingled_docs.filter("shingles IS NOT NULL")
        .drop("original_id")
        .dropDuplicates(list(ROW_KEY))
    )
    links = _link_similar_sets(
        settle(shingle_df, "searched-sets"), threshold_pct, block_shingles
    )
    node_expr = "IF(n_shingles > 0, coalesce(original_id, doc_id), doc_id)"
    return _with_component_id(shingled_docs, links, node_expr, "component_id").drop(
        "original_id", "shingles"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are otherwise all kept.
    """
    groups = group_near_duplicates(docs, shingle_size, threshold_pct)
    duplicate_keys = settle(
        groups.groupBy(*ROW_KEY, F.expr("component_id <=> doc_id AS first"))
        .count()
        .filter("NOT first OR count > 1"),
        "near-duplicates",
    )
    unique_docs = docs.join(
        duplicate_keys, row_key_join_condition(docs, duplicate_keys), "left_anti"
    )
    canonical_keys = duplicate_keys.filter("first")
    if canonical_keys.isEmpty():
        return unique_docs
    deduplicated_docs = (
        docs.join(
            canonical_keys, row_key_join_condition(docs, canonical_keys), "left_semi"
        )
        .select(
            "doc_id",
            F.xxhash64(sanitize_text()).alias("text_hash"),
            F.struct("*").alias("row"),
        )
        .dropDuplicates(list(ROW_KEY))
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, ordered by row."""
    vocabulary, word_ids, n_words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that a short text still yields one full shingle.
    starts = sizes_to_offsets(n_words + shingle_size)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = word_hashes[word_ids]
    hashes = padded_hashes
    for offset in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + padded_hashes[offset:]

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    row_indices = sizes_to_group_ids(counts)
    for doc_hashes in np.split(hashes, np.cumsum(counts[:-1])):
        doc_hashes.sort()
    distinct = find_run_starts(row_indices, hashes)
    return row_indices[distinct], hashes[distinct]


def _compute_shingles(
    texts: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return ``original_id`` and ``n_shingles`` per row, and ``shingles`` for search candidates."""

    def fingerprint(text_batch: pa.Array) -> tuple[np.ndarray, np.ndarray, dict]:
        return *shingle_sets(text_batch, shingle_size), {}

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            row_indices, hashes = shingle_sets(batch["text"], shingle_size)
            sizes = np.bincount(row_indices, minlength=len(batch))
            is_candidate = (sizes > 0) & (
                100 * batch["n_shared"].to_numpy() >= threshold_pct * sizes
            )
            shingles = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes * is_candidate).astype(np.int32),
                hashes[is_candidate[row_indices]].view(np.int64),
                mask=pa.array(~is_candidate),
            )
            id_columns = {name: batch[name] for name in (*ROW_KEY, "original_id")}
            yield pa.record_batch(
                {**id_columns, "n_shingles": sizes, "shingles": shingles}
            )

    exact_duplicates, corpus_bytes = find_exact_duplicates(texts)
    shared_shingles = find_shared_keys(
        texts, fingerprint, estimate_shard_count(texts.sparkSession, corpus_bytes)
    )
    overlap_stats = (
        shared_shingles.groupBy(*ROW_KEY)
        .count()
        .join(exact_duplicates, list(ROW_KEY), "full")
    )
    enriched_texts = texts.join(
        settle(overlap_stats, "shared-shingles"), list(ROW_KEY), "left"
    ).selectExpr(
        *ROW_KEY,
        "original_id",
        "text",
        "IF(original_id IS NULL, coalesce(count, 0), 0) AS n_shared",
    )
    schema = "doc_id long, text_hash long, original_id long, n_shingles long, shingles array<long>"
    return settle(enriched_texts.mapInArrow(shingle_batches, schema), "shingle-sets")


def _link_similar_sets(
    shingle_df: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``anchor``, the smallest id in its connected component."""
    cell_members = settle(_assign_cells(shingle_df, threshold_pct), "cells")
    total_cost = cell_members.agg(F.sum(F.expr(_DOC_COST_EXPR))).first()[0] or 0
    n_packs = max(
        estimate_shard_count(shingle_df.sparkSession, 0),
        2 * total_cost // block_shingles,
    )
    # Shrink blocks, down to a minimum size, if full-size blocks would leave partitions idle.
    block_size = max(2 * total_cost // n_packs, block_shingles // 8, 1)
    block_counts = cell_members.groupBy("cell").agg(
        F.expr(_blocks("true", block_size)).alias("blocks")
    )
    large_cells = settle(block_counts.filter("blocks > 1"), "large-cells")

    def search_packs(pack_assignments: DataFrame) -> DataFrame:
        return (
            pack_assignments.join(shingle_df, list(ROW_KEY))
            .groupBy("pack")
            .applyInArrow(
                lambda pack: _search_pack(pack, threshold_pct),
                "node bigint, anchor bigint",
            )
        )

    links = find_connected_components(
        search_packs(_build_initial_packs(cell_members, large_cells, n_packs))
    )
    if not large_cells.isEmpty():
        large_cell_members = lookup(cell_members, large_cells, "cell", how="left_semi")
        large_cell_members = settle(
            _with_component_id(large_cell_members, links, "doc_id", "label"), "crowds"
        )
        new_links = settle(
            search_packs(_build_remaining_packs(large_cell_members, block_size)),
            "links",
        )
        if not new_links.isEmpty():
            links = find_connected_components(links.unionByName(new_links))
    return links


def _assign_cells(shingle_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each document to cells: the smallest doc ids of the posting lists it cannot skip."""
    postings = shingle_df.select(
        *ROW_KEY, "n_shingles", F.explode("shingles").alias("shingle")
    )
    posting_stats = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"), F.min("doc_id").alias("cell"))
        .filter("length > 1")
    )
    longest_first_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.desc("length"), "cell"
    )
    return (
        lookup(postings, posting_stats, "shingle", how="inner")
        .groupBy(*ROW_KEY, "n_shingles", "length", "cell")
        .agg(F.count("*").alias("lists"))
        .withColumn("lists_so_far", F.sum("lists").over(longest_first_window))
        .filter(f"100 * lists_so_far >= {threshold_pct} * n_shingles")
        .select(*ROW_KEY, "n_shingles", "cell")
        .distinct()
    )


def _build_initial_packs(
    cell_members: DataFrame, large_cells: DataFrame, n_packs: int
) -> DataFrame:
    """Hash-partition whole small cells and two independent splits of each large cell into packs."""
    block_expr = "pmod(xxhash64(deal, doc_id, text_hash), coalesce(blocks, 1))"
    return (
        lookup(cell_members, large_cells, "cell")
        .selectExpr("*", "explode(IF(blocks IS NULL, array(0), array(0, 1))) AS deal")
        .selectExpr(
            *ROW_KEY,
            "doc_id AS label",
            f"pmod(xxhash64(cell, deal, {block_expr}), {n_packs}) AS pack",
        )
    )


def _build_remaining_packs(cell_members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block of rows outside a cell's largest component with every block of that cell."""
    largest_components = (
        cell_members.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(F.expr("max(struct(count, label)).label AS largest"))
    )
    cell_members = lookup(cell_members, largest_components, "cell").selectExpr(
        "*", "label != largest AS stray"
    )
    block_counts = cell_members.groupBy("cell").agg(
        F.expr(_blocks("stray", block_shingles)).alias("strays"),
        F.expr(_blocks("NOT stray", block_shingles)).alias("others"),
    )
    hash_expr = "xxhash64(doc_id, text_hash)"
    return (
        lookup(cell_members, block_counts.filter("strays > 0"), "cell", how="inner")
        .selectExpr(
            "*",
            f"IF(stray, pmod({hash_expr}, strays), strays + pmod({hash_expr}, others)) AS own",
        )
        .selectExpr(
            "*", "explode(sequence(0, strays + IF(stray, others, 0) - 1)) AS met"
        )
        .selectExpr(
            *ROW_KEY,
            "label",
            "xxhash64(cell, least(own, met), greatest(own, met)) AS pack",
        )
    )


def _blocks(predicate: str, block_shingles: int) -> str:
    """Build a SQL aggregate for the number of blocks needed by the rows matching ``predicate``.

    The count is capped so that a block has room for a few documents, however large they are.
    """
    blocks_by_cost = (
        f"ceil(sum(IF({predicate}, {_DOC_COST_EXPR}, 0)) / {block_shingles})"
    )
    return f"least({blocks_by_cost}, ceil(count_if({predicate}) / 4))"


def _with_component_id(
    df: DataFrame, links: DataFrame, node_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest id in the connected component of ``node_expr``."""
    joined_df = lookup(df.withColumn("node", F.expr(node_expr)), links, "node")
    return joined_df.withColumn(output_col, F.coalesce("anchor", "node")).drop(
        "node", "anchor"
    )


def _search_pack(pack: pa.Table, threshold_pct: int) -> pa.Table:
    """Link each document label in a pack to the smallest label it is connected to."""
    pack = pack.sort_by([(name, "ascending") for name in ("n_shingles", *ROW_KEY)])
    pack = pack.take(find_run_starts(*(pack[name].to_numpy() for name in ROW_KEY)))
    labels = pack["label"].to_numpy()
    merged_labels = merge_similar(pack["shingles"].to_numpy(), labels, threshold_pct)
    return pa.table({"node": labels, "anchor": merged_labels}).filter(
        merged_labels < labels
    )
