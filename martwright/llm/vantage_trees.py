"""Cosine nearest neighbour search, using one vantage-point tree per shard of the vectors.

Each node splits its vectors at their median distance from a vantage point. For unit vectors,
distance decreases as cosine similarity increases, and by the triangle inequality a query's distance
to the split is a lower bound on its distance to any vector on the other side. A subtree is pruned
if that bound, times ``relaxation``, exceeds the distance of the current k-th nearest neighbour. At
1 the search is exact; higher values trade recall for speed.

Queries are processed in blocks: each task searches one group of trees (the ``grove`` column) for
one block, and returns k rows per query and tree. Once every partition has work, groups and blocks
grow as far as memory allows, which reduces replication in the shuffle without affecting results.
Scores are always the exact cosine similarity of the original vectors in double precision.

Edge cases: a row is dropped if its id is null, or its vector is null, empty, zero or has a null or
non-finite component. Vectors are only compared with those of equal length. Rows are deduplicated by
id, keeping the smallest vector. Ties are broken by the smaller id. Other columns are ignored, and
the result is empty if there are no queries or candidates.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import find_run_starts
from martwright.llm.documents import settle
from martwright.llm.shards import get_shuffle_partitions

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
RELAXATION = 1.5

# A tree group and a query block may each grow to this many vector components (32 MB).
_TASK_COMPONENTS = 4 << 20

_NODE_SCHEMA = (
    "vec_id long, vector array<double>, dims int, shard long, place long, radius double"
)
_LEAF_VECTORS = 64
_NO_ID = np.iinfo(np.int64).max

# Rounding error of a distance near zero. A bound must be exceeded by this margin before pruning.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantageForest:
    """The trees of ``shards`` shards, as one row per vector with its ``place`` and ``radius``.

    A subtree is a contiguous range of ``place`` values: the vantage point, then the half of the
    vectors within its radius, then the rest.
    """

    nodes: DataFrame
    shards: int


def build_forest(vectors: DataFrame, shard_size: int = SHARD_VECTORS) -> VantageForest:
    """Index all valid (``vec_id``, ``embedding``) rows and save the index to the shared folder."""
    num_shards = -(-vectors.count() // shard_size) or 1
    nodes = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), num_shards))
        .groupBy("dims", "shard")
        .applyInArrow(_build_tree, _NODE_SCHEMA)
    )
    return VantageForest(settle(nodes, "vantage-trees"), num_shards)


def search_forest(
    forest: VantageForest,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    Queries are also (``vec_id``, ``embedding``) rows, and never match the vector with their own id.
    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine ``score``.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    num_tree_groups, num_blocks = _plan_search_tasks(
        forest, queries.count(), block_queries
    )
    replicated_queries = _filter_valid_vectors(queries).selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_tree_groups - 1}L)) AS grove",
    )
    replicated_nodes = forest.nodes.selectExpr(
        "*",
        f"shard % {num_tree_groups} AS grove",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS block",
    )
    group_keys = ("dims", "grove", "block")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_nodes.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(
            lambda tree_group, block: _search_tree_group(
                tree_group, block, k, relaxation
            ),
            "query_id long, vec_id long, score double",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def measure_recall(results: DataFrame, expected: DataFrame) -> float:
    """Return the fraction of expected (``query_id``, ``vec_id``) pairs found, or 1 if none exist."""
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = expected.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _plan_search_tasks(
    forest: VantageForest, num_queries: int, block_queries: int
) -> tuple[int, int]:
    """Return the number of tree groups and the number of query blocks."""
    num_vectors, dims = forest.nodes.selectExpr(
        "count(*)", "coalesce(max(dims), 1)"
    ).first()
    num_blocks = -(-num_queries // block_queries) or 1
    parallelism_cap = isqrt(
        forest.shards * num_blocks // get_shuffle_partitions(forest.nodes.sparkSession)
    )
    memory_cap = _TASK_COMPONENTS // (
        dims * max(num_vectors // forest.shards, block_queries)
    )
    scale_factor = max(min(parallelism_cap, memory_cap), 1)
    return -(-forest.shards // scale_factor), -(-num_blocks // scale_factor)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dims", F.size("vector"))
    )


class _Vectors:
    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        values = rows["vector"].combine_chunks().flatten().to_numpy()
        values = values.reshape(len(rows), len(values) // max(len(rows), 1))
        # Scaling by a power of two preserves cosines and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True, initial=0))
        self.values = np.ldexp(values, -exponents)
        self.norms = np.sqrt(np.einsum("pd,pd->p", self.values, self.values))
        self.units = self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: "_Vectors", columns: np.ndarray | slice
    ) -> np.ndarray:
        # Unlike a matrix product, einsum rounds equal vectors identically, which preserves ties.
        dot_products = np.einsum("qd,pd->qp", self.values[rows], other.values[columns])
        return dot_products / np.outer(self.norms[rows], other.norms[columns])


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _build_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _Vectors(rows)
    order = np.arange(len(rows))
    radii = np.zeros(len(rows))
    subtrees = [(0, len(rows))]
    while subtrees:
        start, stop = subtrees.pop()
        if stop - start <= _LEAF_VECTORS:
            continue
        # Use the vector farthest from the previous vantage point: it lies at the edge of the data,
        # so its distances have the widest spread.
        order[[start, stop - 1]] = order[[stop - 1, start]]
        rest = order[start + 1 : stop]
        distances = _distance(
            vectors.cosines(rest, vectors, order[start : start + 1])[:, 0]
        )
        distance_order = np.argsort(distances, kind="stable")
        rest[:] = rest[distance_order]
        inner, outer = _child_ranges(start, stop)
        radii[start] = distances[distance_order[outer[0] - inner[0]]]
        subtrees += [inner, outer]
    nodes = rows.take(order).append_column("place", pa.array(np.arange(len(rows))))
    return nodes.append_column("radius", pa.array(radii))


def _search_tree_group(
    tree_group: pa.Table, block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    queries = _Vectors(block)
    tree_group = tree_group.sort_by([("shard", "ascending"), ("place", "ascending")])
    bounds = [
        0,
        *find_run_starts(tree_group["shard"].to_numpy())[1:].tolist(),
        len(tree_group),
    ]
    trees = (tree_group[start:stop] for start, stop in pairwise(bounds))
    return pa.concat_tables(
        _TreeSearch(tree, queries, k, relaxation).run() for tree in trees
    )


class _TreeSearch:
    """Batched traversal of one tree that tracks the top ``k`` neighbours of each query."""

    def __init__(self, tree: pa.Table, queries: _Vectors, k: int, relaxation: float):
        self._points = _Vectors(tree)
        self._radii = tree["radius"].to_numpy()
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.full((len(queries.ids), k), _NO_ID)

    def run(self) -> pa.Table:
        self._visit(0, len(self._radii), np.arange(len(self._ids)))
        found = np.isfinite(self._scores)
        query_ids = self._queries.ids[np.nonzero(found)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[found],
                "score": self._scores[found],
            }
        )

    def _visit(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        if start == stop or not len(query_idx):
            return
        if stop - start <= _LEAF_VECTORS:
            # A matrix product is much faster, and accurate enough to prefilter the queries whose
            # top k this leaf could improve.
            max_scores = (
                self._points.units[start:stop] @ self._queries.units[query_idx].T
            ).max(axis=0)
            self._offer(
                query_idx[max_scores + _TOLERANCE >= self._scores[query_idx, -1]],
                slice(start, stop),
            )
            return
        margin = (
            _distance(self._offer(query_idx, slice(start, start + 1))[:, 0])
            - self._radii[start]
        )

        def may_cross_split() -> np.ndarray:
            kth_distance = _distance(self._scores[query_idx, -1])
            return self._relaxation * (np.abs(margin) - _TOLERANCE) <= kth_distance

        inner, outer = _child_ranges(start, stop)
        self._visit(*inner, query_idx[margin < 0])
        self._visit(*outer, query_idx[(margin >= 0) | may_cross_split()])
        self._visit(*inner, query_idx[(margin >= 0) & may_cross_split()])

    def _offer(self, query_idx: np.ndarray, candidates: slice) -> np.ndarray:
        """Merge the candidates into each query's top k and return their cosine similarities."""
        cosines = self._queries.cosines(query_idx, self._points, candidates)
        ids = np.broadcast_to(self._points.ids[candidates], cosines.shape)
        scores = np.where(ids == self._queries.ids[query_idx, None], -np.inf, cosines)
        needs_update = (scores >= self._scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[needs_update]
        scores = np.hstack([self._scores[query_idx], scores[needs_update]])
        ids = np.hstack([self._ids[query_idx], ids[needs_update]])
        top_k = np.lexsort((ids, -scores))[:, : self._k]
        self._scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        return cosines
