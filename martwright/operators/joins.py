"""Skew-tolerant joins, for data in which one key accounts for a large share of the rows.

Input tables get no broadcast hints. Spark broadcasts a side whose measured size is small enough,
and otherwise shuffles both sides and splits any skewed partition at runtime.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.model import Dimension
from martwright.operators.layouts import DimensionReader

# The size of the bitmap filter in ``lookup_sparse``, fixed regardless of the number of keys.
_FILTER_BITS = 2**26


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    where: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Join on the shared columns ``keys`` and the condition ``where``, preserving skew handling.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs are plain
    shuffles and no later step relies on the join's partitioning. Grouping by the join key just
    before or after the join silently disables this optimization. The keys are therefore wrapped in
    a no-op expression that hides their partitioning from the planner.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    key_conditions = [
        _join_condition(key, alias, null_safe) for key, alias in key_aliases.items()
    ]
    condition = F.expr(" AND ".join([*key_conditions, f"({where})"]))
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_sparse(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Run a left ``lookup`` that shuffles only the rows that may match. Both sides are read twice.

    The join keys must have the same types on both sides. Those of ``lookup_df`` are hashed into a
    fixed-size bitmap. False positives send more rows through the exact join, but never change the
    result.
    """
    bit_index = f"pmod(hash({', '.join(keys)}), {_FILTER_BITS})"
    word_index = f"{bit_index} div 64"
    mask = f"shiftleft(1L, {bit_index} % 64)"
    bitmap = lookup_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    with_bitmap = rows.join(
        F.broadcast(bitmap), F.expr(f"{word_index} = _word"), "left"
    )
    may_match = F.expr(f"(coalesce(_bits, 0) & {mask}) != 0")
    candidates = with_bitmap.filter(may_match).select(*rows.columns)
    unmatched = with_bitmap.filter(~may_match).select(*rows.columns)
    return lookup(candidates, lookup_df, *keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_dimension_attributes(
    rows: DataFrame, read_dimension: DimensionReader, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Join dimension attributes by surrogate key, from both current and expired versions.

    Each dimension also adds its parent key, so that a parent listed later can be joined, and its
    validity dates as ``<dimension>_since`` and ``<dimension>_until``. Unmatched keys produce nulls.
    Every join is against a stored table, whose size Spark knows before it plans a shuffle.
    """
    for dimension in dimensions:
        parent_keys = [dimension.parent.key] if dimension.parent else []
        attributes_df = read_dimension(dimension).selectExpr(
            dimension.key,
            *dimension.attributes,
            *parent_keys,
            f"eff_start_date AS {dimension.name}_since",
            f"eff_end_date AS {dimension.name}_until",
        )
        rows = lookup(rows, attributes_df, dimension.key)
    return rows


def _join_condition(key: str, right_key: str, null_safe: bool) -> str:
    left = f"greatest({key}, NULL)"
    right = f"greatest({right_key}, NULL)"
    # Null keys never match, so filter them out of the lookup table to avoid a skewed partition.
    return (
        f"{left} <=> {right}"
        if null_safe
        else f"{left} = {right} AND {right_key} IS NOT NULL"
    )
