"""Assign surrogate keys without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.snapshots import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def assign_keys(
    df: DataFrame, key_column: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Add ``key_column`` with consecutive values from ``after + 1``, ordered by ``order_by``.

    If the sort order has no ties, the keys do not depend on the input partitioning.
    """
    return assign_keys_from_positions(
        materialize(add_sort_positions(df, order_by), "key-ranges"), key_column, after
    )


def add_sort_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into range partitions and record each row's position in ``_place``.

    Range bounds are sampled, so the result must be materialized before it is used.
    """
    return df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS _place"
    )


def assign_keys_from_positions(
    sorted_df: DataFrame, key_column: str, after: int
) -> DataFrame:
    """Assign keys by offsetting each partition by the row count of the preceding partitions.

    ``sorted_df`` is the output of ``add_sort_positions``, or a prefix of it.
    """
    partition_id_expr = f"shiftright(_place, {_ROW_OFFSET_BITS})"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    start_keys = ", ".join(
        f"{start_key}L" for start_key in accumulate(counts, initial=after + 1)
    )
    key_expr = f"array({start_keys})[int({partition_id_expr})] + _place % {1 << _ROW_OFFSET_BITS}"
    return sorted_df.selectExpr(f"{key_expr} AS {key_column}", "* EXCEPT (_place)")
