"""Running min and max over a member's versions, ordered by start date and then surrogate key.

A plain window would put all versions of a business key into one task. To avoid that skew, they are
split into blocks by start date and surrogate key range. Surrogate keys are unique, so the range
width bounds the block size. The window over the whole business key processes only one row per
block, and each block is then seeded with the aggregate of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block spans 2 ** BLOCK_BITS surrogate keys.
BLOCK_BITS = 18

# A salt column that puts each row with a null business key in its own group.
NULL_KEY_SALT = "IF(business_key IS NULL, surrogate_key, NULL) AS loner"


def add_preceding_max(
    versions: DataFrame, group_by: Sequence[str], value_expr: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the maximum ``value_expr`` over the group's earlier versions."""
    return _scan(versions, group_by, value_expr, name, "max", "ASC")


def add_following_min(
    versions: DataFrame, group_by: Sequence[str], value_expr: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the minimum ``value_expr`` over the group's later versions."""
    return _scan(versions, group_by, value_expr, name, "min", "DESC")


def _scan(
    versions: DataFrame,
    group_by: Sequence[str],
    value_expr: str,
    name: str,
    agg_func: str,
    direction: str,
) -> DataFrame:
    def build_running_agg(partition_by: Sequence[str], order_by: str) -> str:
        return f"""{agg_func}(_value) OVER (
            PARTITION BY {", ".join(partition_by)} ORDER BY {order_by} {direction} NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    with_blocks = versions.selectExpr(
        "*",
        f"struct(eff_start_date, shiftright(surrogate_key, {BLOCK_BITS}) AS key_range) AS _block",
        f"{value_expr} AS _value",
    )
    # Seed rows have a null surrogate key, so each sorts first within its block.
    seed_rows = (
        with_blocks.groupBy(*group_by, "_block")
        .agg(F.expr(f"{agg_func}(_value) AS _value"))
        .selectExpr(
            *group_by, "_block", f"{build_running_agg(group_by, '_block')} AS _value"
        )
        .filter("_value IS NOT NULL")
    )
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .selectExpr(
            *versions.columns,
            f"{build_running_agg([*group_by, '_block'], 'surrogate_key')} AS {name}",
        )
        .filter("surrogate_key IS NOT NULL")
    )
