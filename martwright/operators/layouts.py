"""Convert between a dimension's table schema and the layout shared by all dimensions.

In the shared layout a row is a *version*: ``surrogate_key``, ``business_key``, ``member_name`` and
``parent_key``, then the validity and audit columns. It lets one operator handle all ten dimensions.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from martwright.model import AUDIT_COLUMNS, VALIDITY_COLUMNS, Dimension

DimensionReader = Callable[[Dimension], DataFrame]


def to_version_layout(
    df: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    return df.selectExpr(
        f"{dimension.key} AS surrogate_key",
        f"{dimension.business_key} AS business_key",
        f"{dimension.label} AS member_name",
        f"{dimension.parent.key if dimension.parent else 'bigint(NULL)'} AS parent_key",
        *VALIDITY_COLUMNS,
        *AUDIT_COLUMNS,
        *extra_columns,
    )


def to_table_layout(
    versions: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    attribute_exprs = [
        f"{'member_name' if column == dimension.label else 'business_key'} AS {column}"
        for column in dimension.attributes
    ]
    parent_key_exprs = (
        [f"parent_key AS {dimension.parent.key}"] if dimension.parent else []
    )
    return versions.selectExpr(
        f"surrogate_key AS {dimension.key}",
        *attribute_exprs,
        *parent_key_exprs,
        *VALIDITY_COLUMNS,
        *AUDIT_COLUMNS,
        *extra_columns,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_dimensions(
    dimensions: Iterable[Dimension], read_dimension: DimensionReader
) -> DataFrame:
    """Union the rows of several dimensions, adding a ``dimension`` column to identify each."""
    return union_all(
        read_dimension(dimension).selectExpr(f"'{dimension.name}' AS dimension", "*")
        for dimension in dimensions
    )


def union_parent_versions(
    children: Iterable[Dimension], read_versions: DimensionReader
) -> DataFrame:
    """Union the versions of each dimension's parent, tagged with the child dimension's name."""
    return union_dimensions(
        children, lambda child: read_versions(child.parent)
    ).selectExpr(
        "dimension",
        "surrogate_key AS parent_key",
        "member_name AS parent_name",
        "eff_start_date AS parent_since",
        "eff_end_date AS parent_until",
        "is_current AS parent_is_current",
    )
