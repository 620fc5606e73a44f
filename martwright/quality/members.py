"""Dry-run checks for how loading an export would affect the dimensions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import normalize_name
from martwright.model import (
    DIMENSIONS,
    DIMENSIONS_WITH_IDENTIFIER,
    LANDING,
    MEMBER_COLUMNS,
    VERSIONED_DIMENSIONS,
    Dimension,
)
from martwright.operators.joins import lookup
from martwright.operators.layouts import union_dimensions, union_parent_versions
from martwright.operators.staging import distinct_members, extract_members
from martwright.operators.versioning import aggregate_value_bounds
from martwright.sources.warehouse import Warehouse


def find_conflicting_members(spark: SparkSession, source: str) -> DataFrame:
    """Find business keys with conflicting attribute values in the export.

    A load inserts a current row for each variant, so every fact row with that key is duplicated.
    """
    return (
        _count_lines_per_member(Warehouse(spark, source), VERSIONED_DIMENSIONS)
        .filter("business_key IS NOT NULL AND parent_name IS NOT NULL")
        .groupBy("dimension", "business_key")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("count(DISTINCT member_name) AS names"),
            F.expr("count(DISTINCT parent_name) AS parents"),
            F.expr("sum(line_count) AS line_count"),
        )
        .filter("variants > 1")
    )


def find_unresolved_members(spark: SparkSession, source: str) -> DataFrame:
    """List the members that a load would skip because their parent has no current row."""
    warehouse = Warehouse(spark, source)
    parent_status_df = (
        union_parent_versions(VERSIONED_DIMENSIONS, warehouse.versions)
        .groupBy("dimension", "parent_name")
        .agg(F.expr("bool_or(parent_is_current) AS has_current"))
    )
    reason_expr = """CASE
        WHEN parent_name IS NULL THEN 'null_parent'
        WHEN has_current IS NULL THEN 'unknown_parent'
        ELSE 'closed_parent'
    END AS reason"""
    members_df = _count_lines_per_member(warehouse, VERSIONED_DIMENSIONS)
    return (
        lookup(members_df, parent_status_df, "dimension", "parent_name")
        .filter("has_current IS NOT true")
        .selectExpr("dimension", *MEMBER_COLUMNS, reason_expr, "line_count")
    )


def find_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find names differing only in case, whitespace or Unicode form, and the most common spelling.

    For dimensions with an identifier, names are compared only within each business key. A variant
    would create a spurious version in those dimensions, and a spurious member in the others.
    """
    has_id_expr = f"dimension IN {tuple(dimension.name for dimension in DIMENSIONS_WITH_IDENTIFIER)}"
    spelling_counts_df = (
        extract_members(Warehouse(spark, source).read(LANDING), DIMENSIONS)
        .filter("business_key IS NOT NULL AND member_name IS NOT NULL")
        .withColumn("business_key", F.expr(f"IF({has_id_expr}, business_key, NULL)"))
        .groupBy("dimension", "business_key", "member_name")
        .count()
    )
    return (
        spelling_counts_df.withColumn("folded_name", normalize_name("member_name"))
        .groupBy("dimension", "business_key", "folded_name")
        .agg(
            F.expr("count(*) AS spellings"),
            F.expr("sum(count) AS line_count"),
            F.expr("min(struct(-count, member_name)).member_name AS preferred_name"),
        )
        .filter("spellings > 1")
    )


def preview_dimension_closings(spark: SparkSession, source: str) -> DataFrame:
    """List the current rows that the export would close, flagging name and parent changes.

    Each dimension is compared using its stored parent rows, so cascading changes are not shown.
    """
    warehouse = Warehouse(spark, source)
    members_df = distinct_members(warehouse.read(LANDING), VERSIONED_DIMENSIONS)
    parents_df = union_parent_versions(VERSIONED_DIMENSIONS, warehouse.versions).filter(
        "parent_is_current"
    )
    resolved_df = lookup(
        members_df, parents_df, "dimension", "parent_name", how="inner"
    )
    bounds_df = aggregate_value_bounds(resolved_df, "business_key", "dimension")
    current_df = union_dimensions(VERSIONED_DIMENSIONS, warehouse.versions).filter(
        "is_current"
    )
    return (
        lookup(current_df, bounds_df, "business_key", "dimension", how="inner")
        .selectExpr(
            "dimension",
            "surrogate_key",
            "business_key",
            "coalesce(min_name != member_name OR max_name != member_name, false) AS name_differs",
            "min_parent != parent_key OR max_parent != parent_key AS parent_differs",
        )
        .filter("name_differs OR parent_differs")
    )


def _count_lines_per_member(
    warehouse: Warehouse, dimensions: Iterable[Dimension]
) -> DataFrame:
    members_df = extract_members(warehouse.read(LANDING), dimensions)
    return members_df.groupBy("dimension", *MEMBER_COLUMNS).agg(
        F.expr("count(*) AS line_count")
    )
