"""Validate SCD Type 2 history: one current row per key, no gaps and no stale parent keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import DIMENSIONS, OPEN_END, VERSIONED_DIMENSIONS
from martwright.operators.joins import lookup
from martwright.operators.layouts import union_dimensions, union_parent_versions
from martwright.operators.version_order import NULL_KEY_SALT, add_preceding_max
from martwright.sources.warehouse import Warehouse


def check_current_versions(spark: SparkSession, source: str) -> DataFrame:
    """Find business keys without exactly one current row; joins drop or duplicate their facts."""
    problem_expr = """CASE
        WHEN business_key IS NULL THEN 'null_key'
        WHEN count_if(is_current) = 0 THEN 'no_current'
        WHEN count_if(is_current) > 1 THEN 'many_current'
    END AS problem"""
    return (
        union_dimensions(DIMENSIONS, Warehouse(spark, source).versions)
        .groupBy("dimension", "business_key")
        .agg(
            F.expr(problem_expr),
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(is_current) AS current_rows"),
            F.expr("max(surrogate_key) AS latest_key"),
        )
        .filter("problem IS NOT NULL")
    )


def check_validity_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Find reversed intervals, inconsistent current flags, and overlaps or gaps between versions.

    ``days`` is the length of the reversed interval, overlap or gap.
    """
    versions_df = union_dimensions(
        VERSIONED_DIMENSIONS, Warehouse(spark, source).versions
    ).selectExpr("*", NULL_KEY_SALT)
    checks_expr = """stack(4,
        'reversed', eff_end_date < eff_start_date, datediff(eff_start_date, eff_end_date),
        'overlap', eff_start_date < covered_to, datediff(covered_to, eff_start_date),
        'gap', eff_start_date > covered_to, datediff(eff_start_date, covered_to),
        'flag', is_current != is_open, int(NULL)
    ) AS (problem, applies, days)"""
    return (
        add_preceding_max(
            versions_df,
            ["business_key", "dimension", "loner"],
            "eff_end_date",
            "covered_to",
        )
        .selectExpr("*", f"eff_end_date = {OPEN_END} AS is_open")
        .selectExpr("*", checks_expr)
        .filter("applies")
        .select("dimension", "surrogate_key", "problem", "business_key", "days")
    )


def find_stale_parents(spark: SparkSession, source: str) -> DataFrame:
    """Find current rows that reference a closed parent, with its successor if unambiguous."""
    warehouse = Warehouse(spark, source)
    parents_df = union_parent_versions(VERSIONED_DIMENSIONS, warehouse.versions)
    successors_df = (
        parents_df.filter("parent_is_current")
        .groupBy("dimension", "parent_name")
        .agg(
            F.expr("count(*) AS candidates"), F.expr("max(parent_key) AS successor_key")
        )
    )
    current_df = union_dimensions(VERSIONED_DIMENSIONS, warehouse.versions).filter(
        "is_current"
    )
    closed_parents_df = parents_df.filter("NOT parent_is_current")
    stale_df = lookup(
        current_df, closed_parents_df, "parent_key", "dimension", how="inner"
    )
    return lookup(stale_df, successors_df, "parent_name", "dimension").selectExpr(
        "dimension",
        "surrogate_key",
        "business_key",
        "parent_key",
        "parent_name",
        "parent_until AS parent_closed_on",
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates = 1, successor_key, NULL) AS successor_key",
    )
