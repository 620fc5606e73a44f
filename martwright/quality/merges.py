"""Dry-run checks for how merging an export would affect the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_key
from martwright.model import DERIVED_MEASURES, FACT_COLUMNS, FACTS, LANDING
from martwright.operators.fact_keys import count_matches, keyed_facts
from martwright.operators.joins import lookup
from martwright.operators.staging import type_lines
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse


def find_merge_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find row_ids that would be duplicated in the merge source, with the cause and the effect."""
    warehouse = Warehouse(spark, source)
    conflicts_df = (
        count_matches(warehouse.read(LANDING), warehouse.dimension, warehouse.calendar)
        .filter("row_id IS NOT NULL AND matches > 0")
        .groupBy("row_id")
        .agg(F.expr("sum(matches) AS pairings"), F.expr("count(*) AS paired_lines"))
        .filter("pairings > 1")
    )
    existing_counts_df = warehouse.read(FACTS).groupBy("row_id").count()
    return conflicts_df.join(existing_counts_df, "row_id", "left").selectExpr(
        "row_id",
        "pairings",
        "paired_lines",
        "coalesce(count, 0) AS stored_rows",
        """CASE paired_lines
            WHEN 1 THEN 'ambiguous_lookup'
            WHEN pairings THEN 'repeated_line'
            ELSE 'both'
        END AS cause""",
        "IF(count IS NULL, 'inserts_duplicates', 'blocks_update') AS effect",
    )


def list_fact_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the merge's pending inserts and updates for incremental consumers, excluding no-ops."""
    warehouse = Warehouse(spark, source)
    existing_df = warehouse.read(FACTS)
    keyed_df = keyed_facts(
        warehouse.read(LANDING), warehouse.dimension, warehouse.calendar
    )
    incoming_df = materialize(keyed_df, "keyed-facts")
    new_df = lookup(
        incoming_df, existing_df.select("row_id").distinct(), "row_id", how="left_anti"
    )
    inserts_df = new_df.selectExpr(
        "row_id", "'insert' AS change_type", "revenue AS new_revenue"
    )

    duplicate_keys_df = incoming_df.groupBy("row_id").count().filter("count > 1")
    unique_df = lookup(
        incoming_df, duplicate_keys_df, "row_id", how="left_anti"
    ).selectExpr("row_id", "struct(*) AS newer")
    changed_columns_sql = ", ".join(
        f"IF({column} <=> newer.{column}, NULL, '{column}')"
        for column in FACT_COLUMNS
        if column not in ("row_id", *DERIVED_MEASURES)
    )
    updates_df = lookup(existing_df, unique_df, "row_id", how="inner").selectExpr(
        "row_id",
        "'update' AS change_type",
        f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
        "revenue AS old_revenue",
        "newer.revenue AS new_revenue",
    )
    return updates_df.filter("changed_columns != ''").unionByName(
        inserts_df, allowMissingColumns=True
    )


def reconcile_landing_to_fact(spark: SparkSession, source: str) -> DataFrame:
    """Count row_ids that are unmatched, duplicated, different or equal, with sales totals.

    Both sides are unioned and aggregated to one row per row_id, which avoids a join.
    """
    warehouse = Warehouse(spark, source)
    measures = ("quantity", "sales", "discount", "profit")
    compared_columns = ("order_date_key", "ship_date_key", *measures)
    landing_df = (
        type_lines(warehouse.read(LANDING))
        .filter("well_formed")
        .selectExpr(
            "row_id",
            f"{date_key('order_date')} AS order_date_key",
            f"{date_key('ship_date')} AS ship_date_key",
            *measures,
            "true AS is_landed",
        )
    )
    facts_df = warehouse.read(FACTS).selectExpr(
        "row_id", *compared_columns, "false AS is_landed"
    )
    # Two rows differ in a column if exactly one value is null or the min and max are not equal.
    mismatch_expr = " OR ".join(
        f"count({column}) = 1 OR min({column}) != max({column})"
        for column in compared_columns
    )
    return (
        landing_df.unionByName(facts_df)
        .filter("row_id IS NOT NULL")
        .groupBy("row_id")
        .agg(
            F.expr(f"""CASE
                WHEN count_if(NOT is_landed) = 0 THEN 'landing_only'
                WHEN count_if(is_landed) = 0 THEN 'fact_only'
                WHEN count(*) > 2 THEN 'repeated'
                WHEN {mismatch_expr} THEN 'different'
                ELSE 'equal'
            END AS status"""),
            F.expr("count_if(is_landed) AS landing_rows"),
            F.expr("count_if(NOT is_landed) AS fact_rows"),
            F.expr("sum(IF(is_landed, sales, NULL)) AS landing_total"),
            F.expr("sum(IF(is_landed, NULL, sales)) AS fact_total"),
        )
        .groupBy("status")
        .agg(
            F.expr("count(*) AS row_ids"),
            F.expr("sum(landing_rows) AS landing_rows"),
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("coalesce(sum(landing_total), 0) AS landing_total"),
            F.expr("coalesce(sum(fact_total), 0) AS fact_total"),
        )
    )
