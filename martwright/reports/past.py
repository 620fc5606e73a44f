"""Point-in-time and change history reports over the dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.dates import date_literal, valid_on
from martwright.model import (
    CATEGORY,
    CUSTOMER,
    DIMENSIONS_WITH_IDENTIFIER,
    PRODUCT,
    SEGMENT,
    SUBCATEGORY,
)
from martwright.operators.joins import join_dimension_attributes, lookup
from martwright.operators.layouts import union_dimensions, union_parent_versions
from martwright.operators.spans import resolve_overlapping_spans
from martwright.operators.version_order import add_preceding_max
from martwright.sources.warehouse import Warehouse


def list_version_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compare each city, product and customer version with the previous version.

    ``kind`` is 'renamed', 'moved' or 'both' for an attribute change, 'cascade' if only the parent's
    surrogate key changed, and 'repeat' if nothing changed.
    """
    warehouse = Warehouse(spark, source)
    versions = lookup(
        union_dimensions(DIMENSIONS_WITH_IDENTIFIER, warehouse.versions).filter(
            "business_key IS NOT NULL"
        ),
        union_parent_versions(DIMENSIONS_WITH_IDENTIFIER, warehouse.versions),
        "parent_key",
        "dimension",
    )
    version_expr = (
        "struct(eff_start_date, surrogate_key, member_name, parent_key, parent_name)"
    )
    same_name = "old.member_name <=> member_name"
    same_parent = "old.parent_name <=> parent_name"
    return (
        add_preceding_max(versions, ["business_key", "dimension"], version_expr, "old")
        .filter("old IS NOT NULL")
        .selectExpr(
            "dimension",
            "surrogate_key AS new_key",
            "old.surrogate_key AS old_key",
            "business_key",
            "eff_start_date AS changed_on",
            "old.member_name AS old_name",
            "member_name AS new_name",
            "old.parent_name AS old_parent",
            "parent_name AS new_parent",
            f"""CASE
                WHEN NOT {same_name} THEN IF({same_parent}, 'renamed', 'both')
                WHEN NOT {same_parent} THEN 'moved'
                WHEN old.parent_key != parent_key THEN 'cascade'
                ELSE 'repeat'
            END AS kind""",
        )
    )


def snapshot_products_as_of(
    spark: SparkSession, source: str, day: date = defaults.SNAPSHOT_DAY
) -> DataFrame:
    """Return the product catalogue as of ``day``.

    The category comes from the subcategory version valid on that day, even if the product still
    referenced an older version. Where versions overlap, the highest surrogate key is used.
    """
    warehouse = Warehouse(spark, source)
    products = (
        warehouse.dimension(PRODUCT)
        .filter(f"product_id IS NOT NULL AND {valid_on(day)}")
        .groupBy("product_id")
        .agg(
            F.expr(
                "max(struct(product_key, product_name, subcategory_key)) AS version"
            ),
            F.expr("count(*) AS valid_rows"),
        )
        .select("product_id", "version.*", "valid_rows")
    )
    subcategories = warehouse.dimension(SUBCATEGORY)
    key_lookup = subcategories.selectExpr(
        "subcategory_key",
        "subcategory_name",
        f"IF({valid_on(day)}, category_key, NULL) AS own",
    )
    name_lookup = (
        subcategories.filter(valid_on(day))
        .groupBy("subcategory_name")
        .agg(F.expr("max_by(category_key, subcategory_key) AS by_name"))
    )
    enriched = lookup(
        lookup(products, key_lookup, "subcategory_key"), name_lookup, "subcategory_name"
    )
    enriched = enriched.selectExpr("*", "coalesce(own, by_name) AS category_key")
    return join_dimension_attributes(enriched, warehouse.dimension, [CATEGORY]).select(
        "product_id",
        "product_key",
        "product_name",
        "subcategory_name",
        "category_name",
        "valid_rows",
    )


def count_customers_at_month_ends(spark: SparkSession, source: str) -> DataFrame:
    """Count each segment's total and newly joined customers at every calendar month end.

    Month ends are indexed from 0, the last one before the calendar starts. Customers with the same
    span of month ends are aggregated first, so only the counts are exploded into months.
    """
    warehouse = Warehouse(spark, source)
    base_month = (
        f"add_months(trunc({date_literal(warehouse.calendar.first)}, 'MM'), -1)"
    )

    def month_index_expr(day: str) -> str:
        return f"((year({day}) - year({base_month})) * 12 + month({day}) - month({base_month}))"

    end_index_exclusive = month_index_expr(
        f"{date_literal(warehouse.calendar.last)} + 1"
    )
    spans = join_dimension_attributes(
        warehouse.dimension(CUSTOMER), warehouse.dimension, [SEGMENT]
    ).selectExpr(
        "customer_id AS business_key",
        f"greatest({month_index_expr('eff_start_date')}, 0) AS span_start",
        f"least({month_index_expr('eff_end_date')}, {end_index_exclusive}) AS span_end",
        "struct(customer_key, segment_name) AS holder",
    )
    # Once overlaps are resolved, a customer has at most one span per month end.
    customer_window = "OVER (PARTITION BY business_key ORDER BY span_start)"
    is_continuation = f"""lag(span_end) {customer_window} <=> span_start
        AND lag(holder.segment_name) {customer_window} <=> holder.segment_name"""
    return (
        resolve_overlapping_spans(spans)
        .selectExpr(
            "holder.segment_name",
            "span_start",
            "span_end",
            f"{is_continuation} AS stays",
        )
        .groupBy("segment_name", "span_start", "span_end", "stays")
        .count()
        .selectExpr("*", "explode(sequence(span_start, span_end - 1)) AS month_no")
        .filter("month_no > 0")
        .selectExpr("*", f"last_day(add_months({base_month}, month_no)) AS month_end")
        .groupBy("month_end", "segment_name")
        .agg(
            F.expr("sum(count) AS customers"),
            F.expr(
                "sum(IF(month_no = span_start AND NOT stays, count, 0)) AS arrivals"
            ),
        )
    )
