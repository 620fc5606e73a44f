"""Sales reports over the fact table.

Foreign keys join to the dimension rows they reference, current or expired. An orphaned key yields
a null name, which forms its own group. Where a report allows it, facts are pre-aggregated by key
before any join, so a skewed customer or product key contributes only a few rows to the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import (
    CITY,
    CUSTOMER,
    FACTS,
    PRODUCT,
    SEGMENT,
    SHIP_MODE,
    SUBCATEGORY,
)
from martwright.operators.joins import join_dimension_attributes, lookup
from martwright.sources.warehouse import Warehouse


def monthly_category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales per category, with year-to-date and same-month prior-year revenue."""
    warehouse = Warehouse(spark, source)
    measures = ("line_count", "quantity", "revenue", "discount_amount", "profit")
    sales_by_product = (
        _read_facts_with_order_date(warehouse, "year", "month")
        .selectExpr("*", "1L AS line_count")
        .groupBy("product_key", "year", "month")
        .agg(*_sum_exprs(*measures))
    )
    prior_year_window = """PARTITION BY category_name, month ORDER BY year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return (
        join_dimension_attributes(
            sales_by_product, warehouse.dimension, reversed(PRODUCT.levels)
        )
        .groupBy("category_name", "year", "month")
        .agg(*_sum_exprs(*measures))
        .selectExpr(
            "*",
            "sum(revenue) OVER (PARTITION BY category_name, year ORDER BY month) AS revenue_ytd",
            f"sum(revenue) OVER ({prior_year_window}) AS revenue_year_before",
        )
    )


def roll_up_sales_by_geography(spark: SparkSession, source: str) -> DataFrame:
    """Roll up lines, orders, revenue and profit from city (level 4) to grand total (level 0)."""
    warehouse = Warehouse(spark, source)
    level_columns = [level.label for level in CITY.levels]
    return (
        join_dimension_attributes(
            warehouse.read(FACTS), warehouse.dimension, reversed(CITY.levels)
        )
        .rollup(*level_columns)
        .agg(
            F.expr(f"{len(level_columns)} - bit_count(grouping_id()) AS level"),
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            *_sum_exprs("revenue", "profit"),
        )
        .select(
            "level", *level_columns, "line_count", "order_count", "revenue", "profit"
        )
    )


def segment_revenue_then_and_now(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly revenue by the customer's segment at the time of sale and current segment."""
    warehouse = Warehouse(spark, source)
    sales_by_version = (
        _read_facts_with_order_date(warehouse, "year")
        .groupBy("customer_key", "year")
        .agg(F.expr("count(*) AS line_count"), *_sum_exprs("revenue"))
    )
    sales = join_dimension_attributes(
        sales_by_version, warehouse.dimension, [CUSTOMER, SEGMENT]
    ).selectExpr(
        "year", "customer_id", "segment_name AS segment_then", "line_count", "revenue"
    )
    current_segments = (
        warehouse.dimension(CUSTOMER)
        .filter("is_current")
        .groupBy("customer_id")
        .agg(F.expr("max_by(segment_key, customer_key) AS segment_key"))
    )
    return (
        join_dimension_attributes(
            lookup(sales, current_segments, "customer_id"),
            warehouse.dimension,
            [SEGMENT],
        )
        .groupBy("year", "segment_then", F.expr("segment_name AS segment_now"))
        .agg(
            *_sum_exprs("line_count"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            *_sum_exprs("revenue"),
        )
    )


def top_products_by_subcategory(
    spark: SparkSession, source: str, top: int = 10
) -> DataFrame:
    """Return the top products by units sold per year and subcategory, across product versions."""
    warehouse = Warehouse(spark, source)
    sales_by_version = (
        _read_facts_with_order_date(warehouse, "year")
        .groupBy("product_key", "year")
        .agg(*_sum_exprs("quantity", "revenue"))
    )
    rank_window = "PARTITION BY year, subcategory_name ORDER BY units DESC, product_id"
    # Spark pushes the rank limit down to each task, ahead of the window's shuffle.
    return (
        join_dimension_attributes(
            sales_by_version, warehouse.dimension, [PRODUCT, SUBCATEGORY]
        )
        .filter("product_id IS NOT NULL")
        .groupBy("year", "subcategory_name", "product_id")
        .agg(
            F.expr("coalesce(sum(quantity), 0) AS units"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
        )
        .selectExpr(
            "year",
            "subcategory_name",
            f"row_number() OVER ({rank_window}) AS position",
            "product_id",
            "units",
            "revenue",
        )
        .filter(f"position <= {top:d}")
    )


def shipping_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize days from order to shipment per ship mode and quarter.

    The calendar bounds the possible lead times, so exact percentiles are computed from a histogram.
    """
    warehouse = Warehouse(spark, source)
    shipments = warehouse.calendar.attach(
        _read_facts_with_order_date(
            warehouse, "year", "quarter", "full_date AS order_day"
        ),
        "ship_date_key",
        "full_date AS ship_day",
        "is_weekend",
    )
    group_keys = ("ship_mode", "year", "quarter")
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    return (
        join_dimension_attributes(shipments, warehouse.dimension, [SHIP_MODE])
        .groupBy(*group_keys, F.expr("datediff(ship_day, order_day) AS days"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(is_weekend) AS shipped_on_weekend"),
        )
        .selectExpr(
            "*",
            f"sum(lines) OVER ({partition_clause} ORDER BY days) AS reached",
            f"sum(lines) OVER ({partition_clause}) AS all_lines",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(days * lines) / sum(lines) AS mean_days"),
            F.expr("min(IF(reached * 2 >= all_lines, days, NULL)) AS median_days"),
            F.expr("min(IF(reached * 100 >= all_lines * 95, days, NULL)) AS p95_days"),
            F.expr("sum(IF(days < 0, lines, 0)) AS shipped_early"),
            *_sum_exprs("shipped_on_weekend"),
        )
    )


def weekly_sales_by_day_type(spark: SparkSession, source: str) -> DataFrame:
    """Return weekday and weekend sales for every calendar week, including periods with no sales."""
    warehouse = Warehouse(spark, source)
    week_start = "date_sub(full_date, weekday(full_date)) AS week_start"
    periods = (
        warehouse.calendar.days(spark)
        .groupBy(F.expr(week_start), "is_weekend")
        .agg(F.expr("min(week) AS week"), F.expr("int(count(*)) AS days"))
    )
    sales = (
        _read_facts_with_order_date(warehouse, week_start, "is_weekend")
        .groupBy("week_start", "is_weekend")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            *_sum_exprs("revenue", "discount_amount"),
        )
    )
    return periods.join(sales, ["week_start", "is_weekend"], "left").selectExpr(
        *periods.columns,
        *_coalesce_zero_exprs(
            "line_count", "order_count", "revenue", "discount_amount"
        ),
    )


def customer_lifetime_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each customer's orders across all their versions, using their latest name."""
    warehouse = Warehouse(spark, source)
    versions = warehouse.dimension(CUSTOMER).filter("customer_id IS NOT NULL")
    customers = versions.groupBy("customer_id").agg(
        F.expr(
            "max_by(customer_name, struct(is_current, customer_key)) AS customer_name"
        ),
        F.expr("count(*) AS versions"),
    )
    purchases = (
        lookup(warehouse.read(FACTS), versions, "customer_key", how="inner")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("min(order_date_key) AS first_order_key"),
            F.expr("max(order_date_key) AS last_order_key"),
            *_sum_exprs("revenue", "profit"),
        )
    )
    return customers.join(purchases, "customer_id", "left").selectExpr(
        *customers.columns,
        *_coalesce_zero_exprs("line_count", "order_count"),
        "first_order_key",
        "last_order_key",
        "revenue",
        "profit",
    )


def _read_facts_with_order_date(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Read facts whose order date is in the calendar and add the given date attributes."""
    return warehouse.calendar.attach(
        warehouse.read(FACTS), "order_date_key", *attributes
    )


def _sum_exprs(*columns: str) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def _coalesce_zero_exprs(*columns: str) -> list[str]:
    return [f"coalesce({column}, 0) AS {column}" for column in columns]
