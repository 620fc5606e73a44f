"""Denormalize facts and hierarchies into wide tables for tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession

from martwright.model import (
    CITY,
    ATTRIBUTE_JOIN_ORDER,
    DIMENSIONS,
    EXPORT_COLUMNS,
    FACT_LOOKUPS,
    FACTS,
)
from martwright.operators.joins import join_dimension_attributes, lookup
from martwright.sources.csv_files import write_export
from martwright.sources.folders import new_work_path
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse

CURRENT_GEOGRAPHY = "current_geography"


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Join each fact to the attributes of every dimension level.

    The large dimensions are joined first, while the rows that may have to be shuffled are narrow.
    """
    ancestor_levels = [
        level for level in reversed(DIMENSIONS) if level not in FACT_LOOKUPS
    ]
    join_order = [*ATTRIBUTE_JOIN_ORDER, *ancestor_levels]
    return join_dimension_attributes(
        warehouse.read(FACTS), warehouse.dimension, join_order
    )


def export_flat_sales(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write the facts to a new folder as CSV in the export schema, and return those rows."""
    warehouse = Warehouse(spark, source)
    sales_df = denormalize_facts(warehouse)
    for column in ("order_date", "ship_date"):
        date_expr = f"format_string('%02d/%02d/%04d', month, day, year) AS {column}"
        sales_df = warehouse.calendar.attach(
            sales_df, f"{column}_key", date_expr, how="left"
        )
    column_mapping = {
        warehouse_column: export_column
        for dimension in DIMENSIONS
        for warehouse_column, export_column in dimension.attributes.items()
    }
    export_df = materialize(
        sales_df.withColumnsRenamed(column_mapping).select(*EXPORT_COLUMNS),
        "flat-sales",
    )
    write_export(export_df, folder or new_work_path(spark, "export"))
    return export_df


def flatten_current_geography(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish one row per current city with the state, region and country it references.

    ``path_is_current`` is false if any of those ancestors is closed or missing.
    """
    warehouse = Warehouse(spark, source).branch(target)
    cities_df = warehouse.dimension(CITY).filter("is_current")
    ancestor_levels = list(reversed(CITY.parent.levels))
    for level in ancestor_levels:
        parent_key_columns = [level.parent.key] if level.parent else []
        parents_df = warehouse.dimension(level).selectExpr(
            level.key,
            level.label,
            *parent_key_columns,
            f"is_current AS {level.name}_is_current",
        )
        cities_df = lookup(cities_df, parents_df, level.key)
    all_current_expr = " AND ".join(
        f"{level.name}_is_current" for level in ancestor_levels
    )
    geography_df = cities_df.selectExpr(
        "city_key",
        "postal_code",
        "city_name",
        *(level.label for level in ancestor_levels),
        f"coalesce({all_current_expr}, false) AS path_is_current",
    )
    return warehouse.replace("flatten geography", CURRENT_GEOGRAPHY, geography_df)
