"""Entry points that load one dimension, or one hierarchy, from the landing table.

Each reads the warehouse at ``source``, writes to ``target`` and returns the result. ``target`` may
be ``source`` itself; by default it is a new work folder, which leaves the source untouched.
The ``options`` of the named jobs are ``target``, ``load_date``, ``label`` and ``spare_orphans``.
"""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults, model
from martwright.model import VALIDITY_COLUMNS, Dimension
from martwright.operators.joins import lookup
from martwright.operators.layouts import union_dimensions, union_parent_versions
from martwright.plans.batches import Batches
from martwright.plans.dimensions import load_dimensions
from martwright.sources.warehouse import Warehouse


def load_one_dimension(
    dimension: Dimension,
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
    null_safe: bool = False,
    spare_orphans: bool = False,
) -> DataFrame:
    """Load a dimension against its existing parent table, and return all its rows."""
    warehouse = Warehouse(spark, source).branch(target)
    batch = Batches.landed(warehouse, load_date, label)
    load_dimensions(warehouse, batch, [dimension], null_safe, spare_orphans)
    return warehouse.dimension(dimension).select(*dimension.types)


def load_hierarchy(
    leaf: Dimension,
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
    spare_orphans: bool = False,
) -> DataFrame:
    """Load all levels down to ``leaf``, propagating new parent keys to their children."""
    warehouse = Warehouse(spark, source).branch(target)
    batch = Batches.landed(warehouse, load_date, label)
    load_dimensions(warehouse, batch, leaf.levels, spare_orphans=spare_orphans)
    return read_hierarchy_versions(warehouse, leaf)


def read_hierarchy_versions(warehouse: Warehouse, leaf: Dimension) -> DataFrame:
    """Return all versions of all levels, each with its parent version's name and start date."""
    parents = union_parent_versions(leaf.levels[1:], warehouse.versions)
    versions = union_dimensions(leaf.levels, warehouse.versions)
    return lookup(versions, parents, "dimension", "parent_key").select(
        "dimension",
        "surrogate_key",
        "business_key",
        "member_name",
        "parent_key",
        "parent_name",
        "parent_since",
        *VALIDITY_COLUMNS,
    )


def load_country_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Insert new country names from the export."""
    return load_one_dimension(model.COUNTRY, spark, source, **options)


def load_region_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Load regions, tracking country changes as SCD Type 2."""
    return load_one_dimension(model.REGION, spark, source, **options)


def load_state_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Load states, tracking region changes as SCD Type 2."""
    return load_one_dimension(model.STATE, spark, source, **options)


def load_city_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Load cities by postal code, tracking name and state changes as SCD Type 2."""
    return load_one_dimension(model.CITY, spark, source, **options)


def load_category_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Insert new category names from the export."""
    return load_one_dimension(model.CATEGORY, spark, source, **options)


def load_subcategory_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Load subcategories, tracking category changes as SCD Type 2."""
    return load_one_dimension(model.SUBCATEGORY, spark, source, **options)


def load_product_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Load products, tracking name and subcategory changes as SCD Type 2."""
    return load_one_dimension(model.PRODUCT, spark, source, **options)


def load_product_dim_null_safe(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Load products with null-safe comparison, so null names do not create duplicate versions."""
    return load_one_dimension(model.PRODUCT, spark, source, null_safe=True, **options)


def load_segment_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Insert new segment names from the export."""
    return load_one_dimension(model.SEGMENT, spark, source, **options)


def load_customer_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Load customers, tracking name and segment changes as SCD Type 2."""
    return load_one_dimension(model.CUSTOMER, spark, source, **options)


def load_ship_mode_dim(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Insert new ship modes from the export."""
    return load_one_dimension(model.SHIP_MODE, spark, source, **options)


def load_geography_hierarchy(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Load country, region, state and city, cascading parent changes to lower levels."""
    return load_hierarchy(model.CITY, spark, source, **options)


def load_product_hierarchy(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Load category, subcategory and product, cascading subcategory changes to products."""
    return load_hierarchy(model.PRODUCT, spark, source, **options)
