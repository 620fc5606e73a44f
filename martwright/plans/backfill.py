"""Backfill the warehouse from a backlog of nightly exports.

The versioning and merge operators process multiple batches at once, so a backfill needs one pass
over each table rather than one per batch, and still produces every intermediate version.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.model import CITY, CUSTOMER, DERIVED_MEASURES, SEGMENT, VALIDITY_COLUMNS
from martwright.operators.joins import join_dimension_attributes
from martwright.plans.batches import Batches
from martwright.plans.dimension_jobs import read_hierarchy_versions
from martwright.plans.dimensions import load_dimensions
from martwright.plans.nightly import read_facts_with_versions, load_batches
from martwright.sources.warehouse import Warehouse


def catch_up_nightly_batches(
    spark: SparkSession, source: str, target: str | None = None, label: str = ""
) -> DataFrame:
    """Load every pending batch into dimensions and facts, and return the final facts."""
    warehouse = Warehouse(spark, source).branch(target)
    load_batches(warehouse, Batches.waiting(warehouse, label))
    return read_facts_with_versions(warehouse).drop(*DERIVED_MEASURES)


def replay_customer_history(
    spark: SparkSession, source: str, target: str | None = None, label: str = ""
) -> DataFrame:
    """Backfill segments and customers, and return all customer versions with their segment."""
    warehouse = Warehouse(spark, source).branch(target)
    load_dimensions(warehouse, Batches.waiting(warehouse, label), CUSTOMER.levels)
    customers = join_dimension_attributes(
        warehouse.dimension(CUSTOMER), warehouse.dimension, [SEGMENT]
    )
    return customers.select(
        CUSTOMER.key, *CUSTOMER.attributes, SEGMENT.label, *VALIDITY_COLUMNS
    )


def replay_geography_history(
    spark: SparkSession, source: str, target: str | None = None, label: str = ""
) -> DataFrame:
    """Backfill country to city. Parent changes reach a child in the next batch that contains it."""
    warehouse = Warehouse(spark, source).branch(target)
    load_dimensions(warehouse, Batches.waiting(warehouse, label), CITY.levels)
    return read_hierarchy_versions(warehouse, CITY)
