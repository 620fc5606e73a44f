"""Run the end-to-end load: all ten dimensions, parents before children, and then the facts.

Each step commits independently and is skipped once complete, so the same call can safely be
retried after any failure.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults
from martwright.model import (
    BACKLOG,
    CITY,
    CUSTOMER,
    DERIVED_MEASURES,
    ATTRIBUTE_JOIN_ORDER,
    DIMENSIONS,
    EXPORT_COLUMNS,
    FACTS,
    LANDING,
    MEASURE_TYPES,
    PRODUCT,
)
from martwright.operators.joins import join_dimension_attributes
from martwright.plans.batches import Batches, batch_date, get_loaded_batch_ids
from martwright.plans.dimensions import load_dimensions
from martwright.plans.extract import read_drops, unpack_archive
from martwright.plans.facts import load_facts
from martwright.plans.install import create_warehouse
from martwright.reports.flat import denormalize_facts
from martwright.sources.drops import list_drops
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_FACT_ID_COLUMNS = ("row_id", "order_id", "order_date_key", "ship_date_key")


def load_batches(
    warehouse: Warehouse,
    batches: Batches,
    null_safe: bool = False,
    strict: bool = False,
    guarded: bool = False,
) -> None:
    """Load one or more nightly batches, with the same result as loading each on its own date."""
    load_dimensions(warehouse, batches, null_safe=null_safe, spare_orphans=True)
    load_facts(warehouse, batches, strict, guarded)


def load_export(
    warehouse: Warehouse, lines: DataFrame, load_date: date, label: str = ""
) -> bool:
    """Land and load one export. Returns False, and changes nothing, if it was already loaded."""
    batch = Batches.single(lines, load_date, label)
    tables = (*(dimension.table for dimension in DIMENSIONS), FACTS)
    if not any(batch.pending(warehouse, table).dates for table in tables):
        return False
    warehouse.replace("land", LANDING, lines.select(*EXPORT_COLUMNS))
    load_batches(warehouse, Batches.landed(warehouse, load_date, label))
    return True


def load_drops(warehouse: Warehouse, folder: str, nights_per_pass: int = 1) -> None:
    """Land and load the valid, unprocessed file drops under a folder, oldest first.

    The latest loaded drop is re-read in case it has been corrected. Earlier ones are skipped.
    By default each drop is committed before the next is processed. A larger ``nights_per_pass``
    produces the same tables faster, because each table is rewritten once per pass.
    """
    dates_to_skip = sorted(
        set(map(batch_date, get_loaded_batch_ids(warehouse, FACTS)))
    )[:-1]
    drops = list_drops(warehouse.spark, folder)
    pending_drops = {
        day: path for day, path in drops.items() if day not in dates_to_skip
    }
    if len(pending_drops) < len(drops):
        logger.warning(
            "skipped: %d drops were loaded before", len(drops) - len(pending_drops)
        )
    extract = read_drops(warehouse, pending_drops)
    for chunk in extract.good.pending(warehouse, FACTS).passes(nights_per_pass):
        for load_date in chunk.dates:
            extract.land(load_date)
        load_batches(warehouse, chunk)


def read_facts_with_versions(
    warehouse: Warehouse, date_suffixes: tuple[str, ...] = ("since",)
) -> DataFrame:
    """Return all facts with each dimension version's business key, name and since/until dates."""
    enriched = join_dimension_attributes(
        warehouse.read(FACTS), warehouse.dimension, ATTRIBUTE_JOIN_ORDER
    )
    version_columns = (
        column
        for dim in (CUSTOMER, PRODUCT, CITY)
        for column in (
            dim.identifier,
            dim.label,
            *(f"{dim.name}_{suffix}" for suffix in date_suffixes),
        )
    )
    return enriched.selectExpr(
        *_FACT_ID_COLUMNS, *version_columns, "ship_mode", *MEASURE_TYPES
    )


def run_nightly_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Load the landed export into the existing warehouse, and return all facts."""
    warehouse = Warehouse(spark, source).branch(target)
    load_batches(warehouse, Batches.landed(warehouse, load_date, label))
    return read_facts_with_versions(warehouse)


def load_same_day_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.BACKLOG_LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Load the landed export and then the backlog as a second export with the same load date.

    A dimension version inserted by the first and expired by the second is retained with an empty
    validity range and keeps its facts. Returns the final facts with their versions' validity dates.
    """
    source_warehouse = Warehouse(spark, source)
    root = source_warehouse.branch(target).root
    for export in (source_warehouse.read(LANDING), source_warehouse.read(BACKLOG)):
        load_export(Warehouse(spark, root), export, load_date, label)
    return read_facts_with_versions(Warehouse(spark, root), ("since", "until")).drop(
        *DERIVED_MEASURES
    )


def first_warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Build a new warehouse from the landed export, and return its denormalized facts."""
    warehouse = create_warehouse(spark, target)
    load_batches(warehouse, Batches.landed(Warehouse(spark, source), load_date, label))
    return denormalize_facts(warehouse).selectExpr(
        *_FACT_ID_COLUMNS,
        "customer_id",
        "customer_name",
        "segment_name",
        "product_id",
        "product_name",
        "subcategory_name",
        "category_name",
        "postal_code",
        "city_name",
        "state_name",
        "region_name",
        "country_name",
        "ship_mode",
        *MEASURE_TYPES,
    )


def load_files_to_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    nights_per_pass: int = 1,
) -> DataFrame:
    """Backfill a new warehouse from the archived CSV drops in date order, and return its facts."""
    warehouse = create_warehouse(spark, target)
    load_drops(warehouse, unpack_archive(Warehouse(spark, source)), nights_per_pass)
    return read_facts_with_versions(warehouse).drop(*DERIVED_MEASURES)
