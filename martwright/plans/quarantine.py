"""Quarantine and retry the lines that the fact key lookup would drop."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults
from martwright.model import LANDING, QUARANTINE
from martwright.operators.fact_keys import UNMATCHED_REASONS, count_matches, keyed_facts
from martwright.plans.batches import Batches
from martwright.plans.dimensions import load_dimensions
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

RECOVERED_FACTS = "recovered_facts"


def quarantine_rejected_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the landed lines that would not produce a fact.

    Each line has the first applicable reject reason and its raw columns unchanged, so the table
    can be loaded like any export.
    """
    warehouse = Warehouse(spark, source).branch(target)
    return warehouse.replace(
        "quarantine",
        QUARANTINE,
        _find_rejected_lines(warehouse, warehouse.read(LANDING)),
    )


def retry_rejected_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Load the dimensions, then retry the lines rejected only for a missing dimension row.

    Lines that now match are written to ``recovered_facts`` with their keys resolved, and all other
    rejects stay in quarantine. Returns the retried lines with their match counts.
    """
    warehouse = Warehouse(spark, source).branch(target)
    # This DataFrame is pinned to the current dimension snapshots, unaffected by the load below.
    rejected_lines = _find_rejected_lines(warehouse, warehouse.read(LANDING))
    quarantined, _ = run_concurrently(
        spark,
        [
            partial(warehouse.replace, "quarantine", QUARANTINE, rejected_lines),
            partial(
                load_dimensions, warehouse, Batches.landed(warehouse, load_date, label)
            ),
        ],
    )
    lines = quarantined.drop("reason")
    output_tables = {
        RECOVERED_FACTS: keyed_facts(lines, warehouse.dimension, warehouse.calendar),
        QUARANTINE: _find_rejected_lines(warehouse, lines),
    }
    warehouse.replace_all("retry quarantine", output_tables)
    retried = quarantined.filter(f"reason IN {UNMATCHED_REASONS}").drop("reason")
    return count_matches(retried, warehouse.dimension, warehouse.calendar).selectExpr(
        "row_id",
        "customer_id",
        "product_id",
        "postal_code",
        "city",
        "ship_mode",
        "matches",
        "matches > 0 AS recovered",
    )


def _find_rejected_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    match_counts = count_matches(lines, warehouse.dimension, warehouse.calendar)
    return match_counts.filter("reason IS NOT NULL").select("reason", "landed.*")
