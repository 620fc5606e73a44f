"""Enforce the fact table's primary key and foreign key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import FACT_COLUMNS, FACT_LOOKUPS, FACTS
from martwright.operators.joins import lookup
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Metric, Warehouse

REMOVED_FACTS = "removed_facts"


def enforce_fact_constraints(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate facts, keeping those with a unique, non-null row_id and six valid foreign keys.

    Returns each distinct stored row with its ``copies`` and the first ``verdict`` that applies:
    'null_id', 'orphan', 'conflict' (same row_id as another non-orphan row) or 'kept'. Removed rows
    are appended to ``removed_facts`` with their reason and number of copies.
    """
    warehouse = Warehouse(spark, source).branch(target)
    distinct_facts = materialize(
        _deduplicate_and_flag_orphans(warehouse), "distinct-facts"
    )
    conflicts = (
        distinct_facts.filter("NOT is_orphan")
        .groupBy("row_id")
        .count()
        .filter("count > 1")
    )
    verdict_expr = """CASE
        WHEN row_id IS NULL THEN 'null_id'
        WHEN is_orphan THEN 'orphan'
        WHEN count IS NOT NULL THEN 'conflict'
        ELSE 'kept'
    END AS verdict"""
    classified = warehouse.write(
        FACTS,
        lookup(distinct_facts, conflicts, "row_id").selectExpr(
            *FACT_COLUMNS, "copies", verdict_expr
        ),
        {Metric(FACTS, None, "kept"): "verdict = 'kept'"},
        partition_by="verdict",
    )
    removal_candidates = classified.read().selectExpr(
        *FACT_COLUMNS,
        "copies - int(verdict = 'kept') AS copies",
        "IF(verdict = 'kept', 'surplus_copy', verdict) AS reason",
    )
    removed = warehouse.write(REMOVED_FACTS, removal_candidates.filter("copies > 0"))
    reason_counts = removed.read().groupBy("reason").sum("copies").collect()
    warehouse.commit(
        "enforce constraints",
        {
            FACTS: classified.partition("kept"),
            REMOVED_FACTS: [*warehouse.paths(REMOVED_FACTS), removed.path],
        },
        classified.counts
        | {Metric(FACTS, None, reason): count for reason, count in reason_counts},
    )
    return classified.read()


def _deduplicate_and_flag_orphans(warehouse: Warehouse) -> DataFrame:
    date_keys = warehouse.calendar.days(warehouse.spark).selectExpr("bigint(date_key)")
    valid_keys = {
        level.key: warehouse.dimension(level).select(level.key)
        for level in FACT_LOOKUPS
    }
    valid_keys |= {"order_date_key": date_keys, "ship_date_key": date_keys}
    facts = (
        warehouse.read(FACTS).groupBy(*FACT_COLUMNS).agg(F.expr("count(*) AS copies"))
    )
    for key, values in valid_keys.items():
        facts = lookup(
            facts, values.toDF(key).selectExpr(key, f"true AS found_{key}"), key
        )
    is_orphan = " OR ".join(f"found_{key} IS NULL" for key in valid_keys)
    return facts.selectExpr(*FACT_COLUMNS, "copies", f"{is_orphan} AS is_orphan")
