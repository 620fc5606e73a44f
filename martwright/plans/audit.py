"""Audit how a nightly load handles each dimension member and sales line."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.dates import date_literal
from martwright.model import DIMENSIONS, FACTS, LANDING
from martwright.operators.fact_keys import (
    DATE_REJECT_REASONS,
    UNMATCHED_REASONS,
    count_matches,
)
from martwright.operators.layouts import union_dimensions
from martwright.plans.batches import Batches
from martwright.plans.dimensions import load_dimensions
from martwright.sources.warehouse import Warehouse

DIMENSION_AUDIT = "audit_dimensions"
FACT_AUDIT = "audit_facts"

# Maps run log measures to audit column names.
_AUDIT_METRIC_COLUMNS = {
    "staged": "staged_members",
    "ignored": "ignored_members",
    "closed": "closed_rows",
    "added": "added_rows",
    "total": "total_rows",
}


def audit_dimension_loads(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Load all ten dimensions, then save and return the audit row counts for each."""
    warehouse = Warehouse(spark, source).branch(target)
    load_dimensions(warehouse, Batches.landed(warehouse, load_date, label))
    tables = tuple(dimension.table for dimension in DIMENSIONS)
    logged_counts = (
        warehouse.run_log()
        .filter(f"load_date = {date_literal(load_date)} AND table_name IN {tables}")
        .groupBy(
            F.expr("regexp_replace(table_name, '^dim_', '') AS dimension"), "measure"
        )
        .agg(F.expr("max_by(rows, entry) AS rows"))
    )
    stored_counts = union_dimensions(DIMENSIONS, warehouse.versions).selectExpr(
        "dimension", "'total' AS measure", "1L AS rows"
    )
    sum_exprs = (
        F.expr(f"sum(IF(measure = '{measure}', rows, 0)) AS {column}")
        for measure, column in _AUDIT_METRIC_COLUMNS.items()
    )
    audit = (
        logged_counts.unionByName(stored_counts).groupBy("dimension").agg(*sum_exprs)
    )
    return _append_audit(warehouse, DIMENSION_AUDIT, audit, load_date)


def audit_fact_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
) -> DataFrame:
    """Save and return audit counts for a dry run of the fact load on the landing table.

    The malformed, undated, unmatched and paired counts sum to ``landed_lines``. The inserted,
    updating and blocked counts sum to ``pairings``.
    """
    warehouse = Warehouse(spark, source).branch(target)
    lines = count_matches(
        warehouse.read(LANDING), warehouse.dimension, warehouse.calendar
    )
    line_conditions = {
        "landed_lines": "matches IS NOT NULL",
        "malformed_lines": "reason = 'malformed'",
        "undated_lines": f"reason IN {DATE_REJECT_REASONS}",
        "unmatched_lines": f"reason IN {UNMATCHED_REASONS}",
        "paired_lines": "matches > 0",
    }
    counts_by_row_id = (
        lines.select("row_id", "reason", "matches")
        .unionByName(warehouse.read(FACTS).select("row_id"), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in line_conditions.items()
            ),
            F.expr("sum(matches) AS pairings"),
            F.expr("count_if(matches IS NULL) AS stored_rows"),
        )
    )
    is_stored = "(row_id IS NOT NULL AND stored_rows > 0)"
    metric_exprs = {
        **{name: name for name in (*line_conditions, "pairings")},
        "inserted": f"IF({is_stored}, 0, pairings)",
        "updating": f"IF({is_stored} AND pairings = 1, 1, 0)",
        "blocked": f"IF({is_stored} AND pairings > 1, pairings, 0)",
        "facts_after": f"stored_rows + IF({is_stored}, 0, coalesce(pairings, 0))",
    }
    audit = counts_by_row_id.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )
    return _append_audit(warehouse, FACT_AUDIT, audit, load_date)


def find_rerun_churn(
    spark: SparkSession, source: str, load_date: date = defaults.LOAD_DATE
) -> DataFrame:
    """Find business keys that gain redundant versions if the export is reloaded the next day.

    Both loads run in a single pass on a branch of the warehouse in the work folder.
    """
    scratch = Warehouse(spark, source).branch()
    dates = (load_date, load_date + timedelta(days=1))
    first_date, rerun_date = map(date_literal, dates)
    duplicated = scratch.read(LANDING).selectExpr(
        f"explode(array({first_date}, {rerun_date})) AS batch_date", "*"
    )
    load_dimensions(scratch, Batches.backlog(duplicated, dates))
    return (
        union_dimensions(DIMENSIONS, scratch.versions)
        .filter(f"closed_on = {rerun_date} OR added_on = {rerun_date}")
        .groupBy("dimension", "business_key")
        .agg(
            F.expr(f"count_if(closed_on = {rerun_date}) AS closed_rows"),
            F.expr(f"count_if(added_on = {rerun_date}) AS added_rows"),
        )
    )


def _append_audit(
    warehouse: Warehouse, table: str, audit: DataFrame, load_date: date
) -> DataFrame:
    dated_audit = audit.selectExpr(f"{date_literal(load_date)} AS load_date", "*")
    return warehouse.append("audit", table, dated_audit).drop("load_date")
