"""Populate the per-run staging tables, which give downstream load steps a stable input.

Each staging table records a fingerprint of its inputs, so a restarted load rebuilds it only if
they have changed. The standalone staging jobs always rebuild their tables.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults
from martwright.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_LOOKUPS,
    FACTS,
    LANDING,
    LINE_TYPES,
    MALFORMED_LINES,
    STAGED_FACTS,
    STAGED_LINES,
    Dimension,
)
from martwright.operators.fact_keys import keyed_facts, join_dimension_keys
from martwright.operators.keys import assign_keys
from martwright.operators.layouts import union_dimensions
from martwright.operators.staging import distinct_members, type_lines
from martwright.plans.batches import Batches
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse


def stage_members(
    warehouse: Warehouse,
    batches: Batches,
    dimensions: Sequence[Dimension],
    resume: bool = True,
) -> None:
    """Overwrite the dimensions' staging tables in a single job."""
    pending = [
        dimension
        for dimension in dimensions
        if not (resume and _is_staged(warehouse, dimension.staging_table, batches))
    ]
    if not pending:
        return
    counters = {}
    for dimension in pending:
        counters |= batches.counters(
            dimension.table, staged=f"dimension = '{dimension.name}'"
        )
    members = distinct_members(batches.lines, pending)
    write = partial(
        warehouse.write, "stg_members", members, counters, partition_by="dimension"
    )
    staged, fingerprint = run_concurrently(
        warehouse.spark, [write, batches.fingerprint]
    )
    tables = {
        dimension.staging_table: staged.partition(dimension.name)
        for dimension in pending
    }
    marks = {_inputs_mark(table): fingerprint for table in tables}
    warehouse.commit("stage members", tables, staged.counts, marks)


def stage_facts(warehouse: Warehouse, batches: Batches) -> None:
    """Resolve keys and overwrite the fact staging table. Failed lookups are kept with a reason."""
    dimension_paths = [
        warehouse.paths(warehouse.table_of(dimension)) for dimension in FACT_LOOKUPS
    ]
    if _is_staged(
        warehouse, STAGED_FACTS, batches, dimension_paths, warehouse.calendar
    ):
        return
    joined = join_dimension_keys(
        batches.lines, warehouse.dimension, warehouse.calendar, batches.dates[0]
    )
    counters = batches.counters(FACTS, staged="reason IS NULL")
    staged, fingerprint = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.write, STAGED_FACTS, joined, counters),
            partial(batches.fingerprint, dimension_paths, warehouse.calendar),
        ],
    )
    warehouse.commit(
        "stage facts",
        {STAGED_FACTS: [staged.path]},
        staged.counts,
        {_inputs_mark(STAGED_FACTS): fingerprint},
    )


def stage_dimension_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
) -> DataFrame:
    """Stage the trimmed, deduplicated members of all ten dimensions from the landed export."""
    warehouse = Warehouse(spark, source).branch(target)
    stage_members(
        warehouse, Batches.landed(warehouse, load_date), DIMENSIONS, resume=False
    )
    members = union_dimensions(
        DIMENSIONS, lambda dimension: warehouse.read(dimension.staging_table)
    )
    return members.drop("load_date")


def stage_sales_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
) -> DataFrame:
    """Trim, cast and stage the landed lines, deriving discount amount and revenue.

    Lines with an unparseable date or number go to ``malformed_lines`` with their raw values.
    """
    warehouse = Warehouse(spark, source).branch(target)
    batch = Batches.landed(warehouse, load_date)
    staged = warehouse.write(
        STAGED_LINES,
        type_lines(batch.lines).selectExpr(
            "load_date",
            *LINE_TYPES,
            "IF(well_formed, NULL, landed) AS landed",
            "well_formed",
        ),
        batch.counters(STAGED_LINES, staged="well_formed", malformed="NOT well_formed"),
        partition_by="well_formed",
    )
    warehouse.commit(
        "stage lines",
        {
            STAGED_LINES: staged.partition("true"),
            MALFORMED_LINES: staged.partition("false"),
        },
        staged.counts,
    )
    return staged.read().filter("well_formed").select(*LINE_TYPES)


def resolve_fact_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the landed lines as facts with date keys and current surrogate keys."""
    warehouse = Warehouse(spark, source).branch(target)
    facts = keyed_facts(
        warehouse.read(LANDING), warehouse.dimension, warehouse.calendar
    )
    staged = warehouse.replace_all(
        "key facts", {STAGED_FACTS: facts}, {_inputs_mark(STAGED_FACTS): None}
    )
    return staged[STAGED_FACTS].read()


def assign_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Assign keys to the export's customers in sort order, starting after the max existing key."""
    warehouse = Warehouse(spark, source)
    max_key = (
        warehouse.dimension(CUSTOMER).selectExpr(f"max({CUSTOMER.key})").first()[0]
    )
    members = distinct_members(warehouse.read(LANDING), [CUSTOMER]).selectExpr(
        "business_key AS customer_id",
        "member_name AS customer_name",
        "parent_name AS segment",
    )
    return assign_keys(members, CUSTOMER.key, members.columns, after=max_key or 0)


def _is_staged(
    warehouse: Warehouse, table: str, batches: Batches, *other_inputs: object
) -> bool:
    saved_fingerprint = warehouse.mark(_inputs_mark(table))
    return saved_fingerprint is not None and saved_fingerprint == batches.fingerprint(
        *other_inputs
    )


def _inputs_mark(table: str) -> str:
    return f"inputs/{table}"
