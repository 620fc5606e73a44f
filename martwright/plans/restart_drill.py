"""Test crash recovery of the nightly load using fault injection.

The drill fails real write jobs partway through and then reopens the warehouse, so that each
restart relies only on persisted state. Run it to validate new storage before using it for loads.
"""

import logging
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.model import CITY, DIMENSIONS, FACTS
from martwright.operators.layouts import union_dimensions, union_all
from martwright.plans.batches import Batches, batches_mark
from martwright.plans.nightly import load_batches
from martwright.sources.snapshots import Snapshot
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_INJECTED_FAILURE_MESSAGE = "stopped on purpose by the restart drill"


class _FailingWarehouse(Warehouse):
    """A warehouse that injects a failure into the last task of one table's write job."""

    def __init__(self, spark: SparkSession, root: str, failing_table: str):
        super().__init__(spark, root)
        self._failing_table = failing_table

    def write(self, table: str, rows: DataFrame, *args: Any, **kwargs: Any) -> Snapshot:
        if table == self._failing_table:
            failure_expr = (
                f"raise_error(concat('{_INJECTED_FAILURE_MESSAGE} ', id)) IS NULL"
            )
            failing_df = (
                self.spark.range(0, 1, numPartitions=1).filter(failure_expr).drop("id")
            )
            rows = rows.unionByName(failing_df, allowMissingColumns=True)
        return super().write(table, rows, *args, **kwargs)

    def commit(
        self, step: str, tables: dict, counts: Any = None, marks: Any = None
    ) -> None:
        # A batch that leaves the table unchanged commits without writing, so force a failing write.
        if batches_mark(self._failing_table, []).keys() <= (marks or {}).keys():
            self.write(self._failing_table, self.read(self._failing_table))
        super().commit(step, tables, counts, marks)


def load_with_injected_failure(
    spark: SparkSession, root: str, load_date: date, table: str
) -> bool:
    """Run the nightly load with a failing write to ``table``; return whether it was triggered."""
    warehouse = _FailingWarehouse(spark, root, table)
    try:
        load_batches(warehouse, Batches.landed(warehouse, load_date))
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        logger.warning("the load was stopped while writing %s", table)
        return True
    return False


def resume_nightly_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
) -> DataFrame:
    """Load the landed export, recovering from injected failures in the city and fact writes.

    Returns the total, current and added row counts per table, computed from the tables themselves.
    """
    source_warehouse = Warehouse(spark, source)
    root = source_warehouse.branch(target).root
    for table in (CITY.table, FACTS):
        warehouse = Warehouse(spark, root)
        pending_dates = (
            Batches.landed(warehouse, load_date).pending(warehouse, table).dates
        )
        if pending_dates and not load_with_injected_failure(
            spark, root, load_date, table
        ):
            raise RuntimeError(
                f"the drill failed to stop the load while it wrote {table}"
            )
    # The first run completes the load, and the second must be a no-op.
    for _ in range(2):
        target_warehouse = Warehouse(spark, root)
        load_batches(target_warehouse, Batches.landed(target_warehouse, load_date))

    quoted_names = ", ".join(f"'{dimension.name}'" for dimension in DIMENSIONS)
    placeholder_rows = spark.sql(
        f"""SELECT explode(array({quoted_names}, 'fact')) AS table_name,
        false AS is_current, 0 AS weight"""
    )
    rows = union_all(
        [
            _weighted_rows(target_warehouse, 1),
            _weighted_rows(source_warehouse, -1),
            placeholder_rows,
        ]
    )
    current_count_expr = "count_if(weight = 1 AND is_current)"
    return rows.groupBy("table_name").agg(
        F.expr("count_if(weight = 1) AS total_rows"),
        F.expr(f"IF(table_name = 'fact', NULL, {current_count_expr}) AS current_rows"),
        F.expr("sum(weight) AS added_rows"),
    )


def _weighted_rows(warehouse: Warehouse, weight: int) -> DataFrame:
    dimensions = union_dimensions(DIMENSIONS, warehouse.versions).select(
        "dimension", "is_current"
    )
    facts = warehouse.read(FACTS).selectExpr(
        "'fact' AS dimension", "false AS is_current"
    )
    return dimensions.unionByName(facts).selectExpr(
        "dimension AS table_name", "is_current", f"{weight} AS weight"
    )
