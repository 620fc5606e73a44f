"""Set up a warehouse: empty dimension and fact tables, the calendar, and views for SQL users."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults
from martwright.model import BACKLOG, CALENDAR_TABLE, DIMENSIONS, FACTS, LANDING
from martwright.operators.calendar import Calendar, count_lines_by_date
from martwright.operators.staging import distinct_members, type_lines
from martwright.plans.batches import batches_mark
from martwright.sources.folders import new_work_path
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import CALENDAR_MARK, Metric, Warehouse

UNCOVERED_DAYS = "uncovered_days"


def create_warehouse(
    spark: SparkSession,
    root: str | None = None,
    calendar: Calendar | None = None,
    reset: bool = False,
) -> Warehouse:
    """Create any missing tables under ``root``, which defaults to a new work folder.

    Existing tables keep their rows, so this can also be used to extend the calendar. ``reset``
    truncates the dimension and fact tables instead; their old files stay on disk.
    """
    warehouse = Warehouse(spark, root or new_work_path(spark, "warehouse"))
    calendar = calendar or warehouse.calendar
    physical_tables = {
        dimension.table: warehouse.table_of(dimension) for dimension in DIMENSIONS
    }
    physical_tables[FACTS] = FACTS
    tables_to_init = [
        table
        for table, physical in physical_tables.items()
        if reset or not warehouse.has(physical)
    ]
    if (
        tables_to_init
        or calendar != warehouse.calendar
        or not warehouse.has(CALENDAR_TABLE)
    ):
        _commit_calendar(warehouse, "create tables", calendar, tables_to_init)
    return warehouse


def extend_calendar(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: date = defaults.EXTENDED_START,
    last: date = defaults.EXTENDED_END,
) -> DataFrame:
    """Extend the calendar to span ``first`` to ``last``, and report its coverage of the backlog.

    Returns every date in the calendar or referenced by a backlog line, with its ``line_count``
    and ``is_covered``. Also overwrites the table ``uncovered_days`` with the dates still missing.
    """
    warehouse = Warehouse(spark, source).branch(target)
    calendar = warehouse.calendar.spanning(first, last)
    backlog_dates = materialize(
        count_lines_by_date(warehouse.read(BACKLOG)), "named-days"
    )
    _commit_calendar(warehouse, "extend calendar", calendar)
    missing_dates = backlog_dates.filter(f"NOT {calendar.holds('full_date')}")
    uncovered = warehouse.replace(
        "report uncovered days", UNCOVERED_DAYS, missing_dates
    )
    line_counts = backlog_dates.select("date_key", "line_count")
    covered = (
        calendar.days(spark)
        .join(line_counts, "date_key", "left")
        .fillna(0, "line_count")
    )
    return covered.unionByName(uncovered).selectExpr(
        "*", f"{calendar.holds('full_date')} AS is_covered"
    )


def calendar_mark(calendar: Calendar) -> dict[str, list[str]]:
    """Return the marker that, committed with the calendar table, makes this calendar active."""
    return {CALENDAR_MARK: [calendar.first.isoformat(), calendar.last.isoformat()]}


def register_views(warehouse: Warehouse) -> None:
    """Register the current state of the warehouse as temporary views for ``spark.sql``.

    Each table and dimension gets a view of the same name. ``landed_<dimension>`` exposes the
    landed export's members and ``landed_lines`` its typed lines, without staging anything.
    """
    views = {table: warehouse.read(table) for table in warehouse.tables}
    views |= {
        dimension.table: warehouse.dimension(dimension) for dimension in DIMENSIONS
    }
    views[CALENDAR_TABLE] = warehouse.calendar.days(warehouse.spark)
    if warehouse.has(LANDING):
        views["landed_lines"] = type_lines(views[LANDING])
        for dimension in DIMENSIONS:
            views[f"landed_{dimension.name}"] = distinct_members(
                views[LANDING], [dimension]
            )
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _commit_calendar(
    warehouse: Warehouse,
    step: str,
    calendar: Calendar,
    tables_to_init: Iterable[str] = (),
) -> None:
    """Write and activate the calendar, and set ``tables_to_init`` to empty in the same commit."""
    snapshot = warehouse.write(
        CALENDAR_TABLE,
        calendar.days(warehouse.spark),
        {Metric(CALENDAR_TABLE, None, "written"): "true"},
    )
    tables = {CALENDAR_TABLE: [snapshot.path]}
    marks = calendar_mark(calendar)
    for table in tables_to_init:
        tables[table] = []
        marks |= batches_mark(table, [])
    warehouse.commit(step, tables, snapshot.counts, marks)
