"""Builders for small test inputs. All names, IDs and amounts are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright import model
from martwright.plans.batches import Batches
from martwright.sources.warehouse import Warehouse

OPEN_END_DATE = date.max

SOURCE_TABLES = (
    model.LANDING,
    model.BACKLOG,
    model.CSV_ARCHIVE,
    model.FACTS,
    model.SHARED_LOOKUP,
    model.SET_ASIDE_LINES,
    model.FACT_WRITE_DATES,
    *(dimension.table for dimension in model.VERSIONED_DIMENSIONS),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}

_DEFAULT_ORDER_LINE = {
    "row_id": "1",
    "order_id": "O-1",
    "order_date": "1/5/2026",
    "ship_date": "01/07/2026",
    "ship_mode": "Ground",
    "customer_id": "C-1",
    "customer_name": "Ada Vole",
    "segment": "Household",
    "country": "Norland",
    "city": "Ashby",
    "state": "Fenmark",
    "postal_code": "00101",
    "region": "Coast",
    "product_id": "P-1",
    "category": "Kitchen",
    "sub_category": "Cookware",
    "product_name": "Steel Pot",
    "sales": "100.0",
    "quantity": "2",
    "discount": "0.25",
    "profit": "10.0",
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-12-01."""
    return date(2026, 12, 1) + timedelta(days=number - 1)


def line(**overrides: object) -> dict:
    """Return a valid export line with the given overrides applied."""
    return _DEFAULT_ORDER_LINE | overrides


def record(**overrides: str) -> str:
    """Return a valid export line as CSV text, with overrides inserted unescaped."""
    return ",".join(line(**overrides).values())


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so that using it does not start a Python worker."""
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def batches(
    spark: SparkSession, lines_by_day: dict[int, list[dict]], label: str = ""
) -> Batches:
    """Build batches from lines keyed by day number."""
    rows = [
        (day(number), *row.values())
        for number, lines in lines_by_day.items()
        for row in lines
    ]
    lines_df = create_dataframe(spark, rows, model.table_schema(model.BACKLOG))
    return Batches.backlog(lines_df, map(day, lines_by_day), label)


def write_source_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as plain Parquet files; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SOURCE_TABLES:
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in model.TABLE_TYPES[table].items()
            if column not in model.AUDIT_COLUMNS
        )
        arrow_table = pa.Table.from_pylist(tables.get(table, []), schema)
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def get_logged_counts(
    warehouse: Warehouse, table: str
) -> dict[tuple[date | None, str], int]:
    """Return a table's row counts from the run log, keyed by load date and measure."""
    log_df = warehouse.run_log().filter(f"table_name = '{table}'")
    totals = log_df.groupBy("load_date", "measure").sum("rows").collect()
    return {(load_date, measure): row_count for load_date, measure, row_count in totals}
