"""Validate the files, columns and values of exports before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.csv_syntax import is_record
from martwright.functions.parsing import DATE_COLUMNS, PARSE_EXPRESSIONS
from martwright.model import BACKLOG, CSV_ARCHIVE, EXPORT_COLUMNS, LANDING
from martwright.operators.calendar import count_lines_by_date
from martwright.sources.warehouse import Warehouse


def validate_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Count malformed records per archived file and flag whether its file drop would load."""
    malformed_expr = (
        f"record_no != 1 AND NOT {is_record('record_text', len(EXPORT_COLUMNS))}"
    )
    return (
        Warehouse(spark, source)
        .read(CSV_ARCHIVE)
        .selectExpr("*", f"IF({malformed_expr}, record_no, NULL) AS malformed_no")
        .groupBy("drop_date", "file_name")
        .agg(
            F.expr("count_if(record_no != 1) AS data_records"),
            F.expr("count(malformed_no) AS malformed_records"),
            F.expr("min(malformed_no) AS first_malformed"),
        )
        .selectExpr(
            "*",
            "sum(malformed_records) OVER (PARTITION BY drop_date) = 0 AS drop_loads",
        )
    )


def validate_batch_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the null, malformed and valid dates and numbers in each pending batch.

    A batch passes if it has no malformed values, meaning a strict load would accept it.
    """
    warehouse = Warehouse(spark, source)
    check_exprs = []
    for column in PARSE_EXPRESSIONS:
        typed_column = f"typed_{column}"
        in_range_expr = (
            warehouse.calendar.holds(typed_column) if column in DATE_COLUMNS else "true"
        )
        check_exprs.append(f"""struct(
            '{column}' AS column_name,
            {typed_column} IS NOT NULL AS is_good,
            {in_range_expr} AS in_range,
            IF({typed_column} IS NULL, trim({column}), NULL) AS malformed_text)""")
    parse_exprs = (
        f"{expr} AS typed_{column}" for column, expr in PARSE_EXPRESSIONS.items()
    )
    # Pre-aggregate identical results so the string min(), which needs a sort, runs on fewer rows.
    return (
        warehouse.read(BACKLOG)
        .selectExpr("*", *parse_exprs)
        .selectExpr("batch_date", f"inline(array({', '.join(check_exprs)}))")
        .groupBy("batch_date", "column_name", "is_good", "in_range", "malformed_text")
        .count()
        .groupBy("batch_date", "column_name")
        .agg(
            F.expr(
                "sum(IF(NOT is_good AND malformed_text IS NULL, count, 0)) AS null_values"
            ),
            F.expr("sum(IF(malformed_text IS NOT NULL, count, 0)) AS malformed_values"),
            F.expr("sum(IF(is_good, count, 0)) AS good_values"),
            F.expr("sum(IF(is_good AND NOT in_range, count, 0)) AS outside_calendar"),
            F.expr("min(malformed_text) AS example"),
        )
        .selectExpr(
            "*",
            "sum(malformed_values) OVER (PARTITION BY batch_date) = 0 AS batch_passes",
        )
    )


def profile_landing_columns(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact counts of null, blank, padded and distinct values for each landing column."""
    landing_df = Warehouse(spark, source).read(LANDING)
    value_counts_df = (
        landing_df.unpivot([], list(EXPORT_COLUMNS), "column_name", "landed")
        .groupBy("column_name", F.expr("trim(landed) AS value"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(landed != trim(landed)) AS padded"),
        )
    )
    zero_counts_df = spark.sql(f"""SELECT explode(array{EXPORT_COLUMNS}) AS column_name,
        string(NULL) AS value, 0L AS lines, 0L AS padded""")
    return (
        value_counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, lines, 0)) AS null_values"),
            F.expr("sum(IF(value = '', lines, 0)) AS blank_values"),
            F.expr("sum(padded) AS padded_values"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def find_missing_calendar_days(spark: SparkSession, source: str) -> DataFrame:
    """Return calendar rows for dates in pending batches that are missing from the calendar."""
    warehouse = Warehouse(spark, source)
    date_counts_df = count_lines_by_date(warehouse.read(BACKLOG))
    return date_counts_df.filter(f"NOT {warehouse.calendar.holds('full_date')}")
