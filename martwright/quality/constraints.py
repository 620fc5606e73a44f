"""Validate the primary and foreign key constraints, which are declared but not enforced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import DIMENSIONS, FACT_LOOKUPS, FACTS, VERSIONED_DIMENSIONS
from martwright.operators.joins import lookup
from martwright.operators.layouts import union_dimensions, union_all
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse

# Maps each foreign key of the fact table to the dimension it references.
_FACT_FOREIGN_KEYS = {
    "order_date_key": "date",
    "ship_date_key": "date",
    **{dimension.key: dimension.name for dimension in FACT_LOOKUPS},
}


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count null, duplicate and conflicting values in each table's primary key (first column).

    Only keys are shuffled to find duplicates. Full rows are compared only for duplicate keys.
    """
    warehouse = Warehouse(spark, source)
    table_names = (*dict.fromkeys(map(warehouse.table_of, DIMENSIONS)), FACTS)
    tables = {name: warehouse.read(name) for name in table_names}
    rows = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"string({df.columns[0]}) AS key",
            f"{_serialize_row_expr(df)} AS content",
        )
        for name, df in tables.items()
    )
    key_counts = rows.filter("key IS NOT NULL").groupBy("key", "table_name").count()
    duplicate_keys = materialize(
        key_counts.filter("count > 1").drop("count"), "repeated-keys"
    )
    duplicate_stats = (
        lookup(rows, duplicate_keys, "key", "table_name", how="left_semi")
        .groupBy("key", "table_name")
        .agg(
            F.expr("count(*) - 1 AS surplus"),
            F.expr("min(content) != max(content) AS conflicts"),
        )
        .drop("key")
    )
    check_results = (
        spark.sql(f"SELECT explode(array{table_names}) AS table_name")
        .unionByName(rows.selectExpr("table_name", "key IS NULL AS is_null"), True)
        .unionByName(duplicate_stats, allowMissingColumns=True)
    )
    return (
        check_results.groupBy("table_name")
        .agg(
            F.expr("count(is_null) AS total_rows"),
            F.expr("count_if(is_null) AS null_keys"),
            F.expr("count(surplus) AS repeated_keys"),
            F.expr("coalesce(sum(surplus), 0) AS surplus_rows"),
            F.expr("count_if(conflicts) AS conflicting_keys"),
        )
        .selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passes")
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned foreign keys, which match no current or expired row, with row counts."""
    warehouse = Warehouse(spark, source)
    foreign_keys = {
        **{
            child.table: {child.parent.key: child.parent.name}
            for child in VERSIONED_DIMENSIONS
        },
        FACTS: _FACT_FOREIGN_KEYS,
    }
    referenced_keys = (
        union_all(
            _unpivot_foreign_keys(warehouse, table, targets)
            for table, targets in foreign_keys.items()
        )
        .groupBy("table_name", "column_name", "dimension", "surrogate_key")
        .count()
    )
    dimension_keys = union_dimensions(DIMENSIONS, warehouse.versions).select(
        "dimension", "surrogate_key"
    )
    date_keys = warehouse.calendar.days(spark).selectExpr("'date'", "bigint(date_key)")
    return referenced_keys.join(
        dimension_keys.union(date_keys), ["surrogate_key", "dimension"], "left_anti"
    ).selectExpr(
        "table_name",
        "column_name",
        "surrogate_key AS missing_key",
        "count AS row_count",
    )


def _unpivot_foreign_keys(
    warehouse: Warehouse, table: str, targets: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{column}', '{target}', {column}" for column, target in targets.items()
    )
    return warehouse.read(table).selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(targets)}, {stack_args}) AS (column_name, dimension, surrogate_key)",
    )


def _serialize_row_expr(df: DataFrame) -> str:
    """Build a JSON expression for exact row comparison. Adding zero normalizes -0.0 to 0.0."""
    fields = (
        f"{name} + 0D AS {name}" if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    return f"to_json(struct({', '.join(fields)}))"
