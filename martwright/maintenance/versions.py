"""Repair, compact and roll back SCD Type 2 dimension history.

Each job reads the warehouse at ``source`` and writes to ``target``, by default a new work folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.dates import date_literal
from martwright.model import (
    AUDIT_COLUMNS,
    CUSTOMER,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_LOOKUPS,
    FACTS,
    OPEN_END,
    PRODUCT,
)
from martwright.operators.joins import lookup
from martwright.operators.layouts import to_table_layout, union_dimensions
from martwright.operators.version_order import (
    NULL_KEY_SALT,
    add_preceding_max,
    add_following_min,
)
from martwright.plans.batches import batch_date, batches_mark, get_loaded_batch_ids
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse


def rebuild_validity_intervals(versions: DataFrame) -> DataFrame:
    """End each version where the next starts, leave the last open and flag ``repaired`` rows."""
    with_next_start = add_following_min(
        versions.selectExpr("*", NULL_KEY_SALT),
        ["business_key", "loner"],
        "eff_start_date",
        "next_start",
    )
    end_date_expr = (
        f"IF(business_key IS NULL, eff_end_date, coalesce(next_start, {OPEN_END}))"
    )
    is_current_expr = "IF(business_key IS NULL, is_current, next_start IS NULL)"
    return with_next_start.withColumns(
        {
            "eff_end_date": F.expr(end_date_expr),
            "is_current": F.expr(is_current_expr),
            "closed_on": F.expr(f"IF({is_current_expr}, NULL, closed_on)"),
            "repaired": F.expr(
                f"eff_end_date != {end_date_expr} OR is_current != {is_current_expr}"
            ),
        }
    ).drop("loner", "next_start")


def assign_version_runs(versions: DataFrame) -> DataFrame:
    """Add a ``run`` id shared by adjacent or overlapping versions with identical attributes."""
    group_keys = ["business_key", "member_name", "parent_key", "loner"]
    with_coverage = add_preceding_max(
        versions.selectExpr("*", NULL_KEY_SALT),
        group_keys,
        "eff_end_date",
        "covered_to",
    )
    run_start_expr = (
        "IF(eff_start_date <= covered_to, NULL, struct(eff_start_date, surrogate_key))"
    )
    with_run_start = add_preceding_max(
        materialize(with_coverage, "coverage"),
        group_keys,
        run_start_expr,
        "last_opening",
    )
    return with_run_start.selectExpr(
        *versions.columns,
        f"coalesce({run_start_expr}, last_opening).surrogate_key AS run",
    )


def repair_customer_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ensure each customer has contiguous validity intervals and exactly one current row."""
    warehouse = Warehouse(spark, source).branch(target)
    repaired = to_table_layout(
        rebuild_validity_intervals(warehouse.versions(CUSTOMER)), CUSTOMER, "repaired"
    )
    return warehouse.replace("repair customer", CUSTOMER.table, repaired).drop(
        *AUDIT_COLUMNS
    )


def compact_product_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge each run of identical product versions into its smallest key, and repoint the facts.

    Returns the mapping from each old key to its surviving key, with the old key's fact count.
    """
    warehouse = Warehouse(spark, source).branch(target)
    versions = materialize(
        assign_version_runs(warehouse.versions(PRODUCT)), "version-runs"
    )
    runs = versions.groupBy("run").agg(
        F.expr("min(surrogate_key) AS surviving_key"),
        F.expr("min(eff_start_date) AS run_start"),
        F.expr("max(eff_end_date) AS run_end"),
        F.expr("bool_or(is_current) AS run_is_current"),
        F.expr("max(closed_on) AS run_closed_on"),
    )
    mapped_versions = materialize(
        lookup(versions, runs, "run", how="inner"), "surviving-keys"
    )
    compacted = mapped_versions.filter("surrogate_key = surviving_key").withColumns(
        {
            "eff_start_date": F.expr("run_start"),
            "eff_end_date": F.expr("run_end"),
            "is_current": F.expr("run_is_current"),
            "closed_on": F.expr("IF(run_is_current, NULL, run_closed_on)"),
        }
    )
    key_map = mapped_versions.selectExpr(
        "surrogate_key AS product_key",
        "surviving_key",
        "run_start",
        "run_end",
        "run_is_current",
    )
    facts = warehouse.read(FACTS)
    repointed = (
        lookup(facts, key_map.filter("product_key != surviving_key"), "product_key")
        .withColumn("product_key", F.expr("coalesce(surviving_key, product_key)"))
        .select(*FACT_COLUMNS)
    )
    warehouse.replace_all(
        "compact product",
        {PRODUCT.table: to_table_layout(compacted, PRODUCT), FACTS: repointed},
    )
    fact_counts = facts.groupBy("product_key").agg(F.expr("count(*) AS fact_rows"))
    return key_map.join(fact_counts, "product_key", "left").fillna(0, "fact_rows")


def roll_back_dimensions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = defaults.ROLLBACK_CUTOFF,
) -> DataFrame:
    """Roll back all dimension loads after ``cutoff`` in one commit, so that they can be rerun.

    Returns each row that was removed or reopened, with the number of facts that reference it. The
    facts are not modified: to rekey them, reload their exports with a label.
    """
    warehouse = Warehouse(spark, source).branch(target)
    action_expr = f"""CASE
        WHEN eff_start_date > {date_literal(cutoff)} THEN 'removed'
        WHEN NOT is_current AND eff_end_date > {date_literal(cutoff)} THEN 'reopened'
    END AS action"""
    reopen_columns = {
        "eff_end_date": F.expr(f"IF(action = 'reopened', {OPEN_END}, eff_end_date)"),
        "is_current": F.expr("IF(action = 'reopened', true, is_current)"),
        "closed_on": F.expr("IF(action = 'reopened', NULL, closed_on)"),
    }
    changes = (
        union_dimensions(DIMENSIONS, warehouse.versions)
        .selectExpr("dimension", "surrogate_key", "business_key", action_expr)
        .filter("action IS NOT NULL")
    )
    tables, marks = {}, {}
    for dimension in DIMENSIONS:
        versions = warehouse.dimension(dimension).selectExpr("*", action_expr)
        retained = versions.filter("action IS DISTINCT FROM 'removed'")
        tables[dimension.table] = retained.withColumns(reopen_columns).drop("action")
        loaded_batches = get_loaded_batch_ids(warehouse, dimension.table)
        retained_batches = [
            batch for batch in loaded_batches if batch_date(batch) <= cutoff
        ]
        marks |= batches_mark(dimension.table, retained_batches)
    warehouse.replace_all("roll back", tables, marks)

    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}" for dimension in FACT_LOOKUPS
    )
    fact_counts = (
        warehouse.read(FACTS)
        .selectExpr(
            f"stack({len(FACT_LOOKUPS)}, {stack_args}) AS (dimension, surrogate_key)"
        )
        .groupBy("dimension", "surrogate_key")
        .agg(F.expr("count(*) AS fact_rows"))
    )
    return changes.join(fact_counts, ["dimension", "surrogate_key"], "left").fillna(
        0, "fact_rows"
    )
