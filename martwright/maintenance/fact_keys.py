"""Remap fact foreign keys to other versions of the same dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_literal
from martwright.model import (
    CUSTOMER,
    FACT_COLUMNS,
    FACTS,
    DIMENSIONS_WITH_IDENTIFIER,
    PRODUCT,
)
from martwright.operators.calendar import Calendar
from martwright.operators.joins import lookup
from martwright.operators.spans import resolve_overlapping_spans
from martwright.sources.warehouse import Warehouse


def repoint_stale_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repoint facts from closed customer, product and city versions to the current version.

    A key is left unchanged unless its member has exactly one current row. Returns all facts after
    the update, each with the number of keys that changed.
    """
    warehouse = Warehouse(spark, source).branch(target)
    facts = warehouse.read(FACTS).selectExpr("*", "0 AS keys_changed")
    for dimension in DIMENSIONS_WITH_IDENTIFIER:
        successors = _find_successors(warehouse.versions(dimension)).toDF(
            dimension.key, "successor"
        )
        facts = (
            lookup(facts, successors, dimension.key)
            .withColumns(
                {
                    dimension.key: F.expr(f"coalesce(successor, {dimension.key})"),
                    "keys_changed": F.expr("keys_changed + int(successor IS NOT NULL)"),
                }
            )
            .drop("successor")
        )
    return warehouse.replace(
        "repoint facts", FACTS, facts.select(*FACT_COLUMNS, "keys_changed")
    )


def rekey_facts_at_order_date(spark: SparkSession, source: str) -> DataFrame:
    """Look up each fact's customer and product versions as of its order date.

    A load assigns the keys that are current at load time, which for a late-arriving fact may differ
    from those valid on the order date. Where versions overlap, the highest surrogate key is used.
    """
    warehouse = Warehouse(spark, source)
    facts = warehouse.calendar.attach(
        warehouse.read(FACTS),
        "order_date_key",
        "full_date AS order_day",
        "year",
        how="left",
    )
    for dimension in (CUSTOMER, PRODUCT):
        versions = warehouse.versions(dimension)
        business_keys = versions.selectExpr(
            f"surrogate_key AS {dimension.key}", "business_key"
        )
        facts = lookup(
            lookup(facts, business_keys, dimension.key),
            _build_yearly_intervals(versions, warehouse.calendar),
            "business_key",
            "year",
            where="span_start <= order_day AND order_day < span_end",
        ).selectExpr(*facts.columns, f"holder AS {dimension.key}_then")
    return facts.select(
        "row_id",
        "order_date_key",
        "customer_key",
        "customer_key_then",
        "product_key",
        "product_key_then",
    )


def _find_successors(versions: DataFrame) -> DataFrame:
    unique_current = (
        versions.filter("is_current")
        .groupBy("business_key")
        .agg(
            F.expr("count(*) AS candidates"), F.expr("max(surrogate_key) AS successor")
        )
        .filter("candidates = 1")
    )
    closed_versions = versions.filter("NOT is_current")
    return lookup(closed_versions, unique_current, "business_key", how="inner").select(
        "surrogate_key", "successor"
    )


def _build_yearly_intervals(versions: DataFrame, calendar: Calendar) -> DataFrame:
    """Return non-overlapping validity intervals, exploded by year to narrow the range join."""
    intervals = versions.selectExpr(
        "business_key",
        f"greatest(eff_start_date, {date_literal(calendar.first)}) AS span_start",
        f"least(eff_end_date, {date_literal(calendar.last)} + 1) AS span_end",
        "surrogate_key AS holder",
    )
    year_expr = "explode(sequence(year(span_start), year(span_end - 1))) AS year"
    return resolve_overlapping_spans(intervals).selectExpr("*", year_expr)
