"""Reprocess lines rejected by earlier loads, without overwriting later corrections."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.dates import date_literal
from martwright.model import (
    CALENDAR_TABLE,
    FACT_COLUMNS,
    FACT_WRITE_DATES,
    FACTS,
    SET_ASIDE_LINES,
)
from martwright.operators.fact_keys import add_reject_reasons, join_dimension_keys
from martwright.operators.joins import lookup
from martwright.plans.batches import Batches
from martwright.plans.facts import merge_facts
from martwright.plans.install import calendar_mark
from martwright.session import run_concurrently
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Metric, Warehouse


def flag_superseded(facts: DataFrame, write_dates: DataFrame) -> DataFrame:
    """Add ``superseded``: the row_id is in a later batch, or was written on or after batch_date."""
    latest_dates = (
        facts.select("row_id", "batch_date")
        .unionByName(write_dates, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            F.expr("max(batch_date) AS last_sent"),
            F.expr("max(load_date) AS last_written"),
        )
        .filter("last_sent IS NOT NULL")
    )
    superseded_expr = (
        "(last_sent > batch_date OR last_written >= batch_date) IS TRUE AS superseded"
    )
    return lookup(facts, latest_dates, "row_id").selectExpr(
        *facts.columns, superseded_expr
    )


def reload_rejected_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: date = defaults.EXTENDED_START,
    last: date = defaults.EXTENDED_END,
    load_date: date = defaults.LOAD_DATE,
) -> DataFrame:
    """Extend the calendar, merge the ``set_aside_lines`` that now resolve, and return all facts.

    Keys are resolved against the current dimension rows. Merged and superseded lines are removed
    from that table; the rest stay with a reason. Each merged row_id is appended to
    ``fact_write_dates`` with its batch date. The job is idempotent and commits atomically.
    """
    warehouse = Warehouse(spark, source).branch(target)
    calendar = warehouse.calendar.spanning(first, last)
    as_of_expr = f"{date_literal(date.max)} AS load_date"
    lines = warehouse.read(SET_ASIDE_LINES).selectExpr("* EXCEPT (reason)", as_of_expr)
    joined = materialize(
        join_dimension_keys(lines, warehouse.dimension, calendar, date.max), "pairings"
    )
    resolved_facts = joined.filter("reason IS NULL").selectExpr(
        f"{date_literal(load_date)} AS load_date", "batch_date", *FACT_COLUMNS
    )
    flagged = warehouse.write(
        f"stg_{SET_ASIDE_LINES}",
        flag_superseded(resolved_facts, warehouse.read(FACT_WRITE_DATES)),
        {Metric(FACTS, load_date, "superseded"): "superseded"},
    )
    batch = Batches(lines, (load_date,))
    merge_result = merge_facts(
        warehouse, batch, batch.rows_of(flagged.read().filter("NOT superseded"))
    )

    merge_outcomes = (
        merge_result.plan.read().select("row_id", "batch_date", "fate").distinct()
    )
    accepted = merge_outcomes.filter("fate != 'refused' AND row_id IS NOT NULL")
    write_dates = accepted.selectExpr("row_id", "batch_date AS load_date")
    with_reasons = add_reject_reasons(lines, joined, calendar)
    rejected_lines = (
        lookup(
            with_reasons,
            merge_outcomes.filter("fate = 'refused'"),
            "row_id",
            "batch_date",
        )
        .filter("reason IS NOT NULL OR fate IS NOT NULL")
        .fillna("ambiguous_update", "reason")
        .drop("fate", "load_date")
    )
    rejected_counters = {Metric(SET_ASIDE_LINES, load_date, "still set aside"): "true"}
    calendar_snapshot, write_dates_snapshot, rejected_snapshot = run_concurrently(
        spark,
        [
            partial(warehouse.write, CALENDAR_TABLE, calendar.days(spark)),
            partial(warehouse.write, FACT_WRITE_DATES, write_dates),
            partial(
                warehouse.write, SET_ASIDE_LINES, rejected_lines, rejected_counters
            ),
        ],
    )
    warehouse.commit(
        "reload lines",
        {
            FACTS: merge_result.facts,
            CALENDAR_TABLE: [calendar_snapshot.path],
            FACT_WRITE_DATES: [
                *warehouse.paths(FACT_WRITE_DATES),
                write_dates_snapshot.path,
            ],
            SET_ASIDE_LINES: [rejected_snapshot.path],
        },
        flagged.counts | merge_result.plan.counts | rejected_snapshot.counts,
        calendar_mark(calendar),
    )
    return warehouse.read(FACTS)
