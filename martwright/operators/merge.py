"""Merge keyed facts into the fact table on ``row_id``, for one or more nightly batches at once.

A batch inserts all facts whose row_id is null or new. It updates the existing rows of a row_id if
it has exactly one fact for it; multiple facts for an existing row_id conflict and are all blocked.
Across batches, a row_id therefore keeps the row count of its first insert and takes the values of
its latest update.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.model import FACT_COLUMNS
from martwright.operators.joins import lookup, lookup_sparse
from martwright.sources.snapshots import materialize

_VALUE_COLUMNS = tuple(column for column in FACT_COLUMNS if column != "row_id")
_VALUES_STRUCT = f"struct({', '.join(_VALUE_COLUMNS)})"

# True if a row from ``get_latest_updates`` differs from the existing row that it is joined to.
VALUES_CHANGED = f"{_VALUES_STRUCT} != newer"

# An existing row's checksum. A mismatch with the checksum of ``newer`` proves a change, but a match
# may be a hash collision.
CHECKSUM = f"hash({_VALUES_STRUCT}) AS checksum"


def plan_merge(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the merge action to each incoming fact, which must have a ``load_date``.

    ``action`` is 'inserted', 'updated' or 'blocked'. ``last_update`` is the latest load date with
    exactly one fact for the row_id. Only the row_id column is read from the existing table.
    """
    batch_counts = (
        incoming.filter("row_id IS NOT NULL").groupBy("row_id", "load_date").count()
    )
    existing_ids = (
        existing.select("row_id").distinct().selectExpr("row_id", "true AS is_stored")
    )
    # Each window partition has one row per load date, however many duplicates a row_id has.
    actions = batch_counts.join(existing_ids, "row_id", "left").selectExpr(
        "row_id",
        "load_date",
        """CASE
            WHEN is_stored IS NULL AND load_date = min(load_date) OVER (PARTITION BY row_id)
                THEN 'inserted'
            WHEN count = 1 THEN 'updated'
            ELSE 'blocked'
        END AS verdict""",
        "max(IF(count = 1, load_date, NULL)) OVER (PARTITION BY row_id) AS last_update",
    )
    # Most facts are plain inserts, which get the default action and can skip the join.
    non_default_actions = actions.filter(
        "verdict != 'inserted' OR last_update > load_date"
    )
    return lookup_sparse(
        incoming, non_default_actions, "row_id", "load_date"
    ).selectExpr(
        *incoming.columns, "coalesce(verdict, 'inserted') AS action", "last_update"
    )


def get_latest_updates(plan: DataFrame) -> DataFrame:
    """Return the latest values for each updated ``row_id``, as the struct ``newer``."""
    latest_updates = plan.filter("action = 'updated' AND load_date = last_update")
    return latest_updates.selectExpr("row_id", f"{_VALUES_STRUCT} AS newer")


def apply_merge(existing: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the existing and inserted rows, with the latest update for each row_id applied."""
    updated_later = "coalesce(last_update > load_date, false)"
    inserts = plan.filter("action = 'inserted'")
    updatable = existing.unionByName(
        inserts.filter(updated_later).selectExpr(*FACT_COLUMNS)
    )
    updated = lookup_sparse(updatable, get_latest_updates(plan), "row_id").selectExpr(
        "row_id",
        *(
            f"IF(newer IS NULL, {column}, newer.{column}) AS {column}"
            for column in _VALUE_COLUMNS
        ),
    )
    return updated.unionByName(
        inserts.filter(f"NOT {updated_later}").selectExpr(*FACT_COLUMNS)
    )


def validate_row_ids(facts: DataFrame) -> DataFrame:
    """Drop exact duplicates and add a reject ``reason`` for null or conflicting row_ids.

    The row_ids are counted first, so only facts with a duplicate or null one are compared in full.
    """
    duplicate_ids = materialize(_find_duplicate_row_ids(facts), "repeated-row-ids")
    with_counts = lookup(facts, duplicate_ids, "row_id")
    is_unique = "row_id IS NOT NULL AND count IS NULL"
    # Adding zero normalizes -0.0 to 0.0, as deduplication does for the other facts.
    normalized_exprs = (
        f"{name} + 0D AS {name}" if dtype == "double" else name
        for name, dtype in facts.dtypes
    )
    unique_facts = with_counts.filter(is_unique).selectExpr(
        *normalized_exprs, "string(NULL) AS reason"
    )
    reject_candidates = with_counts.filter(f"NOT ({is_unique})").drop("count")
    deduplicated = materialize(reject_candidates.distinct(), "doubtful-facts")
    validated = lookup(
        deduplicated, _find_duplicate_row_ids(deduplicated), "row_id"
    ).selectExpr(
        *facts.columns,
        """CASE
            WHEN row_id IS NULL THEN 'null_row_id'
            WHEN count IS NOT NULL THEN 'conflicting_row_id'
        END AS reason""",
    )
    return unique_facts.unionByName(validated)


def drop_unchanged(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop facts whose row_id has exactly one existing row, with identical values.

    ``incoming`` must be unique by row_id.
    """
    new_values = incoming.selectExpr("row_id", f"{_VALUES_STRUCT} AS newer")
    comparison = (
        lookup(existing, new_values, "row_id", how="inner")
        .groupBy("row_id")
        .agg(F.expr(f"count(*) = 1 AND NOT bool_or({VALUES_CHANGED}) AS in_place"))
    )
    return incoming.join(comparison.filter("in_place"), "row_id", "left_anti")


def upsert_rows(existing: DataFrame, incoming: DataFrame, *keys: str) -> DataFrame:
    """Upsert rows that are unique by ``keys``, replacing all existing rows with the same key."""
    return existing.join(incoming, list(keys), "left_anti").unionByName(incoming)


def _find_duplicate_row_ids(facts: DataFrame) -> DataFrame:
    return facts.groupBy("row_id").count().filter("count > 1")
