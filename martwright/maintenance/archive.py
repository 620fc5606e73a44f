"""Archive old facts and purge expired dimension versions that are no longer referenced.

The archive consists of the tables ``archive_fact_sales`` and ``archive_dim_<name>``. It holds every
dimension row that its facts reference, directly or indirectly, under the original surrogate key, so
it can be queried without the live tables.
"""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.dates import date_key, date_literal
from martwright.model import (
    DIMENSIONS,
    FACT_LOOKUPS,
    FACTS,
    VERSIONED_DIMENSIONS,
    Dimension,
)
from martwright.operators.layouts import to_table_layout, union_dimensions, union_all
from martwright.operators.merge import upsert_rows
from martwright.plans.dimensions import find_last_keys, last_key_mark
from martwright.session import run_concurrently
from martwright.sources.snapshots import Snapshot
from martwright.sources.warehouse import Metric, Warehouse

_VERSION_KEY = ["dimension", "surrogate_key"]
_RETENTION_COLUMNS = ("live_facts", "archived_facts", "stays", "archived")
_LOG_CONDITIONS = {"kept": "stays", "archived": "archived", "purged": "NOT stays"}


def archive_table_name(table: str) -> str:
    return f"archive_{table}"


def archive_old_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = defaults.ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive the facts ordered and shipped before ``cutoff``.

    All changes are made in one commit that preserves referential integrity. A dimension row is
    retained (``stays``) if it is current, ended after the cutoff or is referenced by a retained
    fact or row. It is ``archived`` if it is purged, or is referenced by an archived fact or row.
    Returns every dimension row with both flags and its live and archived fact counts.
    """
    warehouse = Warehouse(spark, source).branch(target)
    cutoff_key = date_key(date_literal(cutoff))
    retain_expr = f"(order_date_key < {cutoff_key} AND ship_date_key < {cutoff_key}) IS NOT TRUE AS stays"
    counters = {
        Metric(FACTS, None, "kept"): "stays",
        Metric(FACTS, None, "archived"): "NOT stays",
    }
    facts = warehouse.write(
        FACTS, warehouse.read(FACTS).selectExpr("*", retain_expr), counters, "stays"
    )
    level_snapshots = _classify_versions(warehouse, facts.read(), cutoff)
    versions = union_all(snapshot.read() for snapshot in level_snapshots)

    tables = dict(
        ChainMap(
            *(
                _split_live_and_archive(warehouse, level, versions)
                for level in DIMENSIONS
            )
        )
    )
    last_keys, *table_snapshots = run_concurrently(
        spark,
        [
            partial(find_last_keys, warehouse, DIMENSIONS, spare_orphans=True),
            *(partial(warehouse.write, table, df) for table, df in tables.items()),
        ],
    )
    warehouse.commit(
        "archive",
        {
            **{
                table: [snapshot.path]
                for table, snapshot in zip(tables, table_snapshots)
            },
            FACTS: facts.partition("true"),
            archive_table_name(FACTS): [
                *warehouse.paths(archive_table_name(FACTS)),
                *facts.partition("false"),
            ],
        },
        ChainMap(facts.counts, *(snapshot.counts for snapshot in level_snapshots)),
        # Purged surrogate keys still exist in the archive, so later loads must not reuse them.
        {last_key_mark(dimension): key for dimension, key in last_keys.items()},
    )
    return versions.select(*_VERSION_KEY, *_RETENTION_COLUMNS)


def _classify_versions(
    warehouse: Warehouse, facts: DataFrame, cutoff: date
) -> list[Snapshot]:
    """Propagate retention flags from the facts up all hierarchies together, level by level."""
    levels, level_snapshots = list(FACT_LOOKUPS), []
    stack_args = ", ".join(f"'{level.name}', {level.key}" for level in levels)
    parent_map_args = ", ".join(
        f"'{level.name}', '{level.parent.name}'" for level in VERSIONED_DIMENSIONS
    )
    references = facts.selectExpr(
        f"stack({len(levels)}, {stack_args}) AS (dimension, surrogate_key)",
        "bigint(stays) AS live_facts",
        "bigint(NOT stays) AS archived_facts",
        "stays",
        "NOT stays AS archived",
    )
    while levels:
        counters = {
            Metric(
                level.table, None, measure
            ): f"dimension = '{level.name}' AND {condition}"
            for level in levels
            for measure, condition in _LOG_CONDITIONS.items()
        }
        flagged = _with_retention_flags(
            union_dimensions(levels, warehouse.versions), references, cutoff
        )
        level_snapshots.append(warehouse.write("stg_archive", flagged, counters))
        references = (
            level_snapshots[-1]
            .read()
            .selectExpr(
                f"map({parent_map_args})[dimension] AS dimension",
                "parent_key AS surrogate_key",
                *_RETENTION_COLUMNS,
            )
        )
        levels = [level.parent for level in levels if level.parent]
    return level_snapshots


def _with_retention_flags(
    versions: DataFrame, references: DataFrame, cutoff: date
) -> DataFrame:
    reference_stats = references.groupBy(*_VERSION_KEY).agg(
        F.expr("sum(live_facts) AS live"),
        F.expr("sum(archived_facts) AS moved"),
        F.expr("bool_or(stays) AS needed_live"),
        F.expr("bool_or(archived) AS needed_in_archive"),
    )
    retain_expr = (
        f"(is_current OR eff_end_date > {date_literal(cutoff)} OR needed_live IS TRUE)"
    )
    return versions.join(reference_stats, _VERSION_KEY, "left").selectExpr(
        *versions.columns,
        "coalesce(live, 0) AS live_facts",
        "coalesce(moved, 0) AS archived_facts",
        f"{retain_expr} AS stays",
        f"NOT {retain_expr} OR needed_in_archive IS TRUE AS archived",
    )


def _split_live_and_archive(
    warehouse: Warehouse, dimension: Dimension, versions: DataFrame
) -> dict[str, DataFrame]:
    """Return a dimension's live and archive tables, upserting into any existing archive."""
    df = versions.filter(f"dimension = '{dimension.name}'")
    archive_table = archive_table_name(dimension.table)
    archived = to_table_layout(df.filter("archived"), dimension)
    if warehouse.has(archive_table):
        archived = upsert_rows(warehouse.read(archive_table), archived, dimension.key)
    return {
        dimension.table: to_table_layout(df.filter("stays"), dimension),
        archive_table: archived,
    }
