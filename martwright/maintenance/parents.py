"""Cascade parent changes that loads miss, because a load only updates the members in its export."""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.dates import date_literal
from martwright.model import (
    DIMENSIONS_WITH_IDENTIFIER,
    VALIDITY_COLUMNS,
    VERSIONED_DIMENSIONS,
    Dimension,
)
from martwright.operators.joins import lookup
from martwright.operators.keys import add_sort_positions
from martwright.operators.layouts import (
    to_table_layout,
    to_version_layout,
    union_dimensions,
)
from martwright.operators.versioning import close_versions, build_new_versions
from martwright.plans.dimensions import find_last_keys, last_key_mark
from martwright.session import run_concurrently
from martwright.sources.snapshots import Snapshot, materialize
from martwright.sources.warehouse import Metric, Warehouse

STRANDED_MEMBERS = "stranded_members"


def find_parent_updates(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the current children of closed parents, with an updated ``parent_key``.

    The new parent is the current row with the same name. A child is omitted unless there is exactly
    one such row.
    """
    unique_current = (
        parents.filter("is_current")
        .groupBy("member_name")
        .agg(
            F.expr("count(*) AS candidates"), F.expr("max(surrogate_key) AS successor")
        )
        .filter("candidates = 1")
    )
    closed_parents = lookup(
        parents.filter("NOT is_current"), unique_current, "member_name", how="inner"
    )
    successors = closed_parents.selectExpr("surrogate_key AS parent_key", "successor")
    return lookup(
        children.filter("is_current"), successors, "parent_key", how="inner"
    ).selectExpr(
        "surrogate_key", "business_key", "member_name", "successor AS parent_key"
    )


def reattach_stale_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
) -> DataFrame:
    """Reparent current rows of closed parents by adding a new version under the current parent.

    Levels are repaired top-down and committed together. Rows whose parent is missing, or has no
    unique current version, are written to ``stranded_members``. Returns all rows of the six
    versioned dimensions, with new rows and parents identified by the key of the row they replace.
    """
    warehouse = Warehouse(spark, source).branch(target)
    last_keys = find_last_keys(warehouse, VERSIONED_DIMENSIONS)
    repaired: dict[Dimension, Snapshot] = {}

    def read_versions(dimension: Dimension) -> DataFrame:
        if dimension in repaired:
            return to_version_layout(repaired[dimension].read(), dimension, "replaces")
        return warehouse.versions(dimension).selectExpr("*", "bigint(NULL) AS replaces")

    def repair_hierarchy(leaf: Dimension) -> None:
        for level in leaf.levels[1:]:
            parent_versions = read_versions(level.parent)
            repaired[level] = _reparent_dimension(
                warehouse, level, parent_versions, load_date, last_keys[level]
            )

    run_concurrently(
        spark, [partial(repair_hierarchy, leaf) for leaf in DIMENSIONS_WITH_IDENTIFIER]
    )
    parents = union_dimensions(
        VERSIONED_DIMENSIONS, lambda child: read_versions(child.parent)
    ).selectExpr(
        "dimension",
        "surrogate_key AS parent_key",
        "replaces AS parent_replaces",
        "is_current AS parent_is_current",
    )
    all_versions = lookup(
        union_dimensions(VERSIONED_DIMENSIONS, read_versions),
        parents,
        "dimension",
        "parent_key",
    )
    unresolved = all_versions.filter(
        "is_current AND parent_is_current IS NOT TRUE"
    ).selectExpr(
        "dimension",
        "surrogate_key",
        "business_key",
        "parent_key",
        "IF(parent_is_current IS NULL, 'missing_parent', 'closed_parent') AS reason",
    )
    counters = {Metric(STRANDED_MEMBERS, load_date, "written"): "true"}
    snapshots = {level.table: snapshot for level, snapshot in repaired.items()}
    snapshots[STRANDED_MEMBERS] = warehouse.write(
        STRANDED_MEMBERS, unresolved, counters
    )
    counts = ChainMap(*(snapshot.counts for snapshot in snapshots.values()))
    high_water_marks = {
        last_key_mark(level): key + counts[Metric(level.table, load_date, "added")]
        for level, key in last_keys.items()
    }
    tables = {table: [snapshot.path] for table, snapshot in snapshots.items()}
    warehouse.commit("reattach members", tables, counts, high_water_marks)
    return all_versions.selectExpr(
        "dimension",
        "coalesce(replaces, surrogate_key) AS origin_key",
        "replaces IS NOT NULL AS is_new",
        "business_key",
        "member_name",
        "coalesce(parent_replaces, parent_key) AS parent_origin_key",
        "parent_replaces IS NOT NULL AS parent_is_new",
        *VALIDITY_COLUMNS,
    )


def _reparent_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    parents: DataFrame,
    load_date: date,
    last_key: int,
) -> Snapshot:
    """Write a dimension with parent updates applied. ``replaces`` holds the superseded key."""
    existing = warehouse.versions(dimension)
    load_date_sql = date_literal(load_date)
    updates = materialize(
        add_sort_positions(find_parent_updates(existing, parents), ["surrogate_key"]),
        "moves",
    )
    to_close = updates.selectExpr(
        "*", "'closed' AS action", f"{load_date_sql} AS closed_on"
    )
    to_add = updates.selectExpr(
        "*",
        "'added' AS action",
        "surrogate_key AS replaces",
        f"{load_date_sql} AS load_date",
        "date(NULL) AS closed_on",
    )
    successors = build_new_versions(to_add, last_key, "replaces")
    versions = close_versions(existing, to_close).unionByName(
        successors, allowMissingColumns=True
    )
    metrics = (
        Metric(dimension.table, load_date, measure) for measure in ("closed", "added")
    )
    counters = dict.fromkeys(metrics, "replaces IS NOT NULL")
    return warehouse.write(
        dimension.table, to_table_layout(versions, dimension, "replaces"), counters
    )
