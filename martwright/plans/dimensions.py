"""Load dimensions: close changed versions and insert their replacements in one commit."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from martwright.model import DIMENSIONS, FACTS, Dimension
from martwright.operators.layouts import to_table_layout, to_version_layout, union_all
from martwright.operators.versioning import (
    close_versions,
    find_changes,
    find_new_members,
    build_new_versions,
    order_changes,
    join_parent_keys,
)
from martwright.plans.batches import Batches, total
from martwright.plans.staging import stage_members
from martwright.session import run_concurrently
from martwright.sources.snapshots import Snapshot
from martwright.sources.warehouse import Warehouse


def load_dimensions(
    warehouse: Warehouse,
    batches: Batches,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    null_safe: bool = False,
    spare_orphans: bool = False,
) -> None:
    """Apply pending batches to each dimension, parents first.

    Hierarchies are independent and are loaded concurrently. Comparisons follow SQL null semantics
    by default, so a member with a null is inserted again with every batch; ``null_safe`` compares
    null as a value. For ``spare_orphans`` see ``find_last_keys``.
    """
    parents_first = sorted(dimensions, key=lambda dimension: len(dimension.levels))
    for chunk in batches.passes():
        pending = {
            dimension: pending_batches
            for dimension in parents_first
            if (pending_batches := chunk.pending(warehouse, dimension.table)).dates
        }
        dates = {
            day for pending_batches in pending.values() for day in pending_batches.dates
        }
        if not dates:
            continue
        last_keys, _ = run_concurrently(
            warehouse.spark,
            [
                partial(find_last_keys, warehouse, list(pending), spare_orphans),
                partial(stage_members, warehouse, chunk.only(dates), list(pending)),
            ],
        )
        hierarchies = defaultdict(list)
        for dimension, pending_batches in pending.items():
            hierarchies[dimension.levels[0]].append(
                (dimension, pending_batches, last_keys[dimension])
            )
        run_concurrently(
            warehouse.spark,
            [
                partial(_load_sequentially, warehouse, loads, null_safe)
                for loads in hierarchies.values()
            ],
        )


def find_last_keys(
    warehouse: Warehouse, dimensions: Sequence[Dimension], spare_orphans: bool = False
) -> dict[Dimension, int]:
    """Return the highest surrogate key ever assigned in each dimension, as recorded by every load.

    If a pre-existing table has no recorded key, the given dimensions are scanned. With
    ``spare_orphans``, foreign keys in the facts and other child dimensions are included, since
    reusing a purged row's key would link its orphaned rows to an unrelated member.
    """
    recorded = {
        dimension: warehouse.mark(last_key_mark(dimension)) for dimension in dimensions
    }
    if None not in recorded.values():
        return recorded
    max_keys = _find_max_used_keys(warehouse, dimensions, spare_orphans)
    return {
        dimension: max(key or 0, max_keys[dimension])
        for dimension, key in recorded.items()
    }


def _find_max_used_keys(
    warehouse: Warehouse, dimensions: Sequence[Dimension], spare_orphans: bool
) -> dict[Dimension, int]:
    tables = [warehouse.dimension(dimension) for dimension in dimensions]
    if spare_orphans:
        children = [child for child in DIMENSIONS if child.parent in dimensions]
        referencing = [
            *(child.table for child in children if child not in dimensions),
            FACTS,
        ]
        tables += [
            warehouse.read(table) for table in referencing if warehouse.has(table)
        ]
    used_keys = union_all(
        table.unpivot([], keys, "key_column", "key")
        for table in tables
        if (
            keys := [
                dimension.key
                for dimension in dimensions
                if dimension.key in table.columns
            ]
        )
    )
    max_keys = dict(used_keys.groupBy("key_column").agg(F.expr("max(key)")).collect())
    return {dimension: max_keys.get(dimension.key) or 0 for dimension in dimensions}


def last_key_mark(dimension: Dimension) -> str:
    return f"last_key/{dimension.table}"


def _load_sequentially(
    warehouse: Warehouse,
    loads: Sequence[tuple[Dimension, Batches, int]],
    null_safe: bool,
) -> None:
    for dimension, batches, last_key in loads:
        changes = _write_changes(warehouse, dimension, batches, null_safe)
        added_count = total(changes.counts, "added")
        needs_write = (
            added_count
            or total(changes.counts, "closed")
            or not warehouse.has(dimension.table)
        )
        key_metadata = {last_key_mark(dimension): last_key + added_count}
        warehouse.commit(
            f"load {dimension.name}",
            (
                {
                    dimension.table: _rewrite_affected_folders(
                        warehouse, dimension, changes, last_key
                    )
                }
                if needs_write
                else {}
            ),
            changes.counts,
            batches.added_to(warehouse, dimension.table) | key_metadata,
        )


def _write_changes(
    warehouse: Warehouse, dimension: Dimension, batches: Batches, null_safe: bool
) -> Snapshot:
    """Compute and write the batches' changes. Only the dimension's current rows are read."""
    stored = warehouse.versions(dimension)
    members = batches.rows_of(warehouse.read(dimension.staging_table))
    if dimension.parent:
        parents = warehouse.versions(dimension.parent)
        incoming = join_parent_keys(members, parents, batches.dates[0])
        changes = find_changes(stored, incoming, null_safe)
    else:
        changes = find_new_members(stored, members, null_safe)
    counters = batches.counters(
        dimension.table, ignored="action = 'ignored'", added="action = 'added'"
    ) | batches.counters(dimension.table, on="closed_on", closed="true")
    return warehouse.write(
        f"{dimension.staging_table}_changes", order_changes(changes), counters
    )


def _rewrite_affected_folders(
    warehouse: Warehouse, dimension: Dimension, changes: Snapshot, last_key: int
) -> list[str]:
    """Rewrite folders with rows to close, add the new versions, and return the table's paths."""
    changes_df = changes.read()
    table = dimension.table
    has_rows_to_close = total(changes.counts, "closed") > 0
    affected_paths = warehouse.paths(table) if has_rows_to_close else []
    if len(affected_paths) > 1:
        closed_keys = changes_df.filter("action = 'closed'").selectExpr(
            f"surrogate_key AS {dimension.key}"
        )
        affected_paths = warehouse.folders_with(table, closed_keys, dimension.key)
    if warehouse.has(table):
        versions = to_version_layout(
            warehouse.read_paths(table, affected_paths), dimension
        )
    else:
        versions = warehouse.versions(dimension)
    if has_rows_to_close:
        versions = close_versions(versions, changes_df)
    versions = versions.unionByName(build_new_versions(changes_df, last_key))
    snapshot = warehouse.write(table, to_table_layout(versions, dimension))
    return [*warehouse.paths_without(table, affected_paths), snapshot.path]
