"""Load the sales fact table.

New facts are appended as a separate folder. An existing folder is rewritten only if one of its
facts actually changes. Rewrites are partitioned by order date quarter, so that corrections to
recent orders do not rewrite older facts.
"""

import logging
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from martwright import defaults
from martwright.functions.dates import quarter_from_date_key
from martwright.model import (
    FACT_COLUMNS,
    FACTS,
    REJECTED_FACTS,
    REJECTED_LINES,
    STAGED_FACTS,
)
from martwright.operators.fact_keys import add_reject_reasons
from martwright.operators.joins import lookup
from martwright.operators.merge import (
    VALUES_CHANGED,
    CHECKSUM,
    apply_merge,
    drop_unchanged,
    get_latest_updates,
    plan_merge,
    validate_row_ids,
)
from martwright.operators.staging import summarize_malformed_lines
from martwright.plans.batches import NIGHTS_PER_PASS, Batches
from martwright.plans.extract import MalformedExport
from martwright.plans.staging import stage_facts
from martwright.sources.snapshots import Snapshot
from martwright.sources.warehouse import Metric, Warehouse

logger = logging.getLogger(__name__)

FAILED_BATCHES = "failed_batches"


class MergeResult(NamedTuple):
    """The fact table's paths after a merge, and the incoming facts partitioned by ``fate``."""

    facts: list[str]
    plan: Snapshot


def load_facts(
    warehouse: Warehouse, batches: Batches, strict: bool = False, guarded: bool = False
) -> None:
    """Resolve surrogate keys for the pending batches and merge them into the fact table.

    Lines that fail a dimension lookup go to ``rejected_lines`` and facts rejected by the merge to
    ``rejected_facts``, each with a reason. ``strict`` fails the load on a malformed value.
    ``guarded`` enforces row_id as a unique key, and so is tracked as a separate load: see
    ``upsert_facts_guarded``.
    """
    merge_fn, nights_per_pass = (
        (_merge_guarded, 1) if guarded else (merge_facts, NIGHTS_PER_PASS)
    )
    if guarded:
        batches = replace(batches, label=f"guarded {batches.label}", part_of=batches)
    for chunk in batches.pending(warehouse, FACTS).passes(nights_per_pass):
        if strict and (failure := summarize_malformed_lines(chunk.lines).first()):
            raise MalformedExport(_format_failure(failure))
        stage_facts(warehouse, chunk)
        staged = chunk.rows_of(warehouse.read(STAGED_FACTS))
        incoming = staged.filter("reason IS NULL").selectExpr(
            "load_date", *FACT_COLUMNS
        )
        merge_result = merge_fn(warehouse, chunk, incoming)
        # Uncommitted work is lost on failure, so write the rejects only after the merge is written.
        rejected_lines = add_reject_reasons(
            chunk.lines, staged, warehouse.calendar
        ).filter("reason IS NOT NULL")
        rejected_snapshot = warehouse.write(
            REJECTED_LINES, rejected_lines, chunk.counters(FACTS, rejected="true")
        )
        rejected_fact_paths = merge_result.plan.partition("refused")
        warehouse.commit(
            "merge facts",
            {
                FACTS: merge_result.facts,
                REJECTED_FACTS: [
                    *warehouse.paths(REJECTED_FACTS),
                    *rejected_fact_paths,
                ],
                REJECTED_LINES: [
                    *warehouse.paths(REJECTED_LINES),
                    rejected_snapshot.path,
                ],
            },
            merge_result.plan.counts | rejected_snapshot.counts,
            chunk.added_to(warehouse, FACTS),
        )


def merge_facts(
    warehouse: Warehouse, batches: Batches, incoming: DataFrame
) -> MergeResult:
    """Write, but do not commit, a merge of facts that have resolved keys and a ``load_date``."""
    candidate_folders = _find_candidate_folders(warehouse, incoming)
    action_filters = {
        action: f"action = '{action}'" for action in ("inserted", "updated", "blocked")
    }
    plan_df = plan_merge(
        incoming, warehouse.read_paths(FACTS, candidate_folders)
    ).selectExpr(
        "*",
        "IF(action = 'blocked', 'ambiguous_update', NULL) AS reason",
        """CASE
            WHEN action = 'blocked' THEN 'refused'
            WHEN action = 'updated' OR last_update > load_date THEN 'merged'
            ELSE 'appended'
        END AS fate""",
    )
    plan = warehouse.write(
        FACTS, plan_df, batches.counters(FACTS, **action_filters), partition_by="fate"
    )
    folders = warehouse.paths(FACTS)
    if plan.partition("merged"):
        rows_to_merge = plan.read().filter("fate = 'merged'")
        changed_folders = _find_changed_folders(
            warehouse, get_latest_updates(rows_to_merge), candidate_folders
        )
        merged_rows = apply_merge(
            warehouse.read_paths(FACTS, changed_folders), rows_to_merge
        )
        folders = _rewrite_folders(warehouse, changed_folders, merged_rows)
    return MergeResult([*folders, *plan.partition("appended")], plan)


def load_sales_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Upsert the landed lines on row_id using the existing dimensions, and return all facts."""
    warehouse = Warehouse(spark, source).branch(target)
    load_facts(warehouse, Batches.landed(warehouse, load_date, label))
    return warehouse.read(FACTS)


def load_sales_fact_strict(
    spark: SparkSession, source: str, target: str | None = None, label: str = ""
) -> DataFrame:
    """Merge each backlog batch atomically, oldest first, and return all facts.

    One malformed date or number fails its whole batch, but later batches still run. The table
    ``failed_batches`` is overwritten with the failures, each with an offending column and value.
    """
    warehouse = Warehouse(spark, source).branch(target)
    batches = Batches.waiting(warehouse, label)
    report = warehouse.write(FAILED_BATCHES, summarize_malformed_lines(batches.lines))
    failures = {failure.load_date: failure for failure in report.read().collect()}
    for failure in failures.values():
        logger.warning("%s; nothing of that batch is loaded", _format_failure(failure))
    metrics = {
        Metric(FACTS, day, "batches failed" if day in failures else "batches passed"): 1
        for day in batches.dates
    }
    warehouse.commit("check batches", {FAILED_BATCHES: [report.path]}, metrics)
    load_facts(warehouse, batches.only(set(batches.dates) - set(failures)))
    return warehouse.read(FACTS)


def upsert_facts_guarded(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = defaults.LOAD_DATE,
    label: str = "",
) -> DataFrame:
    """Upsert without introducing duplicate row_ids, and return all facts.

    Exact duplicates are deduplicated. Facts with a null or conflicting row_id are rejected. An
    accepted fact replaces all existing rows with its row_id, so the load is idempotent.
    """
    warehouse = Warehouse(spark, source).branch(target)
    load_facts(warehouse, Batches.landed(warehouse, load_date, label), guarded=True)
    return warehouse.read(FACTS)


def _merge_guarded(
    warehouse: Warehouse, batches: Batches, incoming: DataFrame
) -> MergeResult:
    validated = warehouse.write(
        f"{STAGED_FACTS}_screened",
        validate_row_ids(incoming).selectExpr(
            "*", "IF(reason IS NULL, 'merged', 'refused') AS fate"
        ),
        batches.counters(
            FACTS, accepted="reason IS NULL", refused="reason IS NOT NULL"
        ),
        partition_by="fate",
    )
    accepted = validated.read().filter("fate = 'merged'").select(*FACT_COLUMNS)
    candidate_folders = _find_candidate_folders(warehouse, accepted)
    upserted = warehouse.write(
        FACTS, drop_unchanged(accepted, warehouse.read_paths(FACTS, candidate_folders))
    )
    row_ids = upserted.read().select("row_id")
    changed_folders = warehouse.folders_with(
        FACTS, row_ids, "row_id", among=candidate_folders
    )
    unchanged_rows = lookup(
        warehouse.read_paths(FACTS, changed_folders), row_ids, "row_id", how="left_anti"
    )
    return MergeResult(
        [*_rewrite_folders(warehouse, changed_folders, unchanged_rows), upserted.path],
        validated,
    )


def _find_candidate_folders(warehouse: Warehouse, incoming: DataFrame) -> list[str]:
    """Prune multiple folders to those containing an incoming row_id, scanning only that column."""
    folders = warehouse.paths(FACTS)
    row_ids = incoming.select("row_id").distinct()
    return (
        warehouse.folders_with(FACTS, row_ids, "row_id")
        if len(folders) > 1
        else folders
    )


def _find_changed_folders(
    warehouse: Warehouse, updates: DataFrame, candidates: list[str]
) -> list[str]:
    """Return the candidate folders in which an update changes a row.

    Checksums are compared first. Full rows are compared only in folders where all checksums match.
    """
    checksums = updates.selectExpr("row_id", "hash(newer) AS offered")
    mismatched = warehouse.folders_with(
        FACTS,
        checksums,
        "row_id",
        where="checksum != offered",
        among=candidates,
        derived=[CHECKSUM],
    )
    remaining = [folder for folder in candidates if folder not in mismatched]
    return mismatched + warehouse.folders_with(
        FACTS, updates, "row_id", where=VALUES_CHANGED, among=remaining
    )


def _rewrite_folders(
    warehouse: Warehouse, folders: list[str], df: DataFrame
) -> list[str]:
    """Write ``df`` by quarter to replace ``folders``, and return the table's new folder list."""
    with_quarter = df.selectExpr("*", quarter_from_date_key("order_date_key"))
    snapshot = warehouse.write(FACTS, with_quarter, partition_by="quarter")
    return [*warehouse.paths_without(FACTS, folders), *snapshot.partitions()]


def _format_failure(failure: Row) -> str:
    return (
        f"the line with row_id {failure.row_id} of {failure.load_date} "
        f"has the unreadable {failure.column_name} {failure.value!r}"
    )
