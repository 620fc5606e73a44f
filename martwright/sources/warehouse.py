"""Warehouse storage: a folder of Parquet tables and a journal that serves as their commit log.

Parquet cannot be updated in place, so a step writes new folders and then commits one JSON file to
the journal. That file lists every table's folders, the step's row counts and the *marks*: small
metadata values that must change atomically with a table, such as the batches it has ingested.
Readers only see changes once the file is added, so a failed step changes nothing and a completed
step is durable. Concurrent writing runs are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections import ChainMap
from collections.abc import Hashable, Iterable, Mapping
from datetime import UTC, date, datetime
from functools import partial
from threading import Lock
from typing import Any, NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import (
    CALENDAR_TABLE,
    SHARED_LOOKUP,
    TABLE_TYPES,
    Dimension,
    table_schema,
)
from martwright.operators.calendar import Calendar
from martwright.operators.joins import lookup
from martwright.operators.layouts import to_version_layout, union_all
from martwright.session import run_concurrently, warn_if_skew_handling_disabled
from martwright.sources.folders import Folder, escape_glob_paths, new_work_path
from martwright.sources.snapshots import Snapshot, write_snapshot

logger = logging.getLogger(__name__)

# Table-level marks are named <property>/<table>.
CALENDAR_MARK = f"range/{CALENDAR_TABLE}"

# Superseded folders stay on disk, so use stronger compression than Spark's default.
_COMPRESSION = "zstd"

_RUN_LOG_SCHEMA = """entry bigint, step string, finished_at timestamp,
    counts array<struct<table_name: string, load_date: date, measure: string, rows: bigint>>"""


class Metric(NamedTuple):
    """The key of a count in the run log, such as the rows 'added' to a table on a load date."""

    table_name: str
    load_date: date | None
    measure: str


class Warehouse:
    """The tables under ``root``: those in its journal, and any standalone ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        warn_if_skew_handling_disabled(spark)
        folder = Folder(spark, root)
        self.spark = spark
        self.root = folder.path
        self._journal = Folder(spark, f"{self.root}/journal")
        self._lock = Lock()
        entry = self._last_entry()
        state = json.loads(self._journal.read_text(_entry_name(entry))) if entry else {}
        standalone_tables = {
            name.removesuffix(".parquet"): [f"{self.root}/{name}"]
            for name in folder.names()
            if name.endswith(".parquet")
        }
        self._entry = entry
        self._tables: dict[str, list[str]] = standalone_tables | state.get("tables", {})
        self._marks: dict[str, Any] = state.get("marks", {})

    def branch(self, root: str | None = None) -> Warehouse:
        """Return a shallow clone of this warehouse that receives all writes in its place.

        No data is copied. ``root`` defaults to a new work folder, and passing this warehouse's own
        root reopens it. An existing branch picks up tables changed here since its last sync, such
        as a new export. Raise ``ValueError`` if it also changed them or has a different origin.
        """
        branch = Warehouse(self.spark, root or new_work_path(self.spark, "warehouse"))
        if branch.root == self.root:
            return branch
        if branch._entry:
            changed = self._changed_since(branch)
            tables = {table: self.paths(table) for table in changed}
            marks = {
                name: self.mark(name)
                for name in self._marks
                if name.split("/")[-1] in changed
            }
        else:
            tables = self._tables | branch._tables
            marks = self._marks
        if tables or not branch._entry:
            origin = {"root": self.root, "tables": self._tables}
            branch.commit("open", tables, marks=marks | {"origin": origin})
        return branch

    @property
    def calendar(self) -> Calendar:
        return Calendar(*map(date.fromisoformat, self.mark(CALENDAR_MARK, ())))

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that an earlier step committed along with its tables."""
        return self._marks.get(name, default)

    def has(self, table: str) -> bool:
        return table in self._tables

    def paths(self, table: str) -> list[str]:
        """Return a table's data folders. A standalone table counts as one folder."""
        return list(self._tables.get(table, ()))

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table}")
        return self.read_paths(table, self._tables[table])

    def table_of(self, dimension: Dimension) -> str:
        """Return a dimension's table. Insert-only dimensions may share one until first loaded."""
        is_shared = (
            not dimension.parent
            and not self.has(dimension.table)
            and self.has(SHARED_LOOKUP)
        )
        return SHARED_LOOKUP if is_shared else dimension.table

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension with its own column names."""
        if self.table_of(dimension) == dimension.table:
            return self.read(dimension.table)
        return (
            self.read(SHARED_LOOKUP)
            .filter(f"dimension = '{dimension.name}'")
            .drop("dimension")
            .withColumnsRenamed(
                {"member_key": dimension.key, "member_name": dimension.label}
            )
        )

    def versions(self, dimension: Dimension) -> DataFrame:
        """Read a dimension in the version layout shared by all dimensions."""
        return to_version_layout(self.dimension(dimension), dimension)

    def run_log(self) -> DataFrame:
        """Return the row counts logged by completed steps, by table, load date and measure."""
        entries = self.spark.read.schema(_RUN_LOG_SCHEMA).json(
            escape_glob_paths([self._journal.path]) if self._entry else []
        )
        return entries.selectExpr("entry", "step", "finished_at", "inline(counts)")

    def folders_with(
        self,
        table: str,
        sought: DataFrame,
        *join_keys: str,
        where: str = "true",
        among: list[str] | None = None,
        derived: Iterable[str] = (),
    ) -> list[str]:
        """Find folders with a row that matches ``sought`` on ``join_keys`` and satisfies ``where``.

        Updating those rows requires rewriting only these folders. Only the compared columns are
        read, and only folder paths are collected. ``derived`` holds SQL expressions for additional
        columns that ``where`` may reference, computed before the shuffle.
        """
        paths = self.paths(table) if among is None else among
        if not paths:
            return []
        standalone, managed = _split_paths_by_origin(paths)
        scans = [
            self._scan(table, [path]).withColumn("folder", F.lit(quote(path)))
            for path in standalone
        ]
        if managed:
            folder_expr = (
                "regexp_replace(_metadata.file_path, '/[^/]*+$', '') AS folder"
            )
            scans.append(self._scan(table, managed).selectExpr("*", folder_expr))
        rows = union_all(scans).selectExpr("*", *derived)
        matches = lookup(rows, sought, *join_keys, how="left_semi", where=where)
        folder_uris = matches.select("folder").distinct().collect()
        return sorted(
            (Folder(self.spark, unquote(uri)).path for (uri,) in folder_uris),
            key=paths.index,
        )

    def paths_without(self, table: str, folders: list[str]) -> list[str]:
        return [path for path in self.paths(table) if path not in folders]

    def write(
        self,
        table: str,
        rows: DataFrame,
        counters: Mapping[Hashable, str] | None = None,
        partition_by: str | None = None,
    ) -> Snapshot:
        """Write rows for a table to a new folder. Readers do not see them until committed."""
        path = f"{self.root}/{table}/{uuid4().hex}"
        snapshot = write_snapshot(rows, path, counters, partition_by, _COMPRESSION)
        # A micro-batch is bound to the stream's own session, which plans queries differently.
        return dataclasses.replace(snapshot, spark=self.spark)

    def commit(
        self,
        step: str,
        tables: Mapping[str, Iterable[str]],
        counts: Mapping[Metric, int] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit new table paths, row counts and marks to the journal."""
        metrics = [
            {**metric._asdict(), "rows": count}
            for metric, count in (counts or {}).items()
        ]
        with self._lock:
            state = {
                "entry": self._entry + 1,
                "step": step,
                "finished_at": datetime.now(UTC).isoformat(),
                "counts": metrics,
                "tables": self._tables
                | {table: list(paths) for table, paths in tables.items()},
                "marks": self._marks | dict(marks or {}),
            }
            self._journal.add_text(
                _entry_name(state["entry"]), json.dumps(state, default=str)
            )
            self._entry, self._tables, self._marks = (
                state["entry"],
                state["tables"],
                state["marks"],
            )
        for (table, load_date, measure), count in (counts or {}).items():
            logger.info(
                "%s: %s %s %s %d", step, table, load_date or "-", measure, count
            )

    def replace(self, step: str, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in one commit and return the written rows."""
        return self.replace_all(step, {table: rows})[table].read()

    def replace_all(
        self,
        step: str,
        tables: Mapping[str, DataFrame],
        marks: Mapping[str, Any] | None = None,
    ) -> dict[str, Snapshot]:
        """Overwrite tables concurrently and commit them atomically."""
        writes = [
            partial(self.write, table, rows, {Metric(table, None, "written"): "true"})
            for table, rows in tables.items()
        ]
        snapshots = dict(zip(tables, run_concurrently(self.spark, writes)))
        counts = ChainMap(*(snapshot.counts for snapshot in snapshots.values()))
        self.commit(
            step, {table: [snapshots[table].path] for table in tables}, counts, marks
        )
        return snapshots

    def append(self, step: str, table: str, rows: DataFrame) -> DataFrame:
        """Append to a table in one commit and return the written rows."""
        snapshot = self.write(table, rows, {Metric(table, None, "written"): "true"})
        self.commit(step, {table: [*self.paths(table), snapshot.path]}, snapshot.counts)
        return snapshot.read()

    def read_paths(self, table: str, paths: list[str]) -> DataFrame:
        """Read the given folders of a table, committed or not.

        A standalone table is read separately from its root, so it may use any partition layout.
        """
        standalone, managed = _split_paths_by_origin(paths)
        groups = [[path] for path in standalone] + (
            [managed] if managed or not standalone else []
        )
        return union_all(self._scan(table, group) for group in groups)

    def _changed_since(self, branch: Warehouse) -> list[str]:
        """Return the tables changed in this warehouse since the branch last synced."""
        origin = branch.mark("origin", {})
        if origin.get("root") != self.root:
            raise ValueError(
                f"{branch.root} holds a warehouse that did not start from {self.root}"
            )
        base = origin["tables"]
        changed = [
            table for table, paths in self._tables.items() if paths != base.get(table)
        ]
        if conflicts := [
            table for table in changed if branch._tables.get(table) != base.get(table)
        ]:
            raise ValueError(
                f"{self.root} and {branch.root} have both changed {', '.join(conflicts)}"
            )
        return changed

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read
        if table in TABLE_TYPES:
            reader = reader.schema(table_schema(table))
        elif not paths and self.paths(table):
            reader = reader.schema(self.read(table).schema)
        return reader.parquet(*escape_glob_paths(paths))

    def _last_entry(self) -> int:
        """Find the latest journal entry number by exponential search.

        Entries are numbered consecutively from 1, so a few existence checks avoid a full listing.
        """
        last, stride = 0, 1
        while stride:
            if self._journal.holds(_entry_name(last + stride)):
                last, stride = last + stride, stride * 2
            else:
                stride //= 2
        return last


def _split_paths_by_origin(paths: list[str]) -> tuple[list[str], list[str]]:
    """Split paths into standalone ``<table>.parquet`` tables and journal-managed folders."""
    standalone = [path for path in paths if path.endswith(".parquet")]
    return standalone, [path for path in paths if path not in standalone]


def _entry_name(entry: int) -> str:
    return f"{entry:010d}.json"
