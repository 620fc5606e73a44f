"""Batch tracking for idempotent loads of one or more nightly exports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_literal
from martwright.model import BACKLOG, EXPORT_COLUMNS, LANDING
from martwright.sources.warehouse import Metric, Warehouse

logger = logging.getLogger(__name__)

# Maximum nightly batches per pass. Bounds the state held per business key and per row_id.
NIGHTS_PER_PASS = 31


@dataclass(frozen=True)
class Batches:
    """Export lines with a ``load_date`` column, and their sorted load dates.

    Each batch is identified by its date and a content digest, and is loaded into a table only once.
    A different export with the same date is still loaded. To reload an identical export, give it
    a new ``label``.
    """

    lines: DataFrame
    dates: tuple[date, ...]
    label: str = ""
    part_of: Batches | None = None

    @classmethod
    def single(cls, lines: DataFrame, load_date: date, label: str = "") -> Batches:
        dated_lines = lines.selectExpr(
            f"{date_literal(load_date)} AS load_date", *EXPORT_COLUMNS
        )
        return cls(dated_lines, (load_date,), label)

    @classmethod
    def landed(cls, warehouse: Warehouse, load_date: date, label: str = "") -> Batches:
        """Create a single batch from the landing table."""
        return cls.single(warehouse.read(LANDING), load_date, label)

    @classmethod
    def waiting(cls, warehouse: Warehouse, label: str = "") -> Batches:
        """Create batches from the backlog table."""
        return cls.backlog(warehouse.read(BACKLOG), label=label)

    @classmethod
    def backlog(
        cls, lines: DataFrame, dates: Iterable[date] | None = None, label: str = ""
    ) -> Batches:
        """Create one batch per ``batch_date``, collecting the distinct dates unless provided."""
        if dates is None:
            dates = (
                row.batch_date
                for row in lines.select("batch_date").distinct().collect()
            )
        dated_lines = lines.selectExpr("batch_date AS load_date", *EXPORT_COLUMNS)
        return cls(dated_lines, tuple(sorted(dates)), label)

    def ids(self) -> list[str]:
        """Return the ID of each batch. The first call scans the lines to compute the digests."""
        digests = {day: self._digests.get(day, 0) for day in self.dates}
        return [
            f"{day} {digest:016x} {self.label}".rstrip()
            for day, digest in digests.items()
        ]

    @cached_property
    def _digests(self) -> dict[date, int]:
        """Sum of row hashes per load date, independent of row order and file layout."""
        if self.part_of:
            return self.part_of._digests
        hash_args = ", ".join(
            f"{column}, {column} IS NULL" for column in EXPORT_COLUMNS
        )
        checksums = self.lines.groupBy("load_date").agg(
            F.expr(f"sum(xxhash64({hash_args})::decimal(28, 0))")
        )
        return {day: int(digest) % 2**64 for day, digest in checksums.collect()}

    def only(self, dates: Iterable[date]) -> Batches:
        subset = replace(self, dates=tuple(sorted(dates)), part_of=self)
        if subset.dates == self.dates:
            return self
        return replace(subset, lines=subset.rows_of(self.lines))

    def passes(self, max_batches: int = NIGHTS_PER_PASS) -> Iterator[Batches]:
        for start in range(0, len(self.dates), max_batches):
            yield self.only(self.dates[start : start + max_batches])

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``load_date`` belongs to these batches."""
        filtered = df.filter(
            f"load_date IN ({', '.join(map(date_literal, self.dates)) or 'NULL'})"
        )
        if len(self.dates) == 1:
            # Spark removes literals from grouping keys, which avoids a shuffle downstream.
            return filtered.withColumn("load_date", F.expr(date_literal(self.dates[0])))
        return filtered

    def counters(
        self, table: str, on: str = "load_date", **conditions: str
    ) -> dict[Metric, str]:
        """Build per-batch predicates for write-time row counts, using the date column ``on``."""
        return {
            Metric(table, day, measure): f"{on} = {date_literal(day)} AND ({condition})"
            for day in self.dates
            for measure, condition in conditions.items()
        }

    def pending(self, warehouse: Warehouse, table: str) -> Batches:
        """Return the batches not yet loaded into a table. Raise if any predates its latest load."""
        loaded_ids = set(get_loaded_batch_ids(warehouse, table))
        overlapping = self.only(set(self.dates) & set(map(batch_date, loaded_ids)))
        skipped_ids = loaded_ids.intersection(overlapping.ids())
        for batch_id in sorted(skipped_ids):
            logger.warning(
                "skipped: %s has taken the export %s already", table, batch_id
            )
        dates = sorted(set(self.dates) - set(map(batch_date, skipped_ids)))
        watermark = max(map(batch_date, loaded_ids), default=date.min)
        if dates and dates[0] < watermark:
            raise ValueError(
                f"{table} is loaded up to {watermark}; {dates[0]} comes too late"
            )
        return self.only(dates)

    def fingerprint(self, *other_inputs: object) -> str:
        """Return a deterministic hash of the batch IDs and ``other_inputs``."""
        return sha256(repr((self.ids(), other_inputs)).encode()).hexdigest()

    def added_to(self, warehouse: Warehouse, table: str) -> dict[str, list[str]]:
        """Build the commit metadata that appends these batches to a table's loaded batch IDs."""
        return batches_mark(table, get_loaded_batch_ids(warehouse, table) + self.ids())


def get_loaded_batch_ids(warehouse: Warehouse, table: str) -> list[str]:
    return warehouse.mark(f"batches/{table}", [])


def batches_mark(table: str, batch_ids: list[str]) -> dict[str, list[str]]:
    """Build the commit metadata that sets a table's loaded batch IDs to ``batch_ids``."""
    return {f"batches/{table}": batch_ids}


def batch_date(batch: str) -> date:
    """Parse the load date from a batch ID."""
    return date.fromisoformat(batch.partition(" ")[0])


def total(counts: dict[Metric, int], measure: str) -> int:
    """Sum the row counts for one measure across all batches."""
    return sum(count for metric, count in counts.items() if metric.measure == measure)
