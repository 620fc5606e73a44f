"""File-based queue that delivers batches of export lines to the streaming jobs."""

import json
from collections.abc import Callable, Iterator
from datetime import date
from itertools import groupby
from math import ceil
from operator import attrgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.model import BACKLOG, table_schema
from martwright.plans.batches import Batches
from martwright.sources.folders import Folder, escape_glob_paths
from martwright.sources.warehouse import Warehouse

_MANIFEST_SCHEMA = "delivery string, label string, batch_dates array<date>"


class Inbox:
    """A queue of deliveries of complete batches, ordered oldest first.

    A delivery is a Parquet folder under ``lines``. Its files appear one at a time, so a manifest
    is written under ``ready`` once it is complete. Jobs that need complete batches stream the
    manifests; jobs that can process partial batches stream the data files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._lines = Folder(spark, f"{path}/lines").create()
        self._ready = Folder(spark, f"{path}/ready").create()

    def deliver(self, batches: Batches) -> None:
        """Write batches and their manifest. New lines for an already delivered date need a label.

        Data that was fully written by an interrupted attempt is not rewritten.
        """
        delivery_id = (
            f"{batches.dates[0]}_{batches.dates[-1]}_{quote(batches.label, safe='')}"
        )
        folder = Folder(self._spark, f"{self._lines.path}/{delivery_id}")
        if not folder.names():
            lines_df = batches.lines.withColumnRenamed("load_date", "batch_date")
            lines_df.write.parquet(folder.path, mode="append")
        elif not folder.holds("_SUCCESS"):
            raise FileExistsError(f"{folder.path} holds part of a delivery")
        manifest = {
            "delivery": delivery_id,
            "label": batches.label,
            "batch_dates": batches.dates,
        }
        self._ready.add_text(f"{delivery_id}.json", json.dumps(manifest, default=str))

    def delivered_dates(self) -> set[date]:
        manifests = (
            json.loads(self._ready.read_text(name)) for name in self._ready.names()
        )
        return {
            date.fromisoformat(day)
            for manifest in manifests
            for day in manifest["batch_dates"]
        }

    def lines(self, files_per_trigger: int | None = None) -> DataFrame:
        """Return a stream of the delivered lines, with their ``batch_date``."""
        reader = self._spark.readStream.schema(table_schema(BACKLOG))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(self._lines.path, recursiveFileLookup=True)

    def notices(self) -> DataFrame:
        """Return a stream of manifests, one row per complete delivery."""
        return self._spark.readStream.schema(_MANIFEST_SCHEMA).json(self._ready.path)

    def announced(self, manifests_df: DataFrame) -> Iterator[Batches]:
        """Yield the manifests' batches in order, combining adjacent deliveries with one label."""
        reader = self._spark.read.schema(table_schema(BACKLOG))
        for label, group in groupby(
            sorted(manifests_df.collect()), key=attrgetter("label")
        ):
            manifests = list(group)
            paths = (
                f"{self._lines.path}/{manifest.delivery}" for manifest in manifests
            )
            dates = {day for manifest in manifests for day in manifest.batch_dates}
            yield Batches.backlog(
                reader.parquet(*escape_glob_paths(paths)), dates, label
            )


def replay_backlog(
    warehouse: Warehouse, job: Callable[[Inbox], StreamingQuery], num_deliveries: int
) -> None:
    """Replay the pending batches through a streaming job to simulate their arrival.

    The batches are split into at most ``num_deliveries`` deliveries. For each one the job resumes
    from its checkpoint and stops once it has caught up, like a scheduled stream.
    """
    inbox = Inbox(warehouse.spark, f"{warehouse.root}/inbox")
    backlog = Batches.waiting(warehouse)
    pending = backlog.only(set(backlog.dates) - inbox.delivered_dates())
    for batches in pending.passes(ceil(len(pending.dates) / num_deliveries) or 1):
        inbox.deliver(batches)
        job(inbox).awaitTermination()
    if not pending.dates:
        job(inbox).awaitTermination()
