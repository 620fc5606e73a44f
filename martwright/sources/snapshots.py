"""Materialize DataFrames as Parquet snapshots, collecting row counts during the write."""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.folders import Folder, escape_glob_paths, new_work_path


@dataclass(frozen=True)
class Snapshot:
    """A fully written Parquet folder and the row counts observed during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    counts: dict[Hashable, int]
    partition_by: str | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *escape_glob_paths([self.path])
        )

    def partition(self, value: object) -> list[str]:
        """Return a list containing the partition's path, or an empty list if it has no rows."""
        name = f"{self.partition_by}={value}"
        return (
            [f"{self.path}/{name}"] if Folder(self.spark, self.path).holds(name) else []
        )

    def partitions(self) -> list[str]:
        """Return the paths of all partitions."""
        return [f"{self.path}/{name}" for name in Folder(self.spark, self.path).names()]


def write_snapshot(
    rows: DataFrame,
    path: str,
    counters: Mapping[Hashable, str] | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> Snapshot:
    """Write rows to a new folder, counting those that match each SQL condition in ``counters``.

    Counts are observed in the final stage of the write, so they need no second pass and retried
    tasks are not double-counted.
    """
    observation = Observation()
    if counters:
        count_exprs = ", ".join(
            f"count_if({condition})" for condition in counters.values()
        )
        rows = rows.observe(observation, F.expr(f"array({count_exprs}) AS counts"))
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=partition_by, compression=compression
    )
    counts = (
        dict(zip(counters, observation.get["counts"], strict=True)) if counters else {}
    )
    return Snapshot(rows.sparkSession, path, rows.schema, counts, partition_by)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing rows to the shared work folder and reading them back.

    The result survives executor loss, and Spark uses its file size to decide whether to broadcast.
    """
    return write_snapshot(rows, new_work_path(rows.sparkSession, purpose)).read()


def materialize_partitions(
    rows: DataFrame, purpose: str, by: str
) -> Callable[[str], DataFrame]:
    """Materialize rows partitioned on ``by`` in one job, and return a per-partition reader.

    Each partition is read separately, so Spark can broadcast a small one even if another is large.
    """
    spark = rows.sparkSession
    snapshot = write_snapshot(rows, new_work_path(spark, purpose), partition_by=by)
    schema = rows.drop(by).schema
    return lambda value: spark.read.schema(schema).parquet(
        *escape_glob_paths(snapshot.partition(value))
    )
