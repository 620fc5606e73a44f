"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.folders import Folder
from martwright.sources.warehouse import Metric, Warehouse

# The new paths of the tables that a micro-batch changed, and the counts to log for it.
Changes = tuple[Mapping[str, Iterable[str]], Mapping[Metric, int]]


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_micro_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that is checkpointed in the warehouse under ``name``.

    With a trigger ``interval`` such as '5 minutes' it runs indefinitely. Without one it processes
    all input available at startup and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_micro_batch)
        .outputMode("update")
        .option("checkpointLocation", _checkpoint_path(warehouse, name))
        .trigger(**trigger)
        .start()
    )


def start_idempotent_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_micro_batch: Callable[[DataFrame], Changes],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that commits the output of ``write_micro_batch`` together with the batch ID.

    Spark replays a micro-batch if it stopped before checkpointing its completion. The batch ID in
    the journal shows whether the warehouse has already committed it.
    """
    batch_id_key = f"micro_batch/{name}"
    checkpoint = Folder(warehouse.spark, _checkpoint_path(warehouse, name))
    if warehouse.mark(batch_id_key) is not None and not checkpoint.names():
        raise ValueError(
            f"{name} has been streamed to, but {checkpoint.path} holds no checkpoint"
        )

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(batch_id_key, -1):
            warehouse.commit(
                name, *write_micro_batch(batch_df), marks={batch_id_key: batch_id}
            )
        else:
            # Consume the replayed batch so that stateful operators still update their state.
            batch_df.write.format("noop").mode("append").save()

    return start_stream(stream_df, warehouse, name, process_micro_batch, interval)


def ensure_tables(warehouse: Warehouse, *tables: str) -> None:
    """Create any missing tables as empty, so they can be read before the first micro-batch."""
    if missing := {table: [] for table in tables if not warehouse.has(table)}:
        warehouse.commit("create tables", missing)


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/checkpoints/{name}"
