"""Load complete batches as they arrive.

These streams reuse the batch loads, which track the dates they have processed. A batch replayed
after a restart is therefore skipped, and batches that arrive together are applied in date order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.model import FACTS, PRODUCT, Dimension
from martwright.plans.dimensions import load_dimensions
from martwright.plans.facts import load_facts
from martwright.sources.warehouse import Warehouse
from martwright.streaming.inbox import Inbox, replay_backlog
from martwright.streaming.sink import start_stream


def start_dimension_stream(
    warehouse: Warehouse,
    inbox: Inbox,
    dimensions: Sequence[Dimension],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the version history of the given dimensions."""

    def process_micro_batch(manifests_df: DataFrame, _: int) -> None:
        for batches in inbox.announced(manifests_df):
            load_dimensions(warehouse, batches, dimensions)

    stream_name = "-".join(dimension.table for dimension in dimensions)
    return start_stream(
        inbox.notices(), warehouse, stream_name, process_micro_batch, interval
    )


def start_fact_stream(
    warehouse: Warehouse, inbox: Inbox, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming batches into the fact table, with no cutoff for late lines or corrections."""

    def process_micro_batch(manifests_df: DataFrame, _: int) -> None:
        for batches in inbox.announced(manifests_df):
            load_facts(warehouse, batches)

    return start_stream(
        inbox.notices(), warehouse, FACTS, process_micro_batch, interval
    )


def stream_product_versions(
    spark: SparkSession, source: str, target: str | None = None, num_deliveries: int = 2
) -> DataFrame:
    """Stream the pending batches into the product dimension and return it."""
    warehouse = Warehouse(spark, source).branch(target)
    job = partial(start_dimension_stream, warehouse, dimensions=[PRODUCT])
    replay_backlog(warehouse, job, num_deliveries)
    return warehouse.dimension(PRODUCT).select(*PRODUCT.types)


def stream_sales_upsert(
    spark: SparkSession, source: str, target: str | None = None, num_deliveries: int = 2
) -> DataFrame:
    """Stream the pending batches into the fact table and return it."""
    warehouse = Warehouse(spark, source).branch(target)
    replay_backlog(warehouse, partial(start_fact_stream, warehouse), num_deliveries)
    return warehouse.read(FACTS)
