"""Test that jobs return the same rows after losing shuffle output, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from martwright.llm import jobs
from tests.llm.corpora import to_multiset


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister the map output of each new shuffle once, as soon as it completes."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    statuses = tracker.shuffleStatuses()
    stop_event = Event()
    lost_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    def drop_shuffle_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                status = statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job",
    [
        jobs.export_token_records,
        jobs.find_nearest_embeddings,
        jobs.flag_benchmark_overlaps,
        jobs.measure_repeated_bytes,
        jobs.group_similar_documents,
    ],
)
def test_shuffle_loss_does_not_change_results(spark, data_dir, configure, job):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    source_dir = str(data_dir / "sf0.001")
    expected = to_multiset(job(spark, source_dir))
    with simulate_shuffle_loss(spark) as lost_ids:
        assert to_multiset(job(spark, source_dir)) == expected
    assert lost_ids
