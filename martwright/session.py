"""Create a Spark session and run independent jobs concurrently."""

import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 10

# No job depends on these settings. They reduce planning overhead for a load's many short queries:
# dimensions reuse cached generated code, and plan descriptions are minimal because the UI is off.
_SETTINGS = {
    "spark.app.name": "martwright",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master and resource settings come from spark-submit."""
    return SparkSession.builder.config(
        map=_SETTINGS | dict(settings or {})
    ).getOrCreate()


def warn_if_skew_handling_disabled(spark: SparkSession) -> None:
    """Warn if an AQE setting needed to split skewed join partitions at run time is disabled."""
    for setting in (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ):
        if spark.conf.get(setting).lower() != "true":
            warnings.warn(
                f"{setting} is off, so one task may get all rows of a key", stacklevel=3
            )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so nothing is still writing when the
    caller sees the error. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
