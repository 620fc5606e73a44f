import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martwright.plans.install import create_warehouse
from martwright.session import get_session
from martwright.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_source_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.shop import write_shop_tables

# The tests run thousands of tiny jobs, which finish faster with only the JVM's C1 compiler.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Submit the selected SQL comparisons up front, since one small job leaves most cores idle.

    They run concurrently with earlier tests, each in its own session to isolate its configuration.
    """

    def run_comparison(
        spark: SparkSession, folder: str, job: Callable, sql: str
    ) -> None:
        assert_matches_sql(job(spark.newSession(), folder), folder, sql)

    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    cases = [
        (case["tables"], case["job"], case["sql"])
        for case in test_params
        if "sql" in case
    ]
    pool = ThreadPoolExecutor(4)
    get_fixture = request.getfixturevalue
    yield {
        case: pool.submit(
            run_comparison, get_fixture("spark"), get_fixture(case[0]), *case[1:]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return create_warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark: SparkSession):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def run_on(spark: SparkSession, tmp_path: Path):
    """Run a job on the shop test dataset and the given tables, and return its sorted rows."""

    def run_job(job: Callable, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(job(spark, write_shop_tables(tmp_path, **tables)))

    return run_job
