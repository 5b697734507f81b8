import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playledger.session import get_session
from playledger.sources.warehouse import Warehouse
from tests.odd_rows import write_edge_case_tables

# Test queries are too short to benefit from the JVM's optimising compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession with a time zone and locale chosen to expose results that depend on either."""
    session = get_session(
        "playledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-Duser.language=tr -Duser.country=TR {FAST_JIT_OPTIONS}",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for a single test."""
    overridden_keys = set()

    def set_conf(overrides: dict[str, str]) -> None:
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def at_scale(settings) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small tables plus rows for every edge case the rules cover."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(small_dir, output_dir)
    return output_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def start_for_each_name(
    request,
) -> Iterator[Callable[[Callable[[str], object]], dict[str, Future]]]:
    """Yield a helper that runs a function in a thread pool for each `name` in this module's selected tests."""
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield lambda func: {name: pool.submit(func, name) for name in names}
