"""Shared fixtures for the Spark session and test tables."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tidemark.operators.blocks import TASK_ROWS_CONF_KEY
from tidemark.session import build_session
from tidemark.sources.store import Store

_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's ``side_by_side`` tests concurrently, since each test's small Spark jobs leave most cores idle.

    The first test runs all tests that use the same series layout, and each then reports its own outcome.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        marked_items = [
            item
            for item in pyfuncitem.session.items
            if item.get_closest_marker("side_by_side")
        ]
        args_by_item = {
            item: _resolve_test_args(item, pyfuncitem)
            for item in marked_items
            if _concurrency_group_key(item) == _concurrency_group_key(pyfuncitem)
        }
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            for item, args in args_by_item.items():
                item.stash[_FUTURE_KEY] = pool.submit(item.function, *args)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def _resolve_test_args(item: pytest.Function, running_item: pytest.Function) -> list:
    """Resolve a test's arguments.

    Each test gets its own parameters, temp directory and store, and shares all other fixtures with the running test.
    """
    get_fixture = running_item._request.getfixturevalue
    tmp_dir = get_fixture("tmp_path_factory").mktemp("side-by-side")
    overrides = {
        "tmp_path": tmp_dir,
        "store": Store(get_fixture("spark"), f"{tmp_dir}/store"),
        **_get_test_params(item),
    }
    return [
        overrides[name] if name in overrides else get_fixture(name)
        for name in inspect.signature(item.function).parameters
    ]


def _get_test_params(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _concurrency_group_key(item: pytest.Function) -> tuple:
    return (
        item.module,
        _get_test_params(item).get("either_layout") == "split"
        or "split_series" in item.fixturenames,
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session tuned for thousands of small jobs."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.broadcast.blockSize": "256k",
        "spark.buffer.pageSize": "4m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidemark-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_tables: str) -> str:
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_tables: str) -> str:
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write narrow synthetic tables covering every kind of edge-case row, and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.build_all_tables()
    )


@pytest.fixture(scope="session")
def folders(odd_tables: str, medium_tables: str) -> dict[str, str]:
    return {"odd_tables": odd_tables, "medium_tables": medium_tables}


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in made_up.build_all_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def split_series(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task row limit so that series longer than 130 rows are split into blocks."""
    spark.conf.set(TASK_ROWS_CONF_KEY, "130")
    yield
    spark.conf.unset(TASK_ROWS_CONF_KEY)


@pytest.fixture(params=["whole", "split"])
def either_layout(request: pytest.FixtureRequest) -> None:
    """Run a test once with whole series and once with long series split into blocks."""
    if request.param == "split":
        request.getfixturevalue("split_series")


@pytest.fixture
def store(spark: SparkSession, tmp_path: os.PathLike) -> Store:
    return Store(spark, f"{tmp_path}/store")
