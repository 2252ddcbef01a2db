"""Shared Spark session and test data fixtures."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context

import pytest
from pyspark.sql import SparkSession

from tarnhouse import Lake
from tarnhouse.operators.skew import MIN_BYTES_SETTING
from tarnhouse.session import CONCURRENT_JOBS, build_session
from tarnhouse.storage.scratch import scratch_scope
from tarnhouse.storage.table import BUCKET_BYTES_SETTING
from tests.awkward import generate_edge_case_tables, write_data_folder

# Read-only fixtures that are safe to share between concurrent tests.
SHARED_FIXTURES = {
    "spark",
    "as_if_large",
    "uncoalesced",
    "small_buckets",
    "any_size",
    "awkward_folder",
    "empty_folder",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The suite runs thousands of tiny jobs whose runtime is dominated by code compilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tarnhouse tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """Return a session that forces large-table plans: auto-broadcast is disabled and every hot key is split.

    It also uses a different time zone and ANSI mode, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MIN_BYTES_SETTING, 0)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set(BUCKET_BYTES_SETTING, 10_000)
    return session


@pytest.fixture(scope="session")
def uncoalesced(spark) -> SparkSession:
    """Like `as_if_large`, but with AQE partition coalescing disabled so that small shuffles stay distributed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MIN_BYTES_SETTING, 0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def small_buckets(spark) -> SparkSession:
    """Return a session in which even small tables have many hash buckets."""
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, 20_000)
    return session


@pytest.fixture(params=["spark", "uncoalesced"])
def any_size(request) -> SparkSession:
    """Run a test once with small-table plans and once with large-table plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def workers() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def ahead(request, workers) -> Callable[[Callable], object]:
    """Provide a function that submits `compute(**params)` for all cases of a test and returns this case's result.

    Small Spark jobs spend most of their time waiting, so running them concurrently is several times faster.
    """
    pool, futures = workers

    def get_result(compute: Callable) -> object:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(
                    copy_context().run, compute, **item.callspec.params
                )
        return futures[request.node.nodeid].result()

    return get_result


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's self-contained tests concurrently, as `ahead` does for test cases. Run all others serially."""
    request = pyfuncitem._request
    pool, futures = request.getfixturevalue("workers")
    if not _is_self_contained(pyfuncitem):
        wait(futures.values())
        return None

    def resolve_argument(item: pytest.Function, name: str) -> object:
        if name in ("tmp_path", "lake"):
            folder = (
                request.getfixturevalue("tmp_path_factory").getbasetemp()
                / f"case_{id(item)}"
            )
            folder.mkdir(exist_ok=True)
            return (
                folder
                if name == "tmp_path"
                else Lake(request.getfixturevalue("spark"), str(folder / "lake"))
            )
        param = _get_test_params(item).get(name, name)
        return request.getfixturevalue(param) if name in SHARED_FIXTURES else param

    for item in pyfuncitem.session.items:
        if (
            item.module is pyfuncitem.module
            and item.nodeid not in futures
            and _is_self_contained(item)
        ):
            kwargs = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            futures[item.nodeid] = pool.submit(
                copy_context().run, item.function, **kwargs
            )
    wait(futures.values())
    futures[pyfuncitem.nodeid].result()
    return True


def _get_test_params(item: pytest.Function) -> dict[str, object]:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _is_self_contained(item: pytest.Function) -> bool:
    """Return whether a Spark test needs only shared fixtures, plain parameters and its own `tmp_path` or `lake`."""
    arg_names = set(inspect.signature(item.function).parameters)
    params = {name for name in _get_test_params(item) if not hasattr(item.module, name)}
    return bool(arg_names & {*SHARED_FIXTURES, "lake"}) and arg_names <= {
        *SHARED_FIXTURES,
        *params,
        "tmp_path",
        "lake",
    }
