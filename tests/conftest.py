from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickflow import build_session
from tests.building import StreamHarness, write_archive
from tests.odd_rows import generate_edge_case_tables

_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    # Test jobs are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def first_session() -> SparkSession:
    spark = build_session("clickflow tests", "local[8]", _SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    # Initialize foreachBatch up front, because its setup on first use is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    return spark


@pytest.fixture
def spark(first_session: SparkSession) -> SparkSession:
    """Return an isolated session whose configuration the test can safely change."""
    return first_session.newSession()


@pytest.fixture(scope="module")
def threads() -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, first_session, threads) -> Callable:
    """Return a runner that calls ``check(spark, **params)`` for a parametrized test case.

    Small jobs are dominated by single-threaded query planning, so the first case submits the checks
    for all selected cases, each in its own session. Each case then waits for its own result.
    """

    def run_check(check: Callable) -> object:
        for item in request.session.items:
            if item.function is request.function and _OUTCOME not in item.stash:
                session = first_session.newSession()
                item.stash[_OUTCOME] = threads.submit(
                    check, session, **item.callspec.params
                )
        return request.node.stash[_OUTCOME].result()

    return run_check


@pytest.fixture(scope="session")
def shared_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_archive(shared_tables) -> str:
    return str(shared_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_archive(shared_tables) -> str:
    return str(shared_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def archives(medium_archive, odd_archive, empty_archive) -> dict[str, str]:
    return {"medium": medium_archive, "odd": odd_archive, "empty": empty_archive}


@pytest.fixture
def inbox(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)
