"""Shared fixtures for the Spark session, test snapshots and an empty lakehouse."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cartload.plans.lakehouse import Lakehouse
from cartload.session import create_local_session
from cartload.storage.location import Location
from tests.support.awkward import write_snapshot
from tests.support.frames import NON_DEFAULT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_snapshot(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_snapshot(folder, empty=True)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark) -> Iterator[str]:
    with settings(spark, NON_DEFAULT_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def started(request, spark) -> Iterator[dict[str, Future]]:
    """Submit the ``query`` of each selected test in the module to a thread pool.

    Query planning dominates on small data, so running concurrently saves considerable time.
    """

    def run_query(query, snapshot_name: str, folder: str) -> pa.Table:
        session = spark.newSession()
        with settings(
            session, NON_DEFAULT_SETTINGS if snapshot_name == "awkward" else {}
        ):
            return query(session, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in request.session.items:
            if test.module is request.module and "result" in test.fixturenames:
                query, snapshot_name = (
                    test.callspec.params[name] for name in ("query", "data_dir")
                )
                folder = request.getfixturevalue(f"{snapshot_name}_dir")
                futures[test.nodeid] = pool.submit(
                    run_query, query, snapshot_name, folder
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started, query, data_dir) -> pa.Table:
    """Return the result of running the test's ``query`` parameter on ``data_dir``."""
    return started[request.node.nodeid].result()


@pytest.fixture
def ask(data_dir):
    """Yield a function that runs DuckDB SQL on ``data_dir`` and returns rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield lambda sql: connection.sql(sql).to_arrow_table().to_pylist()


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def house(folder) -> Lakehouse:
    return Lakehouse.below(folder, database=folder.name.lower())
