"""Helpers for creating and configuring Spark sessions and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results: every job also runs with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load runs many short jobs. These three reduce per-job planning and compilation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_cluster_session() -> SparkSession:
    """A session that leaves master, sizing and ``spark.checkpoint.dir`` to spark-submit."""
    return (
        SparkSession.builder.appName("cartload")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local-mode session sized for a single machine."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("cartload").master(f"local[{cores}]")
    return builder.config(map=RECOMMENDED_SETTINGS | local_settings).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, changes: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply settings that must stay isolated from other jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in changes.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, waiting for all before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
