"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartload.errors import CartloadError
from cartload.sizing import (
    estimate_partition_count,
    get_shuffle_partitions,
    estimate_task_count,
)
from cartload.storage.location import Location, ManagedFolder, unique_name


def scratch_root(spark: SparkSession) -> Location:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise CartloadError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartload-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / "cartload"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a shared scratch folder for results that the caller will read later."""
    return scratch_root(spark).new_folder()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Location]:
    """Yield a new shared scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.discard()


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under ``folder`` and read them back.

    This truncates the lineage and gives downstream plans accurate sizes and column pruning.
    """
    spark = rows.sparkSession
    target = (folder or scratch_root(spark)) / unique_name()
    rows.write.parquet(target.uri)
    return spark.read.schema(rows.schema).parquet(target.uri)


def materialize_with_metrics(
    rows: DataFrame, folder: Location | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, folder), observation.get


@contextmanager
def cached(rows: DataFrame, *by: str) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits, optionally repartitioned on the ``by`` columns.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    # Spark does not automatically coalesce small shuffle partitions in a cached plan.
    num_partitions = estimate_partition_count(rows)
    if by and estimate_task_count(rows) > 1:
        # Without an explicit count, Spark skips the shuffle if the partitioning already matches.
        rows = rows.repartition(*by)
    elif by:
        rows = rows.repartition(num_partitions, *by)
    elif num_partitions < get_shuffle_partitions(rows.sparkSession):
        rows = rows.coalesce(num_partitions)
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
