"""Helpers for summing fixed-size arrays across tasks and broadcasting values to executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VALUE_COLUMNS = [f"value_{column}" for column in range(16)]


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[Iterable[pa.RecordBatch], np.ndarray], None],
    size: int,
) -> np.ndarray:
    """Sum the arrays of length ``size`` that ``accumulate(batches, totals)`` fills in each task.

    Partial sums are merged in a shuffle, so the driver collects one copy regardless of task count.
    """
    shape = (size // len(_VALUE_COLUMNS) + 1, len(_VALUE_COLUMNS))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape)
        accumulate(batches, table.reshape(-1)[:size])
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *table[nonzero_rows].T], ["row", *_VALUE_COLUMNS]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in _VALUE_COLUMNS)])
    partial_sums = df.mapInArrow(sum_partition, schema)
    sums = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in _VALUE_COLUMNS))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[sums["row"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in _VALUE_COLUMNS]
    )
    return totals.reshape(-1)[:size]


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions, which executors may lack."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
