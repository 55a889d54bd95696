"""Compare DataFrames with expected rows and inspect their query plans."""

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Frame = DataFrame | pa.Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Results must not depend on these settings, so the edge-case snapshot is read with all overridden.
NON_DEFAULT_SETTINGS = NO_BROADCAST | {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def records(df: Frame) -> list[dict]:
    return _table(df).to_pylist()


def collect_sorted_tuples(df: Frame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        (_normalize_timestamps(row.values()) for row in records(df)), key=_sort_key
    )


def assert_rows(df: Frame, expected: Iterable[Mapping], ordered: bool = False) -> None:
    """Assert that ``df`` contains exactly the expected rows, within floating-point tolerance."""
    table = _table(df)
    actual_rows = [_normalize_timestamps(row.values()) for row in records(table)]
    expected_rows = [
        _normalize_timestamps(row[name] for name in table.column_names)
        for row in expected
    ]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), f"{left} != {right}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its jobs scanned, based on task metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def _table(df: Frame) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def _normalize_timestamps(values: Iterable) -> tuple:
    return tuple(
        v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in values
    )


def _sort_key(row: tuple) -> list:
    return [(v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
