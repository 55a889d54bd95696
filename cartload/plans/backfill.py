"""Backfill from deliveries already parsed into rows with ``run_date`` and ``source_file``."""

from collections.abc import Callable, Iterator
from dataclasses import asdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.plans.lakehouse import Lakehouse
from cartload.plans.load import LoadResult, for_each_dataset, load_rows
from cartload.plans.screening import type_rows
from cartload.spec import Dataset
from cartload.storage.rejects import RUN_DATE

RawReader = Callable[[Dataset], DataFrame]


def load_at_once(
    lakehouse: Lakehouse,
    read_raw: RawReader,
    run_date: date,
    today: date | None = None,
    name: str = "backlog",
) -> list[LoadResult]:
    """Load all rows in a single run, so foreign keys can match parent rows from any run date.

    Rerunning with the same ``name`` and run date overwrites that load's rejects. Use a different
    name when loading different rows.
    """

    def load_dataset(dataset: Dataset) -> LoadResult:
        typed_df = type_rows(read_raw(dataset), dataset)
        return load_rows(
            lakehouse, dataset, typed_df, run_date, today, f"{name}-{run_date}"
        )

    return for_each_dataset(lakehouse, load_dataset)


def load_run_by_run(
    lakehouse: Lakehouse,
    read_raw: RawReader,
    today: date | None = None,
    name: str = "backfill",
) -> Iterator[list[LoadResult]]:
    """Load run dates in chronological order, yielding each run's results as it completes.

    Completed loads are checkpointed under ``name`` and skipped when the backfill restarts.
    Rerunning them is not idempotent: an earlier order item could match a parent from a later run.
    """

    def load_dataset(run_date: date, dataset: Dataset) -> LoadResult:
        checkpoint = (
            lakehouse.warehouse
            / "_backfills"
            / name
            / f"{run_date}-{dataset.name}.json"
        )
        if not checkpoint.exists():
            typed_df = type_rows(
                read_raw(dataset).filter(F.col(RUN_DATE) == run_date), dataset
            )
            result = load_rows(
                lakehouse, dataset, typed_df, run_date, today, f"{name}-{run_date}"
            )
            checkpoint.write_json(asdict(result) | {RUN_DATE: run_date.isoformat()})
        return LoadResult(**checkpoint.read_json() | {RUN_DATE: run_date})

    run_dates_df = reduce(
        DataFrame.union,
        (read_raw(dataset).select(RUN_DATE) for dataset in lakehouse.datasets),
    )
    for (run_date,) in sorted(run_dates_df.distinct().collect()):
        yield for_each_dataset(lakehouse, partial(load_dataset, run_date))
