"""Load deliveries into the warehouse tables.

A load upserts valid rows, writes rejects, then archives its files. Each step is idempotent and
files stay pending until the final step, so an interrupted load can be recovered by rerunning it.
All files for a dataset are read into one DataFrame and merged once.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.errors import CorruptFilesError, MissingParentError, StageFailedError
from cartload.operators.dedup import COPIES_COL
from cartload.operators.validate import REASON_COL, rejected_rows
from cartload.plans.archive import (
    finish_archiving,
    get_or_create_delivery_id,
    write_receipt,
)
from cartload.plans.lakehouse import Lakehouse
from cartload.plans.origin import batch_delivery_timestamp, with_lineage_columns
from cartload.plans.screening import (
    FILE_ORDER,
    deduplicate_and_validate,
    type_rows,
    winners,
)
from cartload.session import run_concurrently
from cartload.sources.files import Manifest, move_files
from cartload.sources.scan import SCAN_ERROR, SHEET_ROW, SOURCE_FILE, scan_files
from cartload.spec import Dataset, group_by_dependency_level
from cartload.storage.location import Location
from cartload.storage.rejects import RUN_DATE
from cartload.storage.scratch import materialize, materialize_with_metrics, workspace

UPSERTED = "upserted"
REJECTS_WRITTEN = "rejects written"
ARCHIVING = "archiving"

Progress = Callable[[Dataset, str], None]

_MAX_CORRUPT_FILES_SHOWN = 10
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Metrics for a single load. Invariant: ``rows_read = duplicates + rejected + valid``.

    ``valid`` counts a key once per file; ``inserted``, ``changed`` and ``unchanged`` count it once.
    """

    dataset: str
    run_date: date
    files: int = 0
    rows_read: int = 0
    duplicates: int = 0
    rejected: int = 0
    valid: int = 0
    inserted: int = 0
    changed: int = 0
    unchanged: int = 0
    archived: int = 0


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def log_progress(dataset: Dataset, step: str) -> None:
    _log.info("%s: %s", dataset.name, step)


def load_all(
    lakehouse: Lakehouse, run_date: date, today: date | None = None
) -> list[LoadResult]:
    """Load every dataset's pending files, parents first, then register the tables in the catalog.

    Raises ``StageFailedError`` naming the first stage that failed; later stages do not start.
    """
    results = for_each_dataset(
        lakehouse, lambda dataset: load_files(lakehouse, dataset, run_date, today)
    )
    with _stage("register"):
        lakehouse.register()
    return results


def load_named(
    lakehouse: Lakehouse, dataset_name: str, run_date: date, today: date | None = None
) -> LoadResult:
    """Load the named dataset's pending files and register its table."""
    dataset = lakehouse.dataset(dataset_name)
    result = load_files(lakehouse, dataset, run_date, today)
    lakehouse.register(dataset)
    return result


def load_files(
    lakehouse: Lakehouse,
    dataset: Dataset,
    run_date: date,
    today: date | None = None,
    on_progress: Progress = log_progress,
) -> LoadResult:
    """Load the dataset's pending files in path order, then archive them.

    ``run_date`` names the reject and archive folders and does not affect validation; ``today`` is
    the reference date for future-date checks. The load is a no-op if no files are pending. A
    corrupt file or a missing parent table raises before anything is written.
    """
    finish_archiving(lakehouse, dataset.name)
    with workspace(lakehouse.spark) as scratch:
        manifest = Manifest.freeze(lakehouse.raw, lakehouse.pending(dataset), scratch)
        if not manifest.count:
            return LoadResult(dataset.name, run_date)
        _require_parents(lakehouse, dataset)
        typed_df = read_and_validate_files(manifest, dataset, scratch)
        delivery_id = get_or_create_delivery_id(lakehouse, dataset.name)
        result = load_rows(
            lakehouse,
            dataset,
            typed_df,
            run_date,
            today,
            delivery_id,
            [SOURCE_FILE],
            on_progress,
        )
        write_receipt(lakehouse, dataset.name, manifest.files, run_date)
        on_progress(dataset, ARCHIVING)
        archived_count = finish_archiving(lakehouse, dataset.name)
    return replace(result, files=manifest.count, archived=archived_count)


def load_rows(
    lakehouse: Lakehouse,
    dataset: Dataset,
    typed_df: DataFrame,
    run_date: date,
    today: date | None = None,
    delivery_id: str | None = None,
    file_order: Sequence[str] = FILE_ORDER,
    on_progress: Progress = log_progress,
) -> LoadResult:
    """Deduplicate and validate typed rows, then upsert the latest valid row for each key.

    Rejects are written under ``run_date`` and overwrite only those from an earlier attempt with
    the same ``delivery_id``.
    """
    _require_parents(lakehouse, dataset)
    parent_dfs = {parent: lakehouse.table(parent).read() for parent in dataset.parents}
    today = today or utc_today()
    with workspace(lakehouse.spark) as scratch:
        validated_df, metrics = materialize_with_metrics(
            deduplicate_and_validate(
                typed_df, dataset, parent_dfs, today, file_order, scratch
            ),
            scratch,
            rows_read=F.coalesce(F.sum(COPIES_COL), F.lit(0)),
            duplicates=F.coalesce(F.sum(F.col(COPIES_COL) - 1), F.lit(0)),
            rejected=F.count(REASON_COL),
            valid=F.count_if(F.isnull(REASON_COL)),
        )
        latest_df = with_lineage_columns(
            winners(validated_df, dataset, file_order),
            batch_delivery_timestamp(run_date),
        )
        upsert_result = lakehouse.table(dataset).upsert(latest_df)
        on_progress(dataset, UPSERTED)
        if metrics["rejected"] or (
            delivery_id and lakehouse.rejects.holds(dataset, delivery_id)
        ):
            rejected_df = rejected_rows(validated_df).withColumn(
                RUN_DATE, F.lit(run_date)
            )
            lakehouse.rejects.write(dataset, rejected_df, delivery_id)
        on_progress(dataset, REJECTS_WRITTEN)
    return LoadResult(dataset.name, run_date, **metrics, **asdict(upsert_result))


def for_each_dataset(
    lakehouse: Lakehouse,
    load_fn: Callable[[Dataset], LoadResult],
    datasets: Sequence[Dataset] = (),
) -> list[LoadResult]:
    """Run ``load_fn`` for each dataset (all by default), parents before children.

    Datasets at the same dependency level run concurrently.
    """

    def run_stage(dataset: Dataset) -> LoadResult:
        with _stage(dataset.name):
            return load_fn(dataset)

    levels = group_by_dependency_level(datasets or lakehouse.datasets)
    return [
        result
        for level in levels
        for result in run_concurrently(lakehouse.spark, run_stage, level)
    ]


def read_and_validate_files(
    manifest: Manifest, dataset: Dataset, scratch: Location
) -> DataFrame:
    """Parse the files once and materialize the typed rows in ``scratch``.

    Raises ``CorruptFilesError`` if any file is corrupt.
    """
    raw_df = scan_files(manifest, dataset.file_format, dataset.columns).drop(SHEET_ROW)
    typed_df, metrics = materialize_with_metrics(
        type_rows(raw_df, dataset), scratch, problems=F.count(SCAN_ERROR)
    )
    if metrics["problems"]:
        corrupt_df = (
            typed_df.dropna(subset=SCAN_ERROR)
            .groupBy(SOURCE_FILE)
            .agg(F.min(SCAN_ERROR))
        )
        first_errors = corrupt_df.orderBy(SOURCE_FILE).take(_MAX_CORRUPT_FILES_SHOWN)
        details = "".join(f"\n  {path}: {error}" for path, error in first_errors)
        raise CorruptFilesError(
            f"{corrupt_df.count()} broken {dataset.name} file(s):{details}"
        )
    return typed_df.drop(SCAN_ERROR)


def quarantine_corrupt_files(lakehouse: Lakehouse, dataset: Dataset) -> int:
    """Move the dataset's corrupt files to ``held/`` in the raw zone, excluding them from loads."""
    with workspace(lakehouse.spark) as scratch:
        manifest = Manifest.freeze(lakehouse.raw, lakehouse.pending(dataset), scratch)
        errors_df = scan_files(manifest, dataset.file_format, dataset.columns).dropna(
            subset=SCAN_ERROR
        )
        corrupt_df = manifest.files.join(
            errors_df, F.col("path") == F.col(SOURCE_FILE), "left_semi"
        )
        return move_files(
            materialize(corrupt_df, scratch), lakehouse.raw, lakehouse.raw / "held"
        )


def _require_parents(lakehouse: Lakehouse, dataset: Dataset) -> None:
    missing = [
        parent.name
        for parent in dataset.parents
        if not lakehouse.table(parent).exists()
    ]
    if missing:
        raise MissingParentError(f"load {' and '.join(missing)} before {dataset.name}")


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error
