"""Queries that scan and validate the raw zone of the snapshot in ``data_dir``."""

from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.union import union_labelled
from cartload.plans.archive import archive_files
from cartload.plans.sandbox import create_sandbox
from cartload.plans.screening import type_rows
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_DATASETS
from cartload.sources.files import Manifest, checksum_files, list_files, write_files
from cartload.sources.scan import SHEET_ROW, FileFormat, fail_on_scan_errors, scan_files
from cartload.sources.snapshot import SNAPSHOT_DAY, Snapshot
from cartload.sources.workbook import Workbook
from cartload.spec import Dataset
from cartload.uploads import checks

RUN_START = datetime.combine(SNAPSHOT_DAY, time(3), timezone.utc)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that the next load will read, in load order."""
    return checks.load_positions(
        create_sandbox(Snapshot(spark, data_dir), uploads=RETAIL_DATASETS).pending()
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unmodified records from all pending product files."""
    return _scan(Snapshot(spark, data_dir), PRODUCTS, PRODUCTS.file_format).drop(
        SHEET_ROW
    )


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from all pending order line workbooks, with source file and row number."""
    raw_df = _scan(Snapshot(spark, data_dir), ORDER_ITEMS, ORDER_ITEMS.file_format)
    return type_rows(raw_df, ORDER_ITEMS)


def xlsx_named_sheet_scan(
    spark: SparkSession, data_dir: str, sheet: int | str = "Adjustments"
) -> DataFrame:
    """Read typed rows from ``sheet`` in each pending order workbook that contains it."""
    raw_df = _scan(Snapshot(spark, data_dir), ORDERS, Workbook(sheet, optional=True))
    return type_rows(raw_df, ORDERS)


def file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending or held file is readable and has the expected columns."""
    return checks.check_headers(Snapshot(spark, data_dir).uploads(), RETAIL_DATASETS)


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pending files that are byte-for-byte duplicates of an earlier upload."""
    pending_files = Snapshot(spark, data_dir).uploads(
        *(dataset.name for dataset in RETAIL_DATASETS)
    )
    return checks.find_duplicate_uploads(pending_files)


def archive_loaded_files(
    spark: SparkSession, data_dir: str, listed_at: datetime = RUN_START
) -> DataFrame:
    """Archive the files pending at ``listed_at``, then list the raw and archive zones."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot)
    write_files(snapshot.uploads(), lakehouse.raw)
    eligible_uploads = snapshot.uploads().filter(F.col("uploaded_at") <= listed_at)
    loaded_files = lakehouse.pending().join(eligible_uploads, "path", "left_semi")
    archive_files(lakehouse, "all", loaded_files, listed_at.date())

    zones = {"raw": lakehouse.raw, "archive": lakehouse.archive}
    files_by_zone = {
        name: checksum_files(list_files(zone), zone) for name, zone in zones.items()
    }
    return union_labelled("zone", files_by_zone).withColumnRenamed("path", "location")


def _scan(snapshot: Snapshot, dataset: Dataset, file_format: FileFormat) -> DataFrame:
    lakehouse = create_sandbox(snapshot, uploads=[dataset])
    manifest = Manifest.freeze(lakehouse.raw, lakehouse.pending(dataset))
    return fail_on_scan_errors(scan_files(manifest, file_format, dataset.columns))
