"""Archive loaded files from the raw zone and restore them for reprocessing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.plans.lakehouse import Lakehouse
from cartload.sizing import get_task_slots
from cartload.sources.files import (
    FILE_COLUMNS,
    checksum_files,
    copy_files,
    list_files,
    move_files,
)
from cartload.storage.location import Location, unique_name


def get_or_create_delivery_id(lakehouse: Lakehouse, job: str) -> str:
    """Return the ID of the job's current delivery, which is stable until its files are archived."""
    if not _delivery_id_location(lakehouse, job).exists():
        _delivery_id_location(lakehouse, job).write_json(
            {"name": f"load-{unique_name()}"}
        )
    return _delivery_id_location(lakehouse, job).read_json()["name"]


def archive_files(
    lakehouse: Lakehouse, job: str, files: DataFrame, run_date: date
) -> int:
    """Move only the listed files to ``archived/<run_date>/`` and return the file count.

    Receipts are tracked per ``job``, so jobs on different folders can run concurrently.
    """
    write_receipt(lakehouse, job, files, run_date)
    return finish_archiving(lakehouse, job)


def write_receipt(
    lakehouse: Lakehouse, job: str, files: DataFrame, run_date: date
) -> None:
    """Record the listed files as loaded and ready to archive.

    Without a receipt, an interrupted move would leave some loaded files pending, and reloading
    only those files could overwrite newer rows with older ones.
    """
    finish_archiving(lakehouse, job)
    receipt_id = unique_name()
    metadata_cols = {"run_date": F.lit(run_date), "receipt": F.lit(receipt_id)}
    receipt_df = files.select("path", "size_bytes", "modified_at").withColumns(
        metadata_cols
    )
    receipt_df.write.parquet((_receipts(lakehouse) / "files" / receipt_id).uri)
    _pending_marker_location(lakehouse, job).write_json(
        {"receipt": receipt_id, "run_date": run_date.isoformat()}
    )


def finish_archiving(lakehouse: Lakehouse, job: str) -> int:
    """Archive any remaining files in the job's latest receipt.

    Returns the receipt's file count, or 0 if archiving was already complete.
    """
    if not _pending_marker_location(lakehouse, job).exists():
        return 0
    marker = _pending_marker_location(lakehouse, job).read_json()
    receipt_dir = _receipts(lakehouse) / "files" / marker["receipt"]
    finished_dir = _receipts(lakehouse) / "finished"
    files_df = lakehouse.spark.read.schema(FILE_COLUMNS).parquet(receipt_dir.uri)
    repartitioned_df = files_df.repartition(get_task_slots(lakehouse.spark))
    moved_count = move_files(
        repartitioned_df, lakehouse.raw, lakehouse.archive_of(marker["run_date"])
    )
    if _delivery_id_location(lakehouse, job).exists():
        _delivery_id_location(lakehouse, job).move_to(
            receipt_dir / f"_delivery-{unique_name()}.json"
        )
    finished_dir.make_folder()
    _pending_marker_location(lakehouse, job).move_to(
        finished_dir / f"{unique_name()}.json"
    )
    return moved_count


def archive_history(lakehouse: Lakehouse) -> DataFrame:
    """Return all previously loaded files with the ``run_date`` of each load."""

    def read_receipts(subdir: str, file_format: str, schema: str) -> DataFrame:
        folder = _receipts(lakehouse) / subdir
        paths = [folder.uri] if folder.exists() else []
        return lakehouse.spark.read.load(
            paths, file_format, schema, recursiveFileLookup=True
        )

    files_df = read_receipts(
        "files", "parquet", f"{FILE_COLUMNS}, run_date date, receipt string"
    )
    return files_df.join(
        read_receipts("finished", "json", "receipt string"), "receipt", "semi"
    ).drop("receipt")


def archived_files(lakehouse: Lakehouse, run_date: date) -> DataFrame:
    """List a run's archived files with their ``location``, original ``path`` and ``checksum``."""
    archive_dir = lakehouse.archive_of(run_date)
    loaded_df = (
        archive_history(lakehouse)
        .filter(F.col("run_date") == run_date)
        .select("path")
        .distinct()
    )
    checksums_df = checksum_files(
        list_files(archive_dir), archive_dir
    ).withColumnRenamed("path", "name")
    relative_dir = archive_dir.uri.removeprefix(lakehouse.archive.uri).lstrip("/")
    return checksums_df.join(loaded_df, F.col("name") == F.col("path"), "left").select(
        F.concat(F.lit(f"{relative_dir}/"), "name").alias("location"),
        F.coalesce("path", F.regexp_replace("name", r"~\d+\z", "")).alias("path"),
        "checksum",
    )


def restore_files(lakehouse: Lakehouse, run_date: date) -> int:
    """Copy a run's archived files back to their original paths for reprocessing."""
    archive_dir = lakehouse.archive_of(run_date)
    return copy_files(list_files(archive_dir), archive_dir, lakehouse.raw)


def _receipts(lakehouse: Lakehouse) -> Location:
    return lakehouse.warehouse / "_receipts"


def _pending_marker_location(lakehouse: Lakehouse, job: str) -> Location:
    return _receipts(lakehouse) / "jobs" / job / "unfinished.json"


def _delivery_id_location(lakehouse: Lakehouse, job: str) -> Location:
    return _receipts(lakehouse) / "jobs" / job / "delivery.json"
