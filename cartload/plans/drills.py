"""Failure scenarios, run on a sandbox copy of the snapshot in ``data_dir``."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.errors import (
    CorruptFilesError,
    MissingParentError,
    SchemaMismatchError,
    UnknownDatasetError,
)
from cartload.operators.ranking import POSITION_COL, with_position_and_previous
from cartload.operators.union import union_labelled
from cartload.plans.archive import archived_files
from cartload.plans.backlog import Backlog
from cartload.plans.lakehouse import Lakehouse
from cartload.plans.load import (
    ARCHIVING,
    REJECTS_WRITTEN,
    UPSERTED,
    Progress,
    load_files,
    load_named,
)
from cartload.plans.sandbox import create_sandbox
from cartload.retail import ORDERS, RETAIL_DATASETS
from cartload.sources.files import Manifest, move_files
from cartload.sources.snapshot import SNAPSHOT_DAY, Snapshot
from cartload.spec import Dataset
from cartload.storage.rejects import RUN_DATE
from cartload.storage.scratch import materialize, workspace
from cartload.storage.table import is_bookkeeping

# Order items before their parents, a misspelt name, the correct order, then a redundant load.
OUT_OF_ORDER_LOADS = (
    "order_items",
    "Orders",
    "products",
    "orders",
    "order_items",
    "orders",
)


class SimulatedInterruption(Exception):
    """Raised to interrupt a load deliberately."""


def stop_after(last_step: str) -> Progress:
    """Return a progress callback that interrupts the load when it reports ``last_step``."""

    def on_progress(dataset: Dataset, step: str) -> None:
        if step == last_step:
            raise SimulatedInterruption(f"{dataset.name}: {step}")

    return on_progress


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Interrupt a load twice, rerun it to completion and return the stored and rejected orders."""
    lakehouse = create_sandbox(Snapshot(spark, data_dir), [ORDERS], uploads=[ORDERS])
    for step in (UPSERTED, REJECTS_WRITTEN):
        with suppress(SimulatedInterruption):
            load_files(lakehouse, ORDERS, today, today, stop_after(step))
    load_files(lakehouse, ORDERS, today, today)
    rejected_df = lakehouse.rejects.read(ORDERS).drop(RUN_DATE)
    return (
        lakehouse.table(ORDERS)
        .read()
        .unionByName(rejected_df, allowMissingColumns=True)
    )


def load_restart_while_archiving(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Interrupt a load during archiving, restart it and return the table, rejects and archive.

    Every second file is moved before the interruption, including the last one. This is the worst
    case, because the restart must not overwrite that file's rows with older ones.
    """
    lakehouse = create_sandbox(Snapshot(spark, data_dir), [ORDERS], uploads=[ORDERS])

    def interrupt_archiving(dataset: Dataset, step: str) -> None:
        if step == ARCHIVING:
            manifest = Manifest.freeze(lakehouse.raw, lakehouse.pending(dataset))
            should_move = (manifest.count - F.col(POSITION_COL)) % 2 == 0
            to_move_df = with_position_and_previous(
                manifest.files, [], ["path"]
            ).filter(should_move)
            move_files(to_move_df, lakehouse.raw, lakehouse.archive_of(today))
            raise SimulatedInterruption(f"{dataset.name}: {step}")

    with suppress(SimulatedInterruption):
        load_files(lakehouse, ORDERS, today, today, interrupt_archiving)
    first_attempt_df = materialize(
        archived_files(lakehouse, today).select("location", F.lit(1).alias("attempt"))
    )
    load_files(lakehouse, ORDERS, today, today)

    archive_df = (
        archived_files(lakehouse, today)
        .drop("path")
        .join(first_attempt_df, "location", "left")
    )
    zones = {
        "table": lakehouse.table(ORDERS).read(),
        "rejects": lakehouse.rejects.read(ORDERS).drop(RUN_DATE),
        "archive": archive_df.fillna({"attempt": 2}),
    }
    return union_labelled("zone", zones)


def enforce_stored_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to upsert the backlog's orders with four different schemas.

    The first three are incompatible with the stored table. Returns the outcome and table state
    after each attempt.
    """
    snapshot = Snapshot(spark, data_dir)
    table = create_sandbox(snapshot, [ORDERS]).table(ORDERS)

    def attempt_upsert(batch_df: DataFrame) -> tuple:
        try:
            replace(table, schema=batch_df.schema).upsert(batch_df)
            outcome, mismatched_cols = "merged", []
        except SchemaMismatchError as error:
            outcome, mismatched_cols = "refused", error.columns
        stored_df = table.as_stored().read()
        stored_cols = sorted(
            name for name in stored_df.columns if not is_bookkeeping(name)
        )
        changed_df = stored_df.select(*ORDERS.columns).subtract(snapshot.orders)
        return (
            outcome,
            mismatched_cols,
            stored_cols,
            stored_df.count(),
            changed_df.count(),
        )

    with workspace(spark) as scratch:
        latest_df = materialize(
            Backlog.of_snapshot(spark, data_dir).winners(ORDERS), scratch
        )
        orders_df = latest_df.select(*ORDERS.columns)
        schema_variants = (
            orders_df.drop("total_amount"),
            orders_df.withColumnsRenamed(
                {"user_id": "customer_id", "order_num": "order_no"}
            ),
            orders_df.withColumn("total_amount", F.array("total_amount")),
            latest_df.select(*reversed(ORDERS.columns), "source_file"),
        )
        return spark.createDataFrame(
            [
                (attempt_no, *attempt_upsert(batch_df))
                for attempt_no, batch_df in enumerate(schema_variants, 1)
            ],
            "attempt int, outcome string, faulty_columns array<string>, "
            "stored_columns array<string>, stored_rows long, changed_rows long",
        )


def load_by_dataset_name(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = OUT_OF_ORDER_LOADS,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Load datasets by name into an initially empty warehouse and return each call's outcome."""
    lakehouse = create_sandbox(Snapshot(spark, data_dir), uploads=RETAIL_DATASETS)
    return spark.createDataFrame(
        [
            (call_no, name, *_attempt_load(lakehouse, name, today))
            for call_no, name in enumerate(names, 1)
        ],
        "call_no int, dataset_type string, outcome string, files_archived long, stored_rows long",
    )


def _attempt_load(
    lakehouse: Lakehouse, name: str, today: date
) -> tuple[str, int, int | None]:
    try:
        result = load_named(lakehouse, name, today, today)
        outcome, archived_count = (
            "loaded" if result.files else "nothing_pending"
        ), result.archived
    except UnknownDatasetError:
        return "unknown_dataset", 0, None
    except MissingParentError:
        outcome, archived_count = "missing_parent", 0
    except CorruptFilesError:
        outcome, archived_count = "failed", 0
    table = lakehouse.table(lakehouse.dataset(name))
    return outcome, archived_count, table.read().count() if table.exists() else None
