"""Load scenarios, run on a sandbox copy of the snapshot in ``data_dir``."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.union import union_labelled
from cartload.plans import load
from cartload.plans.archive import archive_history, archived_files, restore_files
from cartload.plans.backfill import load_at_once, load_run_by_run
from cartload.plans.backlog import Backlog
from cartload.plans.lakehouse import Lakehouse
from cartload.plans.sandbox import create_sandbox
from cartload.plans.screening import type_rows, winners
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_DATASETS
from cartload.session import run_concurrently
from cartload.sources.files import write_files
from cartload.sources.snapshot import SNAPSHOT_DAY, Snapshot
from cartload.spec import Dataset
from cartload.storage.rejects import RUN_DATE, RejectStore
from cartload.storage.scratch import create_scratch_folder


def load_products(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load the pending CSV files and return the products table."""
    return _load_uploads(Snapshot(spark, data_dir), PRODUCTS, today)


def load_orders(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load the pending workbooks and return the orders table."""
    return _load_uploads(Snapshot(spark, data_dir), ORDERS, today)


def load_order_items(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load pending products and orders, then order items, and return the order items table."""
    return _load_uploads(Snapshot(spark, data_dir), ORDER_ITEMS, today)


def load_all(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the monthly load for all datasets and return their file and row counts."""
    lakehouse = create_sandbox(
        Snapshot(spark, data_dir), RETAIL_DATASETS, uploads=RETAIL_DATASETS
    )

    def collect_metrics(result: load.LoadResult) -> dict:
        stored_rows = spark.table(f"{lakehouse.database}.{result.dataset}").count()
        return asdict(result) | {"stored_rows": stored_rows}

    load_metrics = run_concurrently(
        spark, collect_metrics, load.load_all(lakehouse, today, today)
    )
    return spark.createDataFrame(
        _with_stored_reject_counts(lakehouse, load_metrics),
        "dataset string, files long, rows_read long, duplicates long, rejected long, valid long, "
        "stored_rows long",
    )


def load_replay(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load a delivery, restore it from the archive and replay it. The replay changes no rows."""
    lakehouse = create_sandbox(
        Snapshot(spark, data_dir), RETAIL_DATASETS, uploads=RETAIL_DATASETS
    )
    initial_metrics = _collect_stored_counts(
        lakehouse, load.load_all(lakehouse, today, today)
    )
    restore_files(lakehouse, today)
    replay_metrics = _collect_stored_counts(
        lakehouse, load.load_all(lakehouse, today + timedelta(days=1), today)
    )
    return spark.createDataFrame(
        _with_stored_reject_counts(lakehouse, initial_metrics + replay_metrics),
        "run_date date, dataset string, inserted long, changed long, unchanged long, "
        "rejected long, stored_rows long",
    )


def load_twice_on_one_run_date(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load a delivery and its same-day correction, and return the tables, rejects and archive."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot, RETAIL_DATASETS, uploads=RETAIL_DATASETS)
    load.load_all(lakehouse, today, today)
    folders = (dataset.name for dataset in RETAIL_DATASETS)
    write_files(snapshot.uploads(*folders, delivery="followup_files"), lakehouse.raw)
    load.load_all(lakehouse, today, today)

    dataset_col = F.substring_index("path", "/", 1).alias("dataset")
    tables = {ds.name: lakehouse.table(ds).read() for ds in RETAIL_DATASETS}
    zones = {
        "table": union_labelled("dataset", tables),
        "rejects": lakehouse.rejects.read_all(RETAIL_DATASETS).drop(RUN_DATE),
        "archive": archived_files(lakehouse, today).select(
            dataset_col, "path", "checksum", "location"
        ),
    }
    return union_labelled("zone", zones)


def loaded_file_history(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load products and orders, and return the history of loaded files with their run dates."""
    parents = [PRODUCTS, ORDERS]
    lakehouse = create_sandbox(Snapshot(spark, data_dir), parents, uploads=parents)
    load.for_each_dataset(
        lakehouse, lambda ds: load.load_files(lakehouse, ds, today, today), parents
    )
    return archive_history(lakehouse).select("run_date", "path", "size_bytes")


def initial_load(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Create the three tables from the backlog alone and return statistics per date partition."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot)
    load_at_once(lakehouse, snapshot.raw, today, today)

    def compute_partition_stats(dataset: Dataset) -> DataFrame:
        partitions = lakehouse.table(dataset).read().groupBy(*dataset.partition_by)
        return partitions.agg(
            F.count("*").alias("row_count"),
            F.min(*dataset.key).alias("min_key"),
            F.max(*dataset.key).alias("max_key"),
            sum(F.count_if(F.isnull(name)) for name in dataset.columns).alias(
                "null_cells"
            ),
        )

    stats_df = union_labelled(
        "dataset", {ds.name: compute_partition_stats(ds) for ds in RETAIL_DATASETS}
    )
    return stats_df.filter(F.col("row_count") > 0).select(
        "dataset", "date", "row_count", "min_key", "max_key", "null_cells"
    )


def backfill_runs(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load the backlog one run date at a time and return metrics per run and dataset."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot, RETAIL_DATASETS)
    runs = load_run_by_run(lakehouse, snapshot.raw, today)
    load_metrics = [
        metrics
        for results in runs
        for metrics in _collect_stored_counts(lakehouse, results)
    ]
    return spark.createDataFrame(
        _with_stored_reject_counts(lakehouse, load_metrics),
        "run_date date, dataset string, rows_read long, duplicates long, rejected long, "
        "inserted long, changed long, stored_rows long",
    )


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole order items backlog without foreign key checks and return the table."""
    table = create_sandbox(Snapshot(spark, data_dir), [ORDER_ITEMS]).table(ORDER_ITEMS)
    table.upsert(
        winners(Backlog.of_snapshot(spark, data_dir).checked(ORDER_ITEMS), ORDER_ITEMS)
    )
    return table.read()


def register_tables(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Query the registered tables for row counts per date after a load changes the partitions."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot, RETAIL_DATASETS)
    lakehouse.register()
    load.load_rows(
        lakehouse, ORDERS, type_rows(snapshot.raw(ORDERS), ORDERS), today, today
    )
    table_names = lakehouse.register()
    return spark.sql(f"""
        SELECT 'products' AS table_name, CAST(NULL AS DATE) AS date, count(*) AS row_count
        FROM {table_names["products"]} HAVING count(*) > 0
        UNION ALL SELECT 'orders', date, count(*) FROM {table_names["orders"]} GROUP BY date
        UNION ALL SELECT 'order_items', date, count(*) FROM {table_names["order_items"]} GROUP BY date
        """)


def rejects_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write backlog rejects for all datasets and runs to CSV and read them as one DataFrame."""
    return _write_rejects(spark, data_dir, RETAIL_DATASETS).read_all(RETAIL_DATASETS)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order items in the reject files by rejection reason, most frequent first."""
    return _write_rejects(spark, data_dir, [ORDER_ITEMS]).count_by_reason(ORDER_ITEMS)


def _load_uploads(snapshot: Snapshot, dataset: Dataset, today: date) -> DataFrame:
    required_datasets = [*dataset.parents, dataset]
    lakehouse = create_sandbox(snapshot, required_datasets, uploads=required_datasets)
    load.for_each_dataset(
        lakehouse,
        lambda ds: load.load_files(lakehouse, ds, today, today),
        required_datasets,
    )
    return lakehouse.table(dataset).read()


def _collect_stored_counts(
    lakehouse: Lakehouse, results: Sequence[load.LoadResult]
) -> list[dict]:
    def collect_metrics(result: load.LoadResult) -> dict:
        stored_rows = lakehouse.table(lakehouse.dataset(result.dataset)).count()
        return asdict(result) | {"stored_rows": stored_rows}

    return run_concurrently(lakehouse.spark, collect_metrics, results)


def _with_stored_reject_counts(
    lakehouse: Lakehouse, load_metrics: Sequence[dict]
) -> list[dict]:
    """Return the metrics with ``rejected`` recounted from the reject files in a single pass."""
    counts_df = (
        lakehouse.rejects.read_all(lakehouse.datasets)
        .groupBy("dataset", RUN_DATE)
        .count()
    )
    reject_counts = {
        (dataset, run_date): count for dataset, run_date, count in counts_df.collect()
    }
    return [
        metrics
        | {"rejected": reject_counts.get((metrics["dataset"], metrics[RUN_DATE]), 0)}
        for metrics in load_metrics
    ]


def _write_rejects(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset]
) -> RejectStore:
    backlog = Backlog.of_snapshot(spark, data_dir)
    store = RejectStore(create_scratch_folder(spark))
    run_concurrently(
        spark, lambda dataset: store.write(dataset, backlog.rejected(dataset)), datasets
    )
    return store
