"""Streaming jobs that replay the snapshot in ``data_dir`` as their source.

Each job stops after a delivery and resumes from its checkpoint for the next one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.plans.backlog import Backlog
from cartload.plans.load import load_named
from cartload.plans.origin import DELIVERED_IN
from cartload.plans.sandbox import create_sandbox
from cartload.plans.screening import FILE_ORDER
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.sources.files import write_files
from cartload.sources.snapshot import SNAPSHOT_DAY, Snapshot
from cartload.storage.compaction import compact
from cartload.storage.scratch import materialize, create_scratch_folder, workspace
from cartload.streaming.batches import MicroBatchJob, run_available_now, replay
from cartload.streaming.figures import (
    HourlyDepartmentLines,
    LiveDailyRevenue,
    QualityMonitor,
)
from cartload.streaming.loads import FileStreamLoad, RowStreamLoad, create_tick_stream
from cartload.streaming.matching import LineMatcher, union_streams

NUM_DELIVERIES = 3
LATE_RUN = date(2025, 6, 1)


def stream_load_product_files(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load product files as they arrive and return each product with its latest source file."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot, [PRODUCTS])
    uploads = snapshot.uploads(PRODUCTS.name)
    job = FileStreamLoad(lakehouse, PRODUCTS, today, uploads)
    time_bucket = _bucket_by_upload_time(uploads)
    for bucket_id in range(NUM_DELIVERIES):
        write_files(uploads.filter(time_bucket == bucket_id), lakehouse.raw)
        run_available_now(job.writer(create_tick_stream(spark)))
    return job.table.read().select(
        *PRODUCTS.columns, F.col(DELIVERED_IN).alias("source_file")
    )


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Upsert backlog files that arrive out of order and return the orders table."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot, [ORDERS])
    _run_with_replay(
        RowStreamLoad(lakehouse, ORDERS, today),
        snapshot.raw(ORDERS),
        _bucket_by_file_hash(),
    )
    return lakehouse.table(ORDERS).read()


def stream_and_batch_orders(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    late_until: date = LATE_RUN,
) -> DataFrame:
    """Return stored and rejected orders after interleaving streaming, compaction and a batch load.

    Files with run dates up to ``late_until`` are streamed last and do not overwrite newer
    records.
    """
    snapshot = Snapshot(spark, data_dir)
    lakehouse = create_sandbox(snapshot, [ORDERS], uploads=[ORDERS])
    raw_orders = snapshot.raw(ORDERS)
    job = RowStreamLoad(lakehouse, ORDERS, today)
    is_late = F.col("run_date") <= late_until
    job.table.add_bookkeeping()
    with workspace(spark) as scratch:

        def run_stream(df: DataFrame, num_deliveries: int) -> None:
            for (stream,) in replay(scratch, _bucket_by_file_hash(num_deliveries), df):
                run_available_now(job.writer(stream))

        run_stream(raw_orders.filter(~is_late), num_deliveries=2)
        compact(lakehouse.table(ORDERS))
        lakehouse.register(ORDERS)
        load_named(lakehouse, ORDERS.name, today, today)
        run_stream(raw_orders.filter(is_late), num_deliveries=1)
    stored_orders = spark.table(f"{lakehouse.database}.{ORDERS.name}")
    return stored_orders.unionByName(
        lakehouse.rejects.read(ORDERS), allowMissingColumns=True
    )


def stream_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected order lines per run as their files arrive."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    with workspace(spark) as scratch:
        parent_keys = {
            parent: materialize(backlog.known_keys(parent), scratch)
            for parent in ORDER_ITEMS.parents
        }
        job = QualityMonitor(
            create_scratch_folder(spark), ORDER_ITEMS, parent_keys, backlog.today
        )
        _run_with_replay(job, backlog.raw(ORDER_ITEMS), _bucket_by_file_hash())
    return job.counts()


def stream_match_lines_to_orders(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Classify each order line as matched on arrival, matched within 31 days, or orphaned."""
    snapshot = Snapshot(spark, data_dir)
    job = LineMatcher(create_scratch_folder(spark), snapshot.orders, today)
    sources = snapshot.raw(ORDERS), snapshot.raw(ORDER_ITEMS)
    with workspace(spark) as scratch:
        for orders, lines in replay(scratch, F.col("run_date"), *sources):
            run_available_now(job.writer(union_streams(orders, lines)))
    return job.outcome()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Aggregate daily order counts and revenue, retracting values superseded by corrections."""
    job = LiveDailyRevenue(create_scratch_folder(spark), today)
    _run_with_replay(job, Snapshot(spark, data_dir).raw(ORDERS), _bucket_by_file_hash())
    return job.figures()


def stream_hourly_department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per hour and department, deduplicating redelivered lines."""
    snapshot = Snapshot(spark, data_dir)
    job = HourlyDepartmentLines(create_scratch_folder(spark), snapshot.products)
    _run_with_replay(job, snapshot.raw(ORDER_ITEMS), _bucket_by_file_hash())
    return job.counts()


def _run_with_replay(job: MicroBatchJob, df: DataFrame, delivery_key: Column) -> None:
    with workspace(df.sparkSession) as scratch:
        for (stream,) in replay(scratch, delivery_key, df):
            run_available_now(job.writer(stream))


def _bucket_by_file_hash(num_buckets: int = NUM_DELIVERIES) -> Column:
    return F.pmod(F.xxhash64(*FILE_ORDER), num_buckets)


def _bucket_by_upload_time(upload_log: DataFrame) -> Column:
    """Assign uploads to consecutive time buckets with roughly equal row counts."""
    upload_micros = F.unix_micros("uploaded_at")
    quantiles = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
    (boundaries,) = upload_log.agg(
        F.percentile_approx(upload_micros, quantiles)
    ).first()
    return sum(
        ((upload_micros > boundary).cast("int") for boundary in boundaries or ()),
        F.lit(0),
    )
