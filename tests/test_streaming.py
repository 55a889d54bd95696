"""Tests that streaming jobs restarted after a mid-batch failure match an uninterrupted run."""

import itertools
import os
from datetime import date, datetime, timedelta, timezone

import pytest

from cartload.plans import archive
from cartload.plans.load import load_files
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.storage.compaction import compact
from cartload.storage.rejects import RejectStore
from cartload.storage.table import Table
from cartload.streaming.batches import run_available_now, read_delivery_stream
from cartload.streaming.figures import (
    HourlyDepartmentLines,
    LiveDailyRevenue,
    QualityMonitor,
)
from cartload.streaming.loads import FileStreamLoad, RowStreamLoad, create_tick_stream
from cartload.streaming.matching import LineMatcher, union_streams
from tests.support.deliveries import DAY, RUN, orders_file, products_file, raw
from tests.support.faults import corrupt_parquet_rows, stopping_at
from tests.support.frames import collect_sorted_tuples
from tests.support.uploads import read_zone_files, upload

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
NEXT_DAY = DAY + timedelta(days=1)


class StreamFixture:
    """A file-based streaming source that tests can append raw rows to."""

    def __init__(self, folder, dataset):
        self.inbox = folder / dataset.name
        self.dataset = dataset
        self.numbers = itertools.count()
        self.stream = read_delivery_stream(
            self.inbox, raw(folder.spark, dataset).schema
        )

    def send(self, *rows):
        batch_dir = self.inbox / next(self.numbers)
        raw(self.inbox.spark, self.dataset, *rows).write.parquet(batch_dir.uri)


def run_with_batch_retry(job, stream):
    """Process a micro-batch, fail before Spark commits it, then restart so it is replayed."""

    def process_then_fail(batch_df, batch_id):
        job.process(batch_df, batch_id)
        raise OSError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run_available_now(job.writer(stream).foreachBatch(process_then_fail))
    run_available_now(job.writer(stream))


def test_late_arriving_file_does_not_overwrite_newer_rows(house, folder):
    source = StreamFixture(folder, ORDERS)
    job = RowStreamLoad(house, ORDERS, RUN)
    source.send((JULY, "a", (1, 9, 30.0, NEXT_DAY)), (JULY, "a", (2, 9, -1.0, DAY)))
    run_with_batch_retry(job, source.stream)
    source.send((JUNE, "z", (1, 9, 10.0, DAY)), (JUNE, "z", (2, 9, 5.0, DAY)))
    source.send((JULY, "b", (3, None, 1.0, DAY)))
    with stopping_at(RejectStore, "write"):
        run_available_now(job.writer(source.stream))
    run_available_now(job.writer(source.stream))

    stored_df = house.table(ORDERS).read().select("order_id", "total_amount", "date")
    assert collect_sorted_tuples(stored_df) == [(1, 30.0, NEXT_DAY), (2, 5.0, DAY)]
    rejected_df = house.rejects.read(ORDERS).select("run_date", "order_id")
    assert collect_sorted_tuples(rejected_df) == [(JULY, 2), (JULY, 3)]


def test_watched_files_are_loaded_in_upload_order_and_archived(house, tmp_path):
    def upload_products(name, mtime_offset, *rows):
        upload(tmp_path / "raw" / "products", {name: products_file(*rows)})
        os.utime(
            tmp_path / "raw" / "products" / name, (1_750_000_000 + mtime_offset,) * 2
        )

    job = FileStreamLoad(house, PRODUCTS, RUN)
    tick_stream = create_tick_stream(house.spark)
    upload_products("z y%20", 10, (1, "first"), (2, "first"), (8, None))
    upload_products("sub/a", 30, (1, "third"))
    with stopping_at(archive, "move_files"):
        run_available_now(job.writer(tick_stream))
    assert len(read_zone_files(tmp_path / "raw")) == 2
    run_available_now(job.writer(tick_stream))
    upload_products("m", 20, (1, "second"), (2, "second"), (9, None))
    run_with_batch_retry(job, tick_stream)

    stored_df = job.table.read().select("product_id", "product_name", "_source_file")
    assert collect_sorted_tuples(stored_df) == [
        (1, "third", "products/sub/a"),
        (2, "second", "products/m"),
    ]
    assert collect_sorted_tuples(house.rejects.read(PRODUCTS).select("product_id")) == [
        (8,),
        (9,),
    ]
    assert read_zone_files(tmp_path / "raw") == {}
    assert len(read_zone_files(tmp_path / "archive")) == 3

    upload_products("m", 40, (2, "sent again"))
    upload_products("old", -30 * 86_400, (3, "old"))
    upload_products("_x.csv", 50, (4, "hidden"))
    run_available_now(job.writer(tick_stream))
    names = collect_sorted_tuples(job.table.read().select("product_id", "product_name"))
    assert names == [(1, "third"), (2, "sent again"), (3, "old"), (4, "hidden")]
    assert read_zone_files(tmp_path / "raw") == {}


def test_newer_rows_take_precedence_after_compaction_and_batch_load(
    spark, house, folder, tmp_path
):
    def query_catalog_table():
        return collect_sorted_tuples(
            spark.sql(f"SELECT order_id, total_amount FROM {house.database}.orders")
        )

    source = StreamFixture(folder, ORDERS)
    job = RowStreamLoad(house, ORDERS, RUN)
    source.send((JULY, "a", (1, 9, 30.0, DAY)), (RUN, "a", (8, None, 1.0, DAY)))
    run_available_now(job.writer(source.stream))
    assert query_catalog_table() == [(1, 30.0)]
    source.send((JUNE, "a", (2, 9, 5.0, DAY)), (JUNE, "a", (3, 9, 5.0, NEXT_DAY)))
    run_available_now(job.writer(source.stream))
    assert query_catalog_table() == [(1, 30.0), (2, 5.0), (3, 5.0)]

    assert compact(house.table(ORDERS)) == 1
    monthly_file = orders_file((2, 9, 5.0, DAY), (3, 9, 6.0, DAY), (9, None, 1.0, DAY))
    upload(tmp_path / "raw", {"orders/a": monthly_file})
    assert load_files(house, ORDERS, RUN, RUN).unchanged == 1
    source.send(*((JUNE, "z", (order_id, 9, 10.0, DAY)) for order_id in (1, 2, 3, 4)))
    run_available_now(job.writer(source.stream))
    assert query_catalog_table() == [(1, 30.0), (2, 5.0), (3, 6.0), (4, 10.0)]
    assert collect_sorted_tuples(
        house.rejects.read(ORDERS).select("run_date", "order_id")
    ) == [(RUN, 8), (RUN, 9)]


def test_quality_monitor_routes_and_counts_lines_exactly_once(spark, folder):
    parents = {
        ORDERS: spark.sql("SELECT 1L order_id"),
        PRODUCTS: spark.sql("SELECT 1L product_id"),
    }
    source = StreamFixture(folder, ORDER_ITEMS)
    job = QualityMonitor(folder / "job", ORDER_ITEMS, parents)
    source.send((JUNE, "a", (1, 1, 1)), (JUNE, "a", (1, 1, 1)), (JUNE, "a", (2, 5, 5)))
    run_available_now(job.writer(source.stream))
    assert collect_sorted_tuples(job.counts()) == [
        (JUNE, "orphan_order_id", 1, 1),
        (JUNE, "valid", 1, 1),
    ]
    source.send((JUNE, "b", (1, 1, 1)), (JUNE, "b", (3, 1, 1)), (JUNE, "b", (4, 1, 5)))
    run_with_batch_retry(job, source.stream)

    assert collect_sorted_tuples(job.counts())[1:] == [
        (JUNE, "orphan_product_id", 1, 1),
        (JUNE, "valid", 3, 2),
    ]
    assert collect_sorted_tuples(job.valid.read().select("id")) == [(1,), (1,), (3,)]
    assert collect_sorted_tuples(job.rejects.read(ORDER_ITEMS).select("id")) == [
        (2,),
        (4,),
    ]


def test_order_correction_retracts_previous_amount_and_date(folder):
    source = StreamFixture(folder, ORDERS)
    job = LiveDailyRevenue(folder / "job", RUN)
    source.send((JUNE, "b", (1, 9, 0.1, DAY)), (JUNE, "b", (2, 9, "1e999", NEXT_DAY)))
    run_available_now(job.writer(source.stream))
    assert collect_sorted_tuples(job.figures()) == [
        (DAY, 1, 0.1),
        (NEXT_DAY, 1, float("inf")),
    ]
    source.send((JULY, "a", (1, 9, 0.2, NEXT_DAY)), (JULY, "a", (2, 9, None, NEXT_DAY)))
    run_with_batch_retry(job, source.stream)
    source.send((JUNE, "a", (1, 9, 99.0, DAY)), (RUN, "a", (2, 9, -5.0, DAY)))
    with stopping_at(Table, "upsert"):
        run_available_now(job.writer(source.stream))
    run_available_now(job.writer(source.stream))

    assert collect_sorted_tuples(job.figures()) == [(NEXT_DAY, 2, 0.2)]


def test_small_late_batch_skips_files_with_non_matching_key_ranges(folder, tmp_path):
    source = StreamFixture(folder, ORDERS)
    job = LiveDailyRevenue(folder / "job", RUN)
    source.send(*((JUNE, "a", (order_id, 9, 1.0, DAY)) for order_id in range(500, 510)))
    run_available_now(job.writer(source.stream))
    for file in (tmp_path / "job" / "orders").glob("*.parquet"):
        corrupt_parquet_rows(file)
    source.send((JUNE, "b", (1, 9, 1.0, DAY)), (JUNE, "b", (999, 9, 1.0, DAY)))
    run_available_now(job.writer(source.stream))
    source.send((JULY, "a", (1, 9, 3.0, DAY)))
    with stopping_at(Table, "upsert"):
        run_available_now(job.writer(source.stream))
    run_available_now(job.writer(source.stream))
    assert collect_sorted_tuples(job.figures()) == [(DAY, 12, 14.0)]


def test_resent_lines_are_deduplicated_per_hour(spark, folder, tmp_path):
    def make_line(line_id, time_of_day, product_id=1):
        return JUNE, "a", (line_id, 1, product_id, DAY, f"{DAY} {time_of_day}")

    products_df = spark.sql("SELECT 1L product_id, string(NULL) department")
    source = StreamFixture(folder, ORDER_ITEMS)
    job = HourlyDepartmentLines(folder / "job", products_df)
    source.send(
        make_line(1, "10:00"),
        make_line(2, "10:59"),
        make_line(3, "10:30", product_id=5),
    )
    run_available_now(job.writer(source.stream))
    source.send(make_line(1, "12:15+02:00"), make_line(2, "11:00"))
    run_with_batch_retry(job, source.stream)

    hour_10, hour_11 = (
        datetime(2025, 7, 15, hour, tzinfo=timezone.utc) for hour in (10, 11)
    )
    assert collect_sorted_tuples(job.counts()) == [
        (hour_10, None, 2),
        (hour_11, None, 1),
    ]
    assert read_zone_files(tmp_path / "job" / "checkpoint" / "state", "*.changelog")
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_caught_up_job_resumes_from_snapshot_without_changelog_replay(
    spark, folder, tmp_path
):
    def make_line(line_id, product_id=1, order_id=1, event_time=f"{DAY} 10:00"):
        return JUNE, "a", (line_id, order_id, product_id, DAY, event_time)

    products_df = spark.createDataFrame(
        [(1, "Tea"), (2, None)], "product_id long, department string"
    )
    source = StreamFixture(folder, ORDER_ITEMS)
    job = HourlyDepartmentLines(folder / "job", products_df)
    invalid_lines = (
        make_line(None),
        make_line(7, product_id=None),
        make_line(8, order_id=None),
        make_line(9, event_time=""),
    )
    source.send(make_line(1), make_line(1), make_line(2, product_id=2), *invalid_lines)
    run_available_now(job.writer(source.stream))

    changelogs = list((tmp_path / "job" / "checkpoint" / "state").rglob("1.changelog"))
    assert changelogs and all(log.with_suffix(".zip").exists() for log in changelogs)
    for log in changelogs:
        # Corrupt the changelog so that the restart fails if it tries to replay it.
        log.write_bytes(b"unreadable")
    source.send(
        make_line(1),
        make_line(1, product_id=2),
        make_line(2, product_id=2),
        make_line(3),
        make_line(4),
    )
    run_with_batch_retry(job, source.stream)
    source.send()
    run_available_now(job.writer(source.stream))
    source.send(make_line(4), make_line(5))
    run_available_now(job.writer(source.stream))

    hour_10 = datetime(2025, 7, 15, 10, tzinfo=timezone.utc)
    assert collect_sorted_tuples(job.counts()) == [
        (hour_10, "Tea", 4),
        (hour_10, None, 2),
    ]


def test_long_running_job_checkpoints_changelog_without_snapshot(
    spark, folder, tmp_path
):
    products_df = spark.sql("SELECT 1L product_id, 'Tea' department")
    source = StreamFixture(folder, ORDER_ITEMS)
    job = HourlyDepartmentLines(folder / "job", products_df)
    source.send((JUNE, "a", (1, 1, 1, DAY, f"{DAY} 10:00")))
    query = job.writer(source.stream).trigger(processingTime="1 second").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    state_dir = tmp_path / "job" / "checkpoint" / "state"
    assert read_zone_files(state_dir, "*.changelog") and not read_zone_files(
        state_dir, "*.zip"
    )


def test_unmatched_lines_expire_after_31_days(spark, folder):
    orders = StreamFixture(folder, ORDERS)
    lines = StreamFixture(folder, ORDER_ITEMS)
    job = LineMatcher(folder / "job", spark.sql("SELECT 1L order_id"), RUN)
    combined_stream = union_streams(orders.stream, lines.stream)
    cutoff = JUNE + timedelta(days=31)
    after_cutoff = JUNE + timedelta(days=32)

    lines.send(*((JUNE, "a", (key, key, 1)) for key in (1, 2, 3, 4)))
    run_available_now(job.writer(combined_stream))
    assert collect_sorted_tuples(job.waiting().select("id")) == [(2,), (3,), (4,)]
    orders.send(*((cutoff, file, (2, 9, 1.0, DAY)) for file in "ab"))
    run_with_batch_retry(job, combined_stream)
    assert collect_sorted_tuples(job.waiting().select("id")) == [(3,), (4,)]
    orders.send((after_cutoff, "a", (3, 9, 1.0, DAY)))
    lines.send((after_cutoff, "a", (5, 2, 1)), (after_cutoff, "a", (6, 6, 1)))
    run_available_now(job.writer(combined_stream))

    assert collect_sorted_tuples(job.waiting().select("id")) == [(6,)]
    assert collect_sorted_tuples(job.outcome().select("id", "status", "wait_days")) == [
        (1, "on_time", 0),
        (2, "waited", 31),
        (3, "orphan", None),
        (4, "orphan", None),
        (5, "on_time", 0),
        (6, "orphan", None),
    ]


@pytest.mark.parametrize("ahead", [ORDERS, ORDER_ITEMS], ids=str)
def test_match_status_is_independent_of_stream_arrival_order(spark, folder, ahead):
    sources = {
        dataset: StreamFixture(folder, dataset) for dataset in (ORDERS, ORDER_ITEMS)
    }
    deliveries = {
        ORDERS: [(JULY, "a", (2, 9, 1.0, DAY)), (RUN, "a", (3, 9, 1.0, DAY))],
        ORDER_ITEMS: [
            (JUNE, "a", (1, 2, 1)),
            (JUNE, "a", (2, 3, 1)),
            (RUN, "a", (3, 3, 1)),
        ],
    }
    job = LineMatcher(folder / "job", spark.sql("SELECT 1L order_id"), RUN)
    for dataset in sorted(sources, key=lambda dataset: dataset is not ahead):
        sources[dataset].send(*deliveries[dataset])
        run_available_now(
            job.writer(union_streams(*(source.stream for source in sources.values())))
        )
    result_df = job.outcome().select("id", "status", "wait_days")
    assert collect_sorted_tuples(result_df) == [
        (1, "waited", 30),
        (2, "orphan", None),
        (3, "on_time", 0),
    ]
