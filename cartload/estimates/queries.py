"""Approximate queries over the snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.estimates import sketches
from cartload.estimates.key_filter import KeyBloomFilter
from cartload.plans.backlog import Backlog
from cartload.retail import ORDER_ITEMS, ORDERS
from cartload.sources.snapshot import Snapshot
from cartload.storage.scratch import create_scratch_folder


def approx_buyers_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per department and month."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.buyers_per_department(snapshot.lines, snapshot.products)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per day and over a trailing 28-day window."""
    table = sketches.daily_customers_table(
        create_scratch_folder(spark) / "daily_customers"
    )
    sketches.update_daily_customers(table, Snapshot(spark, data_dir).orders)
    return sketches.active_customers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of each month's order amounts."""
    return sketches.order_value_quantiles(Snapshot(spark, data_dir).orders)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products on at least 0.5% of the incoming lines, and none below 0.4%."""
    return sketches.frequent_products(
        Backlog.of_snapshot(spark, data_dir).typed(ORDER_ITEMS)
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ids on incoming lines that definitely match no stored or incoming order."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    bloom_filter = KeyBloomFilter(create_scratch_folder(spark) / "known_orders")
    stored = backlog.stored(ORDERS)
    incoming = backlog.typed(ORDERS)
    bloom_filter.build(stored.select("order_id").union(incoming.select("order_id")))
    lines_by_order = (
        backlog.typed(ORDER_ITEMS).dropna(subset="order_id").groupBy("order_id")
    )
    return bloom_filter.unknown(
        lines_by_order.agg(F.count("*").alias("line_count")), "order_id"
    )
