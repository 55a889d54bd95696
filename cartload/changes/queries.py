"""Change queries over the backlog of the snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from cartload.changes import history, orphans, summaries
from cartload.operators.validate import REASON_COL
from cartload.plans.backlog import Backlog
from cartload.plans.screening import FILE_ORDER
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.storage.rejects import RejectStore
from cartload.storage.scratch import materialize, create_scratch_folder


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the backlog inserts, updates or moves to another date partition."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    feed = history.build_change_feed(
        backlog.winners(ORDERS), backlog.stored(ORDERS), ORDERS
    )
    return feed.select(
        *ORDERS.columns,
        "action",
        "changed_columns",
        "old_date",
        "old_total_amount",
        *FILE_ORDER
    )


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product and the run dates between which it was valid."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    return history.build_version_history(
        backlog.valid(PRODUCTS), backlog.stored(PRODUCTS), PRODUCTS
    )


def retry_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that arrived before their order or product, with their recovery date."""
    scratch = create_scratch_folder(spark)
    orphan_lines = orphans.trace_orphans(
        Backlog.of_snapshot(spark, data_dir), ORDER_ITEMS
    )
    orphan_lines = materialize(orphan_lines, scratch)
    orphans.write_recovered_orphans(
        orphan_lines, ORDER_ITEMS, scratch / "recovered", RejectStore(scratch)
    )
    return orphan_lines.select(
        *FILE_ORDER, "id", "order_id", "product_id", REASON_COL, "recovered_on"
    )


def refresh_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue before and after applying late and corrected orders."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    before = summaries.daily_revenue(backlog.stored(ORDERS))
    table = summaries.daily_revenue_table(
        create_scratch_folder(spark) / "daily_revenue"
    )
    table.replace(before)
    summaries.refresh_daily_revenue(
        table, backlog.stored(ORDERS), backlog.winners(ORDERS)
    )
    return (
        table.read()
        .toDF("date", "orders_after", "revenue_after")
        .join(before.toDF("date", "orders_before", "revenue_before"), "date", "left")
        .fillna(0, subset=["orders_before", "revenue_before"])
        .select(
            "date", "orders_before", "orders_after", "revenue_before", "revenue_after"
        )
    )


def upsert_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase of each product after upserting the incoming lines."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    table = summaries.customer_products_table(
        create_scratch_folder(spark) / "customer_products"
    )
    table.replace(summaries.latest_customer_products(backlog.stored(ORDER_ITEMS)))
    table.upsert(summaries.latest_customer_products(backlog.typed(ORDER_ITEMS)))
    return table.read()
