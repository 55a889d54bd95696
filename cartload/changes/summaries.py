"""Incrementally maintained summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.changes.history import build_change_feed
from cartload.functions.numbers import money_sum
from cartload.operators.dedup import keep_latest
from cartload.operators.merge import merge_by_key
from cartload.retail import ORDERS
from cartload.storage.location import Location
from cartload.storage.scratch import materialize, workspace
from cartload.storage.table import Table, UpsertResult

_CUSTOMER_PRODUCT_KEY = ["user_id", "product_id"]


def daily_revenue_table(location: Location) -> Table:
    """Return the table that stores the output of ``daily_revenue``."""
    schema = StructType.fromDDL("date date, order_count long, revenue double")
    return Table(location, schema, ["date"])


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by order date."""
    return orders.groupBy("date").agg(
        F.count("order_id").alias("order_count"),
        money_sum("total_amount").alias("revenue"),
    )


def refresh_daily_revenue(
    table: Table, stored: DataFrame, batch: DataFrame
) -> UpsertResult:
    """Recompute the dates affected by upserting ``batch`` into the ``stored`` orders.

    Only orders on those dates are re-aggregated, and a date left with no orders is kept with
    zeros. Call this before the upsert, which overwrites the previous dates of moved orders.
    """
    with workspace(batch.sparkSession) as scratch:
        changes = build_change_feed(batch, stored, ORDERS).select(
            *ORDERS.columns, "old_date"
        )
        changes = materialize(changes, scratch)
        dates = changes.select(F.explode(F.array("date", "old_date")).alias("date"))
        dates = dates.dropna().distinct()
        # Distinct dates are few enough to collect, and literal values enable partition pruning.
        epoch_day = F.unix_date("date")
        affected = stored.filter(
            epoch_day.isin([day for (day,) in dates.select(epoch_day).collect()])
        )
        orders = merge_by_key(affected, changes, ORDERS.key)
        return table.upsert(
            daily_revenue(orders.unionByName(dates, allowMissingColumns=True))
        )


def customer_products_table(location: Location) -> Table:
    """Return the table that stores the output of ``latest_customer_products``."""
    schema = StructType.fromDDL(
        "user_id long, product_id long, last_date date, last_line_id long"
    )
    return Table(location, schema, _CUSTOMER_PRODUCT_KEY)


def latest_customer_products(lines: DataFrame) -> DataFrame:
    """Return the date and id of the latest order line for each customer and product."""
    purchases = lines.select(
        *_CUSTOMER_PRODUCT_KEY,
        F.col("date").alias("last_date"),
        F.col("id").alias("last_line_id")
    )
    return keep_latest(
        purchases.dropna(), _CUSTOMER_PRODUCT_KEY, ["last_date", "last_line_id"]
    )
