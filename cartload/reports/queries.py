"""Report queries that run on the snapshot in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.plans.backlog import Backlog
from cartload.reports import customers, orders, products
from cartload.retail import ORDER_ITEMS, PRODUCTS
from cartload.sources.snapshot import Snapshot


def top_orders_for_date(
    spark: SparkSession, data_dir: str, day: date = date(2025, 4, 1), count: int = 10
) -> DataFrame:
    """Return the highest-value orders for a booking date."""
    return orders.top_orders_for_date(Snapshot(spark, data_dir).orders, day, count)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, total revenue and average order value."""
    return orders.revenue_summary(Snapshot(spark, data_dir).orders)


def products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each department."""
    return products.products_per_department(Snapshot(spark, data_dir).products)


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most ordered products, grouped by name and department."""
    snapshot = Snapshot(spark, data_dir)
    return products.top_products(snapshot.lines, snapshot.products, count)


def items_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines sold per department."""
    snapshot = Snapshot(spark, data_dir)
    return products.items_by_department(snapshot.lines, snapshot.products)


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder percentage per department."""
    snapshot = Snapshot(spark, data_dir)
    return products.reorder_rate_by_department(snapshot.lines, snapshot.products)


def avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of lines per order."""
    return orders.avg_basket_size(Snapshot(spark, data_dir).lines)


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with product name and department."""
    snapshot = Snapshot(spark, data_dir)
    return products.lines_with_products(snapshot.lines, snapshot.products)


def monthly_department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by lines sold in each month."""
    snapshot = Snapshot(spark, data_dir)
    return products.monthly_department_ranking(
        snapshot.orders, snapshot.lines, snapshot.products
    )


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unsold products, flagging duplicate listings of products that did sell."""
    snapshot = Snapshot(spark, data_dir)
    return products.unsold_products(snapshot.lines, snapshot.products)


def raw_to_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and reorder percentage per department as if the backlog were loaded.

    Casting, deduplication, validation, foreign key checks, merge and aggregation run as one plan;
    nothing is written.
    """
    backlog = Backlog.of_snapshot(spark, data_dir)
    lines = backlog.loaded(ORDER_ITEMS, "product_id", "reordered")
    return products.department_sales(lines, backlog.loaded(PRODUCTS, "department"))


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with arrays of its products and departments."""
    snapshot = Snapshot(spark, data_dir)
    return orders.order_baskets(snapshot.orders, snapshot.lines, snapshot.products)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its 7-day moving average and month-to-date total."""
    return orders.daily_revenue_trend(Snapshot(spark, data_dir).orders)


def department_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month and department, with monthly subtotals and a grand total."""
    snapshot = Snapshot(spark, data_dir)
    return orders.department_revenue_rollup(
        snapshot.orders, snapshot.lines, snapshot.products
    )


def top_products_per_department(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each department's most ordered products with their distinct buyer counts."""
    snapshot = Snapshot(spark, data_dir)
    return products.top_products_per_department(
        snapshot.lines, snapshot.products, count
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spend and favourite department for each customer."""
    snapshot = Snapshot(spark, data_dir)
    return customers.customer_summary(
        snapshot.orders, snapshot.lines, snapshot.products
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by first order week."""
    return customers.cohort_retention(Snapshot(spark, data_dir).orders)


def reorder_rate_by_position_and_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder percentage by cart position and by days since the prior order."""
    lines = Snapshot(spark, data_dir).lines
    return products.reorder_rate_by(
        lines, "add_to_cart_order", "days_since_prior_order"
    )
