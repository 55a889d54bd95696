"""Customer reports. Rows are pre-aggregated before any per-customer operation to limit skew, as
the guest account can hold a large share of all orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.numbers import money_sum
from cartload.reports.products import lines_per_order_and_department


def days_before_latest_order(orders: DataFrame, date_col: str) -> Column:
    """Return the number of days from ``date_col`` to the latest date in ``orders``."""
    return F.datediff(orders.agg(F.max("date")).scalar(), date_col)


def customer_summary(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute recency, frequency, spend and favourite department for each customer.

    Each line is attributed to the customer of its order, regardless of its own ``user_id``.
    """
    sort_key = F.struct((-F.col("lines")).alias("fewer"), "department")
    top_department = F.min(F.when(F.isnotnull("department"), sort_key))["department"]
    line_stats_df = (
        lines_per_order_and_department(lines, products, "left")
        .join(orders, "order_id")
        .groupBy("user_id", "department")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("user_id")
        .agg(
            F.sum("lines").alias("line_count"),
            top_department.alias("favourite_department"),
        )
    )
    order_stats_df = orders.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("total_spent"),
    )
    return order_stats_df.join(line_stats_df, "user_id", "left").select(
        "user_id",
        "first_date",
        "last_date",
        days_before_latest_order(orders, "last_date").alias("recency_days"),
        "order_count",
        "total_spent",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        "favourite_department",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first order week (Monday to Sunday)."""
    active_weeks_df = orders.select(
        "user_id", F.trunc("date", "week").alias("week")
    ).distinct()
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
