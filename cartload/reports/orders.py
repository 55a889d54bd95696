"""Order and revenue reports. Orders with a null amount are counted but add no revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.columns import nulls_last_struct
from cartload.functions.numbers import Money, money_sum, rounded_money, rounded_ratio
from cartload.operators.joins import lookup_join
from cartload.operators.union import union_labelled
from cartload.reports.products import lines_per_order_and_department


def top_orders_for_date(orders: DataFrame, day: date, count: int = 10) -> DataFrame:
    """Return the highest-value orders for a booking date, reading only that date's partition."""
    return (
        orders.filter(F.col("date") == day)
        .select("order_id", "user_id", "total_amount", "order_timestamp")
        .orderBy(F.desc_nulls_last("total_amount"), "order_id")
        .limit(count)
    )


def revenue_summary(orders: DataFrame) -> DataFrame:
    """Return one row with the order count and the total and mean amount, rounded to cents."""
    component_sums = Money.of(F.col("total_amount")).summed()._asdict()
    totals_df = orders.agg(
        F.count("*").alias("order_count"),
        F.count("total_amount").alias("amounts"),
        *(expr.alias(name) for name, expr in component_sums.items()),
    )
    total = Money(*map(F.col, component_sums))
    return totals_df.select(
        "order_count",
        rounded_money(total, F.lit(1)).alias("total_revenue"),
        rounded_money(total, F.col("amounts")).alias("avg_order_value"),
    )


def avg_basket_size(lines: DataFrame) -> DataFrame:
    """Return one row with the mean line count per order, excluding orders without lines."""
    mean = rounded_ratio(F.sum("count"), F.count("*"), places=1)
    return lines.groupBy("order_id").count().agg(mean.alias("avg_items_per_order"))


def order_baskets(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order, with its products in cart order and their departments."""
    items_df = lines.select(
        "order_id", "add_to_cart_order", "id", "product_id", "reordered"
    )
    sorted_items = F.sort_array(
        F.collect_list(nulls_last_struct("add_to_cart_order", "id", "product_id"))
    )
    baskets_df = (
        lookup_join(
            items_df, products.select("product_id", "department"), "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            sorted_items["product_id"].alias("product_ids"),
            F.sort_array(F.collect_set("department")).alias("departments"),
            F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        )
    )
    return (
        orders.select("order_id", "user_id", "date", "total_amount")
        .join(baskets_df, "order_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("product_ids", "departments")
            }
        )
        .fillna({"reordered_lines": 0})
    )


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily orders, customers and revenue, with a 7-day mean and month-to-date total."""
    daily_df = orders.groupBy("date").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("customer_count"),
        money_sum("total_amount").alias("revenue"),
    )
    # Replicate each month's last six days into the next, so both windows can partition by month.
    order_month = F.trunc("date", "month")
    partition_months = F.array_distinct(
        F.array(order_month, F.trunc(F.date_add("date", 6), "month"))
    )
    is_order_month = F.col("month") == order_month
    month_window = Window.partitionBy("month").orderBy(F.unix_date("date"))
    return (
        daily_df.withColumn("month", F.explode(partition_months))
        .withColumn(
            "revenue_7d_avg",
            F.sum("revenue").over(month_window.rangeBetween(-6, 0)) / 7,
        )
        .filter(is_order_month)
        .withColumn("revenue_month_to_date", F.sum("revenue").over(month_window))
        .drop("month")
    )


def department_revenue_rollup(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up revenue by month and department, with monthly subtotals and a grand total.

    Lines have no price, so an order's amount is allocated equally across its lines. Revenue that
    cannot be attributed to a department is reported under the null department.
    """
    amounts_df = orders.select(
        "order_id", F.trunc("date", "month").alias("month"), "total_amount"
    )
    # Each window partition has one row per department, regardless of the order's line count.
    line_share = F.col("lines") / F.sum("lines").over(Window.partitionBy("order_id"))
    allocated_df = amounts_df.join(
        lines_per_order_and_department(lines, products, "left"), "order_id", "left"
    ).withColumn(
        "total_amount", F.col("total_amount") * F.coalesce(line_share, F.lit(1.0))
    )

    agg_exprs = [
        money_sum("total_amount").alias("revenue"),
        F.count("*").alias("order_count"),
    ]
    levels = {
        "department": allocated_df.groupBy("month", "department").agg(*agg_exprs),
        "month": amounts_df.groupBy("month").agg(*agg_exprs),
        "total": amounts_df.agg(*agg_exprs),
    }
    return union_labelled("level", levels)
