"""Distinct counts, quantiles and frequent items from Spark's mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.operators.joins import lookup_join
from cartload.storage.location import Location
from cartload.storage.scratch import materialize_with_metrics
from cartload.storage.table import Table

# 2^15 registers give a standard error of about 0.6%.
HLL_PRECISION = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in an item's count is at most 0.03% of all rows.
FREQUENT_ITEM_COUNTERS = 12_000
_MERGE_GROUPS = 64


def buyers_per_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the exact line count and estimated distinct buyers per month and department."""
    sales = lines.select("product_id", "user_id", "date").dropna()
    return (
        lookup_join(sales, products.select("product_id", "department"), "product_id")
        .groupBy(F.trunc("date", "month").alias("month"), "department")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_PRECISION)).alias(
                "buyers"
            ),
        )
    )


def daily_customers_table(location: Location) -> Table:
    """Return the table that stores each day's order count and HLL sketch of customers."""
    schema = StructType.fromDDL("date date, order_count long, customers binary")
    return Table(location, schema, ["date"])


def update_daily_customers(table: Table, new_orders: DataFrame) -> None:
    """Merge ``new_orders`` into the daily summaries. They must not have been merged before."""
    new_summaries = new_orders.groupBy("date").agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("user_id", HLL_PRECISION).alias("customers"),
    )
    table.recover()
    if not table.exists():
        table.replace(new_summaries)
        return
    combined = table.read().union(new_summaries).groupBy("date")
    table.replace(
        combined.agg(
            F.sum("order_count").alias("order_count"),
            F.hll_union_agg("customers").alias("customers"),
        )
    )


def active_customers(daily_summaries: DataFrame, days: int = 28) -> DataFrame:
    """Estimate active customers per day and over the trailing ``days`` from the summaries alone."""
    is_current_day = F.col("age") == 0
    return (
        daily_summaries.withColumn("own_estimate", F.hll_sketch_estimate("customers"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.max(F.when(is_current_day, F.col("order_count"))).alias("order_count"),
            F.max(F.when(is_current_day, F.col("own_estimate"))).alias("active_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                f"active_{days}d"
            ),
        )
        .dropna(subset="order_count")
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of each month's order amounts, without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        orders.dropna(subset="total_amount")
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("amount_count"),
            F.percentile_approx("total_amount", quantiles, QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .select("month", "amount_count", F.inline(F.arrays_zip("percentile", "amount")))
        .select("month", "percentile", "amount_count", "amount")
    )


def frequent_products(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return products estimated to be on at least ``min_share`` of the lines, in a single pass.

    Per-task sketches are merged in groups, so that no single task has to read them all.
    """
    num_counters = F.lit(FREQUENT_ITEM_COUNTERS)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), num_counters, num_counters
    )
    partial_counts, metrics = materialize_with_metrics(
        lines.select("product_id")
        .dropna()
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(top_k.alias("leaders"), F.count("*").alias("lines")),
        lines=F.coalesce(F.sum("lines"), F.lit(0)),
    )
    return (
        partial_counts.select(F.inline("leaders"))
        .groupBy(F.col("item").alias("product_id"))
        .agg(F.sum("count").alias("estimated_lines"))
        .withColumn("total_lines", F.lit(metrics["lines"]).cast("long"))
        .filter(F.col("estimated_lines") >= F.col("total_lines") * min_share)
    )
