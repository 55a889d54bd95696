"""Data quality checks on stored tables for issues that the load rules do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup_join
from cartload.operators.ranking import (
    PREVIOUS_COL,
    exact_medians,
    with_position_and_previous,
)

# Maps each column denormalized from orders onto lines to its mismatch count column.
_MISMATCH_COLUMNS = {
    "user_id": "user_mismatches",
    "date": "date_mismatches",
    "order_timestamp": "timestamp_mismatches",
}


def find_order_line_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders without lines, orphaned lines, and orders whose lines have mismatched values."""
    order_values_df = orders.select(
        "order_id", F.struct(*_MISMATCH_COLUMNS).alias("original")
    )
    line_counts_df = lines.groupBy("order_id", *_MISMATCH_COLUMNS).count()
    mismatch_counts = [
        F.sum(F.when(F.col(name) != F.col(f"original.{name}"), F.col("count"))).alias(
            count_col
        )
        for name, count_col in _MISMATCH_COLUMNS.items()
    ]
    issue = F.when(~F.col("stored"), "no_order").when(
        F.coalesce(*_MISMATCH_COLUMNS.values()) > 0, "mismatch"
    )
    line_issues_df = (
        lookup_join(
            line_counts_df, order_values_df, "order_id", "left", keys_like=lines
        )
        .groupBy("order_id", F.isnotnull("original").alias("stored"))
        .agg(F.sum("count").alias("line_count"), *mismatch_counts)
        .select(
            "order_id", issue.alias("issue"), "line_count", *_MISMATCH_COLUMNS.values()
        )
        .dropna(subset="issue")
    )
    empty_orders_df = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return line_issues_df.unionByName(
        empty_orders_df.select("order_id", F.lit("no_lines").alias("issue")),
        allowMissingColumns=True,
    ).fillna(0)


def find_prior_order_gap_errors(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose lines misreport the days since the customer's previous stored order."""
    sort_cols = ["date", "order_timestamp", "order_id"]
    actual_df = with_position_and_previous(
        orders.select("user_id", *sort_cols), ["user_id"], sort_cols
    ).select(
        "order_id",
        "user_id",
        F.col(f"{PREVIOUS_COL}.order_id").alias("prior_order_id"),
        F.datediff("date", f"{PREVIOUS_COL}.date").alias("actual_days"),
    )
    most_frequent_gap = F.min(F.struct((-F.col("count")).alias("rarer"), "days"))[
        "days"
    ]
    reported_df = (
        lines.select("order_id", F.col("days_since_prior_order").alias("days"))
        .dropna()
        .groupBy("order_id", "days")
        .count()
        .groupBy("order_id")
        .agg(most_frequent_gap.alias("reported_days"))
    )
    return actual_df.join(reported_df, "order_id").filter(
        F.col("actual_days") != F.col("reported_days")
    )


def find_amount_outliers(
    orders: DataFrame, factor: float = 10, min_orders: int = 5
) -> DataFrame:
    """Find orders whose amount exceeds ``factor`` times the customer's exact median.

    Only customers with a positive median and at least ``min_orders`` non-null amounts are checked.
    """
    amounts_df = orders.select("order_id", "user_id", "total_amount").dropna(
        subset="total_amount"
    )
    medians_df = (
        exact_medians(amounts_df, "user_id", "total_amount")
        .filter((F.col("value_count") >= min_orders) & (F.col("median") > 0))
        .select("user_id", F.col("median").alias("median_amount"))
    )
    return (
        lookup_join(amounts_df, medians_df, "user_id")
        .filter(F.col("total_amount") > F.col("median_amount") * factor)
        .select(*amounts_df.columns, "median_amount")
        .withColumn("ratio", F.col("total_amount") / F.col("median_amount"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value count in one scan."""
    columns = df.columns
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    is_not_null = F.greatest(F.lit(False), *map(F.isnotnull, columns))
    frequencies_df = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("column_name"), F.count("*").alias("_rows")
    )
    counts_df = frequencies_df.select(
        "column_name", is_not_null.alias("is_value"), "_rows"
    )
    # Add a zero-count row per column so that an empty table still reports every column.
    placeholders_df = df.sparkSession.range(1).select(
        F.explode(F.lit(columns)), F.lit(False), F.lit(0)
    )
    return (
        counts_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum(F.when(F.col("is_value"), 0).otherwise(F.col("_rows"))).alias(
                "null_count"
            ),
            F.count_if("is_value").alias("distinct_count"),
            F.max(F.when(F.col("is_value"), F.col("_rows")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )
