"""Sales reports by product and department.

Departments and product names are compared exactly, and null departments form a separate group.
Where the result is unaffected, lines are pre-aggregated by product before the join to products,
so a best-seller contributes one row and does not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.numbers import rounded_ratio
from cartload.operators.joins import lookup_join
from cartload.operators.ranking import POSITION_COL, top_n_per_group
from cartload.storage.scratch import materialize


def products_per_department(products: DataFrame) -> DataFrame:
    """Count the products in each department, largest first."""
    counts_df = products.groupBy("department").agg(F.count("*").alias("product_count"))
    return _sort_descending(counts_df, "product_count", "department")


def lines_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Append product columns to each line, dropping lines with no matching product."""
    product_cols = [name for name in products.columns if name != "product_id"]
    return lookup_join(lines, products, "product_id").select(
        *lines.columns, *product_cols
    )


def top_products(lines: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the most ordered products, combining ids that share a name and department."""
    counts_df = _count_lines_by_product(lines, products)
    return _sort_descending(
        counts_df, "times_ordered", "product_name", "department"
    ).limit(count)


def department_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``items_sold`` and the reorder percentage per department."""
    return (
        _aggregate_reorder_counts(lines, "product_id")
        .join(products, "product_id")
        .groupBy("department")
        .agg(F.sum("lines").alias("items_sold"), _reorder_pct())
    )


def items_by_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count the lines sold per department, largest first."""
    sales_df = department_sales(lines, products).drop("reorder_pct")
    return _sort_descending(sales_df, "items_sold", "department")


def reorder_rate_by_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the reorder percentage per department, highest first."""
    rates_df = department_sales(lines, products).drop("items_sold")
    return _sort_descending(rates_df, "reorder_pct", "department")


def reorder_rate_by(lines: DataFrame, *dimensions: str) -> DataFrame:
    """Compute the reorder percentage for every value of each dimension column."""
    return (
        _aggregate_reorder_counts(lines, *dimensions)
        .unpivot(
            ["lines", "flags", "repeats"],
            list(dimensions),
            "dimension",
            "dimension_value",
        )
        .groupBy("dimension", "dimension_value")
        .agg(F.sum("lines").alias("line_count"), _reorder_pct())
    )


def lines_per_order_and_department(
    lines: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Count ``lines`` per ``order_id`` and ``department``.

    A left join keeps lines with no matching product under a null department.
    """
    departments_df = products.select("product_id", "department")
    return (
        lookup_join(
            lines.select("order_id", "product_id"), departments_df, "product_id", how
        )
        .groupBy("order_id", "department")
        .agg(F.count("*").alias("lines"))
    )


def monthly_department_ranking(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each department's line count, order count, share and rank per booking month."""
    month_window = Window.partitionBy("month")
    return (
        lines_per_order_and_department(lines, products)
        .join(orders, "order_id")
        .groupBy(F.trunc("date", "month").alias("month"), "department")
        .agg(F.sum("lines").alias("items_sold"), F.count("*").alias("order_count"))
        .withColumn(
            "item_share", F.col("items_sold") / F.sum("items_sold").over(month_window)
        )
        .withColumn(
            "sales_rank", F.rank().over(month_window.orderBy(F.desc("items_sold")))
        )
    )


def top_products_per_department(
    lines: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each department's most ordered product names with their distinct buyer counts.

    Names are ranked first, so the distinct count runs only on the top products.
    """
    sort_cols = [F.desc("times_ordered"), "product_name"]
    top_names_df = top_n_per_group(
        _count_lines_by_product(lines, products), ["department"], sort_cols, count
    )
    top_products_df = materialize(
        products.withColumn("listing", _product_join_key())
        .join(
            top_names_df.select(_product_join_key().alias("listing"), POSITION_COL),
            "listing",
        )
        .select("product_id", "department", POSITION_COL, "product_name")
    )
    return (
        lookup_join(
            lines.select("product_id", "user_id"), top_products_df, "product_id"
        )
        .groupBy("department", POSITION_COL, "product_name")
        .agg(
            F.count("*").alias("times_ordered"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
    )


def unsold_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find unsold products, flagging those whose name and department sold under another id."""
    sold_ids_df = lines.select("product_id").distinct()
    keyed_products_df = products.withColumn("listing", _product_join_key())
    sold_keys_df = (
        keyed_products_df.join(sold_ids_df, "product_id", "left_semi")
        .select("listing")
        .distinct()
    )
    unsold_df = keyed_products_df.join(sold_ids_df, "product_id", "left_anti")
    sold_lookup_df = sold_keys_df.withColumn("twin", F.lit(True))
    return lookup_join(
        unsold_df, sold_lookup_df, "listing", "left", keys_like=keyed_products_df
    ).select(
        "product_id",
        "department",
        "product_name",
        F.isnotnull("twin").alias("sold_under_other_id"),
    )


def _aggregate_reorder_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    return lines.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.count("reordered").alias("flags"),
        F.sum("reordered").alias("repeats"),
    )


def _count_lines_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        lines.groupBy("product_id")
        .count()
        .join(products, "product_id")
        .groupBy("product_name", "department")
        .agg(F.sum("count").alias("times_ordered"))
    )


def _reorder_pct() -> Column:
    return rounded_ratio(F.sum("repeats") * 100, F.sum("flags"), places=1).alias(
        "reorder_pct"
    )


def _product_join_key() -> Column:
    """Build a null-safe join key from product name and department."""
    return F.to_json(F.struct("product_name", "department"))


def _sort_descending(
    df: DataFrame, metric_col: str, *tiebreaker_cols: str
) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last(metric_col), *map(F.asc_nulls_last, tiebreaker_cols)
    )
