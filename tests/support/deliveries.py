"""Factories for retail rows that let a test specify only the relevant fields."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.spec import Dataset
from tests.support.uploads import csv_file, workbook

DAY = date(2025, 7, 15)
RUN = date(2025, 8, 1)


def product(product_id, name) -> list:
    return [product_id, 1, "Tea", name]


def order(order_id, user_id, amount, day) -> list:
    return [order_id, 1, user_id, None, amount, day]


def line(line_id, order_id, product_id, day=DAY, moment=None) -> list:
    return [line_id, order_id, 9, None, product_id, 1, 1, moment, day]


def products_file(*rows: tuple) -> bytes:
    return csv_file([PRODUCTS.columns, *(product(*row) for row in rows)])


def orders_file(*rows: tuple) -> bytes:
    return workbook([ORDERS.columns, *(order(*row) for row in rows)])


def lines_file(*rows: tuple) -> bytes:
    return workbook([ORDER_ITEMS.columns, *(line(*row) for row in rows)])


def raw(
    spark: SparkSession, dataset: Dataset, *rows: tuple[date, str, tuple]
) -> DataFrame:
    """Create a DataFrame of raw string values from (run date, source file, factory args) tuples."""
    row_factory = {PRODUCTS: product, ORDERS: order, ORDER_ITEMS: line}[dataset]
    columns_ddl = ", ".join(f"{name} string" for name in dataset.columns)
    return spark.createDataFrame(
        [
            (
                *(None if cell is None else str(cell) for cell in row_factory(*args)),
                run_date,
                file,
            )
            for run_date, file, args in rows
        ],
        f"{columns_ddl}, run_date date, source_file string",
    ).coalesce(1)


# In each file, keys 1 and 2 are valid, key 1 is duplicated, and the other rows fail validation.
MONTHLY_UPLOADS = {
    "products/july.csv": products_file(
        (1, "cup"), (2, "pot"), ("01", "mug"), (3, None)
    ),
    "orders/july.xlsx": orders_file(
        (1, 9, 20.0, DAY),
        (2, 8, 5.5, DAY),
        (1, 9, 20.0, DAY),
        (3, 9, -1.0, DAY),
        (4, None, 1.0, DAY),
        (5, 9, 1.0, date(2025, 8, 2)),
    ),
    "order_items/july.xlsx": lines_file(
        (1, 1, 1), (2, 1, 2), (1, 1, 1), (3, None, 1), (4, 3, 1), (5, 2, 3), (6, 77, 77)
    ),
}
