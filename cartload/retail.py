"""Definitions of the three datasets that the stores export every month."""

from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartload.functions.casts import SPREADSHEET_MISSING_MARKERS
from cartload.functions.rules import Rule, is_after, is_negative
from cartload.sources.delimited import Csv
from cartload.sources.workbook import Workbook
from cartload.spec import Dataset, ForeignKey


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _order_checks(today: date | None) -> list[Rule]:
    return [
        Rule(is_negative("total_amount"), "negative_total_amount", ("total_amount",)),
        Rule(is_after("date", today), "future_order_date", ("date",)),
    ]


PRODUCTS = Dataset(
    name="products",
    schema=_schema(
        product_id=LongType(),
        department_id=LongType(),
        department=StringType(),
        product_name=StringType(),
    ),
    key=("product_id",),
    file_format=Csv(),
    required=("product_name",),
)

ORDERS = Dataset(
    name="orders",
    schema=_schema(
        order_id=LongType(),
        order_num=IntegerType(),
        user_id=LongType(),
        order_timestamp=TimestampType(),
        total_amount=DoubleType(),
        date=DateType(),
    ),
    key=("order_id",),
    file_format=Workbook(),
    required=("user_id", "date"),
    checks=_order_checks,
    partition_by=("date",),
    missing_markers=SPREADSHEET_MISSING_MARKERS,
)

ORDER_ITEMS = Dataset(
    name="order_items",
    schema=_schema(
        id=LongType(),
        order_id=LongType(),
        user_id=LongType(),
        days_since_prior_order=IntegerType(),
        product_id=LongType(),
        add_to_cart_order=IntegerType(),
        reordered=IntegerType(),
        order_timestamp=TimestampType(),
        date=DateType(),
    ),
    key=("id",),
    file_format=Workbook(),
    required=("order_id", "product_id"),
    foreign_keys=(
        ForeignKey("order_id", ORDERS, "orphan_order_id"),
        ForeignKey("product_id", PRODUCTS, "orphan_product_id"),
    ),
    partition_by=("date",),
    missing_markers=SPREADSHEET_MISSING_MARKERS,
)

RETAIL_DATASETS = (PRODUCTS, ORDERS, ORDER_ITEMS)
