"""Test the reports on small inputs against manually calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cartload.reports import orders as order_reports
from cartload.reports import products as product_reports
from cartload.retail import ORDER_ITEMS, ORDERS
from tests.support.deliveries import DAY, RUN, line, order
from tests.support.frames import records

CATALOGUE = [
    (1, "Tea", "cup"),
    (2, "Tea", "cup"),
    (3, "tea", "cup"),
    (4, None, "pot"),
    (5, "Art", "ink"),
]
# Product 9 is not in the catalogue, and the only row for product 5 has a null reordered flag.
SALES = [
    (1, 1),
    *[(2, 0)] * 15,
    (3, 1),
    (3, 1),
    (3, 0),
    (4, 1),
    (4, None),
    (4, None),
    (5, None),
    (9, 1),
]


def collect_ordered_tuples(df) -> list[tuple]:
    return [tuple(row.values()) for row in records(df)]


@pytest.fixture
def products(spark):
    return spark.createDataFrame(
        CATALOGUE, "product_id long, department string, product_name string"
    )


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(SALES, "product_id long, reordered int")


def test_top_orders_break_ties_by_id_and_sort_null_amounts_last(spark):
    rows = [
        (4, 9, 5.0, DAY),
        (1, 9, None, DAY),
        (3, 9, 5.0, DAY),
        (2, 9, 0.0, DAY),
        (5, 9, 9.0, RUN),
    ]
    orders_df = spark.createDataFrame([order(*row) for row in rows], ORDERS.schema)
    for limit, expected in ((10, [3, 4, 2, 1]), (1, [3])):
        result_df = order_reports.top_orders_for_date(orders_df, DAY, limit)
        assert [
            order_id for order_id, *_ in collect_ordered_tuples(result_df)
        ] == expected


def test_order_with_null_amount_is_counted_but_excluded_from_mean(spark):
    orders_df = spark.createDataFrame([(0.0,), (0.25,), (None,)], "total_amount double")
    assert collect_ordered_tuples(order_reports.revenue_summary(orders_df)) == [
        (3, 0.25, 0.13)
    ]


def test_departments_are_case_sensitive_and_ties_sort_nulls_last(products):
    result_df = product_reports.products_per_department(products)
    assert collect_ordered_tuples(result_df) == [
        ("Tea", 2),
        ("Art", 1),
        ("tea", 1),
        (None, 1),
    ]


def test_top_products_are_grouped_by_name_and_department(lines, products):
    result_df = product_reports.top_products(lines, products, count=3)
    assert collect_ordered_tuples(result_df) == [
        ("cup", "Tea", 16),
        ("cup", "tea", 3),
        ("pot", None, 3),
    ]


def test_items_by_department_excludes_unknown_products(lines, products):
    result_df = product_reports.items_by_department(lines, products)
    assert collect_ordered_tuples(result_df) == [
        ("Tea", 16),
        ("tea", 3),
        (None, 3),
        ("Art", 1),
    ]


def test_reorder_rates_ignore_null_flags_and_round_half_up(lines, products):
    result_df = product_reports.reorder_rate_by_department(lines, products)
    assert collect_ordered_tuples(result_df) == [
        (None, 100.0),
        ("tea", 66.7),
        ("Tea", 6.3),
        ("Art", None),
    ]


def test_avg_basket_size_rounds_half_up(spark):
    order_items_df = spark.createDataFrame(
        [(1,), (1,), (2,), (3,), (4,)], "order_id long"
    )
    assert collect_ordered_tuples(order_reports.avg_basket_size(order_items_df)) == [
        (1.3,)
    ]
    assert collect_ordered_tuples(
        order_reports.avg_basket_size(order_items_df.limit(0))
    ) == [(None,)]


def test_reject_counts_include_all_runs_and_break_ties_by_reason(spark, house):
    null_item_df = spark.createDataFrame([line(None, None, None)], ORDER_ITEMS.schema)
    for run_date, reasons in ((DAY, ["z", "b"]), (RUN, ["z", "a"])):
        reject_columns = {
            "run_date": F.lit(run_date),
            "_rejection_reason": F.explode(F.lit(reasons)),
        }
        house.rejects.write(ORDER_ITEMS, null_item_df.withColumns(reject_columns))
    assert collect_ordered_tuples(house.rejects.count_by_reason(ORDER_ITEMS)) == [
        ("z", 2),
        ("a", 1),
        ("b", 1),
    ]


def test_weekly_moving_average_spans_months_and_running_total_resets_monthly(spark):
    days = [date(2025, 3, 26), date(2025, 4, 1), date(2025, 4, 2)]
    rows = [
        (1, 9, 7.0, days[0]),
        (2, 9, 14.0, days[1]),
        (3, 9, None, days[1]),
        (4, 8, 21.0, days[2]),
    ]
    orders_df = spark.createDataFrame([order(*row) for row in rows], ORDERS.schema)
    assert sorted(
        collect_ordered_tuples(order_reports.daily_revenue_trend(orders_df))
    ) == [
        (days[0], 1, 1, 7.0, 1.0, 7.0),
        (days[1], 2, 1, 14.0, 3.0, 14.0),
        (days[2], 1, 1, 21.0, 5.0, 35.0),
    ]
