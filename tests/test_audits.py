"""Boundary tests for each audit, using small inputs and manually computed expected results."""

from datetime import date, timedelta

import pytest

from cartload.plans.backlog import Backlog
from cartload.quality import deliveries, warehouse
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.support.deliveries import DAY, RUN, line, order, product, raw
from tests.support.frames import collect_sorted_tuples

JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)
TOMORROW = RUN + timedelta(days=1)
STORED = {
    PRODUCTS: [product(1, "cup")],
    ORDERS: [order(7, 9, 1.0, DAY)],
    ORDER_ITEMS: [],
}
DELIVERED = {
    PRODUCTS: [],
    ORDERS: [
        (JUNE, "a", (1, 9, 0.0, DAY)),
        (JUNE, "a", (1, 9, 0.0, DAY)),
        (JUNE, "a", (2, 9, 5.0, DAY)),
        (JUNE, "a", (2, 9, -0.01, DAY)),
        (JUNE, "a", (3, 9, 1.0, TOMORROW)),
        (JULY, "a", (1, 9, "$1", RUN)),
        (JULY, "a", (2, None, -1.0, None)),
        (JULY, "a", (3, 9, "NA", RUN)),
        (JULY, "a", (7, 9, 1.0, TOMORROW)),
    ],
    ORDER_ITEMS: [
        (JUNE, "a", (1, 2, 1)),
        (JUNE, "a", (2, 1, 1)),
        (JUNE, "a", (2, 8, 1)),
        (JUNE, "a", (3, 0, 5)),
        (JUNE, "a", (3, 1, 1)),
        (JULY, "a", (1, 2, 1)),
        (JULY, "a", (4, 7, 5)),
    ],
}


@pytest.fixture(scope="module")
def backlog(spark):
    return Backlog(
        lambda dataset: raw(spark, dataset, *DELIVERED[dataset]),
        lambda dataset: spark.createDataFrame(STORED[dataset], dataset.schema).coalesce(
            1
        ),
        RUN,
    )


def test_reconciliation_counts_each_row_exactly_once(backlog):
    result_df = deliveries.reconcile_row_counts(backlog.screened(ORDERS), ORDERS)
    assert collect_sorted_tuples(result_df) == [
        (JUNE, "a", 5, 2, 2, 1, 0),
        (JULY, "a", 4, 0, 2, 0, 2),
    ]


def test_null_marker_is_not_counted_as_cast_failure(backlog):
    result_df = deliveries.count_cast_failures(backlog.raw(ORDERS), ORDERS)
    amounts_df = result_df.filter("column_name = 'total_amount'").drop("column_name")
    assert collect_sorted_tuples(amounts_df) == [(JUNE, 0, 0, 5, 0), (JULY, 1, 1, 2, 1)]


def test_counts_all_violations_but_attributes_rejection_to_first_rule(backlog):
    result_df = deliveries.count_rule_violations(backlog.checked(ORDERS), ORDERS, RUN)
    assert collect_sorted_tuples(result_df)[3:] == [
        (JULY, "future_order_date", 1, 1),
        (JULY, "negative_total_amount", 1, 0),
        (JULY, "null_required_field", 1, 1),
    ]


def test_duplicates_conflict_only_when_values_differ(backlog):
    result_df = deliveries.find_conflicting_duplicates(
        backlog.typed(ORDERS), ORDERS, RUN
    )
    assert collect_sorted_tuples(result_df) == [
        (JUNE, "a", 2, 2, 2, ["total_amount"], True)
    ]


def test_orphans_are_reported_only_if_retained_by_deduplication(backlog):
    assert collect_sorted_tuples(
        backlog.orphans(ORDER_ITEMS).select("run_date", "id", "_rejection_reason")
    ) == [
        (JUNE, 1, "orphan_order_id"),
        (JUNE, 3, "orphan_order_id"),
        (JULY, 1, "orphan_order_id"),
        (JULY, 4, "orphan_product_id"),
    ]


def test_missing_parent_keys_count_redelivered_line_once(backlog):
    assert collect_sorted_tuples(
        deliveries.find_missing_parent_keys(backlog, ORDER_ITEMS)
    ) == [
        ("orders", 0, 1, JUNE, JUNE, "never_delivered"),
        ("orders", 2, 1, JUNE, JULY, "rejected"),
        ("products", 5, 1, JULY, JULY, "never_delivered"),
    ]


def test_reject_is_unresolved_until_corrected_by_later_file(backlog):
    assert collect_sorted_tuples(
        deliveries.find_unresolved_rejects(backlog, ORDERS)
    ) == [
        (2, 2, JUNE, JULY, "a", "null_required_field", ["user_id", "date"], "missing"),
        (7, 1, JULY, JULY, "a", "future_order_date", ["date"], "stale"),
    ]


def test_sample_rejects_returns_up_to_requested_size_per_group(backlog):
    result_df = deliveries.sample_rejects(
        backlog.rejected(ORDER_ITEMS), ORDER_ITEMS, size=1, seed=0
    )
    assert collect_sorted_tuples(result_df.select("run_date", "group_size")) == [
        (JUNE, 2),
        (JULY, 1),
        (JULY, 1),
    ]


def test_volume_alert_fires_when_row_count_drops_below_half_or_file_is_missing(spark):
    row_counts = {
        (JUNE, "half"): 4,
        (JULY, "half"): 2,
        (JUNE, "less"): 5,
        (JULY, "less"): 2,
    }
    row_counts |= {(JUNE, "gone"): 1, (JULY, "new"): 1}
    rows = [file_key for file_key, count in row_counts.items() for _ in range(count)]
    result_df = deliveries.volume_alerts(
        spark.createDataFrame(rows, "run_date date, source_file string")
    )
    assert collect_sorted_tuples(result_df)[2:] == [
        (JUNE, "less", 5, None, False),
        (JULY, "gone", 0, 1, True),
        (JULY, "half", 2, 4, False),
        (JULY, "less", 2, 5, True),
        (JULY, "new", 1, 0, False),
    ]


def test_null_denormalized_value_is_not_a_mismatch(spark):
    orders_df = spark.createDataFrame(
        [order(n, 9, 1.0, DAY) for n in (1, 2, 3)], ORDERS.schema
    )
    rows = [line(1, 1, 1, None), line(2, 2, 1, RUN), line(3, 2, 1), line(4, 4, 1)]
    result_df = warehouse.find_order_line_mismatches(
        orders_df, spark.createDataFrame(rows, ORDER_ITEMS.schema)
    )
    assert collect_sorted_tuples(result_df) == [
        (2, "mismatch", 2, 0, 1, 0),
        (3, "no_lines", 0, 0, 0, 0),
        (4, "no_order", 1, 0, 0, 0),
    ]


def test_reported_gap_breaks_frequency_ties_by_smallest_value(spark):
    days = [DAY, DAY + timedelta(days=2), DAY + timedelta(days=5)]
    orders_df = spark.createDataFrame(
        [order(n, 9, 1.0, day) for n, day in enumerate(days)], ORDERS.schema
    )
    gaps = [(0, 9), (1, 2), (1, 3), (2, 2), (2, 3), (2, None), (2, None)]
    lines_df = spark.createDataFrame(gaps, "order_id long, days_since_prior_order int")
    assert collect_sorted_tuples(
        warehouse.find_prior_order_gap_errors(orders_df, lines_df)
    ) == [(2, 9, 1, 3, 2)]


def test_outlier_exceeds_ten_times_median_of_at_least_five_amounts(spark):
    amounts_by_user = {
        1: [2.0, 2.0, 2.0, 20.0, 21.0],
        2: [2.0, 2.0, 2.0, None, 99.0],
        3: [0.0] * 4 + [9.0],
    }
    rows = [
        (10 * user_id + n, user_id, amount)
        for user_id, amounts in amounts_by_user.items()
        for n, amount in enumerate(amounts)
    ]
    orders_df = spark.createDataFrame(
        rows, "order_id long, user_id long, total_amount double"
    )
    assert collect_sorted_tuples(warehouse.find_amount_outliers(orders_df)) == [
        (14, 1, 21.0, 2.0, 10.5)
    ]


def test_column_profile_excludes_nulls_from_value_counts(spark):
    df = spark.createDataFrame(
        [("x", None), ("x", None), *[(None, None)] * 3], "a string, b int"
    )
    assert collect_sorted_tuples(warehouse.profile_columns(df)) == [
        ("a", 5, 3, 1, 2),
        ("b", 5, 5, 0, 0),
    ]
