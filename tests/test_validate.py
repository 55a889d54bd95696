from datetime import date, timedelta

import pytest

from cartload.functions.rules import Rule, is_after, is_negative, any_null
from cartload.operators.validate import (
    label_first_failure,
    label_orphans,
    split_by_rules,
)
from tests.support.frames import NO_BROADCAST, settings, collect_sorted_tuples

TODAY = date(2025, 8, 1)


def test_rejection_reason_is_first_failing_rule(spark):
    tomorrow = TODAY + timedelta(days=1)
    df = spark.createDataFrame(
        [
            (1, "a", 0.0, TODAY),
            (2, "b", None, None),
            (3, None, -1.0, tomorrow),
            (4, "d", -0.01, tomorrow),
            (5, "e", 5.0, tomorrow),
            (None, "f", 5.0, TODAY),
        ],
        "id int, name string, amount double, day date",
    )
    rules = [
        Rule(any_null("id", "name"), "incomplete"),
        Rule(is_negative("amount"), "negative"),
        (is_after("day", TODAY), "future"),
    ]
    valid_df, rejected_df = split_by_rules(df, rules)

    assert collect_sorted_tuples(valid_df) == [
        (1, "a", 0.0, TODAY),
        (2, "b", None, None),
    ]
    assert collect_sorted_tuples(rejected_df.select("id", "_rejection_reason")) == [
        (3, "incomplete"),
        (4, "negative"),
        (5, "future"),
        (None, "incomplete"),
    ]


def test_is_after_defaults_to_current_date(spark):
    df = spark.sql(
        "SELECT id, date_add(current_date(), int(id)) AS day FROM range(-1, 2)"
    )
    assert collect_sorted_tuples(df.filter(is_after("day")).select("id")) == [(1,)]


def test_without_rules_every_row_is_valid(spark):
    assert collect_sorted_tuples(label_first_failure(spark.range(1), [])) == [(0, None)]


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"]
)
def test_foreign_keys_are_checked_in_order_without_duplicating_rows(
    spark, session_settings
):
    lines_df = spark.createDataFrame(
        [(1, 10, 5), (2, 99, 5), (3, 10, 99), (4, 99, 99), (5, None, 5)],
        "id int, o int, p int",
    )
    orders_df = spark.createDataFrame([(10,), (10,), (None,)], "key int")
    products_df = spark.createDataFrame([(5,), (5,)], "key int")
    with settings(spark, session_settings):
        labelled_df = label_orphans(
            label_orphans(lines_df, "o", orders_df, "no o"), "p", products_df, "no p"
        )
        assert collect_sorted_tuples(labelled_df) == [
            (1, 10, 5, None),
            (2, 99, 5, "no o"),
            (3, 10, 99, "no p"),
            (4, 99, 99, "no o"),
            (5, None, 5, "no o"),
        ]
