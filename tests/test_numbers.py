import pytest
from pyspark.sql import functions as F

from cartload.functions.numbers import money_sum, rounded_ratio
from cartload.reports.orders import revenue_summary
from tests.support.frames import collect_sorted_tuples

INFINITY = float("inf")


def amounts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "total_amount double")


def test_ratios_are_rounded_half_away_from_zero(spark):
    cases = [
        (-1, 4, -0.3),
        (0, 5, 0.0),
        (1, 0, None),
        (1, 4, 0.3),
        (29, 20, 1.5),
        (None, 3, None),
    ]
    cases.insert(5, (10**17 - 1, 4 * 10**17, 0.2))
    df = spark.createDataFrame([case[:2] for case in cases], "top long, bottom long")
    ratio = rounded_ratio(F.col("top"), F.col("bottom"), places=1)
    assert collect_sorted_tuples(df.withColumn("ratio", ratio)) == cases


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([1.005], 1.01, 1.01),
        ([0.01, 0.02, None], 0.03, 0.02),
        ([-0.01, -0.02], -0.03, -0.02),
        ([0.004, 0.004], 0.01, 0.0),
        ([0.0049999999], 0.0, 0.0),
        ([9e14] * 200, 1.8e17, 9e14),
        ([1e15, 1.005, -1e15], 1.01, 0.34),
        ([1e300, -1.005, -1e300], -1.01, -0.34),
        ([2.0, -0.995], 1.01, 0.5),
        ([0.0049999999999999], 0.0, 0.0),
        ([1e30, 1.0], 1e30, 5e29),
        ([INFINITY, 1.0], INFINITY, INFINITY),
        ([None], None, None),
        ([], None, None),
    ],
)
def test_revenue_is_rounded_only_after_aggregation(spark, values, total, mean):
    assert collect_sorted_tuples(revenue_summary(amounts(spark, values))) == [
        (len(values), total, mean)
    ]


def test_money_sum_is_exact(spark):
    df = amounts(spark, [0.1] * 30 + [1e14, -1e14, float("nan"), None])
    assert collect_sorted_tuples(df.agg(money_sum("total_amount"))) == [(3.0,)]


@pytest.mark.parametrize(
    ("values", "total"),
    [([1e-15] * 3, 3e-15), ([1.0, 0.14], 1.14), ([9e15, 0.5, 9e15], 1.8e16)],
)
def test_money_sum_returns_nearest_double_to_exact_sum(spark, values, total):
    assert collect_sorted_tuples(
        amounts(spark, values).agg(money_sum("total_amount"))
    ) == [(total,)]
