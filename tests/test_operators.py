import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartload.operators.dedup import keep_latest, keep_smallest
from cartload.operators.joins import lookup_join
from cartload.operators.merge import merge_by_key
from cartload.operators.ranking import exact_medians, with_position_and_previous
from cartload.operators.union import union_labelled
from tests.support.frames import (
    NO_BROADCAST,
    get_query_plan,
    settings,
    collect_sorted_tuples,
)

MULTI_PARTITION_SETTINGS = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_keep_smallest_keeps_entire_row_and_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [
            (1, None, "a"),
            (1, 5, None),
            (1, 5, "z"),
            (1, 6, "a"),
            (None, 2, "b"),
            (None, 1, None),
        ],
        "key int, number int, text string",
    )
    assert collect_sorted_tuples(keep_smallest(df, ["key"])) == [
        (1, 5, "z", 4),
        (None, 1, None, 2),
    ]


def test_keep_latest_keeps_entire_row(spark):
    df = spark.createDataFrame(
        [("z", 1, None), ("y", 1, "B"), (None, 1, "a")],
        "text string, key int, file string",
    )
    assert collect_sorted_tuples(keep_latest(df, ["key"], ["file"])) == [(None, 1, "a")]


def test_merge_replaces_entire_rows_and_never_matches_null_keys(spark):
    existing_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, text string"
    )
    batch_df = spark.createDataFrame(
        [(None, 1), ("d", 3), ("e", None)], "text string, key int"
    )
    merged_rows = collect_sorted_tuples(merge_by_key(existing_df, batch_df, ["key"]))
    assert merged_rows == [(1, None), (2, "b"), (3, "d"), (None, "c"), (None, "e")]


def test_union_fills_missing_columns_with_null(spark):
    dfs_by_label = {
        "x": spark.sql("SELECT 1 a, 2 b"),
        "y": spark.sql("SELECT 3 c, 4 a"),
    }
    assert collect_sorted_tuples(union_labelled("part", dfs_by_label)) == [
        ("x", 1, 2, None),
        ("y", 4, None, 3),
    ]


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 1000)
    return spark.range(12_000).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(800).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("detail")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed_facts, dimension, how):
    with settings(spark, MULTI_PARTITION_SETTINGS):
        salted_df = lookup_join(skewed_facts, dimension, "key", how)
        assert "Broadcast" not in get_query_plan(salted_df)
        assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
            skewed_facts.join(dimension, "key", how)
        )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct", "identical"]
)
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed_facts, dimension, columns
):
    with settings(spark, MULTI_PARTITION_SETTINGS):
        joined_df = lookup_join(skewed_facts.select(columns), dimension, "key", "left")
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("detail")
        )
        assert (
            max(row_count for _, row_count, _ in partition_counts_df.collect())
            < 12_000 / 4
        )


def test_small_dimension_is_broadcast_without_salting(skewed_facts, dimension):
    plan = get_query_plan(lookup_join(skewed_facts, dimension, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


@pytest.fixture
def measurements():
    rng = random.Random(3)
    groups = [7] * 150 + [None] * 90 + [rng.randrange(30) for _ in range(120)]
    return [(n, group, rng.choice([None, *range(9)])) for n, group in enumerate(groups)]


def test_position_and_previous_match_window_functions_across_range_partitions(
    spark, measurements
):
    df = spark.createDataFrame(measurements, "id int, group int, value int")
    window = Window.partitionBy("group").orderBy(F.asc_nulls_last("value"), "id")
    expected = collect_sorted_tuples(
        df.select("id", F.row_number().over(window), F.lag("id").over(window))
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        numbered_df = with_position_and_previous(df, ["group"], ["value", "id"])
        assert (
            collect_sorted_tuples(
                numbered_df.selectExpr("id", "position", "previous.id AS before")
            )
            == expected
        )


def test_medians_are_exact(spark, measurements):
    values_by_group = {}
    for _, group, value in measurements:
        if None not in (group, value):
            values_by_group.setdefault(group, []).append(value)
    df = spark.createDataFrame(measurements, "id int, group int, value int")
    with settings(spark, MULTI_PARTITION_SETTINGS):
        assert collect_sorted_tuples(exact_medians(df, "group", "value")) == sorted(
            (group, statistics.median(values), len(values))
            for group, values in values_by_group.items()
        )
