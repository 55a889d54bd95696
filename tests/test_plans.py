"""Check physical plans for scalability: pruning, scan and shuffle counts, and join strategies."""

import re

import pytest
from pyspark.sql import functions as F

from cartload.operators.dedup import keep_latest
from cartload.operators.validate import label_orphans
from cartload.quality import queries as quality
from cartload.reports import queries as reports
from cartload.reports.orders import top_orders_for_date
from cartload.retail import ORDERS
from cartload.storage.scratch import cached
from tests.support.deliveries import DAY, order
from tests.support.frames import (
    NO_BROADCAST,
    get_query_plan,
    settings,
    collect_sorted_tuples,
)


def test_single_day_report_prunes_partitions_and_avoids_global_sort(spark, house):
    table = house.table(ORDERS)
    table.replace(spark.createDataFrame([order(1, 9, 1.0, DAY)], ORDERS.schema))
    plan = get_query_plan(top_orders_for_date(table.read(), DAY))
    assert re.search(rf"PartitionFilters: .*= {DAY}", plan)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(reports.items_by_department(spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "product_id:bigint",
        "product_id:bigint,department:string",
    ]


def test_deduplication_uses_partial_aggregation_and_single_shuffle(spark, sample_dir):
    plan = get_query_plan(quality.validate_orders(spark, sample_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_min" in plan


def test_reorder_rate_scans_raw_order_items_once(spark, sample_dir):
    assert (
        get_query_plan(reports.raw_to_reorder_rate(spark, sample_dir)).count(
            "raw_order_items"
        )
        == 1
    )


def test_foreign_key_check_sorts_and_shuffles_only_orphan_candidates(spark, sample_dir):
    plan_tree = get_query_plan(quality.check_foreign_keys(spark, sample_dir)).partition(
        "\n\n"
    )[0]
    post_join_operators = re.findall(r"(\w+) \(\d+\)", plan_tree.partition("Join")[0])
    assert post_join_operators.count("Exchange") == 1
    assert re.findall(r"Join (\w+)", plan_tree) == ["LeftSemi"]


def test_parent_tables_are_not_rescanned_after_orphan_detection(spark, sample_dir):
    plan = get_query_plan(quality.check_foreign_keys(spark, sample_dir))
    assert re.findall(r"(?:raw|dwh)_\w+", plan) == ["raw_order_items"]


def test_label_orphans_avoids_shuffle_with_large_parent_table(spark):
    child_df = spark.range(50_010).withColumn("order_id", F.col("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        labelled_df = label_orphans(child_df, "order_id", spark.range(50_000), "orphan")
        assert "hashpartitioning" not in get_query_plan(labelled_df)
        assert labelled_df.dropna().count() == 10


@pytest.mark.parametrize(
    "query",
    [
        quality.check_foreign_keys,
        quality.file_volume_alerts,
        reports.raw_to_reorder_rate,
        reports.items_with_products,
        reports.customer_summary,
        reports.daily_revenue_trend,
        reports.unsold_products,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, query
):
    with settings(spark, NO_BROADCAST):
        plan = get_query_plan(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|MapInArrow", plan)


def test_caching_large_batch_partitioned_by_key_adds_no_shuffle(spark):
    df = spark.range(5000).select(
        (F.col("id") % 1000).alias("key"), F.col("id").alias("run")
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, small_partition_conf), cached(
        keep_latest(df, ["key"], ["run"]), "key"
    ) as batch_df:
        assert collect_sorted_tuples(batch_df) == [
            (key, 4000 + key) for key in range(1000)
        ]
        plan_tree = get_query_plan(batch_df.groupBy("key").count()).partition("\n\n")[0]
    assert plan_tree.partition("Initial Plan")[0].count("Exchange") == 1
