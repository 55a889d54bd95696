"""Pairwise association rules and frequent itemset mining."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.baskets.contents import Baskets
from cartload.operators.joins import lookup_join
from cartload.storage.scratch import materialize, materialize_with_metrics


def product_pairs(baskets: Baskets, least_orders: int = 3) -> DataFrame:
    """Return pairs in at least ``least_orders`` baskets, with lift and confidence both ways."""
    pair_count = F.col("together")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return baskets.with_item_counts(baskets.pairs(least_orders)).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        pair_count.alias("pair_orders"),
        count_a.alias("orders_a"),
        count_b.alias("orders_b"),
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * float(baskets.count) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def frequent_sets(
    baskets: Baskets, least_orders: int = 10, least_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset is frequent if it occurs in at least ``least_orders`` baskets and its support is at
    least ``least_share``. The search is level-wise, as in Apriori: a candidate is counted only if
    the two subsets that omit its last and its second-last product are frequent. Each level takes
    one pass over the baskets, which are first pruned to frequent products. ``least_share`` bounds
    the number of such products.
    """
    min_count = max(least_orders, ceil(baskets.count * least_share))
    pairs = baskets.pairs(min_count)
    frequent_items = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    transactions = materialize(
        baskets.members_among(frequent_items)
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 2)
        .groupBy("items")
        .agg(F.count("*").alias("weight")),
        baskets.scratch,
    )

    levels = [
        pairs.select(
            F.array("a", "b").alias("set"), F.col("together").alias("order_count")
        )
    ]
    singletons = transactions.withColumn("set", F.explode("items")).withColumn(
        "set", F.array("set")
    )
    pair_extensions = pairs.groupBy("a").agg(F.collect_list("b").alias("next"))
    occurrences = _extend_itemsets(
        singletons, pair_extensions.select(F.array("a").alias("set"), "next")
    )
    while True:
        occurrences = materialize(
            _extend_itemsets(occurrences, _get_candidate_extensions(levels[-1])),
            baskets.scratch,
        )
        counts = occurrences.groupBy("set").agg(F.sum("weight").alias("order_count"))
        level, metrics = materialize_with_metrics(
            counts.filter(F.col("order_count") >= min_count),
            baskets.scratch,
            sets=F.count("*"),
        )
        levels.append(level)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] < len(levels) + 2:
            break

    return reduce(DataFrame.union, levels).select(
        F.col("set").alias("product_ids"),
        F.size("set").alias("set_size"),
        "order_count",
        (F.col("order_count") / max(baskets.count, 1)).alias("support"),
    )


def _get_candidate_extensions(itemsets: DataFrame) -> DataFrame:
    """For each itemset, collect the larger last items of the itemsets that share its prefix."""
    last_item = F.element_at("set", -1)
    prefix_window = (
        Window.partitionBy(F.slice("set", 1, F.size("set") - 1))
        .orderBy(last_item.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    extensions = itemsets.select(
        "set", F.collect_list(last_item).over(prefix_window).alias("next")
    )
    return extensions.filter(F.size("next") > 0)


def _extend_itemsets(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset occurrence with each ``next`` candidate present in the same basket.

    Itemsets are built in ascending order, so only the items after the appended one are retained.
    """
    extensions = extensions.select(_itemset_label().alias("label"), "next")
    remaining = F.slice(
        "items", F.array_position("items", F.col("item")) + 1, F.size("items")
    )
    return (
        lookup_join(
            occurrences.filter(F.size("items") > 0).withColumn(
                "label", _itemset_label()
            ),
            extensions,
            "label",
        )
        .withColumn("item", F.explode(F.array_intersect("next", "items")))
        .select(
            remaining.alias("items"),
            "weight",
            F.array_append("set", F.col("item")).alias("set"),
        )
    )


def _itemset_label() -> Column:
    return F.col("set").cast("string")
