"""Compute exact item co-occurrence counts without fully expanding oversized baskets.

Generating all pairs in a basket is quadratic in its size. Three techniques limit the cost.

* Support pruning: items in fewer than ``min_support`` baskets cannot be part of a frequent pair
  and are dropped beforehand.
* Blocking: a basket is split into blocks of about ``block_size`` items, and a task pairs only one
  block with another. No task holds an entire large basket.
* Prefix filtering, as in set-similarity joins: each item skips its largest baskets, fewer than
  ``min_support`` of them. Since all items rank baskets in the same order, a pair loses fewer than
  ``min_support`` co-occurrences, so every frequent pair is still a candidate. The skipped
  co-occurrences are then added back for the candidates. A basket that contains half the catalogue
  generates no pairs at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup_join
from cartload.operators.ranking import top_n_per_group
from cartload.sizing import get_task_slots
from cartload.storage.location import Location
from cartload.storage.scratch import materialize, materialize_with_metrics

BLOCK_SIZE = 64
MAX_SKIPPED_ITEMS = 16
PAIRS_PER_TASK = 5_000_000

_SKIPPED_COLUMNS = ("skipped_a", "skipped_b")


def count_pairs(
    basket_items: DataFrame,
    min_support: int,
    scratch: Location,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return item pairs ``a < b`` whose basket count (``together``) is at least ``min_support``.

    ``basket_items`` holds distinct ``basket`` and ``item`` rows, is read several times, and should
    already exclude infrequent items. The result reads from ``scratch``.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    sizes, size_metrics = materialize_with_metrics(
        sizes.filter(F.col("size") > block_size), scratch, baskets=F.count("*")
    )
    if not size_metrics["baskets"]:
        return _count_cooccurrences(
            _pairs_within_blocks(_group_into_blocks(basket_items))
        ).filter(F.col("together") >= min_support)

    small_baskets = lookup_join(basket_items, sizes, "basket", "left_anti")
    large_baskets = materialize(lookup_join(basket_items, sizes, "basket"), scratch)
    max_skips = min(min_support - 1, MAX_SKIPPED_ITEMS)
    skipped = top_n_per_group(
        large_baskets, ["item"], [F.desc("size"), "basket"], max_skips
    )
    block = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / block_size)).alias(
        "block"
    )
    blocks, block_metrics = materialize_with_metrics(
        _group_into_blocks(
            large_baskets.join(skipped, ["basket", "item"], "left_anti"), block
        ),
        scratch,
        # Each block's items are paired with the items of all preceding blocks.
        pairs=F.sum(F.size("items") * F.col("block") * block_size),
    )
    num_tasks = max(
        get_task_slots(basket_items.sparkSession),
        (block_metrics["pairs"] or 0) // PAIRS_PER_TASK,
    )

    pairs = _pairs_within_blocks(_group_into_blocks(small_baskets)).union(
        _pairs_within_blocks(blocks)
    )
    counts = _count_cooccurrences(pairs.union(_pairs_across_blocks(blocks, num_tasks)))

    skipped_by_item = skipped.groupBy("item").agg(F.collect_list("basket"))
    for side in ("a", "b"):
        item_keys = basket_items.select(F.col("item").alias(side))
        counts = lookup_join(
            counts,
            skipped_by_item.toDF(side, f"skipped_{side}"),
            side,
            "left",
            keys_like=item_keys,
        )
    # A pair's missed co-occurrences are bounded by the smaller of its items' skipped basket counts.
    max_missed = F.least(
        *(F.coalesce(F.array_size(name), F.lit(0)) for name in _SKIPPED_COLUMNS)
    )
    candidates = materialize(
        counts.filter(F.col("together") + max_missed >= min_support), scratch
    )
    return _add_skipped_cooccurrences(candidates, large_baskets).filter(
        F.col("together") >= min_support
    )


def _group_into_blocks(basket_items: DataFrame, *block_cols: Column) -> DataFrame:
    items = F.sort_array(F.collect_list("item")).alias("items")
    return basket_items.groupBy("basket", *block_cols).agg(items)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("before", "b"))
    return exploded.select(F.explode(F.slice("items", 1, "before")).alias("a"), "b")


def _pairs_across_blocks(blocks: DataFrame, num_tasks: int) -> DataFrame:
    preceding_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block")
    replicated = blocks.filter(F.col("block") > 0).select(
        "basket", preceding_block, F.col("items").alias("visitors")
    )
    # Each joined row explodes by orders of magnitude, which size-based partitioning cannot predict.
    return (
        replicated.join(blocks, ["basket", "block"])
        .repartition(num_tasks)
        .select("items", F.explode("visitors").alias("visitor"))
        .select("visitor", F.explode("items").alias("item"))
        .select(
            F.least("item", "visitor").alias("a"),
            F.greatest("item", "visitor").alias("b"),
        )
    )


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def _add_skipped_cooccurrences(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were skipped for either."""
    is_skipped_for_a = F.array_contains("skipped_a", F.col("basket"))
    missed = (
        pairs.withColumn("basket", F.explode(F.array_union(*_SKIPPED_COLUMNS)))
        .withColumn("item", F.when(is_skipped_for_a, F.col("b")).otherwise(F.col("a")))
        .join(large_baskets, ["basket", "item"], "left_semi")
        .select("a", "b", F.lit(1))
    )
    partial_counts = pairs.select("a", "b", "together").union(missed)
    return partial_counts.groupBy("a", "b").agg(F.sum("together").alias("together"))
