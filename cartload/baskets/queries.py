"""Market basket queries over the stored order lines of the snapshot in ``data_dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartload.baskets import associations, network
from cartload.baskets.contents import Baskets
from cartload.sources.snapshot import Snapshot
from cartload.storage.scratch import materialize, workspace


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three orders, with confidence and lift."""
    return _run_analysis(spark, data_dir, associations.product_pairs)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two or more products with at least ten orders and 0.1% support."""
    return _run_analysis(spark, data_dir, associations.frequent_sets)


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component of the co-purchase graph."""
    return _run_analysis(spark, data_dir, network.product_groups)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each product in the co-purchase graph."""
    return _run_analysis(spark, data_dir, network.product_centrality)


def _run_analysis(
    spark: SparkSession, data_dir: str, analysis: Callable[[Baskets], DataFrame]
) -> DataFrame:
    """Materialize the result of ``analysis`` and clean up the much larger intermediate tables."""
    with workspace(spark) as scratch:
        return materialize(
            analysis(Baskets.of_lines(Snapshot(spark, data_dir).lines, scratch))
        )
