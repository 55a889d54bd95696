"""Connected components and centrality on the product co-purchase graph."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.baskets.contents import Baskets
from cartload.operators.graph import connected_components, page_rank
from cartload.operators.joins import lookup_join


def product_groups(
    baskets: Baskets, least_orders: int = 3, least_overlap: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return each product with the id and size of its connected component.

    Two products share an edge if they co-occur in at least ``least_orders`` baskets and their
    Jaccard similarity is at least ``least_overlap``. A component's id is its smallest product id.
    """
    union_count = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    is_similar = (
        F.col("together") * least_overlap.denominator
        >= union_count * least_overlap.numerator
    )
    edges = baskets.with_item_counts(baskets.pairs(least_orders)).filter(is_similar)

    components = connected_components(edges, baskets.scratch).toDF("item", "group_id")
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return baskets.items.join(
        lookup_join(components, sizes, "group_id"), "item", "left"
    ).select(
        F.col("item").alias("product_id"),
        F.coalesce("group_id", "item").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def product_centrality(
    baskets: Baskets, least_orders: int = 3, steps: int = 20
) -> DataFrame:
    """Run PageRank over pairs in at least ``least_orders`` baskets, weighted by basket count."""
    edges = baskets.pairs(least_orders).withColumnRenamed("together", "weight")
    return page_rank(edges, baskets.scratch, steps).withColumnRenamed(
        "node", "product_id"
    )
