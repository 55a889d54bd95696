"""Recommend products for a customer's next orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.ranking import POSITION_COL, top_n_per_group
from cartload.storage.scratch import materialize_with_metrics

HALF_LIFE_DAYS = 90
# Global popularity has the same total weight as this many of a customer's own order lines.
POPULARITY_WEIGHT = 20


def recommend(lines: DataFrame, as_of_date: date, n: int = 10) -> DataFrame:
    """Return the top ``n`` products for each customer with an order line before ``as_of_date``.

    Most purchases are repeats, so a product's ``score`` is the customer's time-decayed purchase
    count plus a popularity bonus for the overall best-sellers. Best-sellers also pad short lists,
    which avoids cross joining customers with the whole catalogue.
    """
    age_days = F.datediff(F.lit(as_of_date), "date")
    # The lower bound keeps the weight of very old lines above zero.
    recency_weight = F.greatest(F.pow(0.5, age_days / HALF_LIFE_DAYS), F.lit(1e-9))
    affinities, metrics = materialize_with_metrics(
        lines.filter((F.col("date") < as_of_date) & F.isnotnull("user_id"))
        .groupBy("user_id", "product_id")
        .agg(F.sum(recency_weight).alias("score")),
        score=F.coalesce(F.sum("score"), F.lit(1.0)),
    )
    best_sellers = (
        affinities.groupBy("product_id")
        .agg((F.sum("score") * POPULARITY_WEIGHT / metrics["score"]).alias("score"))
        .orderBy(F.desc("score"), "product_id")
        .limit(n)
        .agg(F.collect_list(F.struct("product_id", "score")))
    )
    customers = (
        affinities.select("user_id")
        .distinct()
        .withColumn("offers", best_sellers.scalar())
    )
    candidates = (
        affinities.union(customers.select("user_id", F.inline("offers")))
        .groupBy("user_id", "product_id")
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )
    top_products = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], n
    )
    return top_products.select("user_id", POSITION_COL, "product_id", "score")
