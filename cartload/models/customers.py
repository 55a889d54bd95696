"""Customer segmentation and return probability models."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.models import logistic
from cartload.reports.customers import days_before_latest_order
from cartload.storage.location import Location
from cartload.storage.scratch import materialize

RETURN_DAYS = 30


def segment_customers(
    orders: DataFrame, lines: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardised logs of frequency, recency and basket size."""
    customers = materialize(
        orders.join(lines.groupBy("order_id").count(), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max("date").alias("last_date"),
            F.avg(F.coalesce("count", F.lit(0))).alias("avg_basket"),
        )
        .withColumn("recency_days", days_before_latest_order(orders, "last_date"))
        .select("user_id", "order_count", "recency_days", "avg_basket")
    )
    features = [F.log("order_count"), F.log1p("recency_days"), F.log1p("avg_basket")]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def train_return_model(orders: DataFrame, cutoff: date, path: Location) -> None:
    """Train with labels from the 30 days before ``cutoff`` and features from earlier orders."""
    history = orders.filter(F.col("date") < cutoff)
    examples = _build_customer_snapshot(history, cutoff - timedelta(days=RETURN_DAYS))
    logistic.fit_and_save(examples, _return_features(), F.col("returned"), path)


def score_returns(orders: DataFrame, cutoff: date, path: Location) -> DataFrame:
    """Predict each existing customer's ``probability`` of ordering in the 30 days from ``cutoff``.

    ``returned`` is the actual outcome in ``orders``; it does not affect the probability.
    """
    scored = logistic.with_probability(
        _build_customer_snapshot(orders, cutoff), _return_features(), path
    )
    return scored.select("user_id", "probability", "returned")


def _build_customer_snapshot(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Build customer features from orders before ``as_of_date``, plus the ``returned`` label."""
    age_days = F.datediff(F.lit(as_of_date), "date")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        orders.groupBy("user_id")
        .agg(
            F.count(past_age_days).alias("orders"),
            F.count_if(past_age_days <= RETURN_DAYS).alias("recent_orders"),
            F.min(past_age_days).alias("recency"),
            F.max(past_age_days).alias("tenure"),
            F.bool_or(age_days.between(1 - RETURN_DAYS, 0)).alias("returned"),
        )
        .filter(F.col("orders") > 0)
    )


def _return_features() -> list[Column]:
    return [F.log1p(name) for name in ("orders", "recent_orders", "recency", "tenure")]
