"""Predict whether an order line is a repeat purchase, without using its flag as a feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.models import logistic
from cartload.operators.joins import lookup_join
from cartload.storage.location import Location


def with_purchase_history(lines: DataFrame) -> DataFrame:
    """Add ``bought_before``: whether the customer bought the product on an earlier date.

    Lines with a null date are dropped.
    """
    user_product_key = F.xxhash64("user_id", "product_id")
    dated_lines = lines.dropna(subset="date").withColumn("habit", user_product_key)
    first_purchases = (
        dated_lines.dropna(subset="user_id")
        .groupBy("habit")
        .agg(F.min("date").alias("first_date"))
    )
    bought_before = F.coalesce(F.col("first_date") < F.col("date"), F.lit(False))
    joined = lookup_join(dated_lines, first_purchases, "habit", "left")
    return joined.select(*lines.columns, bought_before.alias("bought_before"))


def train(history: DataFrame, path: Location) -> None:
    """Train on the lines from ``with_purchase_history`` whose ``reordered`` flag is 0 or 1."""
    examples = history.filter(F.col("reordered").isin(0, 1))
    logistic.fit_and_save(examples, _features(), F.col("reordered") == 1, path)


def score(history: DataFrame, path: Location) -> DataFrame:
    """Return each line's ``id``, stored ``reordered`` flag and repeat purchase ``probability``."""
    scored = logistic.with_probability(history, _features(), path)
    return scored.select("id", "reordered", "probability")


def _features() -> list[Column]:
    bought_before = F.col("bought_before")
    has_prior_order = F.isnotnull("days_since_prior_order")
    return [
        bought_before,
        has_prior_order,
        # The guest account has bought almost every product before, but never has a prior order.
        bought_before & has_prior_order,
        F.isnull("user_id"),
        _log2_bucket("days_since_prior_order"),
        _log2_bucket("add_to_cart_order"),
    ]


def _log2_bucket(column: str) -> Column:
    return F.floor(F.log2(F.col(column) + 1.0))
