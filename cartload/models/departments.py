"""Predict a product's department from the words in its name.

The model is a table of weights per word and department. Training is an aggregation and scoring is
a join, so there is no limit on vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.joins import lookup_join
from cartload.storage.location import Location

# Added to every name, so that a name with no known words falls back to the largest department.
_WILDCARD_TOKEN = ""
# Pseudo-count added to each word's total count to down-weight rare words.
_SMOOTHING = 1


def train(products: DataFrame, path: Location) -> None:
    """Train on products with a department and save the model to ``path``, which must not exist."""
    counts = (
        products.dropna(subset="department")
        .select("department", _explode_words())
        .groupBy("word", "department")
        .count()
    )
    share = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    # Cubing lets one discriminative word outweigh several common ones.
    # Decimals keep sums exact, so identical names always get the same totals and ties.
    votes = counts.select(
        "word", "department", F.pow(share, 3).cast("decimal(8, 7)").alias("vote")
    )
    votes.filter(
        (F.col("vote") > 0) | (F.col("word") == _WILDCARD_TOKEN)
    ).write.parquet(path.uri)


def predict(products: DataFrame, path: Location) -> DataFrame:
    """Return each product's ID, stored ``department`` and ``predicted_department``."""
    model = products.sparkSession.read.parquet(path.uri)
    top_department = F.min(F.struct((-F.col("votes")).alias("behind"), "department"))[
        "department"
    ]
    predictions = (
        lookup_join(products.select("product_id", _explode_words()), model, "word")
        .groupBy("product_id", "department")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(top_department.alias("predicted_department"))
    )
    return products.select("product_id", "department").join(
        predictions, "product_id", "left"
    )


def _explode_words() -> Column:
    words = F.split(F.lower("product_name"), r"[^\p{L}\p{N}]+")
    return F.explode(F.array_union(words, F.lit([_WILDCARD_TOKEN]))).alias("word")
