"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.storage.location import Location
from cartload.storage.scratch import cached


def fit_and_save(
    examples: DataFrame, features: Sequence[Column], label: Column, path: Location
) -> None:
    """Fit a binary classifier for ``label`` and save it to ``path``, which must not exist.

    Identical examples are aggregated into one weighted row. This gives the same model, but the
    solver only iterates over the distinct examples.
    """
    counts = examples.groupBy(
        _feature_array(features), label.cast("double").alias("label")
    ).count()
    # One all-zero example per class keeps the fit defined when the data contains only one class.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), F.col("id").cast("double"), F.lit(1)
    )
    train_df = counts.union(prior).withColumn("features", array_to_vector("features"))
    with cached(train_df) as train_df:
        LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            train_df
        ).save(path.uri)


def with_probability(
    df: DataFrame, features: Sequence[Column], path: Location
) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the model saved at ``path``."""
    model = LogisticRegressionModel.load(path.uri)
    scored = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _feature_array(features: Sequence[Column]) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with 0."""
    values = (F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    return F.array(*values).alias("features")
