"""Train the models on the earlier part of the snapshot in ``data_dir`` and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.numbers import is_finite
from cartload.models import (
    amounts,
    customers,
    demand,
    departments,
    recommendations,
    reorders,
)
from cartload.sources.snapshot import Snapshot
from cartload.storage.scratch import materialize, create_scratch_folder

CUTOFF = date(2025, 4, 1)
FORECAST_START = date(2025, 4, 17)
HOLD_OUT_EVERY = 5


def predict_reorder(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each line on or after ``cutoff`` is a repeat purchase."""
    history = reorders.with_purchase_history(Snapshot(spark, data_dir).lines)
    model_path = create_scratch_folder(spark) / "reorder_model"
    reorders.train(history.filter(F.col("date") < cutoff), model_path)
    return reorders.score(history.filter(F.col("date") >= cutoff), model_path)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per customer based on purchases before ``cutoff``."""
    return recommendations.recommend(Snapshot(spark, data_dir).lines, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by frequency, recency and basket size."""
    data = Snapshot(spark, data_dir)
    return customers.segment_customers(data.orders, data.lines)


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's order probability and outcome for the 30 days from ``cutoff``."""
    orders = Snapshot(spark, data_dir).orders
    model_path = create_scratch_folder(spark) / "return_model"
    customers.train_return_model(orders, cutoff, model_path)
    return customers.score_returns(orders, cutoff, model_path)


def forecast_department_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual line counts per department for the two weeks from ``start``."""
    data = Snapshot(spark, data_dir)
    return demand.forecast(
        materialize(demand.daily_demand(data.lines, data.products)), start
    )


def predict_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict departments for products without one and for a holdout set used for evaluation."""
    products = Snapshot(spark, data_dir).products
    model_path = create_scratch_folder(spark) / "department_model"
    needs_prediction = F.isnull("department") | (
        F.col("product_id") % HOLD_OUT_EVERY == 0
    )
    departments.train(products.filter(~needs_prediction), model_path)
    return departments.predict(products.filter(needs_prediction), model_path)


def predict_order_amount(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict amounts for orders without one and, for evaluation, all orders from ``cutoff`` on."""
    data = Snapshot(spark, data_dir)
    model_path = create_scratch_folder(spark) / "amount_model"
    is_training_row = (F.col("date") < cutoff) & is_finite(F.col("total_amount"))
    amounts.train(data.orders.filter(is_training_row), data.lines, model_path)
    return amounts.predict(data.orders.filter(~is_training_row), data.lines, model_path)
