"""Estimate an order's amount from its products.

Order lines have no price, so prices are estimated from order totals by expectation-maximisation.
Starting from the median line price, each iteration allocates every total to its lines in proportion
to the current prices and averages the allocations per product. The model is a price table and may
be as large as the catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.numbers import is_finite
from cartload.operators.joins import lookup_join, repeated_lookup
from cartload.storage.location import Location
from cartload.storage.scratch import materialize, workspace

# Some totals are mistyped, so each is clipped to within this factor of its expected amount.
_MAX_AMOUNT_RATIO = 5.0
# Weight of the prior (the median line price), as a pseudo-count of lines per product.
_PRIOR_LINES = 1.0


def train(
    orders: DataFrame, lines: DataFrame, path: Location, iterations: int = 3
) -> None:
    """Train on orders with a finite amount and save the model to ``path``, which must not exist."""
    totals = orders.filter(is_finite(F.col("total_amount"))).select(
        "order_id", "total_amount"
    )
    medians = totals.join(lines.groupBy("order_id").count(), "order_id", "left").agg(
        F.percentile_approx(F.col("total_amount") / F.col("count"), 0.5).alias("line"),
        F.percentile_approx("total_amount", 0.5).alias("order"),
    )
    defaults = {
        name: max(value or 0.0, 0.0) for name, value in medians.first().asDict().items()
    }

    ratio = F.try_divide("total_amount", "expected")
    clipped = F.least(
        F.greatest(ratio, F.lit(1 / _MAX_AMOUNT_RATIO)), F.lit(_MAX_AMOUNT_RATIO)
    )
    price = F.coalesce("price", F.lit(defaults["line"]))
    smoothed_total = price * F.col("factors") + _PRIOR_LINES * defaults["line"]
    new_price = (smoothed_total / (F.col("lines") + _PRIOR_LINES)).alias("price")
    order_products = lines.select("order_id", "product_id")
    prices = order_products.select("product_id", F.lit(0.0).alias("price")).limit(0)
    with (
        workspace(orders.sparkSession) as scratch,
        repeated_lookup(order_products, "order_id") as join_on_order,
    ):
        examples = materialize(
            join_on_order(totals.select("order_id"), "left_semi"), scratch
        )
        priced_lines = examples.withColumn("price", F.lit(defaults["line"]))
        with repeated_lookup(examples, "product_id") as join_on_product:
            for _ in range(iterations):
                factors = _compute_expected_amounts(priced_lines).join(
                    totals, "order_id"
                )
                sums = (
                    join_on_order(factors.select("order_id", clipped.alias("factor")))
                    .groupBy("product_id")
                    .agg(F.sum("factor").alias("factors"), F.count("*").alias("lines"))
                )
                prices = sums.join(prices, "product_id", "left").select(
                    "product_id", new_price
                )
                prices = materialize(prices, scratch)
                priced_lines = join_on_product(prices, "left").withColumn(
                    "price", price
                )
        prices.write.parquet((path / "prices").uri)
    (path / "typical.json").write_json(defaults)


def predict(orders: DataFrame, lines: DataFrame, path: Location) -> DataFrame:
    """Return each order's stored amount and ``predicted_amount`` (the median if it is empty)."""
    defaults = (path / "typical.json").read_json()
    prices = orders.sparkSession.read.parquet((path / "prices").uri)
    priced_lines = _with_prices(
        lines.select("order_id", "product_id"), prices, defaults["line"]
    )
    predicted = F.coalesce("expected", F.lit(defaults["order"])).alias(
        "predicted_amount"
    )
    return orders.join(
        _compute_expected_amounts(priced_lines), "order_id", "left"
    ).select("order_id", "total_amount", predicted)


def _with_prices(
    lines: DataFrame, prices: DataFrame, default_price: float
) -> DataFrame:
    return lookup_join(lines, prices, "product_id", "left").fillna(
        {"price": default_price}
    )


def _compute_expected_amounts(priced_lines: DataFrame) -> DataFrame:
    return priced_lines.groupBy("order_id").agg(F.sum("price").alias("expected"))
