"""Forecast daily order line counts per department."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup_join

SEASONALITY_WEEKS = 12
LEVEL_WEEKS = 4


def daily_demand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``lines`` per ``department`` and ``date``, omitting combinations with no lines."""
    dated_lines = lines.select("product_id", "date").dropna()
    return (
        lookup_join(
            dated_lines, products.select("product_id", "department"), "product_id"
        )
        .groupBy("department", "date")
        .agg(F.count("*").alias("lines"))
    )


def forecast(demand: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days from ``start`` using earlier ``daily_demand``, alongside the actuals.

    Each department's recent weekly average is distributed by the weekly seasonality of all
    departments combined, which is much more stable than a small department's own. Seasonality uses
    the median of each weekday, so that a single promotion does not distort it.
    """
    age_days = F.datediff(F.lit(start), "date")
    weekday_rows = (
        demand.filter(age_days.between(1, 7 * SEASONALITY_WEEKS))
        .groupBy("date")
        .agg(F.sum("lines").alias("lines"))
        .groupBy(F.weekday("date").alias("weekday"))
        .agg(F.median("lines").alias("lines"))
        .collect()
    )
    medians = {weekday: lines for weekday, lines in weekday_rows}
    seasonality = F.lit(
        [medians.get(day, 0) / (sum(medians.values()) or 1) for day in range(7)]
    )

    recent_lines = F.when(
        age_days.between(1, 7 * LEVEL_WEEKS), F.col("lines")
    ).otherwise(0)
    actual_entry = F.when(age_days.between(1 - days, 0), F.struct("date", "lines"))
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        demand.groupBy("department")
        .agg(
            F.bool_or(age_days > 0).alias("has_history"),
            (F.sum(recent_lines) / LEVEL_WEEKS).alias("weekly"),
            F.map_from_entries(F.collect_list(actual_entry)).alias("actual"),
        )
        .filter("has_history")
        .withColumn("date", F.explode(horizon))
        .select(
            "department",
            "date",
            F.coalesce(F.try_element_at("actual", "date"), F.lit(0)).alias(
                "actual_lines"
            ),
            (F.col("weekly") * F.get(seasonality, F.weekday("date"))).alias(
                "forecast_lines"
            ),
        )
    )
