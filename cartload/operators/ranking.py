"""Rank rows within groups without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.columns import nulls_last_struct
from cartload.operators.joins import lookup_join
from cartload.storage.scratch import materialize

POSITION_COL = "position"
PREVIOUS_COL = "previous"


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so no task receives a large group in
    full.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(POSITION_COL, position).filter(F.col(POSITION_COL) <= n)


def with_position_and_previous(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Number each group's rows by ``order_cols``, ascending with nulls last.

    Adds a 1-based ``position`` and ``previous``, a struct of the preceding row's order columns.
    A regular window would sort each group in one task. Instead, rows are range-partitioned and the
    window runs per partition. A group that spans partitions carries its row count and last row
    over from each partition to the next.
    """
    keyed = df.withColumn("_place", nulls_last_struct(*order_cols))
    partitioned = keyed.repartitionByRange(*group_cols, "_place")
    # Every job resamples the range bounds, so materialize the partitioning before using it twice.
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *group_cols,
            "_range",
            (F.sum("_rows").over(group_window) - F.col("_rows")).alias("_rows_before"),
            F.lag("_last").over(group_window).alias("_last_before"),
        )
        .filter(F.col("_rows_before") > 0)
        .select(
            F.struct(*group_cols, "_range").alias("_part"),
            "_rows_before",
            "_last_before",
        )
    )

    partition_window = Window.partitionBy(*group_cols, "_range").orderBy("_place")
    position = F.row_number().over(partition_window) + F.coalesce(
        "_rows_before", F.lit(0)
    )
    previous = F.coalesce(F.lag("_place").over(partition_window), "_last_before")
    return (
        partitioned.withColumn("_part", F.struct(*group_cols, "_range"))
        .join(F.broadcast(offsets), "_part", "left")
        .select(*df.columns, position.alias(POSITION_COL), previous.alias(PREVIOUS_COL))
    )


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of each group's non-null values."""
    values = df.select(group_col, value_col).dropna()
    sizes = values.groupBy(group_col).agg(F.count("*").alias("value_count"))
    ranked = with_position_and_previous(values, [group_col], [value_col]).drop(
        PREVIOUS_COL
    )
    is_median_row = (F.col(POSITION_COL) * 2 - F.col("value_count")).between(0, 2)
    median_rows = lookup_join(ranked, sizes, group_col, keys_like=values).filter(
        is_median_row
    )
    return median_rows.groupBy(group_col).agg(
        F.avg(value_col).alias("median"), F.max("value_count").alias("value_count")
    )
