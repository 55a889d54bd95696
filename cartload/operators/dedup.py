"""Deduplicate rows by key.

Both strategies are aggregations, so partial aggregation removes each task's duplicates before the
shuffle and a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import nulls_last_struct

COPIES_COL = "copies"


def keep_smallest(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the smallest row per key, comparing the non-key columns in order with nulls last.

    Null is treated as a key value. ``copies`` holds the key's row count before deduplication.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        F.min(nulls_last_struct(*value_cols)).alias("_row"),
        F.count("*").alias(COPIES_COL),
    )
    return deduplicated.select(
        *_unpacked_column_names(df.columns, key_cols), COPIES_COL
    )


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_cols``, treating null as earliest."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduplicated = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_row")
    )
    return deduplicated.select(*_unpacked_column_names(df.columns, key_cols))


def _unpacked_column_names(
    columns: Sequence[str], key_cols: Sequence[str]
) -> list[str]:
    return [name if name in key_cols else f"_row.{name}" for name in columns]
