"""Merge an incoming batch with stored rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED_COL = "_stored"


def merge_by_key(
    stored: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, replacing matched rows in full. Null keys never match."""
    unchanged = stored.join(batch.select(*key_cols), list(key_cols), "left_anti")
    return unchanged.select(*stored.columns).union(batch.select(*stored.columns))


def with_stored_row(
    batch: DataFrame, stored: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the matching stored row as the struct column ``_stored``, which is null for new keys."""
    # Build the struct after the join, so that it is only computed for matched rows.
    aliases = {name: f"{STORED_COL}_{name}" for name in stored.columns}
    prefixed = stored.select(
        *key_cols, *(F.col(name).alias(alias) for name, alias in aliases.items())
    )
    row = F.struct(*(F.col(alias).alias(name) for name, alias in aliases.items()))
    if how != "inner":
        row = F.when(F.isnotnull(aliases[key_cols[0]]), row)
    return (
        batch.join(prefixed, list(key_cols), how)
        .withColumn(STORED_COL, row)
        .drop(*aliases.values())
    )
