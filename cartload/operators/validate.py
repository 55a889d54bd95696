"""Label invalid rows with a rejection reason and separate them from valid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.rules import Rule
from cartload.operators.joins import lookup_join
from cartload.sizing import fits_broadcast
from cartload.storage.location import Location
from cartload.storage.scratch import materialize

REASON_COL = "_rejection_reason"


def label_first_failure(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set ``_rejection_reason`` from the first rule a row fails, preserving any existing reason."""
    existing_reason = (
        F.col(REASON_COL) if REASON_COL in df.columns else F.lit(None).cast("string")
    )
    failures = (F.when(failed, reason) for failed, reason, *_ in rules)
    return df.withColumn(REASON_COL, F.coalesce(existing_reason, *failures))


def label_orphans(
    df: DataFrame,
    column: str,
    parent_keys: DataFrame,
    reason: str,
    child_keys: DataFrame | None = None,
    scratch: Location | None = None,
) -> DataFrame:
    """Label rows whose foreign key ``column`` is null or not in the single-column ``parent_keys``.

    Chain calls to check several foreign keys in order. Duplicate parent keys do not duplicate rows.

    For a large parent, the unmatched keys are first computed from the key columns alone and
    materialized in ``scratch``. They are usually few enough to broadcast, which avoids shuffling
    ``df``. ``child_keys`` can replace ``df`` in that step if it contains all of its keys and is
    cheaper to read.
    """
    parent_keys = parent_keys.toDF(column)
    child_keys = df if child_keys is None else child_keys
    if fits_broadcast(parent_keys):
        lookup_keys = parent_keys.distinct()
        is_orphan = F.isnull("_listed")
    else:
        lookup_keys = materialize(
            find_unmatched_keys(child_keys, parent_keys, column), scratch
        )
        is_orphan = F.isnull(column) | F.col("_listed")
    joined = lookup_join(
        df, lookup_keys.withColumn("_listed", F.lit(True)), column, "left", child_keys
    )
    projected = joined.select(*df.columns, "_listed")
    return label_first_failure(projected, [Rule(is_orphan, reason)]).drop("_listed")


def find_unmatched_keys(df: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` that are in ``df`` but not ``parent``."""
    child_keys = df.select(column).filter(F.isnotnull(column)).distinct()
    if fits_broadcast(child_keys):
        # For a small batch, pre-filter the parent with a semi join to avoid shuffling it.
        parent = parent.join(child_keys, column, "left_semi")
    return child_keys.join(parent, column, "left_anti")


def valid_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows that passed all checks, without the rejection reason column."""
    return labelled.filter(F.isnull(REASON_COL)).drop(REASON_COL)


def rejected_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their rejection reason."""
    return labelled.filter(F.isnotnull(REASON_COL))


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows. Every row is in exactly one of the two."""
    labelled = label_first_failure(df, rules)
    return valid_rows(labelled), rejected_rows(labelled)
