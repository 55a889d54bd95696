"""Change feeds and version histories, derived from incoming and stored rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.columns import matching_condition_names
from cartload.operators.dedup import keep_latest
from cartload.operators.merge import STORED_COL, with_stored_row
from cartload.spec import Dataset


def build_change_feed(
    batch: DataFrame, stored: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the batch rows that an upsert would insert or update.

    Adds the ``action`` (``insert``, ``update``, or ``move`` to another partition), the names of
    the ``changed_columns``, and the stored values as ``old_<column>``.
    """
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col(f"{STORED_COL}.{name}"))
        & F.isnotnull(STORED_COL)
        for name in dataset.columns
    }
    partition_changed = (
        F.size(
            matching_condition_names(
                {name: change_flags[name] for name in dataset.partition_by}
            )
        )
        > 0
    )
    action = (
        F.when(F.isnull(STORED_COL), "insert")
        .when(partition_changed, "move")
        .when(F.size("changed_columns") > 0, "update")
    )
    return (
        with_stored_row(batch, stored, dataset.key)
        .withColumn("changed_columns", matching_condition_names(change_flags))
        .withColumn("action", action)
        .dropna(subset="action")
        .withColumns(
            {f"old_{name}": F.col(f"{STORED_COL}.{name}") for name in dataset.columns}
        )
        .drop(STORED_COL)
    )


def build_version_history(
    valid_df: DataFrame, stored: DataFrame, dataset: Dataset
) -> DataFrame:
    """Build an SCD Type 2 history per key, with ``version``, ``valid_from`` and ``valid_to``.

    ``valid_from`` is null for a stored row, and ``valid_to`` is null for the current version. Rows
    are first deduplicated by key and run, so the number of runs bounds each window's size.
    """
    incoming = valid_df.select(*dataset.columns, "run_date", "source_file")
    latest_per_run = keep_latest(incoming, [*dataset.key, "run_date"], ["source_file"])
    states = stored.unionByName(
        latest_per_run.drop("source_file"), allowMissingColumns=True
    )

    key_window = Window.partitionBy(*dataset.key).orderBy(F.asc_nulls_first("run_date"))
    record = F.struct(*dataset.columns)
    return (
        states.withColumn("resent", record.eqNullSafe(F.lag(record).over(key_window)))
        .filter(~F.col("resent"))
        .select(
            *dataset.columns,
            F.row_number().over(key_window).alias("version"),
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(key_window).alias("valid_to"),
        )
    )
