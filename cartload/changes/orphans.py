"""Recover orphan rows whose parent records arrive late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import earliest_date
from cartload.functions.rules import Rule, any_null
from cartload.operators.dedup import COPIES_COL
from cartload.operators.joins import lookup_join
from cartload.operators.validate import (
    REASON_COL,
    label_first_failure,
    rejected_rows,
    valid_rows,
)
from cartload.plans.backlog import Backlog
from cartload.spec import Dataset
from cartload.storage.location import Location
from cartload.storage.rejects import RejectStore
from cartload.storage.table import Table


def trace_orphans(backlog: Backlog, dataset: Dataset) -> DataFrame:
    """Return the rows that fail a foreign key check in their own run, with their recovery date.

    ``recovered_on`` is the first run date by which all parents have arrived, or null if there is
    none. Each parent key's first-seen date is computed once, so the work does not grow with the
    number of runs.
    """
    df = valid_rows(backlog.checked(dataset)).drop(COPIES_COL)
    rules, first_seen_cols = [], []
    for fk in dataset.foreign_keys:
        first_seen_col = f"_{fk.column}_since"
        parent_dates = _get_first_seen_dates(backlog, fk.parent).toDF(
            fk.column, first_seen_col
        )
        df = lookup_join(
            df, parent_dates, fk.column, "left", keys_like=backlog.typed(dataset)
        )
        rules.append(
            Rule(
                F.isnull(first_seen_col) | (F.col(first_seen_col) > F.col("run_date")),
                fk.reason,
            )
        )
        first_seen_cols.append(first_seen_col)

    recovered_on = F.when(
        ~any_null(*first_seen_cols), F.greatest("run_date", *first_seen_cols)
    )
    orphans = rejected_rows(label_first_failure(df, rules))
    return orphans.withColumn("recovered_on", recovered_on).drop(*first_seen_cols)


def write_recovered_orphans(
    orphans: DataFrame, dataset: Dataset, location: Location, rejects: RejectStore
) -> Table:
    """Write recovered rows to ``location`` and store the rest as rejects of their original run.

    The returned table holds typed rows with their source file, as ``load_rows`` expects.
    """
    is_recovered = F.isnotnull("recovered_on")
    rejects.write(dataset, orphans.filter(~is_recovered), "unrecovered-orphans")
    recovered = orphans.filter(is_recovered).drop(REASON_COL)
    key = ["run_date", "source_file", *dataset.key]
    table = Table(location, recovered.schema, key, partition_by=["recovered_on"])
    table.replace(recovered)
    return table


def _get_first_seen_dates(backlog: Backlog, parent: Dataset) -> DataFrame:
    stored = backlog.stored(parent).select(
        *parent.key, earliest_date().alias("run_date")
    )
    incoming = backlog.valid(parent).select(*parent.key, "run_date")
    return stored.union(incoming).groupBy(*parent.key).agg(F.min("run_date"))
