"""Small helpers for ordering, comparing and bucketing columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_struct(*columns: str) -> Column:
    """Build a struct sort key that orders by each column in turn, ascending with nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    return F.struct(*fields)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = F.unix_seconds(column)
    return F.timestamp_seconds(seconds - F.pmod(seconds, 3600))


def earliest_date() -> Column:
    """Return a sentinel date earlier than any run, used for pre-existing records."""
    return F.lit("0001-01-01").cast("date")
