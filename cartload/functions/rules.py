"""Predicates for data quality rules. Each is true for an invalid row."""

from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Reject a row with ``reason`` when ``failed`` is true. Null counts as passing.

    ``columns`` lists the columns to inspect when correcting the row.
    """

    failed: Column
    reason: str
    columns: tuple[str, ...] = ()


def any_null(*columns: str) -> Column:
    """Return true if any of the columns is null."""
    return reduce(or_, (F.isnull(name) for name in columns), F.lit(False))


def is_negative(column: str) -> Column:
    """Return true for values strictly less than zero."""
    return F.col(column) < 0


def is_after(column: str, today: date | None = None) -> Column:
    """Return true for dates after ``today``, which defaults to the session's current date."""
    return F.col(column) > (F.lit(today) if today else F.current_date())
