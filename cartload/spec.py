"""Declarative dataset specifications that drive loads, audits and streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import StructType

from cartload.functions.rules import Rule, any_null
from cartload.sources.scan import FileFormat

NULL_REQUIRED_FIELD = "null_required_field"


@dataclass(frozen=True, eq=False)
class Dataset:
    """Specification of one type of source file and its target table.

    ``name`` is also its folder name in the raw zone, warehouse and reject zone. ``checks`` takes
    today's date and returns the validation rules applied after the ``required`` null check.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    file_format: FileFormat
    required: Sequence[str] = ()
    checks: Callable[[date | None], Sequence[Rule]] = lambda today: ()
    foreign_keys: Sequence[ForeignKey] = ()
    partition_by: Sequence[str] = ()
    missing_markers: Sequence[str] = ()

    def __repr__(self) -> str:
        return f"Dataset({self.name!r})"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def parents(self) -> list[Dataset]:
        return [foreign_key.parent for foreign_key in self.foreign_keys]

    @property
    def depth(self) -> int:
        """The length of the longest chain of parent datasets that must be loaded first."""
        return max((parent.depth + 1 for parent in self.parents), default=0)

    def rules(self, today: date | None = None) -> list[Rule]:
        """Return the row-level validation rules in priority order."""
        not_null_rule = Rule(any_null(*self.key, *self.required), NULL_REQUIRED_FIELD)
        return [not_null_rule, *self.checks(today)]


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must reference a key of ``parent``, or the row is rejected with ``reason``."""

    column: str
    parent: Dataset
    reason: str


def group_by_dependency_level(datasets: Sequence[Dataset]) -> list[list[Dataset]]:
    """Group datasets by dependency level, parents first. Datasets in a level are independent."""
    depths = sorted({dataset.depth for dataset in datasets})
    return [
        [dataset for dataset in datasets if dataset.depth == depth] for depth in depths
    ]
