"""Dry-run a backlog load: compute its results without writing them."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartload.operators.dedup import keep_latest
from cartload.operators.validate import rejected_rows, valid_rows
from cartload.plans import screening
from cartload.sources.snapshot import SNAPSHOT_DAY, Snapshot
from cartload.spec import Dataset


@dataclass(frozen=True)
class Backlog:
    """Lazy DataFrames for each stage of a single load of all ``raw`` rows into ``stored`` tables.

    Raw rows include ``run_date`` and ``source_file``.
    """

    raw: Callable[[Dataset], DataFrame]
    stored: Callable[[Dataset], DataFrame]
    today: date | None = None

    @classmethod
    def of_snapshot(
        cls, spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
    ) -> "Backlog":
        snapshot = Snapshot(spark, data_dir)
        return cls(cache(snapshot.raw), snapshot.stored, today)

    def typed(self, dataset: Dataset) -> DataFrame:
        return screening.type_rows(self.raw(dataset), dataset)

    def checked(self, dataset: Dataset) -> DataFrame:
        """Return deduplicated rows with rejection reasons from row-level rules only."""
        return screening.deduplicate_and_validate(
            self.typed(dataset), dataset, today=self.today
        )

    def screened(self, dataset: Dataset) -> DataFrame:
        """Return deduplicated rows with rejection reasons from row-level rules and foreign keys.

        Foreign keys are checked last, against the post-load parent tables.
        """
        parent_dfs = {parent: self.known_keys(parent) for parent in dataset.parents}
        return screening.deduplicate_and_validate(
            self.typed(dataset), dataset, parent_dfs, self.today
        )

    def valid(self, dataset: Dataset) -> DataFrame:
        return valid_rows(self.screened(dataset))

    def rejected(self, dataset: Dataset) -> DataFrame:
        return rejected_rows(self.screened(dataset))

    def orphans(self, dataset: Dataset) -> DataFrame:
        """Return the rows rejected for a foreign key violation."""
        parent_dfs = {parent: self.known_keys(parent) for parent in dataset.parents}
        return screening.orphans(self.typed(dataset), dataset, parent_dfs, self.today)

    def winners(self, dataset: Dataset) -> DataFrame:
        return screening.winners(self.screened(dataset), dataset)

    def known_keys(self, dataset: Dataset) -> DataFrame:
        """Return the keys present after the load. The result may contain duplicates."""
        stored_keys_df = self.stored(dataset).select(*dataset.key)
        return stored_keys_df.union(self.valid(dataset).select(*dataset.key))

    def loaded(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return the post-load table, limited to the key and ``columns`` if any are given.

        Stored rows sort before all incoming files, so a single aggregation both selects the latest
        row per key and merges it with the stored data.
        """
        output_cols = [*dataset.key, *columns] if columns else dataset.columns
        incoming_df = self.valid(dataset).select(*output_cols, *screening.FILE_ORDER)
        combined_df = (
            self.stored(dataset)
            .select(*output_cols)
            .unionByName(incoming_df, allowMissingColumns=True)
        )
        return keep_latest(combined_df, dataset.key, screening.FILE_ORDER).select(
            *output_cols
        )
