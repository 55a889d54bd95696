"""The four lakehouse storage zones: raw, warehouse, archive and rejects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartload.errors import UnknownDatasetError
from cartload.retail import RETAIL_DATASETS
from cartload.sources.files import list_files
from cartload.spec import Dataset
from cartload.storage.catalog import register_table
from cartload.storage.location import Location
from cartload.storage.rejects import RejectStore
from cartload.storage.table import Table

DEFAULT_DATABASE = "retail"


@dataclass(frozen=True)
class Lakehouse:
    """Storage locations for pending uploads, tables, archived files and rejected rows."""

    raw: Location
    warehouse: Location
    archive: Location
    rejects: RejectStore
    database: str = DEFAULT_DATABASE
    datasets: Sequence[Dataset] = RETAIL_DATASETS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        raw: object,
        warehouse: object,
        archive: object,
        rejects: object,
        database: str = DEFAULT_DATABASE,
        datasets: Sequence[Dataset] = RETAIL_DATASETS,
    ) -> "Lakehouse":
        """Create a lakehouse from four paths or URIs."""
        zones = (Location(spark, path) for path in (raw, warehouse, archive))
        return cls(*zones, RejectStore(Location(spark, rejects)), database, datasets)

    @classmethod
    def below(
        cls,
        root: Location,
        database: str = DEFAULT_DATABASE,
        datasets: Sequence[Dataset] = RETAIL_DATASETS,
    ) -> "Lakehouse":
        """Create a lakehouse with all zones under ``root``."""
        zones = (root / name for name in ("raw", "warehouse", "archive"))
        return cls(*zones, RejectStore(root), database, datasets)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def dataset(self, name: str) -> Dataset:
        """Look up a dataset by its exact name."""
        datasets_by_name = {dataset.name: dataset for dataset in self.datasets}
        if name not in datasets_by_name:
            raise UnknownDatasetError(
                f"no dataset is named {name!r}; try {', '.join(datasets_by_name)}"
            )
        return datasets_by_name[name]

    def table(self, dataset: Dataset) -> Table:
        location = self.warehouse / dataset.name
        return Table(location, dataset.schema, dataset.key, dataset.partition_by)

    def pending(self, *datasets: Dataset) -> DataFrame:
        """List the pending files in the datasets' raw folders, regardless of extension."""
        return list_files(
            self.raw, [dataset.name for dataset in datasets or self.datasets]
        )

    def archive_of(self, run_date: object) -> Location:
        return self.archive / "archived" / run_date

    def register(self, *datasets: Dataset) -> dict[str, str]:
        """Register existing tables in the catalog and return their SQL names by dataset name."""
        return {
            dataset.name: register_table(
                self.table(dataset), self.database, dataset.name
            )
            for dataset in datasets or self.datasets
            if self.table(dataset).exists()
        }
