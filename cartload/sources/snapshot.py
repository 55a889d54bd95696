"""A point-in-time lakehouse snapshot, stored as a folder of Parquet tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartload.operators.conform import normalize_missing
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.spec import Dataset

# Default as-of date of a snapshot, used unless a job overrides ``today``.
SNAPSHOT_DAY = date(2025, 8, 1)


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables in ``folder``.

    * ``dwh_<dataset>.parquet``: the warehouse tables.
    * ``raw_<dataset>.parquet``: raw rows before casting and validation, each with
      its ``run_date`` and ``source_file``.
    * ``landing_files.parquet``: the raw zone, as ``path``, ``uploaded_at`` and ``content``.
    * ``followup_files.parquet``: a follow-up delivery of corrections with the same schema.
    """

    spark: SparkSession
    folder: str

    def stored(self, dataset: Dataset) -> DataFrame:
        """Read a warehouse table, converting NaN to null."""
        df = self.spark.read.schema(dataset.schema).parquet(
            self._path(f"dwh_{dataset.name}")
        )
        double_cols = [
            field.name for field in dataset.schema if field.dataType == DoubleType()
        ]
        return normalize_missing(df, double_cols) if double_cols else df

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw rows, keeping the types assigned by the original reader."""
        return self.spark.read.parquet(self._path(f"raw_{dataset.name}"))

    def uploads(self, *folders: str, delivery: str = "landing_files") -> DataFrame:
        """Return the files of a delivery, optionally filtered to the given folders."""
        schema = "path string, uploaded_at timestamp, content binary"
        files = self.spark.read.schema(schema).parquet(self._path(delivery))
        path_filter = F.lit(not folders)
        for folder in folders:
            path_filter |= F.col("path").startswith(f"{folder}/")
        return files.filter(path_filter)

    @property
    def products(self) -> DataFrame:
        return self.stored(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.stored(ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.stored(ORDER_ITEMS)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
