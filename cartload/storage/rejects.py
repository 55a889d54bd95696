"""Store rejected rows as human-readable CSV that Spark can read back losslessly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartload.operators.union import union_labelled
from cartload.operators.validate import REASON_COL
from cartload.spec import Dataset
from cartload.storage.catalog import register_files
from cartload.storage.location import Location, unique_name
from cartload.storage.staging import StagedChange

RUN_DATE = "run_date"

# Spark's defaults would trim whitespace, escape with backslashes, rewrite line breaks inside fields
# and truncate timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RejectStore:
    """Stores rejected rows under ``rejects/<dataset>/<run_date>/<delivery>/`` in a reject zone."""

    zone: Location

    def folder(self, dataset: Dataset) -> Location:
        return self.zone / "rejects" / dataset.name

    def write(
        self, dataset: Dataset, rejected_df: DataFrame, delivery: str | None = None
    ) -> None:
        """Write rejected rows partitioned by ``run_date``, leaving other deliveries untouched.

        Overwrites any earlier output for the same ``delivery`` name, on any date, so rerunning a
        load under the same name is idempotent.
        """
        delivery = delivery or f"load-{unique_name()}"
        folder = self.folder(dataset)
        df = rejected_df.select(*dataset.columns, REASON_COL, RUN_DATE).hint(
            "rebalance", RUN_DATE
        )
        with StagedChange(folder) as change:
            df.write.partitionBy(RUN_DATE).options(**_LOSSLESS_CSV_OPTIONS).csv(
                change.staging.uri
            )
            staged_paths = []
            for partition_dir in change.staging.glob(f"{RUN_DATE}=*"):
                path = f"{partition_dir.partition('=')[2]}/{delivery}"
                (change.staging / path).parent.make_folder()
                (change.staging / partition_dir).move_to(change.staging / path)
                staged_paths.append(path)
            change.publish(staged_paths, self._folders_of(dataset, delivery))

    def holds(self, dataset: Dataset, delivery: str) -> bool:
        """Return whether any rejects exist for the delivery."""
        return bool(self._folders_of(dataset, delivery))

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's rejects from all runs: ``run_date``, the reason and typed columns."""
        folder = self.folder(dataset)
        schema = _file_schema(dataset)
        reader = self.zone.spark.read.schema(schema).options(
            recursiveFileLookup=True, **_LOSSLESS_CSV_OPTIONS
        )
        # Use a null marker that cannot occur in the data, so only unquoted empty fields are null.
        df = reader.csv(
            [folder.uri] if folder.exists() else [], nullValue=unique_name()
        )
        run_date = F.regexp_extract("_metadata.file_path", r".*/(\d{4}-\d\d-\d\d)/", 1)
        return df.select(
            run_date.cast("date").alias(RUN_DATE), REASON_COL, *dataset.columns
        )

    def count_by_reason(self, dataset: Dataset) -> DataFrame:
        """Count the dataset's rejects by reason across all runs, most frequent first."""
        counts = (
            self.read(dataset).groupBy(REASON_COL).agg(F.count("*").alias("row_count"))
        )
        return counts.orderBy(F.desc("row_count"), REASON_COL)

    def read_all(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Union the rejects of several datasets, filling missing columns with null."""
        return union_labelled(
            "dataset", {dataset.name: self.read(dataset) for dataset in datasets}
        )

    def register(self, dataset: Dataset, database: str) -> str:
        """Register the dataset's rejects from all runs as the SQL table ``<dataset>_rejects``."""
        folder = self.folder(dataset)
        name = f"{dataset.name}_rejects"
        folder.make_folder()
        options = _LOSSLESS_CSV_OPTIONS | {"recursiveFileLookup": True}
        return register_files(
            folder, _file_schema(dataset), database, name, (), "csv", options
        )

    def _folders_of(self, dataset: Dataset, delivery: str) -> list[str]:
        return self.folder(dataset).glob(f"*/{delivery}")


def _file_schema(dataset: Dataset) -> StructType:
    return StructType([*dataset.schema, StructField(REASON_COL, StringType())])
