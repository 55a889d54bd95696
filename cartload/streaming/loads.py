"""Streaming loads that upsert incoming files or rows into a table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.operators.joins import lookup_join
from cartload.operators.validate import rejected_rows
from cartload.plans.archive import (
    archive_files,
    finish_archiving,
    get_or_create_delivery_id,
)
from cartload.plans.lakehouse import Lakehouse
from cartload.plans.load import read_and_validate_files, utc_today
from cartload.plans.origin import (
    LINEAGE_SCHEMA,
    stream_delivery_timestamp,
    with_lineage_columns,
)
from cartload.plans.screening import (
    FILE_ORDER,
    deduplicate_and_validate,
    type_rows,
    winners,
)
from cartload.sources.files import Manifest
from cartload.sources.scan import SOURCE_FILE
from cartload.spec import Dataset
from cartload.storage.location import Location
from cartload.storage.rejects import RUN_DATE
from cartload.storage.scratch import materialize, workspace
from cartload.storage.table import Table
from cartload.streaming.batches import MicroBatchJob

_UPLOAD_ORDER = ("uploaded_at", SOURCE_FILE)


@dataclass(frozen=True)
class _StreamedLoad(MicroBatchJob):
    """A load that tracks row lineage so that late-arriving files cannot overwrite newer data."""

    house: Lakehouse
    dataset: Dataset
    today: date | None = None

    @property
    def table(self) -> Table:
        """The dataset's table, with the lineage columns added to its declared schema."""
        base_table = self.house.table(self.dataset)
        return replace(
            base_table, schema=StructType([*base_table.schema, *LINEAGE_SCHEMA])
        )

    def _screened(
        self, typed_df: DataFrame, order: Sequence[str], scratch: Location
    ) -> DataFrame:
        parent_dfs = {
            parent: self.house.table(parent).read() for parent in self.dataset.parents
        }
        validated_df = deduplicate_and_validate(
            typed_df,
            self.dataset,
            parent_dfs,
            self.today or utc_today(),
            order,
            scratch,
        )
        return materialize(validated_df, scratch)

    def _store(
        self, latest_df: DataFrame, rejected_df: DataFrame, delivery_id: str
    ) -> None:
        self.table.add_bookkeeping()
        self.table.upsert(latest_df, LINEAGE_SCHEMA.names)
        self.house.register(self.dataset)
        self.house.rejects.write(self.dataset, rejected_df, delivery_id)


class RowStreamLoad(_StreamedLoad):
    """Load a stream of rows, keeping the latest per key by ``run_date`` and ``source_file``."""

    @property
    def folder(self) -> Location:
        return self.house.warehouse / "_streams" / self.dataset.name / "rows"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace(self.house.spark) as scratch:
            validated_df = self._screened(
                type_rows(batch_df, self.dataset), FILE_ORDER, scratch
            )
            latest_df = with_lineage_columns(
                winners(validated_df, self.dataset),
                stream_delivery_timestamp(F.col(RUN_DATE)),
            )
            self._store(latest_df, rejected_rows(validated_df), f"batch-{batch_id}")


@dataclass(frozen=True)
class FileStreamLoad(_StreamedLoad):
    """Load and archive raw zone files as they arrive. The latest upload takes precedence.

    Each micro-batch (e.g. from ``create_tick_stream``) lists the dataset's folder and loads every
    file in it. Spark's file source would skip old files, previously seen paths and names starting
    with ``_`` or ``.``. Archiving ensures that each file is loaded only once.

    A file's upload time defaults to its modification time, unless ``upload_log`` has an
    ``uploaded_at`` for its ``path``.
    """

    upload_log: DataFrame | None = None

    @property
    def folder(self) -> Location:
        return self.house.warehouse / "_streams" / self.dataset.name / "files"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lakehouse = self.house
        dataset = self.dataset
        run_date = self.today or utc_today()
        finish_archiving(lakehouse, dataset.name)
        with workspace(lakehouse.spark) as scratch:
            manifest = Manifest.freeze(
                lakehouse.raw, lakehouse.pending(dataset), scratch
            )
            if not manifest.count:
                return
            typed_df = read_and_validate_files(manifest, dataset, scratch)
            typed_df = lookup_join(
                typed_df, self._upload_times(manifest.files), SOURCE_FILE
            )
            validated_df = self._screened(typed_df, _UPLOAD_ORDER, scratch)
            self._store(
                with_lineage_columns(
                    winners(validated_df, dataset, _UPLOAD_ORDER), F.col("uploaded_at")
                ),
                rejected_rows(validated_df).withColumn(RUN_DATE, F.lit(run_date)),
                get_or_create_delivery_id(lakehouse, dataset.name),
            )
            archive_files(lakehouse, dataset.name, manifest.files, run_date)

    def _upload_times(self, files_df: DataFrame) -> DataFrame:
        upload_time = F.col("modified_at")
        if self.upload_log is not None:
            files_df = files_df.join(
                self.upload_log.select("path", "uploaded_at"), "path", "left"
            )
            upload_time = F.coalesce("uploaded_at", upload_time)
        by_file = files_df.groupBy(F.col("path").alias(SOURCE_FILE))
        return by_file.agg(F.max(upload_time).alias("uploaded_at"))


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
