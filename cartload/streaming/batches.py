"""Shared streaming utilities, including micro-batch sinks and folder-based sources."""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartload.session import changed_settings
from cartload.storage.location import Location, unique_name
from cartload.storage.staging import StagedChange, complete_pending_commit
from cartload.storage.table import Table


class MicroBatchJob(ABC):
    """Base class for streaming jobs that process micro-batches with ``foreachBatch``.

    ``folder`` holds the job's checkpoint and any state persisted between batches.
    """

    folder: Location

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when the last batch is replayed."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = RocksDbStateWriter(stream_df).option(
            "checkpointLocation", (self.folder / "checkpoint").uri
        )
        return writer.foreachBatch(self.process)


@dataclass(frozen=True)
class MicroBatchSink:
    """A sink with one Parquet folder per micro-batch. A replayed batch overwrites its folder."""

    location: Location
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return it as read back from storage."""
        with StagedChange(self.location) as change:
            df.select(*self.schema.names).write.parquet((change.staging / batch_id).uri)
            change.publish([str(batch_id)])
        return self._read(self.location / batch_id)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._read(self.location)

    def has(self, batch_id: int) -> bool:
        complete_pending_commit(self.location)
        return (self.location / batch_id).exists()

    def latest(self, before_batch_id: int | None = None) -> DataFrame:
        """Read the latest batch, or the one preceding ``before_batch_id``, for snapshot outputs."""
        return self._read(
            self.location
            / (
                (self._batch_count() if before_batch_id is None else before_batch_id)
                - 1
            )
        )

    def _batch_count(self) -> int:
        """Count batches by exponential search instead of listing them. Batch IDs are contiguous."""

        def is_missing(batch_id: int) -> bool:
            return not (self.location / batch_id).exists()

        upper_bound = next(filter(is_missing, (2**exponent for exponent in count())))
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read(self, folder: Location) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[folder.uri] * folder.exists())


def read_state_or_empty(state_table: Table) -> DataFrame:
    """Read a job's state table, or return an empty DataFrame if it does not exist yet."""
    state_table.recover()
    if state_table.exists():
        return state_table.read()
    return state_table.location.spark.read.schema(state_table.schema).parquet()


class RocksDbStateWriter(DataStreamWriter):
    """A writer whose query keeps its state in RocksDB rather than on the executors' heap."""

    _SETTINGS = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking total state rows for progress reports costs an extra lookup per new key.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    # Spark snapshots and closes state stores in the background, and a self-terminating query does
    # not wait for that. Without these settings, its next run would replay changelogs key by key.
    _SAVE_AND_CLOSE = {
        "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }

    def __init__(self, stream_df: DataFrame):
        super().__init__(stream_df)
        self._session = stream_df.sparkSession
        self._stops_by_itself = False

    def trigger(self, **kwargs) -> DataStreamWriter:
        self._stops_by_itself = bool(kwargs.get("availableNow") or kwargs.get("once"))
        return super().trigger(**kwargs)

    def start(self, *args, **kwargs) -> StreamingQuery:
        settings = self._SETTINGS | (
            self._SAVE_AND_CLOSE if self._stops_by_itself else {}
        )
        # These can only be set on the session, whose config the query copies at startup.
        with changed_settings(self._session, settings):
            return super().start(*args, **kwargs)


def read_delivery_stream(input_dir: Location, schema: StructType) -> DataFrame:
    """Stream the Parquet folders moved into ``input_dir``. Each folder arrives as a unit."""
    input_dir.make_folder()
    reader = input_dir.spark.readStream.schema(schema)
    # A folder may be moved in long after it was written, so effectively disable the age limit.
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        input_dir.uri
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a query from its checkpoint until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    folder: Location, delivery_col: Column, *dfs: DataFrame
) -> Iterator[list[DataFrame]]:
    """Replay static DataFrames as streams, in lexicographic order of ``delivery_col``.

    Yields the streams, one per DataFrame, after each delivery is added to them. A later replay
    in the same ``folder`` appends to the same streams.
    """
    stream_dirs = [
        (folder / unique_name(), folder / f"inbox-{i}") for i in range(len(dfs))
    ]
    for df, (staging_dir, _) in zip(dfs, stream_dirs):
        df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            staging_dir.uri
        )
    streams = [
        read_delivery_stream(input_dir, df.schema)
        for df, (_, input_dir) in zip(dfs, stream_dirs)
    ]

    partition_names = sorted(
        {
            name
            for staging_dir, _ in stream_dirs
            for name in staging_dir.glob("delivery=*")
        }
    )
    for name in partition_names:
        for staging_dir, input_dir in stream_dirs:
            if (staging_dir / name).exists():
                (staging_dir / name).move_to(input_dir / unique_name())
        yield streams
