"""Compact the small files that repeated loads leave in a table."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import MissingTableError
from cartload.sizing import get_task_slots
from cartload.storage.staging import StagedChange
from cartload.storage.table import FILE_URI, Table

TARGET_FILE_BYTES = 128 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def file_layout(table: Table) -> DataFrame:
    """Return the number of data ``files`` and their total ``size_bytes`` per partition."""
    partitions = _list_data_files(table).groupBy(*table.partition_by)
    return partitions.agg(
        F.count("*").alias("files"), F.sum("length").alias("size_bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each partition's small files into files of about ``target_bytes``.

    Only files under half the target size are rewritten, and only in partitions with at least two
    of them. Returns the number of partitions compacted.
    """
    spark = table.location.spark
    with StagedChange(table.location) as change:
        table = table.as_stored()
        if not table.exists():
            raise MissingTableError(f"there is no table at {table.location}")
        label = table.partition_label()
        small_files = _list_data_files(table).filter(F.col("length") * 2 < target_bytes)
        # Collects at most one row per partition.
        fragmented = (
            small_files.groupBy(label.alias("label"))
            .agg(F.count("*").alias("files"), F.sum("length").alias("size"))
            .filter(F.col("files") > 1)
            .collect()
        )
        if fragmented:
            target_counts = {
                partition.label: ceil(partition.size / target_bytes)
                for partition in fragmented
            }
            target_counts_df = spark.createDataFrame(
                target_counts.items(), "_partition string, _files long"
            )
            total_bytes = sum(partition.size for partition in fragmented)
            num_tasks = max(get_task_slots(spark), ceil(total_bytes / target_bytes))
            compacted_df = (
                table.retire(change, small_files.filter(label.isin(*target_counts)))
                .join(F.broadcast(target_counts_df), label == F.col("_partition"))
                .repartition(
                    num_tasks,
                    "_partition",
                    F.pmod(F.xxhash64(*table.key), F.col("_files")),
                )
            )
            table.exchange(change, compacted_df)
    return len(fragmented)


def _list_data_files(table: Table) -> DataFrame:
    """List each file's partition values, ``uri`` and ``length`` without opening any files."""
    partition_fields = (table.schema[name] for name in table.partition_by)
    schema = StructType([*StructType.fromDDL(_BINARY_FILE_SCHEMA), *partition_fields])
    reader = table.location.spark.read.schema(schema)
    # Without any partition folder, Spark would look for the partition columns inside the files.
    has_no_partitions = table.partition_by and not table.location.glob("*=*")
    listing_df = (
        reader.parquet()
        if has_no_partitions
        else reader.load(table.location.uri, "binaryFile")
    )
    return listing_df.select(
        *table.partition_by, F.col(FILE_URI).alias("uri"), "length"
    )
