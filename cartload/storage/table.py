"""Keyed tables stored as plain, optionally partitioned Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import (
    MissingTableError,
    DuplicateKeyError,
    SchemaMismatchError,
    IncompleteCommitError,
)
from cartload.operators.conform import conform_to_schema
from cartload.operators.joins import key_range_filter
from cartload.operators.merge import STORED_COL, with_stored_row
from cartload.session import clone_session
from cartload.sizing import estimate_task_count, get_task_slots
from cartload.sources.files import list_files
from cartload.storage.location import Location
from cartload.storage.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    workspace,
)
from cartload.storage.staging import (
    StagedChange,
    complete_pending_commit,
    has_pending_commit,
)

FILE_URI = "_metadata.file_path"

_SUCCESS_MARKER = "_SUCCESS"
_SCHEMA_FILE = "_schema.json"
_FILE_BUCKETS = 1024
# Only Spark's V2 Parquet source pushes counts down to file footers. Upserts require the V1 source.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class UpsertResult:
    """Row counts of an upserted batch, by outcome."""

    inserted: int = 0
    changed: int = 0
    unchanged: int = 0


def is_bookkeeping(column: str) -> bool:
    """Return whether ``column`` is a metadata column, which a batch may omit."""
    return column.startswith("_")


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with one row per ``key``.

    ``schema`` is the schema declared by this reader or writer. The first write stores it with the
    table. Later writes are validated against the stored schema, regardless of what they declare.
    """

    location: Location
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table was ever fully written, ignoring a partial initial write."""
        return (self.location / _SUCCESS_MARKER).exists() or has_pending_commit(
            self.location
        )

    def read(self) -> DataFrame:
        """Read the current rows, selecting the declared columns in schema order."""
        if has_pending_commit(self.location):
            raise IncompleteCommitError(
                f"{self.location} is being written, or needs recover()"
            )
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.location}")
        reader = self.location.spark.read.schema(self.schema)
        return reader.parquet(self.location.uri).select(*self.schema.names)

    def count(self) -> int:
        """Return the current row count, computed from the Parquet footers."""
        session = clone_session(self.location.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        return replace(self, location=Location(session, self.location)).read().count()

    def as_stored(self) -> "Table":
        """Return this table with its stored schema and partitioning, if available."""
        if (self.location / _SCHEMA_FILE).exists():
            metadata = (self.location / _SCHEMA_FILE).read_json()
            schema = StructType.fromJson(metadata["schema"])
            return replace(self, schema=schema, partition_by=metadata["partition_by"])
        if not (self.location / _SUCCESS_MARKER).exists() or self.read().isEmpty():
            return self
        # Infer the schema of an externally written table. Partition paths carry no types, so
        # partition columns keep their declared ones.
        inferred_schema = self.location.spark.read.parquet(
            self.location.uri, mergeSchema=True
        ).schema
        fields = [
            field for field in inferred_schema if field.name not in self.partition_by
        ]
        fields += (self.schema[name] for name in self.partition_by)
        return replace(self, schema=StructType(fields))

    def recover(self) -> None:
        """Complete an interrupted commit. Every write does this first."""
        complete_pending_commit(self.location)

    def add_bookkeeping(self) -> None:
        """Add declared metadata columns missing from the stored schema, without rewriting data."""
        self.recover()
        stored_table = self.as_stored()
        missing_cols = [
            name for name in self.schema.names if name not in stored_table.schema.names
        ]
        if new_fields := [
            self.schema[name] for name in missing_cols if is_bookkeeping(name)
        ]:
            with StagedChange(self.location) as change:
                replace(
                    stored_table, schema=StructType([*stored_table.schema, *new_fields])
                )._note_layout(change)
                change.publish([_SCHEMA_FILE])

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table from ``df``, using the declared schema and partitioning."""
        with StagedChange(self.location) as change:
            self._create(change, df)

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting any files. The caller must ensure the keys are new."""
        with StagedChange(self.location) as change:
            stored_table = self.as_stored()
            if self.exists():
                stored_table.exchange(change, stored_table._balanced(df))
            else:
                self._create(change, df)

    def upsert(self, batch_df: DataFrame, order: Sequence[str] = ()) -> UpsertResult:
        """Update stored rows that match ``batch_df`` on the key and insert the unmatched rows.

        Creates the table if needed. Only files with changed rows are rewritten, so replaying a
        batch writes nothing. If ``order`` is given, stored rows that are newer by those columns
        are left unchanged. Metadata columns missing from the batch keep their stored values.

        The batch is rejected if it does not conform to the stored schema, contains duplicate keys,
        or conflicts with a concurrent write.
        """
        with StagedChange(self.location) as change:
            stored_table = self.as_stored()
            with cached(stored_table._fitted(batch_df), *self.key) as batch_df:
                partition_stats = stored_table._outline(batch_df)
                if not self.exists():
                    self._create(change, batch_df)
                    return UpsertResult(
                        inserted=sum(stats.rows for stats in partition_stats)
                    )
                return (
                    stored_table._merge(change, batch_df, partition_stats, order)
                    if partition_stats
                    else UpsertResult()
                )

    def retire(self, change: StagedChange, files_df: DataFrame) -> DataFrame:
        """Mark data files for removal when ``change`` commits, and return their rows.

        ``files_df`` holds each file's ``uri`` and partition values, and is never collected.
        Filters on partition and URI hash bucket prune nearly all other files from the scan.
        """

        # Spark also evaluates a URI filter per row, but evaluates a partition filter only once.
        def build_pruning_cols(uri_col: str) -> dict[str, Column]:
            bucket = F.pmod(F.xxhash64(uri_col), F.lit(_FILE_BUCKETS))
            return {"partitions": self.partition_label(), "buckets": bucket}

        relative_uri = F.substring_index("uri", "/", -len(self.partition_by) - 1)
        path = F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
        pruning_cols = (
            expr.alias(name) for name, expr in build_pruning_cols("uri").items()
        )
        manifest_df, pruning_values = materialize_with_metrics(
            files_df.select(
                F.col("uri").alias("_file"), path.alias("path"), *pruning_cols
            ),
            change.outgoing_lists,
            **{name: F.collect_set(name) for name in build_pruning_cols("uri")},
        )
        df = self.read()
        for name, expr in build_pruning_cols(FILE_URI).items():
            df = df.filter(expr.isin(pruning_values[name]))
        return (
            df.withColumn("_file", F.col(FILE_URI))
            .join(manifest_df, "_file", "semi")
            .drop("_file")
        )

    def exchange(self, change: StagedChange, df: DataFrame) -> None:
        """Write and commit ``df`` without repartitioning, replacing any files marked for removal."""
        self._write(df, change.staging)
        change.publish_files()

    def partition_label(self) -> Column:
        """Return a null-safe string column that identifies each row's partition.

        It references only partition columns, so filtering on it enables partition pruning.
        """
        return F.to_json(F.struct(*self.partition_by))

    def _create(self, change: StagedChange, df: DataFrame) -> None:
        self._write(self._balanced(df), change.staging)
        self._note_layout(change)
        if not (change.staging / _SUCCESS_MARKER).exists():
            (change.staging / _SUCCESS_MARKER).write_json({})
        if self.location.exists():
            existing_files_df = list_files(self.location).filter(
                ~F.col("path").rlike("^[_.]")
            )
            materialize(existing_files_df, change.outgoing_lists)
        change.publish_files()

    def _note_layout(self, change: StagedChange) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "partition_by": list(self.partition_by),
        }
        (change.staging / _SCHEMA_FILE).write_json(metadata)

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, excluding metadata columns that it omits."""
        omitted_cols = set(filter(is_bookkeeping, self.schema.names)) - set(df.columns)
        fields = [field for field in self.schema if field.name not in omitted_cols]
        return conform_to_schema(df, StructType(fields))

    def _outline(self, batch_df: DataFrame) -> list[Row]:
        """Collect a batch's label, row count and key range per partition. Raise on duplicate keys."""
        if missing_key_cols := [
            name for name in self.key if name not in self.schema.names
        ]:
            raise SchemaMismatchError(
                f"{self.location} has no key {self.key}", missing_key_cols
            )
        key_counts_df = batch_df.groupBy(*self.key).agg(
            F.count("*").alias("_copies"),
            *(
                F.first(name).alias(name)
                for name in self.partition_by
                if name not in self.key
            ),
        )
        stats_struct = F.struct(
            F.count("*").alias("rows"),
            F.max("_copies").alias("copies"),
            F.array(F.min(self.key[0]), F.max(self.key[0])).alias("key_range"),
        )
        partition_stats = (
            key_counts_df.groupBy(*self.partition_by)
            .agg(stats_struct.alias("_figures"))
            .select(self.partition_label().alias("label"), "_figures.*")
            .filter(F.col("rows") > 0)
            .collect()
        )
        if any(stats.copies > 1 for stats in partition_stats):
            sample_key = (
                key_counts_df.filter(F.col("_copies") > 1)
                .select(*self.key)
                .first()
                .asDict()
            )
            raise DuplicateKeyError(
                f"the batch for {self.location} repeats keys, such as {sample_key}"
            )
        return partition_stats

    def _merge(
        self,
        change: StagedChange,
        batch_df: DataFrame,
        partition_stats: list[Row],
        order: Sequence[str],
    ) -> UpsertResult:
        def batch_struct(names: Sequence[str]) -> Column:
            return F.struct(*names)

        def stored_struct(names: Sequence[str]) -> Column:
            return F.struct(*(f"{STORED_COL}.{name}" for name in names))

        key_cols = list(self.key)
        data_cols = [name for name in batch_df.columns if not is_bookkeeping(name)]
        inherited_cols = [
            name for name in self.schema.names if name not in batch_df.columns
        ]
        keep_stored = batch_struct(batch_df.columns) == stored_struct(batch_df.columns)
        if order:
            keep_stored |= batch_struct(order) < stored_struct(order)
        candidates_df = self._candidates(batch_df, partition_stats, order)
        partition_cols = (f"{STORED_COL}.{name}" for name in self.partition_by)
        stored_file = F.struct(
            F.col(f"{STORED_COL}._file").alias("uri"), *partition_cols
        )
        joined_df = with_stored_row(batch_df, candidates_df, key_cols, "inner").select(
            *key_cols,
            *(f"{STORED_COL}.{name}" for name in inherited_cols),
            keep_stored.alias("_stays"),
            (
                ~keep_stored & (batch_struct(data_cols) != stored_struct(data_cols))
            ).alias("_differs"),
            F.when(~keep_stored, stored_file).alias("_file"),
        )

        with workspace(self.location.spark) as scratch:
            matched_df, metrics = materialize_with_metrics(
                joined_df,
                scratch,
                known=F.count("*"),
                outdated=F.count("_file"),
                changed=F.count_if("_differs"),
            )
            inserted_count = (
                sum(stats.rows for stats in partition_stats) - metrics["known"]
            )
            output_df = batch_df
            if inherited_cols or metrics["outdated"] < metrics["known"]:
                output_df = batch_df.join(matched_df, key_cols, "left").filter(
                    ~F.col("_stays").eqNullSafe(True)
                )
            if metrics["outdated"]:
                outdated_df = matched_df.filter(~F.col("_stays"))
                files_df = outdated_df.select("_file.*").distinct()
                unchanged_df = self.retire(change, files_df).join(
                    outdated_df, key_cols, "left_anti"
                )
                output_df = output_df.select(*self.schema.names).unionByName(
                    unchanged_df
                )
            if inserted_count or metrics["outdated"]:
                self.exchange(change, self._balanced(output_df))
        return UpsertResult(
            inserted_count, metrics["changed"], metrics["known"] - metrics["changed"]
        )

    def _candidates(
        self, batch_df: DataFrame, partition_stats: list[Row], order: Sequence[str]
    ) -> DataFrame:
        """Read only the stored rows and columns needed to compare with a batch, plus ``_file``."""
        key_bounds = [bound for stats in partition_stats for bound in stats.key_range]
        stored_df = self.read().filter(
            key_range_filter(batch_df, self.key[0], key_bounds)
        )
        with_file_df = stored_df.withColumn("_file", F.col(FILE_URI))
        in_batch_partition = self.partition_label().isin(
            [stats.label for stats in partition_stats]
        )
        # A match in any other partition has changed partition, so skip reading its other columns.
        required_cols = [
            *self.key,
            *self.partition_by,
            *order,
            *filter(is_bookkeeping, with_file_df.columns),
        ]
        other_partitions_df = with_file_df.filter(~in_batch_partition).select(
            *dict.fromkeys(required_cols)
        )
        return with_file_df.filter(in_batch_partition).unionByName(
            other_partitions_df, allowMissingColumns=True
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Repartition so that small partitions get one file each and large ones span several tasks.

        Unpartitioned tables are range-partitioned by key, so that a batch touches few files.
        """
        df = self._fitted(df).to(self.schema.toNullable())
        if not self.partition_by:
            return df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
        if estimate_task_count(df) <= 1:
            # Size-based rebalancing would leave a single task writing all files sequentially.
            return df.repartition(get_task_slots(df.sparkSession), *self.partition_by)
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, folder: Location) -> None:
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            folder.uri
        )
