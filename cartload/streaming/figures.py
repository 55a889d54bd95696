"""Running aggregates over streams of delivered rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartload.functions.columns import utc_hour
from cartload.functions.numbers import Money
from cartload.operators.joins import lookup_join, key_range_filter
from cartload.operators.merge import STORED_COL, with_stored_row
from cartload.operators.validate import REASON_COL, rejected_rows, valid_rows
from cartload.plans.screening import (
    FILE_ORDER,
    deduplicate_and_validate,
    type_rows,
    winners,
)
from cartload.retail import ORDER_ITEMS, ORDERS
from cartload.spec import Dataset
from cartload.storage.location import Location
from cartload.storage.rejects import RejectStore
from cartload.storage.scratch import materialize, workspace
from cartload.storage.table import Table
from cartload.streaming.batches import (
    MicroBatchJob,
    MicroBatchSink,
    read_state_or_empty,
)

_FILE_KEY_SCHEMA = "run_date date, source_file string"


@dataclass(frozen=True)
class QualityMonitor(MicroBatchJob):
    """Route incoming rows to valid and rejected sinks, and count them by outcome."""

    folder: Location
    dataset: Dataset
    parents: Mapping[Dataset, DataFrame]
    today: date | None = None

    @property
    def valid(self) -> MicroBatchSink:
        schema = StructType(
            [*StructType.fromDDL(_FILE_KEY_SCHEMA), *self.dataset.schema]
        )
        return MicroBatchSink(self.folder / "valid", schema)

    @property
    def rejects(self) -> RejectStore:
        return RejectStore(self.folder)

    def counts(self) -> DataFrame:
        """Return row and file counts per ``run_date`` and ``outcome`` as of the latest batch."""
        return self._counts.latest()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace(self.folder.spark) as scratch:
            typed_df = type_rows(batch_df, self.dataset)
            validated_df = deduplicate_and_validate(
                typed_df, self.dataset, self.parents, self.today, scratch=scratch
            )
            validated_df = materialize(validated_df, scratch)
            self.valid.write(valid_rows(validated_df), batch_id)
            self.rejects.write(
                self.dataset, rejected_rows(validated_df), f"batch-{batch_id}"
            )
            # Each file arrives in one batch, so distinct file counts are additive across batches.
            batch_counts_df = validated_df.groupBy(
                "run_date", F.coalesce(REASON_COL, F.lit("valid"))
            ).agg(F.count("*"), F.count_distinct("source_file"))
            grouped_counts = (
                self._counts.latest(batch_id)
                .union(batch_counts_df)
                .groupBy("run_date", "outcome")
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("row_count", "file_count")
            )
            self._counts.write(grouped_counts.agg(*sum_exprs), batch_id)

    @property
    def _counts(self) -> MicroBatchSink:
        schema_ddl = "run_date date, outcome string, row_count long, file_count long"
        return MicroBatchSink(self.folder / "counts", StructType.fromDDL(schema_ddl))


@dataclass(frozen=True)
class LiveDailyRevenue(MicroBatchJob):
    """Maintain daily order counts and revenue, handling duplicates, corrections and date changes.

    The latest version of each order is kept in a state table sorted by ID. Each batch reads only
    the key ranges covering its own IDs and applies its deltas to the daily aggregates.
    """

    folder: Location
    today: date | None = None

    def figures(self) -> DataFrame:
        """Return ``date``, ``order_count`` and ``revenue`` as of the latest batch."""
        excess = F.col("excess") * F.col("orders")
        revenue = Money(excess, F.col("whole"), F.col("fraction")).summed()
        by_date = self._daily.latest().groupBy("date")
        return by_date.agg(
            F.sum("orders").alias("order_count"), revenue.as_double().alias("revenue")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = winners(
            deduplicate_and_validate(
                type_rows(batch_df, ORDERS), ORDERS, today=self.today
            ),
            ORDERS,
        )
        with workspace(self.folder.spark) as scratch:
            incoming_df = materialize(
                incoming_df.select(*self._orders.schema.names), scratch
            )
            # Write the aggregates first: the deltas cannot be computed after the upsert.
            if not self._daily.has(batch_id):
                self._daily.write(
                    self._restated(self._daily.latest(batch_id), incoming_df), batch_id
                )
            self._orders.upsert(incoming_df, FILE_ORDER)

    def _restated(self, daily_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        def build_delta(prefix: str, sign: int) -> Column:
            amount = Money.of(F.coalesce(f"{prefix}total_amount", F.lit(0.0)))
            return F.struct(
                F.col(f"{prefix}date").alias("date"),
                amount.excess.alias("excess"),
                F.lit(sign).alias("orders"),
                (amount.whole if sign > 0 else -amount.whole).alias("whole"),
                (amount.fraction if sign > 0 else -amount.fraction).alias("fraction"),
            )

        stored_df = read_state_or_empty(self._orders).filter(
            key_range_filter(incoming_df, "order_id")
        )
        stored_version = F.struct(*(f"{STORED_COL}.{name}" for name in FILE_ORDER))
        is_newer = F.struct(*FILE_ORDER) > stored_version
        updates_df = with_stored_row(incoming_df, stored_df, ORDERS.key).filter(
            is_newer
        )
        deltas_df = updates_df.select(
            F.inline(F.array(build_delta("", 1), build_delta(f"{STORED_COL}.", -1)))
        )
        return (
            daily_df.union(deltas_df.dropna(subset="date"))
            .groupBy("date", "excess")
            .agg(*(F.sum(name).alias(name) for name in ("orders", "whole", "fraction")))
            .filter(F.col("orders") > 0)
        )

    @property
    def _orders(self) -> Table:
        schema_ddl = (
            f"order_id long, {_FILE_KEY_SCHEMA}, date date, total_amount double"
        )
        return Table(self.folder / "orders", StructType.fromDDL(schema_ddl), ORDERS.key)

    @property
    def _daily(self) -> MicroBatchSink:
        # A double cannot be retracted from a sum exactly, so count orders per ``excess`` value.
        metrics_ddl = "orders long, whole decimal(38, 0), fraction decimal(38, 22)"
        schema = StructType.fromDDL(f"date date, excess double, {metrics_ddl}")
        return MicroBatchSink(self.folder / "daily", schema)


@dataclass(frozen=True)
class HourlyDepartmentLines(MicroBatchJob):
    """Count distinct order lines per UTC order hour and department. Rows may arrive in any batch.

    Lines are deduplicated in Spark's on-disk state store. There is no watermark, because a line
    may be redelivered at any time. Each batch upserts only the counts that changed.
    """

    folder: Location
    products: DataFrame

    def counts(self) -> DataFrame:
        """Return ``hour_start``, ``department`` and ``line_count`` as of the latest batch."""
        return read_state_or_empty(self._counts).select(
            "hour_start", "department", "line_count"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        order_lines_df = (
            type_rows(stream_df, ORDER_ITEMS)
            .dropna(subset=["id", "order_id", "product_id", "order_timestamp"])
            .select("id", "product_id", utc_hour("order_timestamp").alias("hour_start"))
        )
        counts_df = (
            lookup_join(
                order_lines_df,
                self.products.select("product_id", "department"),
                "product_id",
            )
            .select("id", "hour_start", "department")
            .dropDuplicates()
            .groupBy("hour_start", "department")
            .agg(F.count("*").alias("line_count"))
        )
        return super().writer(counts_df).outputMode("update")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Key columns must be non-null. The leading one is numeric to allow key range pruning.
        key_cols = {
            "hour": F.unix_seconds("hour_start"),
            "label": F.to_json(F.array("department")),
        }
        with workspace(self.folder.spark) as scratch:
            self._counts.upsert(materialize(batch_df.withColumns(key_cols), scratch))

    @property
    def _counts(self) -> Table:
        counts_ddl = "hour_start timestamp, department string, line_count long"
        schema = StructType.fromDDL(f"hour long, label string, {counts_ddl}")
        return Table(self.folder / "counts", schema, ("hour", "label"))
