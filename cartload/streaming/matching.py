"""Match streamed order lines to orders, buffering lines whose order has not arrived."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.columns import earliest_date
from cartload.operators.joins import lookup_join, key_range_filter
from cartload.operators.union import union_labelled
from cartload.operators.validate import valid_rows
from cartload.plans.screening import deduplicate_and_validate, type_rows
from cartload.retail import ORDER_ITEMS, ORDERS
from cartload.spec import Dataset
from cartload.storage.location import Location
from cartload.storage.scratch import materialize, workspace
from cartload.storage.table import Table
from cartload.streaming.batches import (
    MicroBatchJob,
    MicroBatchSink,
    read_state_or_empty,
)

_LINE_COLUMNS = ["run_date", "source_file", "id", "order_id"]
_WAITING = "waiting"


def union_streams(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Cast and union both streams so that each micro-batch contains new rows from either."""
    streams = {ORDERS: raw_orders, ORDER_ITEMS: raw_lines}
    typed_streams = {
        dataset.name: type_rows(raw_df, dataset) for dataset, raw_df in streams.items()
    }
    return union_labelled("dataset", typed_streams)


@dataclass(frozen=True)
class LineMatcher(MicroBatchJob):
    """Buffer each line until its order arrives or it lags the orders by over ``patience_days``.

    Consumes the output of ``union_streams``. Each input is ordered by run date, and either may be
    ahead of the other. Pending lines and known orders are stored in state tables instead of using
    a stream-stream join because orders never expire, a single order may have many lines, and
    pending lines should be queryable at any time. Each batch reads only the known orders in the
    key ranges it needs.
    """

    folder: Location
    stored_orders: DataFrame
    today: date | None = None
    patience_days: int = 31

    def decided(self) -> DataFrame:
        """Return the lines with a final ``status``: ``on_time``, ``waited`` or ``orphan``."""
        return self._lines.read().filter(F.col("status") != _WAITING)

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return pending lines as of the latest batch, or the latest batch preceding ``before``."""
        return self._lines.latest(before).filter(F.col("status") == _WAITING)

    def outcome(self) -> DataFrame:
        """Return all lines as if the streams ended now, marking pending lines as orphans."""
        return self.decided().union(
            self.waiting().withColumn("status", F.lit("orphan"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch to avoid rereading and recasting all columns on every use.
        with workspace(self.folder.spark) as scratch:
            self._match(materialize(batch, scratch), batch_id)

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        def get_batch_rows(dataset: Dataset) -> DataFrame:
            return batch.filter(F.col("dataset") == dataset.name)

        def get_valid_rows(dataset: Dataset) -> DataFrame:
            return valid_rows(
                deduplicate_and_validate(
                    get_batch_rows(dataset), dataset, today=self.today
                )
            )

        self._learn(
            get_valid_rows(ORDERS), key_range_filter(get_batch_rows(ORDERS), "order_id")
        )
        run_dates = self._clock.latest(batch_id).union(
            get_batch_rows(ORDERS).select("run_date")
        )
        max_run_date = run_dates.agg(F.max("run_date").alias("run_date"))
        (watermark,) = self._clock.write(max_run_date, batch_id).first()

        pending_lines = self.waiting(before=batch_id).select(*_LINE_COLUMNS)
        lines = pending_lines.union(get_valid_rows(ORDER_ITEMS).select(*_LINE_COLUMNS))
        order_ids = pending_lines.select("order_id").union(
            get_batch_rows(ORDER_ITEMS).select("order_id")
        )
        known_orders = (
            self._orders.read()
            .union(self.stored_orders.select("order_id", earliest_date()))
            .filter(key_range_filter(order_ids, "order_id"))
            .join(order_ids.distinct(), "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.min("run_date").alias("known_since"))
        )

        wait_days = F.datediff("known_since", "run_date")
        is_within_timeout = wait_days <= self.patience_days
        status = (
            F.when(wait_days <= 0, "on_time")
            .when(is_within_timeout, "waited")
            .when(
                F.datediff(F.lit(watermark), "run_date") > self.patience_days, "orphan"
            )
            .otherwise(_WAITING)
        )
        classified_lines = lookup_join(
            lines, known_orders, "order_id", "left", keys_like=order_ids
        ).withColumns(
            {
                "status": status,
                "wait_days": F.when(is_within_timeout, F.greatest(wait_days, F.lit(0))),
            }
        )
        self._lines.write(classified_lines, batch_id)

    def _learn(self, orders: DataFrame, in_key_range: Column) -> None:
        """Append unseen orders to the state table with their earliest run date."""
        first_seen = orders.groupBy("order_id").agg(F.min("run_date").alias("run_date"))
        known_orders = read_state_or_empty(self._orders).filter(in_key_range)
        self._orders.append(first_seen.join(known_orders, "order_id", "left_anti"))

    @property
    def _orders(self) -> Table:
        schema = StructType.fromDDL("order_id long, run_date date")
        return Table(self.folder / "orders", schema, ORDERS.key)

    @property
    def _clock(self) -> MicroBatchSink:
        """Sink for the watermark: the latest run date seen in the orders stream."""
        return MicroBatchSink(
            self.folder / "clock", StructType.fromDDL("run_date date")
        )

    @property
    def _lines(self) -> MicroBatchSink:
        line_ddl = "run_date date, source_file string, id long, order_id long"
        schema = StructType.fromDDL(f"{line_ddl}, status string, wait_days int")
        return MicroBatchSink(self.folder / "lines", schema)
