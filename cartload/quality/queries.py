"""Validation steps and data quality audits that run on the snapshot in ``data_dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartload.operators.dedup import COPIES_COL
from cartload.operators.union import union_labelled
from cartload.plans.backlog import Backlog
from cartload.plans.screening import FILE_ORDER, survivors
from cartload.quality import deliveries, warehouse
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_DATASETS
from cartload.session import run_concurrently
from cartload.sources.snapshot import Snapshot
from cartload.spec import Dataset


def cast_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw order lines to the declared schema. Values that fail to cast become null."""
    typed_df = Backlog.of_snapshot(spark, data_dir).typed(ORDER_ITEMS)
    return typed_df.select(*ORDER_ITEMS.columns, *FILE_ORDER)


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by file and id, recording each key's original row count."""
    return survivors(Backlog.of_snapshot(spark, data_dir).typed(PRODUCTS), PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated order with the first rule it violates, or null if it is valid."""
    return Backlog.of_snapshot(spark, data_dir).checked(ORDERS).drop(COPIES_COL)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines whose order or product is neither stored nor in the valid input."""
    return Backlog.of_snapshot(spark, data_dir).orphans(ORDER_ITEMS)


def loadable_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line that passes row and foreign key checks."""
    return Backlog.of_snapshot(spark, data_dir).winners(ORDER_ITEMS)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each input file's row count by load outcome."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    return _audit_all_datasets(
        spark,
        lambda dataset: deliveries.reconcile_row_counts(
            backlog.screened(dataset), dataset
        ),
    )


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures per run and column."""
    snapshot = Snapshot(spark, data_dir)
    return _audit_all_datasets(
        spark,
        lambda dataset: deliveries.count_cast_failures(snapshot.raw(dataset), dataset),
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each row-level rule, including those masked by an earlier failure."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    return _audit_all_datasets(
        spark,
        lambda dataset: deliveries.count_rule_violations(
            backlog.checked(dataset), dataset, backlog.today
        ),
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting duplicates within a file."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    return deliveries.find_conflicting_duplicates(
        backlog.typed(ORDERS), ORDERS, backlog.today
    )


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing orders and products that prevent orphaned lines from loading."""
    return deliveries.find_missing_parent_keys(
        Backlog.of_snapshot(spark, data_dir), ORDER_ITEMS
    )


def open_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose latest version was rejected and still needs correcting."""
    backlog = Backlog.of_snapshot(spark, data_dir)
    return _audit_all_datasets(
        spark, lambda dataset: deliveries.find_unresolved_rejects(backlog, dataset)
    )


def file_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file and run, flagging exports whose volume dropped by more than half."""
    snapshot = Snapshot(spark, data_dir)
    return _audit_all_datasets(
        spark, lambda dataset: deliveries.volume_alerts(snapshot.raw(dataset))
    )


def sample_order_rejects(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of rejected orders per run and reason for manual review."""
    rejected_df = Backlog.of_snapshot(spark, data_dir).rejected(ORDERS)
    return deliveries.sample_rejects(rejected_df, ORDERS, size, seed)


def order_line_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between stored orders and order lines."""
    snapshot = Snapshot(spark, data_dir)
    return warehouse.find_order_line_mismatches(snapshot.orders, snapshot.lines)


def prior_order_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose ``days_since_prior_order`` does not match the stored order history."""
    snapshot = Snapshot(spark, data_dir)
    return warehouse.find_prior_order_gap_errors(snapshot.orders, snapshot.lines)


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose amount exceeds ten times the customer's median."""
    return warehouse.find_amount_outliers(Snapshot(spark, data_dir).orders)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of every stored column."""
    snapshot = Snapshot(spark, data_dir)
    profiles_df = _audit_all_datasets(
        spark, lambda dataset: warehouse.profile_columns(snapshot.stored(dataset))
    )
    return profiles_df.withColumnRenamed("dataset", "table_name")


def _audit_all_datasets(
    spark: SparkSession, audit: Callable[[Dataset], DataFrame]
) -> DataFrame:
    results = zip(RETAIL_DATASETS, run_concurrently(spark, audit, RETAIL_DATASETS))
    return union_labelled("dataset", {dataset.name: df for dataset, df in results})
