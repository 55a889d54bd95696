"""Data quality audits of the raw input backlog and the load rules applied to it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.casts import safe_cast
from cartload.functions.columns import matching_condition_names, nulls_last_struct
from cartload.operators.conform import normalize_missing
from cartload.operators.dedup import COPIES_COL
from cartload.operators.joins import lookup_join
from cartload.operators.ranking import POSITION_COL, top_n_per_group
from cartload.operators.union import union_labelled
from cartload.operators.validate import (
    REASON_COL,
    label_first_failure,
    rejected_rows,
    valid_rows,
)
from cartload.plans.backlog import Backlog
from cartload.plans.screening import FILE_ORDER, winners
from cartload.spec import NULL_REQUIRED_FIELD, Dataset
from cartload.storage.scratch import materialize


def reconcile_row_counts(screened_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Reconcile counts per file: ``rows_read = duplicates + rejected + superseded + winners``."""
    outcomes_df = materialize(
        screened_df.select(*FILE_ORDER, *dataset.key, COPIES_COL, REASON_COL)
    )
    loadable_counts_df = (
        winners(outcomes_df, dataset)
        .groupBy(*FILE_ORDER)
        .agg(F.count("*").alias("winners"))
    )
    file_counts_df = outcomes_df.groupBy(*FILE_ORDER).agg(
        F.sum(COPIES_COL).alias("rows_read"),
        F.count("*").alias("survivors"),
        F.count(REASON_COL).alias("rejected"),
    )
    return (
        file_counts_df.join(loadable_counts_df, list(FILE_ORDER), "left")
        .fillna({"winners": 0})
        .select(
            *FILE_ORDER,
            "rows_read",
            (F.col("rows_read") - F.col("survivors")).alias("duplicates"),
            "rejected",
            (F.col("survivors") - F.col("rejected") - F.col("winners")).alias(
                "superseded"
            ),
            "winners",
        )
    )


def count_cast_failures(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count missing values, failed casts and successful casts per run and column."""
    normalized_df = normalize_missing(raw_df, dataset.columns, dataset.missing_markers)
    column_counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.name).alias("present"),
            F.count(
                safe_cast(
                    F.col(field.name),
                    raw_df.schema[field.name].dataType,
                    field.dataType,
                )
            ).alias("converted"),
        )
        for field in dataset.schema
    ]
    failure_count = F.col("present") - F.col("converted")
    return (
        normalized_df.groupBy(*FILE_ORDER)
        .agg(F.count("*").alias("rows"), F.array(*column_counts).alias("columns"))
        .select("run_date", "rows", F.inline("columns"))
        .groupBy("run_date", "column_name")
        .agg(
            F.sum(F.col("rows") - F.col("present")).alias("missing_cells"),
            F.sum(failure_count).alias("failed_cells"),
            F.sum("converted").alias("converted_cells"),
            F.count_if(failure_count > 0).alias("files_with_failures"),
        )
    )


def count_rule_violations(
    checked_df: DataFrame, dataset: Dataset, today: date | None = None
) -> DataFrame:
    """Count violations and rejections among deduplicated rows, per run and row-level rule.

    A rejected row records only its first failure. The difference between the counts is the
    number of rows that would still be rejected after the earlier failures are fixed.
    """
    rule_counts = [
        F.struct(
            F.lit(reason).alias("rule"),
            F.count_if(is_violated).alias("violations"),
            F.count_if(F.col(REASON_COL) == reason).alias("rejections"),
        )
        for is_violated, reason, _ in dataset.rules(today)
    ]
    run_counts_df = checked_df.groupBy("run_date").agg(
        F.array(*rule_counts).alias("rules")
    )
    return run_counts_df.select("run_date", F.inline("rules"))


def find_conflicting_duplicates(
    typed_df: DataFrame, dataset: Dataset, today: date | None = None
) -> DataFrame:
    """Find keys with conflicting duplicates within a file.

    Flag those where deduplication keeps an invalid row and drops a valid one.
    """
    group_cols = [*FILE_ORDER, *dataset.key]
    value_cols = [name for name in dataset.columns if name not in dataset.key]
    variants_df = (
        typed_df.dropna(subset=list(dataset.key))
        .groupBy(*group_cols, *value_cols)
        .count()
    )

    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in value_cols
    }
    is_retained_row_invalid = F.isnotnull(
        F.min(nulls_last_struct(*value_cols, REASON_COL))[REASON_COL]
    )
    return (
        label_first_failure(variants_df, dataset.rules(today))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias(COPIES_COL),
            F.count("*").alias("variants"),
            matching_condition_names(conflict_conditions).alias("differing_columns"),
            (is_retained_row_invalid & F.bool_or(F.isnull(REASON_COL))).alias(
                "good_copy_lost"
            ),
        )
        .filter(F.col("variants") > 1)
    )


def find_missing_parent_keys(backlog: Backlog, dataset: Dataset) -> DataFrame:
    """Find the parent keys of orphaned rows, and whether each was rejected or never delivered."""
    missing_parent = F.coalesce(
        *(
            F.when(
                F.col(REASON_COL) == fk.reason,
                F.struct(
                    F.lit(fk.parent.name).alias("parent"),
                    F.col(fk.column).alias("parent_id"),
                ),
            )
            for fk in dataset.foreign_keys
        )
    )
    orphan_counts_df = (
        backlog.rejected(dataset)
        .withColumn("blocker", missing_parent)
        .filter(F.isnotnull("blocker"))
        .groupBy("blocker.parent", "blocker.parent_id")
        .agg(
            F.count_distinct(*dataset.key).alias("blocked_lines"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )
    keys_by_parent = {
        parent.name: backlog.typed(parent).select(*parent.key).toDF("parent_id")
        for parent in dataset.parents
    }
    delivered_keys_df = (
        union_labelled("parent", keys_by_parent)
        .distinct()
        .withColumn("cause", F.lit("rejected"))
    )
    joined_df = orphan_counts_df.join(
        delivered_keys_df, ["parent", "parent_id"], "left"
    )
    return joined_df.fillna({"cause": "never_delivered"})


def find_unresolved_rejects(backlog: Backlog, dataset: Dataset) -> DataFrame:
    """Return the latest rejection for each key that no later file has corrected.

    The ``effect`` is ``stale`` if an earlier version of the record is stored, else ``missing``.
    """
    (key,), file_order = dataset.key, F.struct(*FILE_ORDER)
    screened_df = backlog.screened(dataset).dropna(subset=key)
    invalid_cols = _invalid_columns(dataset, backlog.today).alias("faulty_columns")
    outcomes_df = materialize(
        screened_df.select(key, *FILE_ORDER, REASON_COL, invalid_cols)
    )

    valid_df = valid_rows(outcomes_df).select(key, file_order.alias("file"))
    versions_df = valid_df.unionByName(
        backlog.stored(dataset).select(key), allowMissingColumns=True
    )
    latest_df = versions_df.groupBy(key).agg(
        F.max("file").alias("file"), F.lit("stale").alias("effect")
    )
    return (
        lookup_join(rejected_rows(outcomes_df), latest_df, key, "left")
        .filter(F.isnull("file") | (F.col("file") < file_order))
        .groupBy(F.col(key).alias("record_key"))
        .agg(
            F.count("*").alias("open_count"),
            F.min("run_date").alias("open_since"),
            F.max(F.struct(*FILE_ORDER, REASON_COL, "faulty_columns")).alias("last"),
            F.coalesce(F.max("effect"), F.lit("missing")).alias("effect"),
        )
        .select("record_key", "open_count", "open_since", "last.*", "effect")
    )


def _invalid_columns(dataset: Dataset, today: date | None) -> Column:
    required_cols = [
        name for name in dataset.columns if name in (*dataset.key, *dataset.required)
    ]
    cols_by_reason = {
        rule.reason: F.lit(list(rule.columns)) for rule in dataset.checks(today)
    }
    cols_by_reason |= {fk.reason: F.lit([fk.column]) for fk in dataset.foreign_keys}
    cols_by_reason[NULL_REQUIRED_FIELD] = matching_condition_names(
        {name: F.isnull(name) for name in required_cols}
    )
    return F.coalesce(
        *(
            F.when(F.col(REASON_COL) == reason, names)
            for reason, names in cols_by_reason.items()
        )
    )


def volume_alerts(raw_df: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Compare each file's row count with the previous run's, flagging ratios below ``min_ratio``.

    A file that was in the previous run but is now missing is reported with 0 rows.
    """
    # There is at most one run a day, so the collected list stays small.
    run_dates_df = (
        raw_df.select("run_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("run_date")))
    )
    run_position = F.array_position("runs", F.col("run_date")).cast("int")

    def build_counts(
        run_date: Column, row_count: Column, previous_count: Column
    ) -> Column:
        return F.struct(
            run_date.alias("run_date"),
            row_count.alias("rows"),
            previous_count.alias("previous"),
        )

    current_run_counts = build_counts(
        F.col("run_date"), F.col("count"), F.when(run_position > 1, 0)
    )
    next_run_counts = build_counts(
        F.get("runs", run_position), F.lit(0), F.col("count")
    )
    is_below_threshold = F.col("row_count") < F.col("previous_rows") * min_ratio
    return (
        raw_df.groupBy(*FILE_ORDER)
        .count()
        .withColumn("runs", run_dates_df.scalar())
        .select("source_file", F.inline(F.array(current_run_counts, next_run_counts)))
        .dropna(subset="run_date")
        .groupBy(*FILE_ORDER)
        .agg(F.sum("rows").alias("row_count"), F.sum("previous").alias("previous_rows"))
        .withColumn("alert", F.coalesce(is_below_threshold, F.lit(False)))
    )


def sample_rejects(
    rejected_df: DataFrame, dataset: Dataset, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rejected rows per run and reason, with the total as ``group_size``.

    The rows with the smallest seeded hash are selected, so input order does not matter.
    """
    group_cols = ["run_date", REASON_COL]
    id_cols = [*FILE_ORDER, *dataset.key]
    candidates_df = materialize(
        rejected_df.select(*FILE_ORDER, *dataset.columns, REASON_COL)
    )
    sample_df = top_n_per_group(
        candidates_df, group_cols, [F.xxhash64(F.lit(seed), *id_cols), *id_cols], size
    )
    group_sizes_df = candidates_df.groupBy(*group_cols).agg(
        F.count("*").alias("group_size")
    )
    return (
        sample_df.drop(POSITION_COL)
        .join(group_sizes_df, group_cols)
        .select(*candidates_df.columns, "group_size")
    )
