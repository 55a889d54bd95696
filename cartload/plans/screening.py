"""Cast, deduplicate and validate incoming rows before they are stored.

The order of these steps affects the result:

1. Cast values to the schema, so ``1`` and ``01`` are the same key.
2. Deduplicate by key within each file. Duplicates are dropped, not rejected.
3. Reject each remaining row on the first rule or foreign key check it fails. The rest are valid.
4. For each key, select the valid row from the latest file that has one.

``file_order`` lists the columns that identify and order the source files.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.conform import cast_to_schema, normalize_missing
from cartload.operators.dedup import COPIES_COL, keep_latest, keep_smallest
from cartload.operators.joins import lookup_join
from cartload.operators.validate import (
    REASON_COL,
    label_first_failure,
    label_orphans,
    valid_rows,
)
from cartload.spec import Dataset
from cartload.storage.location import Location
from cartload.storage.scratch import materialize

FILE_ORDER = ("run_date", "source_file")


def type_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast columns to the dataset's schema; missing and unparseable values become null."""
    normalized_df = normalize_missing(raw_df, dataset.columns, dataset.missing_markers)
    return cast_to_schema(normalized_df, dataset.schema)


def survivors(
    typed_df: DataFrame, dataset: Dataset, file_order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Deduplicate to one row per file and key, recording the original row count in ``copies``."""
    return keep_smallest(
        typed_df.select(*file_order, *dataset.columns), [*dataset.key, *file_order]
    )


def deduplicate_and_validate(
    typed_df: DataFrame,
    dataset: Dataset,
    parent_dfs: Mapping[Dataset, DataFrame] | None = None,
    today: date | None = None,
    file_order: Sequence[str] = FILE_ORDER,
    scratch: Location | None = None,
) -> DataFrame:
    """Deduplicate rows within each file and add ``_rejection_reason`` (null for valid rows).

    ``parent_dfs`` maps each parent dataset to its rows. If omitted, foreign keys are not checked.
    """
    return _with_rejection_reason(
        survivors(typed_df, dataset, file_order),
        typed_df,
        dataset,
        parent_dfs,
        today,
        scratch,
    )


def orphans(
    typed_df: DataFrame,
    dataset: Dataset,
    parent_dfs: Mapping[Dataset, DataFrame],
    today: date | None = None,
    file_order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Return the rows that ``deduplicate_and_validate`` rejects for a foreign key violation.

    To avoid shuffling all rows, foreign keys are checked once, before deduplication, to find
    candidate orphans. These are then deduplicated against all unlabelled rows with the same keys.
    Nulls sort last, so a labelled orphan takes precedence over its own unlabelled copy.
    """
    input_df = typed_df.select(*file_order, *dataset.columns)
    join_key = dataset.key[0]
    is_orphan = F.col(REASON_COL).isin([fk.reason for fk in dataset.foreign_keys])
    candidates_df = materialize(
        _with_rejection_reason(input_df, typed_df, dataset, parent_dfs, today).filter(
            is_orphan
        )
    )
    same_key_df = lookup_join(
        input_df, candidates_df.select(join_key).distinct(), join_key, "left_semi"
    )
    combined_df = candidates_df.unionByName(same_key_df, allowMissingColumns=True)
    return (
        keep_smallest(combined_df, [*dataset.key, *file_order])
        .filter(is_orphan)
        .drop(COPIES_COL)
    )


def _with_rejection_reason(
    df: DataFrame,
    typed_df: DataFrame,
    dataset: Dataset,
    parent_dfs: Mapping[Dataset, DataFrame] | None,
    today: date | None,
    scratch: Location | None = None,
) -> DataFrame:
    df = label_first_failure(df, dataset.rules(today))
    for fk in dataset.foreign_keys if parent_dfs is not None else ():
        parent_keys_df = parent_dfs[fk.parent].select(*fk.parent.key)
        df = label_orphans(df, fk.column, parent_keys_df, fk.reason, typed_df, scratch)
    return df


def winners(
    validated_df: DataFrame, dataset: Dataset, file_order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Return the latest valid row for each key, according to ``file_order``."""
    return keep_latest(
        valid_rows(validated_df).drop(COPIES_COL), dataset.key, file_order
    )
