from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import (
    CartloadError,
    ConcurrentWriteError,
    MissingColumnsError,
    DuplicateKeyError,
    SchemaMismatchError,
    IncompleteCommitError,
)
from cartload.storage.catalog import register_table
from cartload.storage.compaction import compact, file_layout
from cartload.storage.location import Location
from cartload.storage.staging import StagedChange
from cartload.storage.table import FILE_URI, Table, UpsertResult
from tests.support.faults import corrupt_parquet_rows, stopping_at_move
from tests.support.frames import (
    get_query_plan,
    count_rows_read,
    settings,
    collect_sorted_tuples,
)
from tests.support.uploads import read_zone_files, upload

COLUMNS = "id long, day date, note string"
MON, TUE, WED, THU = (date(2025, 4, day) for day in (7, 8, 9, 10))
INITIAL_ROWS = [
    (1, MON, "a"),
    (2, MON, "b"),
    (3, TUE, "c"),
    (4, WED, "d"),
    (5, None, "e"),
]
# Nulls a value, empties the Tuesday and null partitions, resends an unchanged row and inserts one.
UPSERT_ROWS = [
    (1, MON, None),
    (3, THU, "c"),
    (4, WED, "d"),
    (5, MON, "e"),
    (6, THU, "f"),
]
MERGED_ROWS = sorted([INITIAL_ROWS[1], *UPSERT_ROWS])


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(values, COLUMNS).coalesce(1)


@pytest.fixture
def blank(folder):
    return Table(folder / "my notes", StructType.fromDDL(COLUMNS), ["id"], ["day"])


@pytest.fixture
def table(blank, rows):
    assert blank.upsert(rows(INITIAL_ROWS)) == UpsertResult(inserted=5)
    return blank


@pytest.fixture
def data_files(tmp_path):
    return lambda partition="": read_zone_files(
        tmp_path / "my notes" / partition, "*.parquet"
    )


@pytest.mark.parametrize(
    "partition_by", [[], ["day"], ["day", "note"], ["id"]], ids=str
)
def test_upsert_merges_rows_for_any_partitioning(blank, rows, partition_by):
    table = replace(blank, partition_by=partition_by)
    table.replace(rows(INITIAL_ROWS))
    assert table.upsert(rows(UPSERT_ROWS)) == UpsertResult(
        inserted=1, changed=3, unchanged=1
    )
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS


def test_upsert_writes_only_changed_partitions(spark, table, rows, data_files):
    wednesday_files = data_files(f"day={WED}")
    table.upsert(rows(UPSERT_ROWS))
    assert data_files(f"day={WED}") == wednesday_files
    assert table.location.glob("day=*") == [f"day={day}" for day in (MON, WED, THU)]
    assert spark.read.parquet(table.location.uri).count() == len(MERGED_ROWS)

    files_after_upsert = data_files()
    assert table.upsert(rows(UPSERT_ROWS)) == UpsertResult(unchanged=5)
    assert table.upsert(rows([])) == UpsertResult()
    assert data_files() == files_after_upsert


def test_upsert_rewrites_only_files_with_changed_rows(table, rows, data_files):
    initial_files = data_files()
    table.upsert(rows([(6, MON, "f"), (7, MON, "g")]))
    assert len(data_files()) == len(initial_files) + 1

    table.upsert(rows([(1, MON, "a"), (6, MON, "changed"), (8, MON, "h")]))
    assert len(data_files()) == len(initial_files) + 1
    assert initial_files.items() <= data_files().items()
    assert collect_sorted_tuples(table.read()) == [
        *INITIAL_ROWS,
        (6, MON, "changed"),
        (7, MON, "g"),
        (8, MON, "h"),
    ]


@pytest.mark.parametrize("note", ["a/b %20:c", "x y+z", "caf\u00e9 [1]*"])
def test_rewrites_preserve_rows_in_partitions_with_special_characters(
    blank, rows, note
):
    table = replace(blank, partition_by=["note"])
    table.replace(rows([(1, MON, note), (2, MON, note)]))
    table.upsert(rows([(1, TUE, note)]))
    table.append(rows([(3, MON, note)]))
    assert compact(table) == 1
    assert collect_sorted_tuples(table.read()) == [
        (1, TUE, note),
        (2, MON, note),
        (3, MON, note),
    ]


def test_upsert_handles_escaped_partition_values(blank, rows):
    table = replace(blank, partition_by=["note"])
    table.replace(rows([(1, MON, "a/b %20:c"), (2, MON, "x y")]))
    table.upsert(rows([(1, MON, "new"), (2, MON, None)]))
    table.upsert(rows([(3, MON, "")]))
    assert collect_sorted_tuples(table.read()) == [
        (1, MON, "new"),
        (2, MON, None),
        (3, MON, None),
    ]


def test_upsert_matches_on_all_composite_key_columns(blank, rows):
    table = replace(blank, key=["id", "note"])
    table.replace(rows([(1, MON, "a"), (1, MON, "b")]))
    table.upsert(rows([(1, TUE, "b"), (1, TUE, "c")]))
    assert collect_sorted_tuples(table.read()) == [
        (1, MON, "a"),
        (1, TUE, "b"),
        (1, TUE, "c"),
    ]


def test_older_row_does_not_overwrite_newer_row(table, rows):
    table.upsert(
        rows([(3, MON, "older"), (4, THU, "newer"), (5, MON, "dated")]), order=["day"]
    )
    assert collect_sorted_tuples(table.read())[2:] == [
        (3, TUE, "c"),
        (4, THU, "newer"),
        (5, MON, "dated"),
    ]


def test_upsert_validates_schema_and_key_uniqueness(table, rows):
    batch_df = rows([(9, MON, "x")])
    with pytest.raises(MissingColumnsError, match="note"):
        table.upsert(batch_df.drop("note"))
    with pytest.raises(SchemaMismatchError, match="columns: id"):
        table.upsert(batch_df.withColumn("id", F.lit("nine")))
    with pytest.raises(DuplicateKeyError, match="'id': 9"):
        table.upsert(rows([(9, MON, "x"), (9, TUE, "y")]))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS

    table.upsert(
        batch_df.select("note", "day", F.col("id").cast("int"), F.lit(0).alias("extra"))
    )
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS, (9, MON, "x")]


def test_empty_first_batch_creates_empty_table(blank, rows):
    blank.upsert(rows([]))
    assert blank.exists()
    assert collect_sorted_tuples(blank.read()) == []
    blank.upsert(rows(INITIAL_ROWS))
    assert collect_sorted_tuples(blank.read()) == INITIAL_ROWS


def test_partial_files_from_failed_initial_write_are_quarantined(blank, rows, tmp_path):
    upload(tmp_path / "my notes", {"day=2020-01-01/part-0.parquet": b"cut off"})
    assert not blank.exists()
    blank.upsert(rows(INITIAL_ROWS))
    assert collect_sorted_tuples(blank.read()) == INITIAL_ROWS
    assert b"cut off" in read_zone_files(tmp_path / "_changes").values()


# 11 moves: commit metadata, 2 added files, 3 removed files, 2 emptied directories, 3 to finalise.
@pytest.mark.parametrize("move", range(1, 12))
def test_upsert_retry_is_idempotent_after_failure_at_any_move(table, rows, move):
    with stopping_at_move(move):
        table.upsert(rows(UPSERT_ROWS))
    table.upsert(rows(UPSERT_ROWS))
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS


@pytest.mark.parametrize("move", range(1, 12))
def test_upsert_recovers_from_partial_move(table, rows, move):
    table.append(rows([(7, MON, "g")]))
    with stopping_at_move(move, half_made=True):
        table.upsert(rows(UPSERT_ROWS))
    table.upsert(rows(UPSERT_ROWS))
    assert collect_sorted_tuples(table.read()) == [*MERGED_ROWS, (7, MON, "g")]


def test_data_files_are_listed_and_moved_only_on_executors(
    table, rows, monkeypatch, tmp_path
):
    driver_moves, move_to = [], Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda src, dst: (driver_moves.append(src.name), move_to(src, dst)),
    )
    table.append(rows([(7, MON, "g")]))
    table.upsert(rows(UPSERT_ROWS))
    assert compact(table) == 1
    commit_metadata = b"".join(
        read_zone_files(tmp_path / "_changes", "*.json").values()
    ).decode()
    assert driver_moves and "part-" not in "".join([*driver_moves, commit_metadata])


@pytest.mark.parametrize(
    ("owner", "step"), [(Table, "exchange"), (StagedChange, "publish_files")]
)
def test_upsert_fails_when_concurrent_writer_commits_first(
    table, rows, monkeypatch, owner, step
):
    original_step = getattr(owner, step)

    def inject_concurrent_write(*args):
        monkeypatch.undo()
        table.upsert(rows(UPSERT_ROWS))
        return original_step(*args)

    monkeypatch.setattr(owner, step, inject_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows([(1, MON, "slow"), (6, MON, "slow")]))
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS


@pytest.mark.parametrize("by_other_means", [False, True])
def test_stored_schema_is_enforced_for_writer_with_fewer_columns(
    blank, rows, by_other_means
):
    if by_other_means:
        rows(INITIAL_ROWS).write.partitionBy("day").parquet(blank.location.uri)
    else:
        blank.replace(rows(INITIAL_ROWS))
    narrow_table = replace(blank, schema=StructType.fromDDL("id long, day date"))
    for write, batch in (
        (narrow_table.upsert, UPSERT_ROWS),
        (narrow_table.upsert, []),
        (narrow_table.append, UPSERT_ROWS),
    ):
        with pytest.raises(SchemaMismatchError) as exc_info:
            write(rows(batch).drop("note").withColumn("day", F.array("day")))
        assert exc_info.value.columns == ["day", "note"]

    blank.append(rows([(7, MON, "g")]))
    assert compact(narrow_table) == 1
    assert collect_sorted_tuples(blank.read()) == [*INITIAL_ROWS, (7, MON, "g")]


def test_upsert_preserves_metadata_columns_missing_from_writer_schema(table, rows):
    extended_table = replace(table, schema=StructType.fromDDL(f"{COLUMNS}, _mark long"))
    extended_table.add_bookkeeping()
    assert (
        extended_table.upsert(
            rows(INITIAL_ROWS[:3]).withColumn("_mark", F.col("id"))
        ).unchanged
        == 3
    )
    assert table.upsert(rows(UPSERT_ROWS)) == UpsertResult(
        inserted=1, changed=3, unchanged=1
    )
    assert collect_sorted_tuples(extended_table.read()) == [
        (*row, row[0] if row[0] <= 3 else None) for row in MERGED_ROWS
    ]


def test_upsert_shuffles_batch_once_and_skips_files_by_key_range(
    spark, blank, rows, monkeypatch, tmp_path
):
    table = replace(blank, partition_by=[])
    plans = []
    original_outline = Table._outline
    initial_df = (
        spark.range(400)
        .repartition(3)
        .select("id", F.lit(MON).alias("day"), F.lit("a").alias("note"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(initial_df)
    _, *middle_files, _ = sorted((tmp_path / "my notes").glob("*.parquet"))
    for file in middle_files:
        corrupt_parquet_rows(file)

    def capture_query_plan(self, batch):
        batch_summary = original_outline(self, batch)
        plans.append(
            get_query_plan(batch.groupBy("id").count()).partition("InMemory")[0]
        )
        return batch_summary

    monkeypatch.setattr(Table, "_outline", capture_query_plan)
    assert table.upsert(rows([(0, MON, "b"), (399, MON, "b")])) == UpsertResult(
        changed=2
    )
    assert middle_files and "Exchange" not in plans[0]


def test_count_uses_per_file_row_counts_instead_of_full_scan(spark, blank, rows):
    blank.replace(
        rows([(key, day, "a") for key, day in enumerate([MON, TUE, None] * 100)])
    )
    assert blank.count() == 300
    assert count_rows_read(spark, blank.count) == 3
    assert count_rows_read(spark, blank.read().count) == 300


@pytest.mark.parametrize("partition_by", [[], ["day"]], ids=str)
@pytest.mark.parametrize(
    "values",
    [[], [*INITIAL_ROWS, *INITIAL_ROWS, (None, None, None)]],
    ids=["empty", "odd"],
)
def test_count_is_exact_when_files_are_split_across_tasks(
    spark, blank, rows, partition_by, values
):
    table = replace(blank, partition_by=partition_by)
    table.replace(rows(values))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert table.count() == len(values)


def test_count_raises_on_incomplete_commit_until_recovered(table, rows):
    with stopping_at_move(3):
        table.upsert(rows(UPSERT_ROWS))
    with pytest.raises(IncompleteCommitError):
        table.count()
    table.recover()
    assert table.count() == len(MERGED_ROWS)


def test_read_raises_on_incomplete_commit_until_recovered(table, rows):
    with stopping_at_move(3):
        table.upsert(rows(UPSERT_ROWS))
    with pytest.raises(IncompleteCommitError):
        table.read()
    table.recover()
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            rows(UPSERT_ROWS).withColumn(
                "note", F.raise_error("bad row").cast("string")
            )
        )
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_skewed_partition_is_written_by_multiple_tasks(spark, blank):
    skewed_df = spark.range(0, 40_000, numPartitions=4).select(
        "id", F.lit(MON).alias("day"), F.sha1(F.col("id").cast("string")).alias("note")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        blank.replace(skewed_df)
    assert file_layout(blank).first().files > 1


def test_compaction_merges_small_files_and_resumes_after_failure(
    table, rows, data_files
):
    appended_rows = [(6, MON, "f"), (7, None, "g"), (8, MON, "h")]
    table.append(rows(appended_rows[:2]))
    table.append(rows(appended_rows[2:]))
    tuesday_files = data_files(f"day={TUE}")
    file_counts = [(MON, 3), (TUE, 1), (WED, 1), (None, 2)]
    assert collect_sorted_tuples(file_layout(table).drop("size_bytes")) == file_counts

    with stopping_at_move(3):
        compact(table)
    assert compact(table) == 0
    assert collect_sorted_tuples(file_layout(table).select("files").distinct()) == [
        (1,)
    ]
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS + appended_rows
    assert data_files(f"day={TUE}") == tuesday_files


def test_compaction_splits_large_partition_by_target_size(spark, blank):
    table = replace(blank, partition_by=[])
    large_df = spark.range(0, 20_000, numPartitions=20).select(
        "id", F.lit(MON).alias("day"), F.sha1(F.col("id").cast("string")).alias("note")
    )
    large_df.write.parquet(table.location.uri)
    assert compact(table, target_bytes=file_layout(table).first().size_bytes // 4) == 1
    assert 1 < file_layout(table).first().files <= 5
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(large_df)


def test_register_table_syncs_catalog_partitions(spark, table, rows, house):
    table_name = register_table(table, house.database, "notes")
    assert (
        collect_sorted_tuples(spark.sql(f"SELECT id, day, note FROM {table_name}"))
        == INITIAL_ROWS
    )

    table.upsert(rows(UPSERT_ROWS))
    register_table(table, house.database, "notes")
    assert (
        collect_sorted_tuples(spark.sql(f"SELECT id, day, note FROM {table_name}"))
        == MERGED_ROWS
    )
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 3


def test_register_table_rejects_name_conflict(table, rows, house, folder):
    register_table(table, house.database, "notes")
    other_table = replace(table, location=folder / "other")
    other_table.replace(rows(UPSERT_ROWS))
    with pytest.raises(CartloadError, match="already names"):
        register_table(other_table, house.database, "notes")


def test_files_to_rewrite_are_selected_by_partition_pruning_without_regex(table):
    monday_files_df = (
        table.read()
        .filter(F.col("day") == MON)
        .select("day", F.col(FILE_URI).alias("uri"))
    )
    with StagedChange(table.location) as change:
        retired_df = table.retire(change, monday_files_df.distinct())
        assert collect_sorted_tuples(retired_df) == INITIAL_ROWS[:2]
        assert "PartitionFilters" in get_query_plan(
            retired_df
        ) and "regexp" not in get_query_plan(retired_df)
