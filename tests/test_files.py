import pyarrow as pa
import pytest

from cartload.plans.sandbox import create_sandbox
from cartload.retail import ORDERS
from cartload.sources import files as file_tasks
from cartload.sources.files import Manifest, list_files, move_files, write_files
from cartload.sources.snapshot import Snapshot
from cartload.storage.scratch import materialize, workspace
from tests.support.awkward import FILE_NAMES
from tests.support.frames import get_query_plan, collect_sorted_tuples
from tests.support.uploads import read_zone_files, upload


def test_list_files_includes_files_of_any_name_or_size(folder, tmp_path):
    files = {f"in/{name}": b"x" * size for size, name in enumerate(FILE_NAMES)}
    upload(tmp_path, files | {"in_old/a": b"", "plain file": b""})
    (tmp_path / "in" / "empty folder").mkdir()
    listing_df = list_files(folder, ["in", "absent", "plain file"]).drop("modified_at")
    assert collect_sorted_tuples(listing_df) == sorted(
        (path, len(content)) for path, content in files.items()
    )


def test_list_files_parallelizes_across_directories_and_subdirectories(
    folder, tmp_path
):
    files = ["a/1", "a/x/2", "a/x/y/3", "a/x/y/z/deep/4", "b/5", "c/x/6"]
    upload(tmp_path, dict.fromkeys(files, b""))
    listing_df = list_files(folder, ["a", "b", "c"])
    assert "splits=Some(3)" in get_query_plan(listing_df)
    assert get_query_plan(listing_df).count(") Exchange") == 2
    assert collect_sorted_tuples(listing_df.select("path")) == [
        (path,) for path in files
    ]


def test_sandbox_unpacks_only_requested_directories(spark, awkward_dir):
    assert create_sandbox(
        Snapshot(spark, awkward_dir), uploads=[ORDERS]
    ).raw.glob() == ["orders"]


def test_write_files_rejects_path_traversal(spark, folder, tmp_path):
    traversal_df = spark.createDataFrame(
        [("a/../../b", b"")], "path string, content binary"
    )
    with pytest.raises(Exception, match="leads out of the zone"):
        write_files(traversal_df, folder / "zone")
    assert read_zone_files(tmp_path) == {}


def test_move_files_is_idempotent_without_data_loss(folder, tmp_path):
    raw_dir = tmp_path / "raw"
    archive_dir = tmp_path / "archive"
    upload(
        raw_dir,
        dict.fromkeys(
            ["x/a", "y/a", "copied", "longer", "taken", "replaced"], b"listed"
        ),
    )
    manifest = Manifest.freeze(folder / "raw", list_files(folder / "raw"))
    upload(raw_dir, {"replaced": b"uploaded anew", "late": b"late"})
    conflicting_files = {"longer": b"lis", "taken": b"others"}
    upload(archive_dir, conflicting_files | {"copied": b"listed"})

    for _ in range(2):
        assert move_files(manifest.files, folder / "raw", folder / "archive") == 5
        assert read_zone_files(raw_dir) == {
            "replaced": b"uploaded anew",
            "late": b"late",
        }
        moved_files = dict.fromkeys(
            ["x/a", "y/a", "copied", "longer~2", "taken~2"], b"listed"
        )
        assert read_zone_files(archive_dir) == moved_files | conflicting_files


def test_workspace_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with workspace(spark) as scratch:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert all(
            checkpoint_dir in file
            for file in materialize(spark.range(3), scratch).inputFiles()
        )
    assert not scratch.exists()
    assert scratch.parent.exists()


def test_write_files_limits_arrow_batch_size(spark, folder, tmp_path, monkeypatch):
    batch_sizes = []
    original_map_files = file_tasks.map_files

    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def map_files_spy(df, *args):
        batch_sizes.extend(
            row.bytes for row in df.mapInArrow(measure_batches, "bytes long").collect()
        )
        return original_map_files(df, *args)

    monkeypatch.setattr(file_tasks, "map_files", map_files_spy)
    files_df = spark.range(10, 74, numPartitions=1).selectExpr(
        "string(id) AS path", "binary(repeat(id, 100000)) AS content"
    )
    assert write_files(files_df, folder) == 64
    assert read_zone_files(tmp_path) == {
        str(n): b"%d" % n * 100_000 for n in range(10, 74)
    }
    assert max(batch_sizes) < 2 << 20
