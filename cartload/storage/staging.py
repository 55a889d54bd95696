"""Staged commits with crash recovery and optimistic concurrency control.

Overwriting a folder that is also the job's input loses rows if the job fails midway. Instead, Spark
writes to ``_changes/<name>/<change>/new`` next to the folder, and files move only after a pending
commit record is written. The next writer uses that record to complete an interrupted commit.
Replaced files are retained in ``<change>/old``.

Each change records its parent commit, so the slower of two concurrent writers is rejected.
"""

from collections.abc import Iterable, Iterator
from posixpath import basename, dirname, join

from pyspark.sql import functions as F

from cartload.errors import CartloadError, ConcurrentWriteError
from cartload.sizing import get_task_slots
from cartload.sources.files import Zone, for_each_file, list_files, move_file
from cartload.storage.location import Location, unique_name

_DATA_FILE_GLOB = "[^_.]*"
# File systems that rename a folder atomically, regardless of how many files it holds.
_ATOMIC_RENAME_SCHEMES = ("file:", "hdfs:", "viewfs:")


class StagedChange:
    """Context manager for reading the target, writing to ``staging`` and publishing the result.

    Staged files are discarded if the context exits without publishing.
    """

    def __init__(self, target: Location):
        complete_pending_commit(target)
        self._target = target
        self._follows = _last_commit_id(target)
        self._folder = _changes(target).new_folder()
        self._published = False
        self.staging = self._folder / "new"
        self.outgoing_lists = self._folder / "outgoing"

    def __enter__(self) -> "StagedChange":
        return self

    def __exit__(
        self, kind: object, error: BaseException | None, traceback: object
    ) -> None:
        if not self._published:
            self._folder.discard()
            if isinstance(error, Exception) and not isinstance(error, CartloadError):
                # The job may have failed because a concurrent writer replaced its input files.
                self._require(_last_commit_id(self._target) == self._follows)

    def publish(
        self, incoming: Iterable[str], outgoing: Iterable[str] | None = None
    ) -> None:
        """Commit a few entries, moving ``incoming`` into the target and ``outgoing`` out of it.

        By default, each incoming entry replaces only the existing entry with the same name.
        """
        incoming = sorted(incoming)
        if outgoing is None:
            outgoing = [name for name in incoming if (self._target / name).exists()]
        outgoing = sorted(outgoing)
        if incoming or outgoing:
            self._commit({"incoming": incoming, "outgoing": outgoing})

    def publish_files(self) -> None:
        """Commit all staged files and move out those marked for removal, using Spark tasks.

        Files to remove are listed in manifests with a ``path`` column under ``outgoing_lists``.
        """
        self._commit({})

    def _commit(self, entries: dict) -> None:
        target = self._target
        self._require(
            not has_pending_commit(target) and _last_commit_id(target) == self._follows
        )
        self._published = True
        _pending_commit_path(target).write_json(
            {"change": self._folder.name, "follows": self._follows, **entries}
        )
        complete_pending_commit(target)
        self._require((self._folder / "accepted").exists())

    def _require(self, is_only_writer: bool) -> None:
        if not is_only_writer:
            raise ConcurrentWriteError(
                f"{self._target} has changed since this writer read it"
            )


def has_pending_commit(target: Location) -> bool:
    """Return whether a commit to ``target`` is in progress or was interrupted."""
    return _pending_commit_path(target).exists()


def complete_pending_commit(target: Location) -> None:
    """Apply the remaining file moves of the target's pending commit, if any.

    Object stores move by copying and deleting each file, so even a single move may be incomplete.
    """
    if not has_pending_commit(target):
        return
    commit = _pending_commit_path(target).read_json()
    change = _changes(target) / commit["change"]
    attempt_id = unique_name()
    if not (change / "accepted").exists():
        if commit["follows"] != _last_commit_id(target):
            _pending_commit_path(target).move_to(change / f"refused-{attempt_id}.json")
            return
        (change / "accepted").make_folder()

    if "incoming" in commit:
        _swap_entries(target, change, commit, change / "old" / attempt_id)
    elif not target.exists() and target.uri.startswith(_ATOMIC_RENAME_SCHEMES):
        (change / "new").move_to(target)
    else:
        _swap_files(target, change, change / "old" / attempt_id)

    if _last_commit_id(target) != commit["change"]:
        if _last(target).exists():
            _last(target).move_to(change / f"followed-{attempt_id}.json")
        _last(target).write_json({"change": commit["change"]})
    _pending_commit_path(target).move_to(change / f"finished-{attempt_id}.json")


def _swap_entries(
    target: Location, change: Location, commit: dict, backup_dir: Location
) -> None:
    # Incoming entries may reuse outgoing names, so a retry must not repeat the removal step.
    cleared_marker = change / "cleared"
    if commit["outgoing"] and not cleared_marker.exists():
        for name in commit["outgoing"]:
            _move_remaining(target / name, backup_dir / name)
        cleared_marker.make_folder()
    for name in commit["incoming"]:
        _move_remaining(change / "new" / name, target / name)


def _swap_files(target: Location, change: Location, backup_dir: Location) -> None:
    """Move staged files in and outgoing files out. Data file names are unique, so any order works."""

    def apply_move(
        staging_zone: Zone,
        target_zone: Zone,
        backup_zone: Zone,
        path: str,
        is_incoming: bool,
    ) -> Iterator[tuple]:
        checksum_path = join(dirname(path), f".{basename(path)}.crc")
        source, destination = (
            (staging_zone, target_zone) if is_incoming else (target_zone, backup_zone)
        )
        for name in [path] if is_incoming else [path, checksum_path]:
            if source.get_file_info(name).is_file:
                move_file(source, name, destination, name)
        yield dirname(path), is_incoming

    moves_df = list_files(change / "new", levels_apart=1).select("path", F.lit(True))
    if (change / "outgoing").exists():
        reader = target.spark.read.schema("path string")
        outgoing_df = reader.parquet(
            (change / "outgoing").uri, recursiveFileLookup=True
        )
        outgoing_df = outgoing_df.repartition(get_task_slots(target.spark), "path")
        moves_df = moves_df.union(outgoing_df.select("path", F.lit(False)))
    zones = change / "new", target, backup_dir
    moved_df = for_each_file(
        moves_df, apply_move, "folder string, arrives boolean", *zones
    )
    for folder, has_new_files in (
        moved_df.groupBy("folder").agg(F.bool_or("arrives")).collect()
    ):
        if folder and not has_new_files and not (target / folder).glob(_DATA_FILE_GLOB):
            _move_remaining(target / folder, backup_dir / "_emptied" / folder)


def _move_remaining(source: Location, destination: Location) -> None:
    """Move a file or folder, skipping files that already exist at the destination."""
    if destination.exists():
        for name in source.glob():
            _move_remaining(source / name, destination / name)
    elif source.exists():
        destination.parent.make_folder()
        source.move_to(destination)


def _changes(target: Location) -> Location:
    return target.parent / "_changes" / target.name


def _pending_commit_path(target: Location) -> Location:
    return _changes(target) / "unfinished.json"


def _last(target: Location) -> Location:
    return _changes(target) / "last.json"


def _last_commit_id(target: Location) -> str | None:
    return _last(target).read_json()["change"] if _last(target).exists() else None
