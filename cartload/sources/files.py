"""List, write, checksum and move uploaded files in Spark tasks.

A file listing is a DataFrame with ``path``, ``size_bytes`` and ``modified_at``, where ``path`` is
relative to a zone. Tasks access the zone through Arrow file systems. Spark's built-in file sources
are unsuitable for uploads: they skip empty files and names that start with ``_`` or ``.``,
which would silently stay pending, and they cannot move files.
"""

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from math import ceil
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload.session import changed_settings
from cartload.sizing import get_task_slots
from cartload.storage.location import Location
from cartload.storage.scratch import materialize_with_metrics

Zone = fs.SubTreeFileSystem
# A batch of rows in columnar layout.
Batch = Sequence[Sequence | pa.Array]

FILE_COLUMNS = "path string, size_bytes long, modified_at timestamp"
BYTES_PER_TASK = 32 << 20
ROWS_PER_BATCH = 10_000

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILES_PER_TASK = 256
_BLOCK_BYTES = 1 << 20
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES)
}


@dataclass(frozen=True)
class Manifest:
    """A point-in-time file listing, so that every step of a load sees the same files."""

    zone: Location
    files: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def freeze(
        cls, zone: Location, files: DataFrame, folder: Location | None = None
    ) -> "Manifest":
        """Materialize the listing under ``folder`` (by default, in the shared scratch space)."""
        materialized_df, metrics = materialize_with_metrics(
            files,
            folder,
            count=F.count("*"),
            total_bytes=F.coalesce(F.sum("size_bytes"), F.lit(0)),
            largest_bytes=F.coalesce(F.max("size_bytes"), F.lit(0)),
        )
        return cls(zone, materialized_df, **metrics)

    def spread(self, df: DataFrame, task_bytes: int = BYTES_PER_TASK) -> DataFrame:
        """Repartition ``df`` to suit the files' size, which Spark cannot infer from a listing."""
        num_tasks = ceil(self.total_bytes / task_bytes + self.count / _FILES_PER_TASK)
        return df.repartition(max(num_tasks, get_task_slots(self.zone.spark)))


def open_zone(uri: str) -> Zone:
    """Return an Arrow file system rooted at a ``Location.uri``."""
    scheme, host, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups("")
    base_fs, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )
    return Zone(root, base_fs)


def map_files(
    files: DataFrame,
    task: Callable[..., Iterable[Batch]],
    columns: str,
    *zones: Location,
) -> DataFrame:
    """Call ``task(*filesystems, rows)`` per partition. ``columns`` is the output DDL schema."""
    schema = StructType.fromDDL(columns)
    uris = [zone.uri for zone in zones]
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for batch in task(*map(open_zone, uris), rows):
            yield pa.record_batch(list(batch), schema=arrow_schema)

    return files.mapInArrow(process_partition, schema)


def for_each_file(
    files: DataFrame,
    action: Callable[..., Iterable[tuple]],
    columns: str,
    *zones: Location,
) -> DataFrame:
    """Flat-map rows with ``action(*filesystems, *row)``. ``columns`` is the output DDL schema."""

    def process_rows(*args) -> Iterator[Batch]:
        *filesystems, rows = args
        return iter_column_batches(
            result for row in rows for result in action(*filesystems, *row)
        )

    return map_files(files, process_rows, columns, *zones)


def iter_column_batches(rows: Iterator[tuple]) -> Iterator[Batch]:
    while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
        yield list(zip(*chunk))


def list_files(
    zone: Location, folders: Sequence[str] = ("",), levels_apart: int = 2
) -> DataFrame:
    """Recursively list the files under the zone's ``folders``, treating missing folders as empty.

    Each folder is listed in its own task. Subfolders are redistributed across tasks for the next
    ``levels_apart`` levels, and those at the last level are listed recursively.
    """

    def list_entries(
        zone_fs: Zone, folder: str, recursive: bool = False
    ) -> Iterator[tuple]:
        if zone_fs.get_file_info(folder).type == fs.FileType.Directory:
            for entry in zone_fs.get_file_info(
                fs.FileSelector(folder, recursive=recursive)
            ):
                if entry.is_file or not recursive:
                    yield entry.path, entry.size, entry.mtime

    def expand_entry(
        zone_fs: Zone, path: str, size: int | None, mtime: datetime, recursive: bool
    ):
        return (
            list_entries(zone_fs, path, recursive)
            if size is None
            else [(path, size, mtime)]
        )

    indices_df = zone.spark.range(len(folders), numPartitions=len(folders))
    roots_df = indices_df.select(F.get(F.lit(list(folders)), "id"))
    listing_df = for_each_file(roots_df, list_entries, FILE_COLUMNS, zone)
    for level in range(1, levels_apart + 1):
        repartitioned_df = listing_df.repartition(get_task_slots(zone.spark), "path")
        expand = partial(expand_entry, recursive=level == levels_apart)
        listing_df = for_each_file(repartitioned_df, expand, FILE_COLUMNS, zone)
    return listing_df


def write_files(contents: DataFrame, zone: Location) -> int:
    """Write each row's ``content`` to its ``path`` in the zone and return the file count.

    Arrow batches are limited to about 1 MiB, or one larger file. By default Spark would send
    thousands of files at once, and reused Python workers would hold the memory for the whole job.
    """

    def write(zone_fs: Zone, path: str, content: bytes) -> Iterator[tuple]:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the zone")
        _create_parent_dir(zone_fs, path)
        with zone_fs.open_output_stream(path, compression=None) as stream:
            stream.write(content)
        yield (path,)

    with changed_settings(contents.sparkSession, _SMALL_BATCH_SETTINGS):
        return for_each_file(
            contents.select("path", "content"), write, "path string", zone
        ).count()


def checksum_files(files: DataFrame, zone: Location) -> DataFrame:
    """Return the ``path`` and SHA-256 ``checksum`` of each file."""

    def compute_checksum(zone_fs: Zone, path: str) -> Iterator[tuple]:
        checksum = hashlib.sha256()
        with zone_fs.open_input_file(path) as stream:
            while block := stream.read(_BLOCK_BYTES):
                checksum.update(block)
        yield path, checksum.hexdigest()

    return for_each_file(
        files.select("path"), compute_checksum, "path string, checksum string", zone
    )


def move_files(files: DataFrame, zone: Location, destination: Location) -> int:
    """Move listed files to the same paths under ``destination``; return how many are now there.

    Idempotent. A file re-uploaded since the listing is left in place. If the target path holds a
    file with different content, that file is kept and the moved file gets the suffix ``~2``,
    ``~3``, etc. Both folders must be on the same file system; two buckets in the same object
    store qualify.
    """
    if zone.uri.partition(":")[0] != destination.uri.partition(":")[0]:
        raise ValueError(
            f"cannot move files between the file systems of {zone} and {destination}"
        )

    def move(
        source: Zone, sink: Zone, path: str, size: int, mtime: datetime
    ) -> Iterator[tuple]:
        source_info = source.get_file_info(path)
        # Some object stores report more precise timestamps in listings than in single-file lookups.
        expected_mtimes = mtime, mtime.replace(microsecond=0)
        if (
            source_info.is_file
            and source_info.size == size
            and source_info.mtime in expected_mtimes
        ):
            candidates = itertools.chain(
                [path], (f"{path}~{n}" for n in itertools.count(2))
            )
            target = next(
                name for name in candidates if _can_copy_to(source, path, sink, name)
            )
            move_file(source, path, sink, target)
            yield (path,)
        elif not source_info.is_file and sink.get_file_info(path).is_file:
            yield (path,)

    listing_df = files.select("path", "size_bytes", "modified_at")
    return for_each_file(listing_df, move, "path string", zone, destination).count()


def move_file(source: Zone, path: str, sink: Zone, target: str) -> None:
    """Move one file from within a task. The file appears at ``target`` atomically."""
    _create_parent_dir(sink, target)
    source.base_fs.move(source.base_path + path, sink.base_path + target)


def copy_files(files: DataFrame, zone: Location, destination: Location) -> int:
    """Copy listed files to the same paths under ``destination`` and return the number copied.

    A file is skipped if a different file already exists at its target path.
    """

    def copy(source: Zone, sink: Zone, path: str) -> Iterator[tuple]:
        if _can_copy_to(source, path, sink, path, may_be_cut_off=True):
            _create_parent_dir(sink, path)
            fs.copy_files(
                path, path, source_filesystem=source, destination_filesystem=sink
            )
            yield (path,)

    return for_each_file(
        files.select("path"), copy, "path string", zone, destination
    ).count()


def _create_parent_dir(zone: Zone, path: str) -> None:
    zone.base_fs.create_dir(dirname(zone.base_path + path))


def _can_copy_to(
    source: Zone, path: str, sink: Zone, target: str, may_be_cut_off: bool = False
) -> bool:
    """Return whether ``target`` is unused or holds a copy of ``path``, optionally truncated."""
    if (target_info := sink.get_file_info(target)).is_file:
        if not may_be_cut_off and target_info.size != source.get_file_info(path).size:
            return False
        with source.open_input_file(path) as source_file, sink.open_input_file(
            target
        ) as target_file:
            while block := target_file.read(_BLOCK_BYTES):
                if source_file.read(len(block)) != block:
                    return False
    return True
