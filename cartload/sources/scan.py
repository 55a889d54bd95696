"""Read many files into one DataFrame of strings, resolving columns by each file's header."""

import io
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.errors import MissingColumnsError, UnreadableFileError
from cartload.sources.files import (
    BYTES_PER_TASK,
    Batch,
    Manifest,
    Zone,
    iter_column_batches,
    map_files,
)

SOURCE_FILE = "source_file"
SHEET_ROW = "sheet_row"
SCAN_ERROR = "_problem"

# Use a large buffer because every read from an object store is a separate request.
_READ_BYTES = 1 << 20

Record = tuple[int | None, list[str | None]]


class FileFormat(ABC):
    """Defines how files of one format are split across tasks and parsed."""

    task_bytes = BYTES_PER_TASK

    def pieces(self, manifest: Manifest) -> DataFrame:
        """Return one row per input split: ``path``, then any extra arguments for ``records``."""
        return manifest.files.select("path")

    @abstractmethod
    def records(self, stream: BinaryIO, *split: int) -> Iterator[Record]:
        """Yield the header, then the data records, each as (sheet row number or None, cells).

        Yields nothing for a skipped file, and raises ``UnreadableFileError`` for a corrupt one.
        """

    def batches(
        self, stream: BinaryIO, columns: Sequence[str], *split: int
    ) -> Iterable[Batch]:
        """Return batches of row numbers and ``columns``. Empty and missing cells are null."""
        records = self.records(stream, *split)
        _, header = next(records, (None, columns))
        indices = get_column_indices(columns, header)
        padding = [None] * len(header)
        padded = ((row_number, cells + padding) for row_number, cells in records)
        return iter_column_batches(
            (n, *[cells[index] or None for index in indices]) for n, cells in padded
        )


def get_column_indices(
    columns: Sequence[str], header: Sequence[str | None]
) -> list[int]:
    """Return the index of each column's first occurrence in the header."""
    missing = [name for name in columns if name not in header]
    if missing:
        raise MissingColumnsError(f"the header lacks {', '.join(missing)}")
    return [header.index(name) for name in columns]


def scan_files(
    manifest: Manifest, file_format: FileFormat, columns: Sequence[str]
) -> DataFrame:
    """Read every record's ``columns`` as strings, along with ``source_file`` and ``sheet_row``.

    An unreadable file does not fail the scan. It produces a row with the error in ``_problem``,
    so that a load can report all unreadable files at once.
    """

    def read_split(zone: Zone, path: str, *split: int) -> Iterator[Batch]:
        try:
            with io.BufferedReader(zone.open_input_file(path), _READ_BYTES) as stream:
                for row_numbers, *arrays in file_format.batches(
                    stream, columns, *split
                ):
                    yield pa.repeat(path, len(row_numbers)), pa.nulls(
                        len(row_numbers)
                    ), row_numbers, *arrays
        except (UnreadableFileError, MissingColumnsError) as error:
            yield [path], [str(error)], [None], *[[None]] * len(columns)

    def read_partition(zone: Zone, splits: Iterator[tuple]) -> Iterator[Batch]:
        return (batch for split in splits for batch in read_split(zone, *split))

    columns_ddl = ", ".join(f"`{name}` string" for name in columns)
    schema = (
        f"{SOURCE_FILE} string, {SCAN_ERROR} string, {SHEET_ROW} int, {columns_ddl}"
    )
    splits_df = manifest.spread(file_format.pieces(manifest), file_format.task_bytes)
    return map_files(splits_df, read_partition, schema, manifest.zone)


def fail_on_scan_errors(df: DataFrame) -> DataFrame:
    """Return the rows from ``scan_files``, failing the job when it reaches an unreadable file."""
    message = F.concat_ws(": ", F.lit("broken file"), SOURCE_FILE, SCAN_ERROR)
    return df.filter(F.assert_true(F.isnull(SCAN_ERROR), message).isNull()).drop(
        SCAN_ERROR
    )
