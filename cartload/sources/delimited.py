"""CSV reader for uploaded files.

Spark's CSV source maps columns by position for all files in a scan, cannot split files in multiline
mode, and silently repairs invalid bytes and unclosed quotes. Store exports differ in column order
and must be rejected when corrupt, so tasks parse them with Arrow instead.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.errors import UnreadableFileError
from cartload.sources.files import (
    BYTES_PER_TASK,
    ROWS_PER_BATCH,
    Batch,
    Manifest,
    Zone,
    for_each_file,
)
from cartload.sources.scan import FileFormat, Record, get_column_indices

_BOM = codecs.BOM_UTF8
# Only a leading quote opens a quoted field. Elsewhere in an unquoted field, a quote is a literal.
_QUOTED_CELL = rb'(?<=[,\n])"(?:[^"]++|"")*+"'
_STRAY_QUOTE = rb'(?<![,\n])"'
# Matches text where every closing quote ends its field and every unquoted CR is followed by LF.
_WELL_FORMED = re.compile(
    rb'(?:[^"\r]++|\r\n|%b(?![^,\r\n])|%b)*+' % (_QUOTED_CELL, _STRAY_QUOTE)
)
# These patterns stop early only at the opening quote of an unclosed field.
_RECORD = re.compile(rb'(?:[^"\n]++|%b|%b)*+' % (_QUOTED_CELL, _STRAY_QUOTE))
_RECORDS = re.compile(rb'(?:[^"]++|%b|%b)*+' % (_QUOTED_CELL, _STRAY_QUOTE))


@dataclass(frozen=True)
class Csv(FileFormat):
    """Comma-delimited UTF-8 with a header. Quotes inside quoted fields are escaped by doubling."""

    piece_bytes: int = BYTES_PER_TASK

    def pieces(self, manifest: Manifest) -> DataFrame:
        """Return the input splits: small files whole, large files split at record boundaries."""
        is_large = F.col("size_bytes") > self.piece_bytes
        small_file_splits = manifest.files.filter(~is_large).select(
            "path",
            F.lit(0).cast("long").alias("start"),
            F.col("size_bytes").alias("end"),
        )
        if manifest.largest_bytes <= self.piece_bytes:
            return small_file_splits
        return small_file_splits.union(
            self._cut(manifest, manifest.files.filter(is_large))
        )

    def records(
        self, stream: BinaryIO, start: int = 0, end: int = sys.maxsize
    ) -> Iterator[Record]:
        """Yield the file's header, then the records from byte ``start`` up to ``end``."""
        csv.field_size_limit(sys.maxsize)
        has_bom = stream.read(len(_BOM)) == _BOM
        records = _read_records_in_range(stream, len(_BOM) * has_bom, end)
        header = next(records, None)
        if header is None:
            # A split may contain only blank lines that precede the header.
            if stream.read(1):
                return
            raise UnreadableFileError("there is no header")
        yield None, header
        if start > stream.tell():
            records = _read_records_in_range(stream, start, end)
        for fields in records:
            if len(fields) > len(header):
                raise UnreadableFileError("a record has more cells than the header")
            yield None, fields

    def batches(
        self, stream: BinaryIO, columns: Sequence[str], start: int, end: int
    ) -> Iterable[Batch]:
        """Parse a well-formed split in one vectorised call, falling back to row-by-row parsing."""
        _, header = next(self.records(stream, start, end), (None, columns))
        indices = get_column_indices(columns, header)
        size = end - stream.seek(max(start, stream.tell()))
        if 0 < size <= 2 * self.piece_bytes:
            body = b"\n" + stream.read(size)
            if _WELL_FORMED.fullmatch(body):
                with suppress(pa.ArrowInvalid):
                    batches = (
                        _parse_string_table(body, len(header))
                        .select(indices)
                        .to_batches(ROWS_PER_BATCH)
                    )
                    return [(pa.nulls(len(batch)), *batch.columns) for batch in batches]
        stream.seek(0)
        return super().batches(stream, columns, start, end)

    def _cut(self, manifest: Manifest, files: DataFrame) -> DataFrame:
        """Split large files at the first record boundary of each block, in one parallel pass.

        A line either starts a record or continues a quoted field. The lines starting in each block
        are parsed speculatively under both assumptions, giving an end state for each. Chaining
        these states from the start of the file determines which assumption is correct.
        """
        split_bytes = self.piece_bytes

        def scan_block(
            zone: Zone, path: str, size: int, offset: int
        ) -> Iterator[tuple]:
            with io.BufferedReader(zone.open_input_file(path)) as stream:
                yield path, size, offset, *_find_candidate_boundaries(
                    *_read_complete_lines(stream, offset, split_bytes)
                )

        offset = F.explode(
            F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
        )
        candidate_type = "struct<first_record long, ends_inside int>"
        blocks = for_each_file(
            manifest.spread(files.select("path", "size_bytes", offset)),
            scan_block,
            f"path string, size long, offset long, outside {candidate_type}, inside {candidate_type}",
            manifest.zone,
        )
        # Each block either resets the quote state to a fixed value, preserves it, or flips it.
        file_window = Window.partitionBy("path").orderBy("offset")
        end_if_outside = F.col("outside.ends_inside")
        end_if_inside = F.col("inside.ends_inside")
        last_reset = F.last(
            F.when(end_if_outside == end_if_inside, end_if_outside + F.col("swaps")),
            True,
        )
        ends_inside = (
            F.coalesce(last_reset.over(file_window), F.lit(0)) + F.col("swaps")
        ) % 2
        starts_inside = F.lag("ends_inside").over(file_window) == 1
        selected_candidate = F.when(starts_inside, F.col("inside")).otherwise(
            F.col("outside")
        )
        start = F.when(F.col("offset") == 0, 0).otherwise(
            selected_candidate["first_record"]
        )
        return (
            blocks.withColumn(
                "swaps", F.count_if(end_if_outside > end_if_inside).over(file_window)
            )
            .withColumn("ends_inside", ends_inside)
            .withColumn("start", start)
            .dropna(subset="start")
            .select(
                "path", "start", F.coalesce(F.lead("start").over(file_window), "size")
            )
        )


def _parse_string_table(body: bytes, num_columns: int) -> pa.Table:
    """Parse CSV as string columns. Raises ``ArrowInvalid`` on bad UTF-8 or a wrong field count."""
    types = {str(index): pa.string() for index in range(num_columns)}
    return arrow_csv.read_csv(
        pa.BufferReader(body),
        # Use one block: Arrow drops the LF of a CRLF spanning two blocks, even in a quoted field.
        arrow_csv.ReadOptions(
            column_names=list(types), block_size=len(body), use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=types, null_values=[""], strings_can_be_null=True
        ),
    )


def _read_records_in_range(
    stream: BinaryIO, start: int, end: int
) -> Iterator[list[str]]:
    def iter_lines() -> Iterator[str]:
        position = stream.seek(start)
        while position < end and (line := stream.readline()):
            position += len(line)
            yield line.decode()

    try:
        yield from filter(None, csv.reader(iter_lines(), strict=True))
    except (UnicodeDecodeError, csv.Error) as error:
        raise UnreadableFileError(f"not readable as CSV: {error}") from error


def _read_complete_lines(stream: BinaryIO, offset: int, size: int) -> tuple[int, bytes]:
    """Read the full lines starting within ``size`` bytes of ``offset``. Returns (start, lines)."""
    if offset:
        stream.seek(offset - 1)
        stream.readline(size + 1)
    start = stream.tell()
    lines = stream.read(offset + size - start)
    if lines and not lines.endswith(b"\n"):
        lines += stream.readline()
    return start, lines if offset else lines.removeprefix(_BOM)


def _find_candidate_boundaries(
    start: int, lines: bytes
) -> tuple[tuple[int | None, int], ...]:
    """Return two (first record offset, ends inside a quoted field) candidates.

    The first assumes ``lines`` starts at a record boundary, the second inside a quoted field.
    """
    outside, inside = b"\n" + lines, b'\n"' + lines
    ends_inside = [int(not _RECORDS.fullmatch(text)) for text in (outside, inside)]
    record_end = _RECORD.match(inside, 1).end()
    has_next = inside.startswith(b"\n", record_end) and record_end + 1 < len(inside)
    record_starts = start if lines else None, (
        start + record_end - 1 if has_next else None
    )
    return tuple(zip(record_starts, ends_inside))
