"""Line-level deduplication: keep the first occurrence of each run of lines and remove the rest.

Each line gets an ID from its 128-bit hash. A unique line cannot be part of a duplicate run, so it
only splits a document into sequences of repeated lines. A suffix array over those sequences gives,
for each line, the longest run starting there that occurred earlier in any document.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cartload.llm.corpus import select_id_and_text, deduplicate_by_id
from cartload.llm.suffix_array import with_sparse_rank, find_longest_previous_repeats
from cartload.llm.words import slice_batches
from cartload.storage.scratch import materialize, workspace

_LINE_SCHEMA = pa.schema({"doc_id": pa.int64(), "at": pa.int32(), "hash": pa.binary()})
_RUN_TYPE = pa.struct(
    {"first_line": pa.int64(), "n_lines": pa.int64(), "source_id": pa.int64()}
)
_EDITED_SCHEMA = pa.schema({"text": pa.string(), "deleted": pa.list_(_RUN_TYPE)})


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``deleted`` runs for each document.

    A line is removed if it belongs to a run of any length that also starts earlier, either in a
    document with a smaller ID or in the same document. Comparison ignores leading and trailing
    ASCII whitespace. Blank lines do not break a run and are removed with the run containing them.
    Each run has a zero-based ``first_line``, ``n_lines`` (excluding overlap with the previous run)
    and the ``source_id`` of an earlier occurrence.

    The input is first passed through ``deduplicate_by_id``. Text without duplicate runs, including
    null or empty text, is returned unchanged. Other columns are ignored.
    """
    return _remove_duplicate_runs(docs.select("doc_id", "text")).select(
        "row.doc_id", "text", "deleted"
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all other columns.

    Documents that lose all their words are dropped.
    """
    has_words_left = (F.size("deleted") == 0) | F.col("text").rlike(r"\S")
    columns = (
        name if name == "text" else F.col("row")[name].alias(name)
        for name in docs.columns
    )
    return _remove_duplicate_runs(docs).where(has_words_left).select(*columns)


def _remove_duplicate_runs(docs: DataFrame) -> DataFrame:
    """Return the new ``text``, the ``deleted`` runs and the other columns in a ``row`` struct."""
    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession) as scratch:
        lines = materialize(_lines(select_id_and_text(docs)), scratch)
        repeats = find_longest_previous_repeats(
            _find_repeated_sequences(lines), scratch
        )
        runs = materialize(_find_maximal_runs(repeats))

    def delete_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pairs = zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist()
            )
            columns = zip(*(_strip_runs(text, doc_runs) for text, doc_runs in pairs))
            yield pa.record_batch(list(columns), schema=_EDITED_SCHEMA).add_column(
                0, "row", batch["row"]
            )

    other_columns = F.struct("*").dropFields("text").alias("row")
    rows = docs.select(
        "doc_id", other_columns, F.col("text").cast("string").alias("text")
    )
    schema = StructType([rows.schema["row"], *from_arrow_schema(_EDITED_SCHEMA)])
    return rows.join(runs.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        delete_runs, schema
    )


def _lines(texts: DataFrame) -> DataFrame:
    """Hash the non-blank lines and number them within each document."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pairs = zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            )
            rows = [
                (doc_id, position, xxhash.xxh3_128_digest(line))
                for doc_id, text in pairs
                for position, line in enumerate(
                    filter(None, map(bytes.strip, text.split(b"\n")))
                )
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_LINE_SCHEMA)

    return texts.mapInArrow(hash_lines, from_arrow_schema(_LINE_SCHEMA))


def _find_repeated_sequences(lines: DataFrame) -> DataFrame:
    """Find contiguous sequences of repeated lines using gaps-and-islands grouping."""
    duplicate_hashes = lines.groupBy("hash").count().where("count > 1").select("hash")
    island_id = F.col("at") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("at")
    )
    island_window = Window.partitionBy("doc_id", "shift")
    return (
        lines.join(with_sparse_rank(duplicate_hashes, "hash"), "hash")
        .withColumn("shift", island_id)
        .withColumn("left", F.max("at").over(island_window) - F.col("at") + 1)
        .select("doc_id", "at", "left", "rank")
    )


def _find_maximal_runs(repeats: DataFrame) -> DataFrame:
    """Collect each document's repeats, excluding any that are a suffix of the previous one."""
    end = F.col("at") + F.col("length")
    prev_end = F.lag(end, default=0).over(Window.partitionBy("doc_id").orderBy("at"))
    maximal = repeats.withColumn("is_maximal", end > prev_end).where("is_maximal")
    runs = F.sort_array(F.collect_list(F.array("at", "length", "source_id")))
    return maximal.groupBy("doc_id").agg(runs.alias("runs"))


def _strip_runs(text: bytes | None, runs: list | None) -> tuple[bytes | None, list]:
    if not runs:
        return text, []
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    output_lines, deleted_runs, cursor = [], [], 0
    for position, length, source_id in runs:
        start = max(cursor, nonblank_indices[position])
        end = nonblank_indices[position + length - 1] + 1
        output_lines += lines[cursor:start]
        deleted_runs.append((start, end - start, source_id))
        cursor = end
    return b"\n".join(output_lines + lines[cursor:]), deleted_runs
