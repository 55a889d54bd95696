"""Distributed suffix array construction and repeat detection over many sequences of ids.

A sequence has one row per element: its position (``doc_id`` and ``at``, consecutive within the
sequence), the length of the suffix starting there (``left``) and its id (``rank``). Positions are
ordered by ``doc_id``, then ``at``.

Rows are always pre-aggregated before being grouped by content, and all global ordering comes from
range partitioning. Results are joined back with plain joins, which Spark can split on skewed keys.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.ranking import (
    POSITION_COL,
    PREVIOUS_COL,
    with_position_and_previous,
)
from cartload.storage.location import Location
from cartload.storage.scratch import materialize, materialize_with_metrics

# Each pass quadruples the sorted prefix length, which takes half as many shuffles as doubling.
_GROWTH_FACTOR = 4
_END_SENTINEL = -1
_UNLIMITED = (1 << 31) - 1
_MAX_CHUNKS = 20_000
_ROWS_PER_BATCH = 10_000
_REPEAT_COLUMNS = ("doc_id", "at", "length", "source_id")


def with_sparse_rank(df: DataFrame, key: str) -> DataFrame:
    """Add a ``rank`` that follows the order of ``key``, which must be unique. Ranks have gaps."""
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    return sorted_df.withColumn("rank", F.monotonically_increasing_id())


def find_longest_previous_repeats(
    elements: DataFrame, scratch: Location, steps_per_task: int = 100_000
) -> DataFrame:
    """Return the ``length`` of the longest run at each position that also starts at an earlier one.

    ``source_id`` is the document of an earlier occurrence. Positions without one are omitted.
    """
    suffixes, levels, num_suffixes = sort_suffixes(elements, scratch)
    first_occurrences = suffixes.groupBy("rank").agg(
        F.min(F.struct("doc_id", "at", "left")).alias("first")
    )
    sorted_suffixes = with_position_and_previous(
        first_occurrences.select("rank", "first.*"),
        [],
        ["rank", "doc_id", "at", "left"],
    )
    suffix_array = materialize(_with_common_prefixes(sorted_suffixes, levels), scratch)

    originals = suffix_array.select(
        "rank", F.col("doc_id").alias("source_id"), F.col("at").alias("first")
    )
    duplicates = suffixes.join(originals, "rank").filter(
        "doc_id != source_id OR at != first"
    )
    chunk_size = max(steps_per_task, 2 * num_suffixes // _MAX_CHUNKS)
    prefix_matches = _find_deepest_previous_intervals(
        suffix_array, num_suffixes, chunk_size
    )
    return prefix_matches.union(duplicates.select("doc_id", "at", "left", "source_id"))


def sort_suffixes(
    elements: DataFrame, scratch: Location
) -> tuple[DataFrame, dict, int]:
    """Assign each suffix a ``rank`` by prefix doubling. Equal suffixes share a rank.

    Also returns each pass's table, keyed by width, and the number of suffixes. A table's ``key``
    holds the ranks of the consecutive blocks of that width at the start of the suffix.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("at")
    ranked, levels, width, max_length = elements, {}, 1, _UNLIMITED
    while width < max_length:
        next_ranks = (
            F.when(F.col("left") > offset, F.lead("rank", offset).over(doc_window))
            for offset in range(width, _GROWTH_FACTOR * width, width)
        )
        key = F.array("rank", *(rank.otherwise(_END_SENTINEL) for rank in next_ranks))
        levels[width], metrics = materialize_with_metrics(
            ranked.select("doc_id", "at", "left", key.alias("key")),
            scratch,
            longest=F.max("left"),
            suffixes=F.count("*"),
        )
        ranks = with_sparse_rank(levels[width].select("key").distinct(), "key")
        ranked = levels[width].join(ranks, "key").drop("key")
        width, max_length = width * _GROWTH_FACTOR, metrics["longest"] or 0
    return materialize(ranked, scratch), levels, metrics["suffixes"]


def _with_common_prefixes(
    sorted_suffixes: DataFrame, levels: dict[int, DataFrame]
) -> DataFrame:
    """Add ``lcp``, the longest common prefix length with the previous suffix, widest level first."""
    previous = F.col(PREVIOUS_COL)
    sides = {
        "own": (F.col("doc_id"), F.col("at")),
        "other": (previous["doc_id"], previous["at"]),
    }
    max_lcp = F.least("left", F.coalesce(previous["left"], F.lit(0)))
    pairs = sorted_suffixes.withColumn("lcp", F.lit(0))
    for width, level in sorted(levels.items(), reverse=True):
        # Suffixes no longer than one block are handled by the next narrower level.
        level = level.filter(F.col("left") > (width if width > 1 else 0))
        for side, (doc_id, offset) in sides.items():
            keys = level.select("doc_id", "at", "key").toDF("key_doc", "key_at", side)
            join_condition = (doc_id == F.col("key_doc")) & (
                offset + F.col("lcp") == F.col("key_at")
            )
            pairs = pairs.join(keys, join_condition, "left").drop("key_doc", "key_at")
        block_matches = F.array_append(
            F.zip_with("own", "other", lambda a, b: a == b), False
        )
        num_matching_blocks = F.coalesce(
            F.array_position(block_matches, False) - 1, F.lit(0)
        )
        lcp = F.least(max_lcp, F.col("lcp") + num_matching_blocks * width).cast("int")
        pairs = pairs.withColumn("lcp", lcp).drop(*sides)
    return pairs.drop(PREVIOUS_COL)


class _LcpIntervalStack:
    """A monotonic stack of the open LCP intervals, as (depth, earliest position so far).

    Both increase toward the top: a deeper interval is kept only if it starts later in the corpus.
    """

    def __init__(self, stack: Iterable[tuple] = ()):
        self.stack = list(stack)
        self.least_lcp = _UNLIMITED

    def cross(self, lcp: int) -> None:
        """Advance between two adjacent suffixes, closing all intervals deeper than their ``lcp``."""
        self.least_lcp = min(self.least_lcp, lcp)
        earliest = None
        while self.stack and self.stack[-1][0] >= lcp:
            earliest = self.stack.pop()[1]
        if earliest and lcp:
            self.stack.append((lcp, earliest))

    def enter(self, length: int, position: tuple[int, int]) -> tuple | None:
        """Push a suffix and return the deepest interval that contains an earlier one, if any."""
        while self.stack and self.stack[-1][1] >= position:
            self.stack.pop()
        deepest = self.stack[-1] if self.stack else None
        self.stack.append((length, position))
        return deepest

    def walk(self, steps: Iterable[tuple]) -> Iterator[tuple[int, int, int, int]]:
        for _, _, lcp_before, lcp_after, doc_id, offset, length in steps:
            self.cross(lcp_before)
            if interval := self.enter(length, (doc_id, offset)):
                yield doc_id, offset, interval[0], interval[1][0]
            self.cross(lcp_after)


def _find_deepest_previous_intervals(
    suffix_array: DataFrame, num_suffixes: int, chunk_size: int
) -> DataFrame:
    """Find earlier repeats by scanning the suffix array forward and backward in parallel chunks.

    Each chunk is scanned twice. The first pass collects the intervals it leaves open, at most one
    per depth. The driver combines these into each chunk's initial stack for the second pass. The
    number of chunks is bounded.
    """
    forward = F.struct(F.col(POSITION_COL), F.col("lcp"), F.lit(_UNLIMITED))
    backward = F.struct(
        2 * num_suffixes + 1 - F.col(POSITION_COL), F.lit(_UNLIMITED), F.col("lcp")
    )
    directions = (
        step.cast("struct<step long, before int, after int>")
        for step in (forward, backward)
    )
    steps = suffix_array.select(F.inline(F.array(*directions)), "doc_id", "at", "left")
    steps = steps.select(F.floor(F.col("step") / chunk_size).alias("stretch"), "*")
    steps = steps.repartition("stretch").sortWithinPartitions("step")

    def summarize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, rows in _group_by_chunk(batches):
            intervals = _LcpIntervalStack()
            for _ in intervals.walk(rows):
                pass
            stack = [[depth, *position] for depth, position in intervals.stack]
            stacks = pa.array([stack], pa.list_(pa.list_(pa.int64())))
            yield pa.record_batch(
                {"stretch": [chunk_id], "lcp": [intervals.least_lcp], "stack": stacks}
            )

    initial_stacks = {}
    open_intervals = _LcpIntervalStack()
    summaries = steps.mapInArrow(
        summarize_chunks, "stretch long, lcp long, stack array<array<long>>"
    )
    for chunk_id, min_lcp, stack in sorted(summaries.collect()):
        initial_stacks[chunk_id] = tuple(open_intervals.stack)
        open_intervals.cross(min_lcp)
        for depth, *position in stack:
            open_intervals.enter(depth, tuple(position))

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, rows in _group_by_chunk(batches):
            for repeat_rows in batched(
                _LcpIntervalStack(initial_stacks[chunk_id]).walk(rows), _ROWS_PER_BATCH
            ):
                yield pa.record_batch(dict(zip(_REPEAT_COLUMNS, zip(*repeat_rows))))

    repeats = steps.mapInArrow(
        find_repeats, ", ".join(f"{name} long" for name in _REPEAT_COLUMNS)
    )
    longest_repeat = F.min(F.struct(-F.col("length"), "source_id"))
    return repeats.groupBy("doc_id", "at").agg(
        F.max("length").alias("length"), longest_repeat["source_id"].alias("source_id")
    )


def _group_by_chunk(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return groupby(rows, itemgetter(0))
