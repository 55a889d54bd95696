"""Benchmark decontamination that also detects questions with altered numbers, names or units.

Documents and benchmark items are converted to templates, whose windows are hash-joined. Matching
windows at the same relative offset form an alignment, which counts only if its slots are
consistent: a value repeated in the item must be repeated in the document, and vice versa. Windows
are also joined on their literal words, to find copies where lost capitalisation hides the names.

A size-bounded Bloom filter removes nearly all uncontaminated windows before the join. A benchmark
that exceeds its capacity only raises the filter's false positive rate.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.corpus import drop_ids, select_id_and_text, deduplicate_by_id
from cartload.llm.templates import Templates
from cartload.llm.words import slice_batches, window_hashes
from cartload.operators.joins import lookup_join
from cartload.storage.scratch import materialize, materialize_with_metrics, workspace

_WINDOW_SCHEMA = (
    "doc_id long, words long, start long, width int, key long, slots array<long>"
)
_FILTER_BITS_PER_WINDOW = 128
_FILTER_BITS = (1 << 23, 1 << 28)

_WindowSelector = Callable[[Templates, int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting benchmark leaks.

    A window spans ``width`` words, or all of a shorter item, and must contain ``min_fixed_words``
    distinct literal words. In an alignment, at least ``min_consistency`` of the slot value pairs
    must map one-to-one. An item has leaked if matching windows cover at least ``enough_words``
    words or a ``min_coverage`` fraction of it.
    """

    width: int = 8
    min_fixed_words: int = 4
    min_consistency: float = 0.8
    enough_words: int = 13
    min_coverage: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row has both ids, ``item_words``, ``matched_words``, ``first_word`` (the position of the
    first match in the document) and the number of ``changed_slots``, which is 0 for a plain copy.

    Documents are deduplicated with ``deduplicate_by_id``. Null and empty texts never match, nor do
    items with fewer than ``min_fixed_words`` distinct words. Duplicate items count once, and items
    without an id are reported with a null ``item_id``. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch:
        distinct_items = benchmark.select("item_id", "text").distinct()
        items = materialize(
            distinct_items.withColumn("doc_id", F.monotonically_increasing_id()),
            scratch,
        )
        item_windows, metrics = materialize_with_metrics(
            _extract_item_windows(select_id_and_text(items), config),
            scratch,
            windows=F.count("*"),
            widths=F.bit_or(F.expr("shiftleft(1L, width)")),
        )
        widths = [width for width in range(64) if (metrics["widths"] or 0) >> width & 1]
        bloom_filter = _build_bloom_filter(item_windows, metrics["windows"])
        doc_windows = materialize(
            _extract_windows(
                select_id_and_text(deduplicate_by_id(docs)), widths, bloom_filter
            ),
            scratch,
        )

        item_windows = item_windows.drop("width").toDF(
            "item", "item_words", "item_start", "key", "item_slots"
        )
        leaks = _aggregate_leaks(lookup_join(doc_windows, item_windows, "key"), config)
        item_ids = items.select(F.col("doc_id").alias("item"), "item_id")
        detail_cols = ("item_words", "matched_words", "first_word", "changed_slots")
        return materialize(
            lookup_join(leaks, item_ids, "item").select(
                "doc_id", "item_id", *detail_cols
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no leaks, deduplicated by id and with all columns preserved."""
    return drop_ids(deduplicate_by_id(docs), find_leaks(docs, benchmark, config))


def _extract_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def select_informative(
        templates: Templates, width: int, tokens: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        item_widths = np.minimum(templates.words.counts, config.width)[
            templates.words.owners()
        ]
        starts = np.flatnonzero(item_widths[: max(0, len(tokens) - width + 1)] == width)
        return starts[
            templates.fixed_words(starts, width, tokens) >= config.min_fixed_words
        ]

    return _extract_windows(
        items, range(config.min_fixed_words, config.width + 1), select_informative
    )


def _extract_windows(
    docs: DataFrame, widths: Sequence[int], selector: _WindowSelector
) -> DataFrame:
    """Extract the literal (no slots) and template (with slots) windows chosen by ``selector``."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            templates = Templates(batch["text"])
            for width in widths:
                literal_keys, template_keys = (
                    window_hashes(tokens, width)
                    for tokens in (templates.values, templates.shapes)
                )
                literal_starts = selector(
                    templates, width, templates.values, literal_keys
                )
                yield build_batch(
                    batch,
                    templates,
                    literal_starts,
                    literal_keys,
                    width,
                    with_slots=False,
                )
                template_starts = selector(
                    templates, width, templates.shapes, template_keys
                )
                template_starts = template_starts[
                    template_keys[template_starts] != literal_keys[template_starts]
                ]
                yield build_batch(
                    batch,
                    templates,
                    template_starts,
                    template_keys,
                    width,
                    with_slots=True,
                )

    def build_batch(
        batch, templates, starts, keys, width, with_slots
    ) -> pa.RecordBatch:
        offsets = templates.words.bounds
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + width <= offsets[doc_indices + 1]
        starts = starts[in_bounds]
        doc_indices = doc_indices[in_bounds]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "words": templates.words.counts[doc_indices],
                "start": starts - offsets[doc_indices],
                "width": np.full(len(starts), width, np.int32),
                "key": keys[starts].view(np.int64),
                "slots": templates.slot_values(starts, width if with_slots else 0),
            }
        )

    return docs.mapInArrow(extract, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame, count: int) -> _WindowSelector:
    """Build a Bloom filter of the window keys, capped at 32 MB. Each half of a key sets one bit."""
    num_bits = int(
        np.clip(1 << (count * _FILTER_BITS_PER_WINDOW).bit_length(), *_FILTER_BITS)
    )
    bit_indices = F.array(
        *(F.shiftright("key", shift).bitwiseAND(num_bits - 1) for shift in (0, 32))
    )
    cell_masks = (
        windows.select(F.explode(bit_indices).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def is_set(hashes: np.ndarray) -> np.ndarray:
        bit = hashes & (num_bits - 1)
        return (broadcast_bitset.value[bit >> 6] >> (bit & 63)) & 1 == 1

    def select_candidates(
        templates: Templates, width: int, _: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        keys = keys.view(np.int64)
        starts = np.flatnonzero(is_set(keys))
        return starts[is_set(keys[starts] >> 32)]

    return select_candidates


def _aggregate_leaks(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate window matches into one row per document and leaked item.

    Each collected array holds only the positions or slots of one item in one document.
    """

    def collect_distinct(arrays: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    pairs = F.col("pairs")
    distinct_counts = (
        F.size(F.array_distinct(pairs[side])) for side in ("item_slots", "slots")
    )
    num_changed = F.size(
        F.filter(pairs, lambda pair: pair["item_slots"] != pair["slots"])
    )
    covered_positions = F.sequence(
        "item_start", F.col("item_start") + F.col("width") - 1
    )
    min_words = F.least(
        F.lit(config.enough_words), F.col("item_words") * config.min_coverage
    )
    group_keys = ("doc_id", "item", "item_words")
    return (
        matches.groupBy(
            *group_keys, F.col("start") - F.col("item_start"), F.size("slots") == 0
        )
        .agg(
            collect_distinct(F.arrays_zip("item_slots", "slots")).alias("pairs"),
            collect_distinct(covered_positions).alias("covered"),
            F.min("start").alias("start"),
        )
        .filter(F.least(*distinct_counts) >= F.size(pairs) * config.min_consistency)
        .groupBy(*group_keys)
        .agg(
            F.size(collect_distinct("covered")).cast("long").alias("matched_words"),
            F.min("start").alias("first_word"),
            F.max(num_changed).cast("long").alias("changed_slots"),
        )
        .filter(F.col("matched_words") >= min_words)
    )
