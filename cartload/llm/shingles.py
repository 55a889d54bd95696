"""Word shingling and exact Jaccard similarity between shingle sets."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.words import (
    Words,
    to_list_array,
    sizes_to_offsets,
    slice_batches,
    window_hashes,
)

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    A text with fewer words has one shingle, and one without words has none.
    """
    words = Words(texts)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingles = window_hashes(padded, width)
    starts = sizes_to_offsets(words.counts + width)[:-1]
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    for start, size in zip(starts.tolist(), sizes.tolist()):
        hashes = np.sort(shingles[start : start + size])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id`` and full set of ``shingles``."""

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            offsets = sizes_to_offsets([len(hashes) for hashes in sets])
            shingles = to_list_array(offsets, np.concatenate(sets).view(np.int64))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return docs.mapInArrow(shingle_partition, "doc_id long, shingles array<long>")


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def are_similar(left: Column | str, right: Column | str, threshold: Fraction) -> Column:
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    return _meets_jaccard_threshold(
        overlap, F.size(left).cast("long") + F.size(right), threshold
    )


def similarity_matrix(sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs of sets that meet the Jaccard threshold.

    Intersection sizes come from incidence matrix products, so the number of sets must be bounded.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_new = np.concatenate([[True], values[1:] != values[:-1], [True]])
    is_shared = ~(is_new[:-1] & is_new[1:])
    set_indices = set_indices[is_shared]
    value_indices = np.cumsum(is_new[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(np.diff(value_indices // _COLUMN_BATCH_SIZE)) + 1
    for rows, cols in zip(
        np.split(set_indices, splits),
        np.split(value_indices % _COLUMN_BATCH_SIZE, splits),
    ):
        incidence = np.zeros((len(sets), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return _meets_jaccard_threshold(overlaps, sizes[:, None] + sizes, threshold)
