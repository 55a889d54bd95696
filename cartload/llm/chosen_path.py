"""Candidate generation for set similarity joins using chosen-path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
partitions its documents by one MinHash token, selected by the path to that node. Two documents
collide with probability equal to their similarity, and enough independent trees are built to reach
the target recall. A small node becomes a leaf, whose members are compared pairwise. A node that is
still large at the maximum depth is an oversized leaf, whose members are mostly similar.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.shingles import shingle_sets
from cartload.llm.words import to_list_array, concat_ranges, slice_batches
from cartload.storage.location import Location
from cartload.storage.scratch import materialize_with_metrics

SKETCH_TOKENS = 128
_NUM_SALTS = 64
_SHINGLE_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard similarity on shingles of ``shingle_words`` words.

    Texts match at or above ``threshold``. A pair exactly at the threshold is found with probability
    at least ``recall``, and more similar pairs with higher probability. Trees have at most
    ``depth`` levels, and nodes with ``leaf_size`` or fewer members are not split. Full sets are
    compared in blocks of about ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    depth: int = 6
    leaf_size: int = 32
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.depth >= 2):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and depth at least 2"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens. Uses up to 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    @property
    def trees(self) -> int:
        """Number of trees needed to meet ``recall`` at full depth, given they share one sketch."""
        match_rates = np.linspace(0, 1, SKETCH_TOKENS + 1)
        miss_probs = 1 - self.threshold * match_rates ** (self.depth - 1)
        agreement_pmf = self._agreement_odds()
        max_miss_rate = (1 - self.recall) * 0.9
        return next(
            n for n in count(1) if agreement_pmf @ miss_probs**n <= max_miss_rate
        )

    def _agreement_odds(self) -> np.ndarray:
        p, n = self.threshold, SKETCH_TOKENS
        return np.array(
            [comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and MinHash tokens.

    ``roots`` holds one full-width token per tree root. ``sketch`` holds one byte per other token.
    """
    rng = np.random.default_rng(config.seed)
    num_trees = config.trees
    root_multipliers = rng.integers(
        1 << 64, size=(num_trees, 1), dtype=np.uint64
    ) | np.uint64(1)
    sketch_multipliers = rng.integers(
        1 << 32, size=(SKETCH_TOKENS, 1), dtype=np.uint32
    ) | np.uint32(1)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_shingles = list(shingle_sets(batch["text"], config.shingle_words))
            roots = np.concatenate(
                [_compute_minhashes(s, root_multipliers) for s in doc_shingles]
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(s.tobytes()) for s in doc_shingles
                    ],
                    "roots": to_list_array(
                        np.arange(len(doc_shingles) + 1) * num_trees, roots
                    ),
                    "sketch": [
                        _compute_minhashes(s, sketch_multipliers)
                        .astype(np.uint8)
                        .tobytes()
                        for s in doc_shingles
                    ],
                }
            )

    schema = (
        "doc_id long, n_shingles long, digest binary, roots array<long>, sketch binary"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation (multiplication by an odd number)."""
    values = shingles.astype(multipliers.dtype, copy=False)
    minhashes = ~np.zeros(len(multipliers), multipliers.dtype)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        minhashes = np.minimum(
            minhashes,
            (multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
        )
    return minhashes


def assign_leaf_nodes(
    sketches: DataFrame, config: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Return each document's leaf in each tree as ``doc_id``, ``node`` and ``size``.

    Singleton leaves are dropped. All trees are built one level at a time, and only members of large
    nodes advance to the next level. Node members are only counted, never collected.
    """
    roots = sketches.select("doc_id", F.posexplode("roots").alias("tree", "token"))
    members = roots.select("doc_id", F.xxhash64("tree", "token").alias("node"))
    split_token = F.substr("sketch", F.pmod("node", F.lit(SKETCH_TOKENS)) + 1, F.lit(1))
    leaves_by_level = []
    for level in range(1, config.depth + 1):
        should_split = (F.col("size") > config.leaf_size) & F.lit(level < config.depth)
        members, metrics = materialize_with_metrics(
            _drop_singleton_nodes(members), scratch, branching=F.count_if(should_split)
        )
        leaves_by_level.append(
            members.filter(~should_split).select("doc_id", "node", "size")
        )
        if not metrics["branching"]:
            break
        members = members.filter(should_split)
        if level == 1:
            members = _with_sketches(members, sketches)
        members = members.select(
            "doc_id", F.xxhash64("node", split_token).alias("node"), "sketch"
        )
    return reduce(DataFrame.union, leaves_by_level)


def _with_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the ``sketch`` column, joining once per document rather than once per tree."""
    nodes_by_doc = members.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
    joined = nodes_by_doc.join(sketches, "doc_id")
    return joined.select("doc_id", F.explode("nodes").alias("node"), "sketch")


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add the node's ``size`` to each remaining row.

    The join is salted. A node's size is replicated only for the salts its members use.
    """
    salted = members.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)))
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    node_sizes = (
        salted.groupBy("node")
        .agg(
            F.count("*").alias("size"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
        )
        .filter("size > 1")
        .select("node", "size", F.explode(used_salts).alias("salt"))
    )
    return salted.join(node_sizes, ["node", "salt"]).drop("salt")


def find_candidate_pairs(
    leaves: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a < b`` within each small leaf that have enough matching sketch tokens."""
    min_agreement = config.min_agreement

    def compare_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            ids, tokens = batch["members"].flatten().flatten()
            tokens = np.frombuffer(b"".join(tokens.to_pylist()), np.uint8).reshape(
                -1, SKETCH_TOKENS
            )
            indices = np.arange(len(ids))
            pair_counts = np.repeat(np.cumsum(sizes), sizes) - indices - 1
            left, right = np.repeat(indices, pair_counts), concat_ranges(
                indices + 1, pair_counts
            )
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                a, b = (
                    side[start : start + _PAIR_BATCH_SIZE] for side in (left, right)
                )
                is_candidate = (
                    np.count_nonzero(tokens[a] == tokens[b], axis=1) >= min_agreement
                )
                yield pa.record_batch(
                    {"a": ids.take(a[is_candidate]), "b": ids.take(b[is_candidate])}
                )

    # Most trees produce the same leaves, so deduplicate them to compare each only once.
    members = leaves.groupBy("node").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    distinct_leaves = members.groupBy("ids").agg(F.min("node").alias("node"))
    leaf_sketches = (
        distinct_leaves.select("node", F.explode("ids").alias("doc_id"))
        .join(sketches.select("doc_id", "sketch"), "doc_id")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "sketch"))).alias("members")
        )
    )
    return (
        leaf_sketches.select("members")
        .mapInArrow(compare_sketches, "a long, b long")
        .distinct()
    )
