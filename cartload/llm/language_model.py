"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are split on whitespace, A-Z is lowercased, and an end-of-text token is appended. Hidden
states emit symbols: a symbol is either one of the most frequent words or a suffix bucket, which
distributes its probability over the other words in that bucket by count. Every word in the corpus
therefore has its own probability, while the matrices that Baum-Welch re-estimates stay fixed-size.

The vocabulary remains a distributed table. Only words above a fixed share of all tokens are
broadcast, which bounds the broadcast size. Rare words are looked up with a join, so no word seen in
training can be a hot join key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.hmm import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    baum_welch_step,
    log10_likelihood,
)
from cartload.llm.totals import share
from cartload.llm.words import Words, to_binary_array, to_list_array, slice_batches
from cartload.storage.scratch import materialize, materialize_with_metrics, workspace

SMOOTHING = 0.5
_END_TOKEN = ""
_SUFFIX_CHARS = 3
_SLICE_BYTES = 4 << 20
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_common long, log_counts double, "
    "log_spelling double, symbols binary, rare array<string>"
)


@dataclass(frozen=True)
class ModelSize:
    """Model hyperparameters.

    ``own_words`` caps the number of words with a dedicated symbol, ``endings`` is the number of
    suffix buckets, and ``common_words`` bounds the size of the broadcast vocabulary.
    """

    states: int = 16
    iterations: int = 6
    own_words: int = 4096
    endings: int = 1024
    segment_tokens: int = 256
    common_words: int = 1 << 20

    def __post_init__(self):
        if self.own_words + self.endings > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError("own_words and endings must fit into 16 bits together")


def score_texts(
    docs: DataFrame, held_out: Column, size: ModelSize = ModelSize()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probability under a smoothed unigram baseline (``base_score``) and
    under the model (``score``), and the model's ``perplexity``.

    Every input row is used and produces one output row, including duplicates and rows with a null
    ID. Null text is treated as empty, a null ``held_out`` as true, and other columns are ignored.
    Without training data, the symbol distribution is uniform.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col("text").cast("string").alias("text"),
    )
    with workspace(docs.sparkSession) as scratch:
        vocabulary, metrics = materialize_with_metrics(
            _count_words(texts.filter(~F.col("held_out")), size),
            scratch,
            tokens=F.coalesce(F.sum("count"), F.lit(0)),
            words=F.count("*"),
        )
        lexicon = _Lexicon(vocabulary, metrics["tokens"], size)
        broadcast = share(docs.sparkSession, lexicon)
        encoded = texts.mapInArrow(
            lambda batches: broadcast.value.encode(batches), _ENCODED_SCHEMA
        )
        encoded = materialize(
            encoded.withColumn("row", F.monotonically_increasing_id()), scratch
        )
        broadcast.unpersist()

        model = HiddenMarkovModel.first_guess(lexicon.frequencies, size.states)
        for _ in range(size.iterations):
            model = baum_welch_step(
                encoded.filter(~F.col("held_out")), model, size.segment_tokens
            )

        likelihood = log10_likelihood(F.col("symbols"), model)
        scored = encoded.withColumn("log_symbols", likelihood).drop("symbols", "rare")
        rare_log_counts = F.coalesce("rare_log_counts", F.lit(0.0))
        log_total = log10(_smoothed_total(metrics["tokens"], metrics["words"]))
        base_score = (
            F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_total
        )
        score = F.col("log_symbols") + F.col("log_spelling") + rare_log_counts
        result = scored.join(
            _score_rare_words(encoded, vocabulary), "row", "left"
        ).select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(metrics["tokens"]).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
        return materialize(result)


def _smoothed_total(tokens, vocab_size):
    """Return the sum of the smoothed counts, reserving one entry for out-of-vocabulary words."""
    return tokens + SMOOTHING * (vocab_size + 1)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the per-text token offsets."""
    words = Words(texts)
    distinct, indices = words.distinct()
    distinct = pa.concat_arrays([pa.array([_END_TOKEN]), distinct.cast(pa.string())])
    offsets = words.bounds + np.arange(len(words.bounds))
    return distinct, np.insert(indices + 1, words.bounds[1:], 0), offsets


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    keys = pc.binary_join_element_wise("-", suffixes.dictionary, "")
    return (Words(keys).hashes() % np.uint64(n_buckets)).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_words(texts: DataFrame, size: ModelSize) -> DataFrame:
    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words, indices, _ = _tokenize(batch["text"])
            buckets = _hash_suffixes(words, size.endings)
            yield pa.record_batch(
                {"word": words, "ending": buckets, "count": np.bincount(indices)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "word string, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


class _Lexicon:
    """The bounded-size part of the vocabulary: common words and totals per suffix bucket."""

    def __init__(self, vocabulary: DataFrame, tokens: int, size: ModelSize):
        common = vocabulary.filter(
            F.col("count") > tokens / size.common_words
        ).toArrow()
        common = common.sort_by([("count", "descending"), ("word", "ascending")])
        self.words = common["word"].combine_chunks()
        self.counts = common["count"].to_numpy()
        self.endings = size.endings
        # Words seen once stay in their suffix bucket so it can estimate unseen-word probability.
        self.own_words = min(size.own_words, np.count_nonzero(self.counts > 1))

        totals = np.zeros((2, size.endings))
        bucket_stats = vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*"))
        for bucket, *counts in bucket_stats.collect():
            totals[:, bucket] = counts
        top_word_buckets = common["ending"].to_numpy()[: self.own_words]
        totals[0] -= np.bincount(
            top_word_buckets, self.counts[: self.own_words], size.endings
        )
        totals[1] -= np.bincount(top_word_buckets, minlength=size.endings)
        self.log_ending_totals = np.log10(_smoothed_total(*totals))
        self.frequencies = np.concatenate([totals[0], self.counts[: self.own_words]])

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode texts as symbols and sum the score terms that do not need rare-word counts."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            words, indices, offsets = _tokenize(batch["text"])
            buckets = _hash_suffixes(words, self.endings)
            rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
            is_top_word = rank < self.own_words
            is_rare = rank == len(self.words)
            symbols = np.where(is_top_word, self.endings + rank, buckets).astype(
                SYMBOL_DTYPE
            )
            log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[rank]
            log_spelling = np.where(
                is_top_word, 0, log_counts - self.log_ending_totals[buckets]
            )
            rare_positions = np.flatnonzero(is_rare[indices])
            rare_offsets = np.searchsorted(rare_positions, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(offsets),
                    "n_common": np.diff(offsets - rare_offsets),
                    "log_counts": np.add.reduceat(log_counts[indices], offsets[:-1]),
                    "log_spelling": np.add.reduceat(
                        log_spelling[indices], offsets[:-1]
                    ),
                    "symbols": to_binary_array(offsets, symbols[indices]),
                    "rare": to_list_array(
                        rare_offsets, words.take(indices[rare_positions])
                    ),
                }
            )


def _score_rare_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count each row's in-vocabulary rare words and sum the log counts of all its rare words."""
    occurrences = encoded.select("row", F.explode("rare").alias("word"))
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    return (
        occurrences.join(vocabulary.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(log_count).alias("rare_log_counts"),
        )
    )
