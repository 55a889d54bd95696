import random
import zlib
from collections import Counter
from itertools import pairwise, product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.llm import queries
from cartload.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch_step
from cartload.llm.language_model import ModelSize, score_texts
from tests.llm.texts import (
    ascii_words,
    collect_by_id,
    documents,
    generate_prose,
    create_text_df,
)
from tests.support.frames import assert_rows, records, collect_sorted_tuples

MODEL = HiddenMarkovModel.from_counts(np.random.default_rng(1).random((1 + 3 + 4, 3)))
SEQUENCES = [[3, 1, 1, 0, 2], [0, 2, 3], [2, 2, 1], [1]]
SMALL_MODEL_SIZE = ModelSize(states=4, iterations=1, own_words=6, endings=8)


def enumerate_state_paths(sequence):
    """Yield every hidden state path for ``sequence`` with its joint probability."""
    for states in product(range(3), repeat=len(sequence)):
        transition_probs = [
            MODEL.transitions[transition] for transition in pairwise(states)
        ]
        yield states, MODEL.initial[states[0]] * np.prod(
            [*transition_probs, *MODEL.emissions[sequence, states]]
        )


def test_forward_algorithm_matches_sum_over_all_paths():
    shuffled = SEQUENCES[2:] + SEQUENCES[:2]
    actual = MODEL.log10_likelihoods(
        np.concatenate(shuffled), np.array([*map(len, shuffled)])
    )
    assert actual == pytest.approx(
        [
            log10(sum(p for _, p in enumerate_state_paths(sequence)))
            for sequence in shuffled
        ]
    )


def test_distributed_baum_welch_step_matches_brute_force(spark):
    counts = np.zeros((8, 3))
    for sequence in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(sequence))
        for states, p in enumerate_state_paths(sequence):
            rows = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, [*states, *states]), p / likelihood)

    input_sequences = [SEQUENCES[0] + SEQUENCES[1], *SEQUENCES[2:]]
    rows = spark.createDataFrame(
        [(np.array(s, SYMBOL_DTYPE).tobytes(),) for s in input_sequences],
        "symbols binary",
    )
    actual = baum_welch_step(rows, MODEL, 5)
    expected = HiddenMarkovModel.from_counts(counts)
    for param_name in ("initial", "transitions", "emissions"):
        assert getattr(actual, param_name) == pytest.approx(
            getattr(expected, param_name)
        )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_holdout(
    spark, corpus_dir, corpus
):
    tokens = {doc_id: [*ascii_words(text), None] for doc_id, text in corpus.items()}
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in corpus.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()

    actual = collect_by_id(queries.language_model_scores(spark, corpus_dir))
    assert actual.keys() == corpus.keys()
    for doc_id, row in actual.items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        baseline = sum(
            log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row["held_out"] == (doc_id in held_out_ids)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(baseline, rel=1e-10),
        )
        assert -np.inf < row["score"] < 0
    score, baseline = (
        sum(actual[doc_id][name] for doc_id in held_out_ids)
        for name in ("score", "base_score")
    )
    assert score > 0.95 * baseline


def test_hidden_states_capture_word_order(spark):
    rng = random.Random(0)

    def generate_words(language):
        return [f"{language}{rng.randrange(10)}" for _ in range(60)]

    words_a = generate_words("a")
    words_b = generate_words("b")
    texts = [
        words_a + words_b,
        [word for pair in zip(words_a, words_b) for word in pair],
    ]
    texts += [generate_words("ab"[i % 2]) for i in range(60)]
    docs = documents(spark, map(" ".join, texts))
    scores = collect_by_id(score_texts(docs, F.col("doc_id") < 2, ModelSize(states=4)))
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["score"] > scores[1]["score"] + 20


def test_scores_do_not_depend_on_which_words_are_broadcast(spark):
    docs = documents(spark, (generate_prose(300, seed) for seed in range(20)))
    partial_broadcast_config = ModelSize(
        states=4, iterations=1, own_words=6, endings=8, common_words=100
    )
    is_held_out = F.col("doc_id") % 4 == 0
    assert_rows(
        score_texts(docs, is_held_out, partial_broadcast_config),
        records(score_texts(docs, is_held_out, SMALL_MODEL_SIZE)),
    )


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs = create_text_df(spark, [(1, "a b"), (1, "a b"), (None, "a c"), (2, None)])
    scores = score_texts(docs, F.col("doc_id") == 2, SMALL_MODEL_SIZE)
    assert collect_sorted_tuples(scores.select(scores.columns[:5])) == [
        (1, False, 3, 3, 6),
        (1, False, 3, 3, 6),
        (2, True, 1, 1, 6),
        (None, True, 3, 2, 6),
    ]
    for row in score_texts(docs, F.lit(True), SMALL_MODEL_SIZE).collect():
        assert (row.n_known, row.base_score, row.perplexity) == pytest.approx((0, 0, 8))
    assert score_texts(documents(spark, []), F.lit(False), SMALL_MODEL_SIZE).isEmpty()
