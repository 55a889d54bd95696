"""A discrete hidden Markov model, trained on Spark with the Baum-Welch algorithm.

Sequences are stored in a binary column of 16-bit symbols. Each task vectorises across its
sequences, so each time step is a single matrix multiplication.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.totals import sum_over_tasks
from cartload.llm.words import sizes_to_offsets, concat_ranges

SYMBOL_DTYPE = np.dtype("<u2")
_SYMBOL_BATCH_SIZE = 200_000
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``initial[state]``, ``transitions[from, to]``, ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build a model by normalising the three stacked count tables from ``expected_counts``."""
        initial, transitions, emissions = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            initial[0] / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, num_states: int, seed: int = 0
    ) -> "HiddenMarkovModel":
        """Initialise with a self-transition bias and randomly perturbed frequencies per state."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=2, size=(len(frequencies), num_states)
        )
        transition_counts = 1 + num_states * np.eye(num_states)
        return cls.from_counts(
            np.vstack(
                [np.ones(num_states), transition_counts, frequencies[:, None] * noise]
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence concatenated in ``symbols``."""
        order = np.argsort(-sizes)
        log_probs = np.zeros(len(sizes))
        for _, _, scale in self._forward(
            symbols, sizes_to_offsets(sizes)[order], sizes[order]
        ):
            log_probs[: len(scale)] += np.log10(scale[:, 0])
        return log_probs[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ):
        """Compute the expected initial state, transition and emission counts.

        Sequences must be sorted by descending length.
        """
        steps = list(self._forward(symbols, starts, sizes))
        transition_weights = np.zeros_like(self.transitions)
        weighted_beta = np.zeros((0, len(self.initial)))
        for observations, alpha, scale in reversed(steps):
            transition_weights += alpha[: len(weighted_beta)].T @ weighted_beta
            beta = np.ones_like(alpha)
            np.matmul(weighted_beta, self.transitions.T, out=beta[: len(weighted_beta)])
            alpha *= beta
            weighted_beta = self.emissions.take(observations, axis=0)
            weighted_beta *= beta
            weighted_beta /= scale

        observations, posterior, _ = map(np.concatenate, zip(*steps))
        emissions = [
            np.bincount(observations, weights, len(self.emissions))
            for weights in posterior.T
        ]
        initial = posterior[: len(starts)].sum(axis=0)
        return np.vstack(
            [initial, transition_weights * self.transitions, np.transpose(emissions)]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator:
        """Yield each step's observations, normalised forward probabilities and scaling factors."""
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        predicted = np.tile(self.initial, (len(sizes), 1))
        ones = np.ones((len(self.initial), 1))
        for step, num_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:num_active] + step].astype(np.intp)
            alpha = self.emissions.take(observations, axis=0)
            alpha *= predicted[:num_active]
            scale = alpha @ ones
            alpha /= scale
            predicted = alpha @ self.transitions
            yield observations, alpha, scale


def baum_welch_step(
    sequences: DataFrame, model: HiddenMarkovModel, segment_length: int
) -> HiddenMarkovModel:
    """Re-estimate the model with one Baum-Welch iteration over the entire ``symbols`` column.

    The backward pass needs memory for every time step, so sequences are split into segments.
    """
    num_states = len(model.initial)
    segments_per_chunk = max(1, _SYMBOL_BATCH_SIZE // segment_length)

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        for batch in batches:
            symbols, sizes = _unpack_sequences(batch["symbols"])
            starts, sizes = _split_segments(sizes, segment_length)
            for offset in range(0, len(starts), segments_per_chunk):
                chunk = slice(offset, offset + segments_per_chunk)
                totals += model.expected_counts(
                    symbols, starts[chunk], sizes[chunk]
                ).ravel()

    num_params = (1 + num_states + len(model.emissions)) * num_states
    counts = sum_over_tasks(sequences.select("symbols"), accumulate_counts, num_params)
    return HiddenMarkovModel.from_counts(counts.reshape(-1, num_states))


def log10_likelihood(symbols: Column, model: HiddenMarkovModel) -> Column:
    """Compute each full sequence's exact log10 likelihood with the scaled forward algorithm."""

    @F.arrow_udf("double")
    def likelihood(sequences: pa.Array) -> pa.Array:
        return pa.array(model.log10_likelihoods(*_unpack_sequences(sequences)))

    return likelihood(symbols)


def _unpack_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(sequences.to_pylist()), SYMBOL_DTYPE)
    return symbols, pc.binary_length(sequences).to_numpy() // SYMBOL_DTYPE.itemsize


def _split_segments(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into segments and return their start offsets and sizes, longest first."""
    counts = -(-sizes // length)
    offsets = sizes_to_offsets(sizes)
    starts = (
        np.repeat(offsets[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * length
    )
    sizes = np.minimum(np.repeat(offsets[1:], counts) - starts, length)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]
