"""License detection: find which licenses a text mentions or quotes, and at which offsets.

Texts are streamed through a suffix automaton built from the license patterns. Its matching
statistics give the longest match ending at each word, and long matches that appear in sequence in
both the text and a template are chained into a span. Detection therefore tolerates comment markers,
filled-in names and changed words. The automaton depends only on the patterns, and the scan needs no
shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cartload.llm.automaton import SuffixAutomaton
from cartload.llm.corpus import select_id_and_text
from cartload.llm.license_texts import LICENSE_NAMES, TEMPLATES
from cartload.llm.words import ALPHANUMERIC_TRANSLATION, Words, slice_batches

_SPAN_FIELDS = {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "mentions": pa.list_(pa.struct(_SPAN_FIELDS)),
        "spans": pa.list_(
            pa.struct(_SPAN_FIELDS | {"covered": pa.int64(), "coverage": pa.float64()})
        ),
    }
)


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches into spans.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. A
    chain qualifies as a span if it covers at least the fraction ``min_coverage`` of its template,
    or at least ``enough_words`` template words.
    """

    min_match: int = 4
    max_gap: int = 12
    min_coverage: float = 0.8
    enough_words: int = 25


class _Chain(NamedTuple):
    covered: int
    template: int
    start: int
    end: int
    template_end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license name ``mentions`` and template ``spans`` per row.

    Entries in both lists have a label and zero-based start and end (exclusive) word offsets. Spans
    also have the number (``covered``) and fraction (``coverage``) of template words matched. When
    spans overlap, the one covering the most words is kept. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased.

    Every input row produces one output row, including duplicates and rows with a null ID. Null text
    is treated as empty, and other columns are ignored.
    """
    scanner = _LicenseScanner(templates, names, chaining)
    return select_id_and_text(docs).mapInArrow(
        scanner.scan, from_arrow_schema(_RESULT_SCHEMA)
    )


class _LicenseScanner:
    def __init__(self, templates: Sequence, names: Sequence, chaining: ChainingConfig):
        patterns = [*names, *templates]
        words = Words(
            pa.array([text for _, text in patterns], pa.string()),
            ALPHANUMERIC_TRANSLATION,
        )
        self.vocabulary, tokens = words.distinct()
        self.automaton = SuffixAutomaton(
            [tokens[a:b].tolist() for a, b in pairwise(words.bounds)]
        )
        self.labels = [label for label, _ in patterns]
        self.sizes = words.counts.tolist()
        self.name_count = len(names)
        self.chaining = chaining

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC_TRANSLATION)
            mentions = [[] for _ in range(len(batch))]
            matches = [[] for _ in range(len(batch))]
            for row, offset, tokens in self._known_stretches(words):
                match_stats = list(self.automaton.matching_statistics(tokens))
                mentions[row] += self._mentions(match_stats, offset)
                matches[row] += self._maximal_matches(match_stats, offset)
            spans = [
                self._best_spans(self._chains(hits)) if hits else [] for hits in matches
            ]
            yield pa.record_batch(
                [batch["doc_id"], words.counts, mentions, spans], schema=_RESULT_SCHEMA
            )

    def _known_stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, word offset, tokens) for each in-vocabulary run long enough to match.

        Out-of-vocabulary words are skipped because they would only reset the automaton.
        """
        tokens = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        delimited = np.insert(tokens, words.bounds, -1)
        text_starts = words.bounds + np.arange(len(words.bounds)) + 1
        starts, ends = (np.flatnonzero(np.diff(delimited >= 0)) + 1).reshape(-1, 2).T
        can_match = ends - starts >= min(
            [self.chaining.min_match, *self.sizes[: self.name_count]]
        )
        starts, ends = starts[can_match], ends[can_match]
        rows = np.searchsorted(text_starts, starts, "right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            yield row, start - int(text_starts[row]), delimited[start:end].tolist()

    def _mentions(self, match_stats: list[tuple[int, int]], offset: int) -> list[tuple]:
        return [
            (self.labels[pattern_id], end - size, end)
            for end, (state, length) in enumerate(match_stats, offset + 1)
            for pattern_id, size in self.automaton.whole_sequences(state, length)
            if pattern_id < self.name_count
        ]

    def _maximal_matches(
        self, match_stats: list[tuple[int, int]], offset: int
    ) -> list[_Chain]:
        """Return maximal matches, plus full-template matches even when inside a longer match."""
        matches = []
        steps = enumerate(pairwise([*match_stats, (0, 0)]), offset + 1)
        for end, ((state, length), (_, next_length)) in steps:
            full_matches = self.automaton.whole_sequences(state, length)
            candidates = {(size, pattern_id, size) for pattern_id, size in full_matches}
            if self.chaining.min_match <= length and next_length <= length:
                candidates.update(
                    (length, *position) for position in self.automaton.places[state]
                )
            matches += (
                _Chain(size, pattern_id, end - size, end, template_end)
                for size, pattern_id, template_end in sorted(candidates)
                if pattern_id >= self.name_count and size >= self.chaining.min_match
            )
        return matches

    def _chains(self, matches: list[_Chain]) -> list[_Chain]:
        """Return the chain with the highest template coverage ending at each match."""
        max_gap = self.chaining.max_gap
        chains, active_chains = [], defaultdict(list)
        for match in matches:
            predecessors = [
                chain
                for chain in active_chains[match.template]
                if match.start - chain.end <= max_gap
            ]
            best = match
            for chain in predecessors:
                advance = match.template_end - chain.template_end
                gain = min(match.covered, match.end - chain.end, advance)
                if gain > 0 and advance - match.covered <= max_gap:
                    extended = match._replace(
                        covered=chain.covered + gain, start=chain.start
                    )
                    best = max(best, extended)
            active_chains[match.template] = [*predecessors, best]
            chains.append(best)
        return chains

    def _best_spans(self, chains: list[_Chain]) -> list[tuple]:
        spans = []
        occupied = np.zeros(max(chain.end for chain in chains), bool)
        ranked = sorted(
            chains, key=lambda chain: (-chain.covered, self.sizes[chain.template])
        )
        for covered, template, start, end, _ in ranked:
            coverage = covered / self.sizes[template]
            qualifies = (
                coverage >= self.chaining.min_coverage
                or covered >= self.chaining.enough_words
            )
            if qualifies and not occupied[start:end].any():
                occupied[start:end] = True
                spans.append((self.labels[template], start, end, covered, coverage))
        return sorted(spans, key=lambda span: span[1])
