"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built with the online algorithm of Blumer et al. (1985).

    ``places[state]`` lists every (sequence index, end offset) where that state's substrings occur.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        sequence_ends: dict[int, list[tuple[int, int]]] = {}
        for seq_index, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                for suffix in self._suffixes(state):
                    self.places[suffix].append((seq_index, end))
                if end == len(sequence):
                    sequence_ends.setdefault(state, []).append((seq_index, end))
        self._whole = [
            [
                match
                for suffix in self._suffixes(state)
                for match in sequence_ends.get(suffix, ())
            ]
            for state in range(len(self._moves))
        ]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def whole_sequences(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return the (index, length) of each full sequence that is a suffix of the given match."""
        return [match for match in self._whole[state] if match[1] <= length]

    def _suffixes(self, state: int) -> Iterator[int]:
        while state != _ROOT:
            yield state
            state = self._links[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._successor(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._successor(last, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the successor exactly one token longer, cloning the target if it is too long."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
