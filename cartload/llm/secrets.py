"""Secret detection based on known credential patterns and high-entropy strings.

Entropy detection slides a window over every run of a character class. The window's Shannon entropy
is updated incrementally from the counts of the incoming and outgoing characters. Windows that reach
the class's threshold are merged into spans, unless the run is allow-listed. No shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cartload.llm.corpus import select_id_and_text


class SecretPattern(NamedTuple):
    """A credential regex whose secret, capture ``group``, must be at least ``min_length`` long.

    Each leftmost match that qualifies is reported as a span.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


class CharacterClass(NamedTuple):
    """A rule that flags ``window`` consecutive ``characters`` with at least ``bits`` per character.

    Runs of more than ``longest`` characters are left to a class with a wider window.
    """

    kind: str
    characters: str
    window: int
    bits: float
    longest: float = inf

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


@dataclass(frozen=True)
class AllowList:
    """Patterns that mark a run as a false positive when found ``within`` or just ``before`` it."""

    within: tuple[str, ...] = (
        r"(?i)example|sample|dummy|placeholder|changeme|xxxxx",
        r"(?i)abcdefgh|01234567|12345678",
        r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+(?![A-Za-z0-9])|[/_+-])++$",
    )
    before: tuple[str, ...] = (
        r"(?i)\b(commit|checksum|digest|etag|md5|sha-?\d+)\W{1,4}$",
        r"(;base64,|integrity=.)$",
    )
    reach: int = 24

    def explains(self, text: str, start: int, end: int) -> bool:
        candidate = text[start:end]
        prefix = text[max(0, start - self.reach) : start]
        return any(re.search(pattern, candidate) for pattern in self.within) or any(
            re.search(pattern, prefix) for pattern in self.before
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=32, bits=3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, bits=4.0),
    CharacterClass("entropy_base32", "A-Z2-7", window=16, bits=3.0),
    CharacterClass("entropy_base36", "a-z0-9", window=16, bits=3.0),
    # Covers short runs that fit no wider window, or too few to offset a character repeated by chance.
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=16, bits=3.25, longest=31),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()}
)


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret: tuple[int, int]


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = AllowList(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` and ``redacted`` text (null if no secrets).

    Spans have a kind, a start and an exclusive end in code points. They are sorted by start, then
    by kind in the order given, and may overlap. In an assignment, only the value is masked. The
    allow-list never suppresses a known pattern. The regexes in ``patterns`` and ``char_classes``
    must be valid in both RE2 and Python.

    Each input row produces one output row, including duplicates and rows with a null id. Null text
    is treated as empty, and other columns are ignored.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            findings_by_row = [[] for _ in range(len(batch))]
            for rule in patterns:
                for row, match in _find_matches(texts, rule.pattern):
                    if len(match[rule.group]) >= rule.min_length:
                        findings_by_row[row].append(
                            _Finding(rule.kind, *match.span(), match.span(rule.group))
                        )
            for row, finding in _find_high_entropy_secrets(
                texts, char_classes, allow_list
            ):
                findings_by_row[row].append(finding)
            spans = [
                [f[:3] for f in sorted(findings, key=attrgetter("start"))]
                for findings in findings_by_row
            ]
            redacted = [
                _redact(texts[row].as_py(), findings, mask) if findings else None
                for row, findings in enumerate(findings_by_row)
            ]
            yield pa.record_batch(
                [batch["doc_id"], spans, redacted], schema=_RESULT_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, in constant time per step."""
    entropy_terms = [
        count * log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts: Counter[str] = Counter()
    total = 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if end >= window_size:
            yield log2(window_size) - total / window_size
            outgoing = text[end - window_size]
            counts[outgoing] -= 1
            total += (
                entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] + 1]
            )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Arrow prefilters so Python only scans matching texts."""
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _find_high_entropy_secrets(
    texts: pa.Array, char_classes: Sequence[CharacterClass], allow_list: AllowList
) -> Iterator[tuple[int, _Finding]]:
    """Yield (row index, finding) pairs, skipping spans already fully reported or allow-listed."""
    covered: dict[int, np.ndarray] = {}
    for char_class in char_classes:
        for row, match in _find_matches(texts, char_class.pattern):
            if len(match[0]) > char_class.longest:
                continue
            if row not in covered:
                covered[row] = np.zeros(len(match.string), bool)
            if allow_list.explains(match.string, *match.span()):
                covered[row][match.start() : match.end()] = True
                continue
            for finding in _find_high_entropy_spans(match, char_class):
                if not covered[row][finding.start : finding.end].all():
                    covered[row][finding.start : finding.end] = True
                    yield row, finding


def _find_high_entropy_spans(
    match: re.Match, char_class: CharacterClass
) -> list[_Finding]:
    spans = []
    for offset, entropy in enumerate(
        window_entropies(match[0], char_class.window), match.start()
    ):
        if entropy >= char_class.bits:
            start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
            spans.append((start, offset + char_class.window))
    return [_Finding(char_class.kind, *span, span) for span in spans]


def _redact(text: str, findings: list[_Finding], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(finding.secret for finding in findings):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
