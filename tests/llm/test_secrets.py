"""All credentials in this module are fake test values and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import queries
from cartload.llm.secrets import scan_secrets, window_entropies
from tests.llm.texts import collect_by_id, documents, generate_prose, create_text_df
from tests.support.frames import collect_sorted_tuples

HIGH_ENTROPY_TOKEN = "q8Zr2LmX0vTb7KcW4nYh9JdS5fGp"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def match_known_secret_patterns(text: str) -> list[tuple[str, int, int]]:
    candidates = [
        *(
            ("assign", m, len(m[2]) >= 12)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        ),
        *(("access", m, len(m[0]) >= 18) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *(("hex", m, len(m[0]) >= 16) for m in re.finditer("[0-9a-f]+", text)),
    ]
    spans = [
        (kind, *match.span())
        for kind, match, meets_min_length in candidates
        if meets_min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts) -> list[list[tuple]]:
    rows_by_id = collect_by_id(scan_secrets(documents(spark, texts)))
    return [
        [tuple(span.values()) for span in rows_by_id[n]["spans"]]
        for n in range(len(texts))
    ]


@given(st.text("abcdef01", max_size=50), st.integers(1, 12))
@settings(deadline=None, derandomize=True)
def test_incremental_entropy_matches_shannon_formula(text, window):
    expected = [
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(text[i : i + window]).values()
        )
        for i in range(len(text) - window + 1)
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_known_patterns_match_reference_regex_search(spark, corpus_dir, corpus):
    rows_by_id = collect_by_id(queries.secret_scan(spark, corpus_dir))
    assert rows_by_id.keys() == corpus.keys()
    for doc_id, row in rows_by_id.items():
        expected = match_known_secret_patterns(corpus[doc_id] or "")
        span_strings = [":".join(map(str, span)) for span in expected]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in expected)


def test_pattern_boundary_cases_report_code_point_offsets(spark):
    texts = [
        "😀é API_Key' = 'abcdefghijkl' Secret:abcdefghijk",
        "token=token=abcdef toKen=abcdefghijklm ſecret=abcdefghijklm",
        f"AKIA{'B' * 13} AKIA{'B' * 14} {'a' * 15} passwd={'a' * 16}",
    ]
    assert collect_secret_spans(spark, texts) == [
        match_known_secret_patterns(text) for text in texts
    ]
    assert match_known_secret_patterns(texts[0]) == [("assign", 3, 27)]


def test_detects_high_entropy_token_inside_low_entropy_padding(spark):
    standalone, padded = collect_secret_spans(
        spark,
        [f"é {HIGH_ENTROPY_TOKEN}.", f"{'z' * 300}{HIGH_ENTROPY_TOKEN}{'z' * 300}"],
    )
    assert standalone == [("entropy_base64", 2, 30)]
    ((_, start, end),) = padded
    assert 290 < start <= 300 and 328 <= end < 338


def test_detects_short_keys_and_keys_from_small_alphabets(spark):
    rng = random.Random(0)
    alphabets = (
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    )
    cases = [(alphabet, size) for alphabet in alphabets for size in (16, 23, 24, 32)]
    # These keys are synthetic test data.
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet, size in cases
        for _ in range(500)
    ]
    spans = collect_secret_spans(spark, keys)
    for index, (_, size) in enumerate(cases):
        recall = sum(map(bool, spans[index * 500 : (index + 1) * 500])) / 500
        assert recall >= (0.9 if size == 16 else 0.97)


def test_ignores_smaller_alphabet_match_inside_allowlisted_span(spark):
    assert collect_secret_spans(
        spark,
        [f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}/{HIGH_ENTROPY_TOKEN.lower()}"],
    ) == [[]]


def test_allowlist_suppresses_false_positives(spark):
    benign_texts = [
        generate_prose(200, 0),
        f"sha256: {HIGH_ENTROPY_TOKEN}",
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "9f1c7e52-3b6d-4a08-b2e4-5d7a90c3f681",
        "QuickBrownFoxJumpsOverLazyDog/with_many_keys",
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_preserves_row_count_and_redacts_overlapping_spans_once(spark):
    text_with_secrets = f"a token={HIGH_ENTROPY_TOKEN} b {HIGH_ENTROPY_TOKEN}"
    docs_df = create_text_df(
        spark, [(1, text_with_secrets), (1, text_with_secrets), (None, None), (2, "")]
    )
    redacted_row = (1, "a token=[SECRET] b [SECRET]")
    result_df = scan_secrets(docs_df).select("doc_id", "redacted")
    assert collect_sorted_tuples(result_df) == [
        redacted_row,
        redacted_row,
        (2, None),
        (None, None),
    ]
    assert scan_secrets(documents(spark, [])).isEmpty()
