import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import queries
from cartload.llm.automaton import SuffixAutomaton
from cartload.llm.license_texts import TEMPLATES
from cartload.llm.licenses import scan_licenses
from tests.llm.texts import (
    collect_by_id,
    documents,
    read_reference_sql,
    generate_prose,
    create_text_df,
)
from tests.support.frames import collect_sorted_tuples

TOKENS = st.lists(st.integers(0, 2), max_size=9)


@given(st.lists(TOKENS, max_size=4), st.lists(st.integers(0, 3), max_size=14))
@settings(deadline=None, derandomize=True, max_examples=300)
def test_matching_statistics_agree_with_brute_force_search(sequences, text):
    def find_occurrences(pattern):
        return [
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            n for n in range(end + 1) if not n or find_occurrences(text[end - n : end])
        )
        assert sorted(automaton.places[state]) == find_occurrences(
            text[end - length : end]
        )
        full_matches = [
            (n, len(s))
            for n, s in enumerate(sequences)
            if s and text[:end][-len(s) :] == s
        ]
        assert sorted(automaton.whole_sequences(state, length)) == full_matches


def test_mentions_match_reference_sql(spark, corpus_dir, database):
    expected = database.sql(read_reference_sql("license_mentions")).to_arrow_table()
    actual = queries.license_scan(spark, corpus_dir)
    assert collect_sorted_tuples(
        actual.select(expected.column_names)
    ) == collect_sorted_tuples(expected)
    for row in actual.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1


def test_license_names_match_across_punctuation_but_not_across_documents(spark):
    texts = [
        "MIT-License; the mit\nlicense, mit",
        "license général public license",
        "mit licenses",
    ]
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    starts = [[mention["start"] for mention in actual[n]["mentions"]] for n in range(3)]
    assert starts == [[0, 3], [], []]


def test_distinguishes_similar_templates_in_block_comments(spark):
    def wrap_in_comment(text):
        return f"{generate_prose(20, 0)}\n{textwrap.indent(textwrap.fill(text, 40), ' * ')}\n{generate_prose(9, 1)}"

    actual = collect_by_id(
        scan_licenses(
            documents(spark, [wrap_in_comment(text) for _, text in TEMPLATES])
        )
    )
    for doc_id, (label, _) in enumerate(TEMPLATES):
        spans = [
            (span["label"], span["start"], span["coverage"])
            for span in actual[doc_id]["spans"]
        ]
        assert spans == [(label, 20, 1.0)]


def test_reports_coverage_for_full_licenses_excerpts_and_notices(spark):
    mit_text = next(text for label, text in TEMPLATES if label == "mit")
    texts = [
        mit_text,
        mit_text.lower().partition("the above copyright")[0],
        "under the Creative Commons Attribution-ShareAlike 4.0 International License",
    ]
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [
        [
            (span["label"], span["covered"], span["coverage"])
            for span in actual[n]["spans"]
        ]
        for n in range(3)
    ] == [[("mit", 163, 1.0)], [("mit", 67, 67 / 163)], [("cc-by-sa", 6, 1.0)]]


def test_merges_matches_only_across_small_gaps(spark):
    words = [f"w{i}" for i in range(20)]
    prefix = " ".join(words[:9])
    suffix = " ".join(words[10:])
    texts = [
        f"{prefix} some name {suffix}",
        f"{prefix} {generate_prose(13, 0)} {suffix}",
        f"{suffix} {prefix}",
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, texts), [("own", " ".join(words))], names=[])
    )
    assert [actual[n]["spans"] for n in range(3)] == [
        [{"label": "own", "start": 0, "end": 21, "covered": 19, "coverage": 0.95}],
        [],
        [],
    ]


def test_returns_one_row_per_input_row(spark):
    docs = create_text_df(spark, [(1, "mit license"), (1, "mit license"), (None, None)])
    assert collect_sorted_tuples(scan_licenses(docs).select("doc_id", "n_words")) == [
        (1, 2),
        (1, 2),
        (None, 0),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
