"""Decontamination tests. The benchmark questions defined here are synthetic."""

from cartload.llm import decontamination, queries
from cartload.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    create_text_df,
)
from tests.support.frames import NO_BROADCAST, settings, collect_sorted_tuples

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and buys {3} ripe melons. On the way back {4} meets {5}, who "
    "has walked {6} {7} as well. How many melons does {8} still carry after giving {9} to {10}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", 12, "Tom", "Ann", 3, "miles", "Tom", 5, "Ann"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "7.5", "km", "1,200", "Zoë", "Raj", "7.5", "km", "Zoë", "six", "Raj"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", 8, "km", 8, "Kim", "Raj", 9, "hours", "Lee", 8, "Max"
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def inside(passage: str) -> str:
    return f"{generate_prose(40, passage)} {passage} {generate_prose(40, 'after')}"


def test_detects_question_variants_with_consistent_substitutions(spark):
    passages = [
        ORIGINAL_QUESTION,
        CONSISTENT_VARIANT,
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.upper().replace(" ", "\u00a0"),
        INCONSISTENT_VARIANT,
        "",
    ]
    leaks = find_leaks(
        documents(spark, map(inside, passages)),
        benchmark(spark, [(7, ORIGINAL_QUESTION)]),
    )
    assert collect_sorted_tuples(leaks) == [
        (0, 7, 38, 38, 40, 0),
        (1, 7, 38, 38, 40, 6),
        (2, 7, 38, 38, 40, 0),
        (3, 7, 38, 38, 40, 0),
    ]


def test_detects_long_excerpts_and_complete_short_items(spark):
    long_words = generate_prose(60, "item").split()
    short_text = generate_prose(5, "short")
    items = benchmark(
        spark,
        [(1, " ".join(long_words)), (2, short_text), (3, "yes or no"), (4, "no " * 30)],
    )
    texts = [
        inside(" ".join(long_words[10:23])),
        inside(short_text),
        inside(" ".join([*long_words[:9], "inserted", *long_words[9:18]])),
        inside(" ".join(long_words[10:22])),
        inside("yes or " + "no " * 30),
        " ".join(long_words[:7]),
        " ".join(long_words[7:14]),
    ]
    leaks = find_leaks(documents(spark, texts).coalesce(1), items)
    assert collect_sorted_tuples(
        leaks.select("doc_id", "item_id", "matched_words")
    ) == [
        (0, 1, 13),
        (1, 2, 5),
        (2, 1, 18),
    ]


def test_saturated_filter_and_skewed_item_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_BITS", (64, 64))
    docs = documents(
        spark,
        (
            inside(ORIGINAL_QUESTION) if n % 3 else generate_prose(90, n)
            for n in range(90)
        ),
    )
    with settings(spark, NO_BROADCAST):
        leaks = find_leaks(docs, benchmark(spark, [(1, ORIGINAL_QUESTION)]))
    assert sorted(collect_by_id(leaks)) == [n for n in range(90) if n % 3]


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir, corpus, database
):
    items = [text for (text,) in database.sql("SELECT text FROM benchmark").fetchall()]
    actual = collect_by_id(queries.decontamination(spark, corpus_dir))
    expected = {
        doc_id: any(item in (text or "") for item in items)
        for doc_id, text in corpus.items()
    }
    assert any(expected.values())
    assert {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = create_text_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (-1, ORIGINAL_QUESTION),
            (-1, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
        ],
    )
    items = benchmark(
        spark,
        [(None, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), (1, None), (2, "")],
    )
    assert collect_sorted_tuples(
        find_leaks(docs, items).select("doc_id", "item_id")
    ) == [(-1, None)]
    assert collect_sorted_tuples(
        drop_contaminated(docs, items)
    ) == collect_sorted_tuples(docs.filter("doc_id >= 0"))
    assert find_leaks(docs, benchmark(spark, [])).isEmpty()
    assert find_leaks(documents(spark, []), items).isEmpty()
