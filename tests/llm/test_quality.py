import pytest
from pyspark.sql import functions as F

from cartload.llm import quality, queries
from cartload.llm.corpus import read_table
from cartload.llm.quality import Threshold, drop_low_quality, evaluate_quality
from tests.llm.texts import (
    collect_by_id,
    documents,
    read_reference_sql,
    generate_prose,
    create_text_df,
)
from tests.support.frames import get_query_plan, collect_sorted_tuples


def test_counts_match_reference_sql(spark, corpus_dir, database):
    expected = database.sql(read_reference_sql("quality_counts")).to_arrow_table()
    actual = queries.quality_rules(spark, corpus_dir).select(expected.column_names)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_filter_decisions_match_quality_labels(spark, corpus_dir):
    evaluated_df = queries.quality_rules(spark, corpus_dir).filter("n_words >= 50")
    labelled_df = evaluated_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.98


def test_reports_failed_rule_for_each_violation(spark):
    lines = [generate_prose(10, seed) for seed in range(8)]
    clean_text = "\n".join(lines)
    failing_texts = {
        "n_words": generate_prose(49, 0),
        "repeat_word_ratio": f"{generate_prose(30, 0)} {generate_prose(30, 0)}",
        "mean_word_length": f"{clean_text} {'w' * 900}",
        "symbol_ratio": f"{clean_text} #########",
        "stop_word_ratio": " ".join(f"word{i}" for i in range(60)),
        "capital_ratio": f"{clean_text} {generate_prose(80, 'loud').upper()}",
        "dup_line_ratio": "\n".join(f"{line}\nagain\nagain" for line in lines),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    actual = collect_by_id(
        evaluate_quality(
            documents(
                spark, [*failing_texts.values(), clean_text, generate_prose(50, 0)]
            )
        )
    )
    assert [actual[n]["failed"] for n in sorted(actual)] == [
        *([rule] for rule in failing_texts),
        [],
        [],
    ]


def test_thresholds_are_inclusive_and_configurable(spark):
    docs = documents(spark, ["a b c x a b c y z u v w", "a a a a", "a a a"])
    actual = evaluate_quality(docs, [Threshold("repeat_word_ratio", high=0.5)])
    assert collect_sorted_tuples(actual.select("doc_id", "n_repeat_words", "kept")) == [
        (0, 6, True),
        (1, 4, False),
        (2, 0, True),
    ]
    assert drop_low_quality(docs, []).count() == 3


def test_filter_preserves_passing_rows_and_avoids_udfs_and_shuffles(spark, corpus_dir):
    clean_text = generate_prose(60, 0)
    docs = create_text_df(
        spark,
        [(1, clean_text), (1, clean_text), (None, clean_text), (2, None), (3, "")],
    )
    assert collect_sorted_tuples(drop_low_quality(docs)) == collect_sorted_tuples(
        docs.filter(F.col("text") == clean_text)
    )
    assert evaluate_quality(documents(spark, [])).isEmpty()
    plan = get_query_plan(queries.quality_rules(spark, corpus_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_filter_skips_ngram_sort_for_texts_with_few_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "_words_in_repeated_windows", lambda _: F.raise_error("sorted")
    )
    docs = documents(
        spark, [generate_prose(200, 0), f"{generate_prose(200, 1)} a b c d e a b c d e"]
    )
    assert drop_low_quality(docs, quality.BASE_THRESHOLDS).count() == 2


@pytest.mark.parametrize(
    "threshold",
    [
        Threshold("repeat_word_ratio", high=0.5),
        Threshold("repeat_word_ratio", low=0.3),
        Threshold("n_repeat_words", high=7),
    ],
)
def test_filter_agrees_with_exact_repeat_counts(spark, threshold):
    def build_repeated_text(passage_length, gap):
        passage = [f"r{n}" for n in range(passage_length)]
        return " ".join([*passage, *(f"w{n}" for n in range(gap)), *passage])

    texts = [
        build_repeated_text(passage_length, gap)
        for passage_length in range(8)
        for gap in range(20)
    ]
    docs = documents(spark, [*texts, None, "a a a", "a a a a"])
    expected = collect_sorted_tuples(
        evaluate_quality(docs, [threshold]).filter("kept").select("doc_id")
    )
    assert 0 < len(expected) < len(texts)
    assert (
        collect_sorted_tuples(drop_low_quality(docs, [threshold]).select("doc_id"))
        == expected
    )
