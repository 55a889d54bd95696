import random
from itertools import combinations

import pytest

from cartload.llm import near_duplicates, queries
from cartload.llm.chosen_path import SimilarityConfig
from cartload.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.texts import (
    ascii_words,
    collect_by_id,
    documents,
    read_reference_sql,
    generate_prose,
    create_text_df,
    replace_words,
)
from tests.support.frames import NO_BROADCAST, settings, collect_sorted_tuples


def shingles(text: str | None) -> set:
    words = ascii_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def groups(texts: dict, edges) -> list[tuple]:
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles(texts[n])), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(texts)
    ]


def brute_force_clusters(texts: list, threshold_pct: int) -> list[tuple]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    return groups(dict(enumerate(texts)), edges)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many full shingle sets each run submits for blockwise comparison."""
    counts = []
    original_links_in = near_duplicates._links_in

    def links_in_spy(candidates, *args):
        counts.append(candidates.count())
        return original_links_in(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_links_in", links_in_spy)
    return counts


def test_corpus_clusters_match_reference_sql(spark, corpus_dir, corpus, database):
    edges = database.sql(read_reference_sql("shingle_links")).fetchall()
    assert collect_sorted_tuples(queries.near_duplicates(spark, corpus_dir)) == groups(
        corpus, edges
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    texts = []
    for seed in range(600):
        words = generate_prose(104, seed).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    actual = collect_by_id(group_near_duplicates(documents(spark, texts)))
    assert sum(not actual[n]["kept"] for n in range(1, 1200, 4)) >= 299
    assert all(row["kept"] for n, row in actual.items() if n % 4 != 1)


def test_mixed_similarity_clusters_and_chains_match_brute_force(spark):
    rng = random.Random(0)
    original = generate_prose(200, "crowd")
    texts = [
        replace_words(original, rng.sample(range(200), 1 + n % 5), n % 9)
        for n in range(250)
    ]
    chain_base = generate_prose(200, "chain")
    texts += [replace_words(chain_base, range(0, 12 * steps, 6)) for steps in range(16)]
    rng.shuffle(texts)
    config = SimilarityConfig(0.85, leaf_size=4, block_shingles=30_000)
    with settings(spark, NO_BROADCAST):
        actual = group_near_duplicates(documents(spark, texts), config)
    assert collect_sorted_tuples(actual) == brute_force_clusters(texts, 85)


def test_many_duplicates_and_shared_passage_need_few_comparisons(spark, compared):
    original = generate_prose(200, "copied")
    passage = generate_prose(120, "quoted")
    texts = [replace_words(original, [n % 200, n * 7 % 200], n) for n in range(600)]
    texts += [original] * 600
    texts += [f"{generate_prose(45, n)} {passage}" for n in range(600)]
    actual = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_shingles=30_000)
    )
    assert sorted(collect_by_id(actual.filter("kept"))) == [0, *range(1200, 1800)]
    assert sum(compared) < len(texts)


def test_templated_documents_just_below_threshold_need_few_comparisons(spark, compared):
    template = generate_prose(204, "form")
    texts = [replace_words(template, range(20, 200, 40), f"by{n}") for n in range(1500)]
    actual = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_shingles=60_000)
    )
    assert actual.filter("kept").count() == len(texts)
    assert sum(compared) < 3 * len(texts)


def test_templated_documents_around_threshold_match_brute_force(spark):
    texts = []
    for name, suffix_lengths in (
        ("exact", [10, 11]),
        ("bridged", [0, 11, 20, 21]),
        ("odd", [9, 11, 12]),
    ):
        template = generate_prose(84, name)
        texts += [
            f"{template} {generate_prose(n, (name, n, variant))}"
            for n in suffix_lengths
            for variant in range(15)
        ]
    actual = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(leaf_size=4)
    )
    assert collect_sorted_tuples(actual) == brute_force_clusters(texts, 80)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "A b"),
        (1, "A b"),
        (2, "a\nB"),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs = create_text_df(spark, [*rows, (None, "a b")])
    expected = docs.filter("doc_id != 2").distinct()
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        expected
    )
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert SimilarityConfig(1).trees == 1
    assert (
        SimilarityConfig(0.85).trees
        < SimilarityConfig(0.8).trees
        < SimilarityConfig(0.8, recall=0.9999).trees
    )
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)
