import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import corpus
from cartload.llm.words import Words, slice_batches
from tests.llm.texts import ascii_words, documents, create_text_df
from tests.support import frames
from tests.support.frames import NO_BROADCAST, get_query_plan, collect_sorted_tuples

TEXTS = st.lists(
    st.none() | st.text() | st.text("aAb\x00é \n", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None, derandomize=True)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.decode() for text in texts for word in ascii_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(ascii_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (size - i - 1)
        for size in range(1, 40)
        for i in range(size)
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 25, None, "", "b", "c" * 9, "d"]})
    chunks = list(slice_batches([batch.slice(0, 0), batch], size=10))
    assert [len(chunk) for chunk in chunks] == [1, 4, 1]
    list_batch = pa.record_batch({"values": [[1], [2, 3], None, [4]]})
    assert [len(chunk) for chunk in slice_batches([list_batch], 2, "values")] == [2, 2]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = create_text_df(
        spark,
        [(1, "a"), (1, "a"), (2, None), (2, "b"), (2, "c"), (None, "d"), (3, None)],
    )
    deduplicated_df = corpus.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, "a"),
        (2, "c"),
        (3, None),
    ]


def test_drop_ids_broadcasts_only_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 2)
    docs_df = documents(spark, "abcde")
    with frames.settings(spark, NO_BROADCAST):
        for count in (2, 3):
            remaining_df = corpus.drop_ids(docs_df, spark.range(count).toDF("doc_id"))
            assert ("Broadcast" in get_query_plan(remaining_df)) == (count == 2)
            assert collect_sorted_tuples(remaining_df.select("doc_id")) == [
                (n,) for n in range(count, 5)
            ]
