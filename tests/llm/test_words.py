import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.tasks import sum_partition_vectors, select_texts
from feedtide.llm.words import NOT_ALPHANUMERIC, WHITESPACE, Words
from tests.llm.corpus import make_documents_df, make_edge_case_rows, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb \n.é\x00", max_size=40), max_size=6),
    st.sampled_from([WHITESPACE, NOT_ALPHANUMERIC]),
)
def test_words_and_hashes_match_regex_tokenizer(texts, separators):
    words = Words(pa.array(texts, pa.string()), separators)
    expected = [split_words(text, separators) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * size for size in range(1, 42)]
    assert len(set(Words(pa.array(variants), WHITESPACE).hashes)) == len(variants)


def test_ngrams_do_not_cross_document_boundaries():
    start_indices, hashes = Words(pa.array(["a b c", "d", "a x c"]), WHITESPACE).grams(
        (0, 2)
    )
    assert start_indices.tolist() == [0, 4] and hashes[0] == hashes[1]


def test_vectors_are_summed_across_partitions(spark):
    def count_lengths(histogram, chunks):
        for texts in chunks:
            np.add.at(histogram, [len(text) for text in texts.to_pylist()], 1)

    lengths = [len(text or "") for _, text in make_edge_case_rows()]
    histogram = sum_partition_vectors(
        select_texts(make_documents_df(spark, make_edge_case_rows())),
        count_lengths,
        max(lengths) + 1,
    )
    assert (histogram == np.bincount(lengths)).all()
