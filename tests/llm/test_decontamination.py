import hashlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.decontamination import (
    DecontaminationConfig,
    find_benchmark_matches,
    decontaminate,
)
from feedtide.llm.queries import benchmark_contamination
from feedtide.llm.suffix_automaton import SuffixAutomaton
from feedtide.llm.words import WHITESPACE, Words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    split_words,
    write_data_dir,
)

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
ITEMS = [(item_id, random_text(item_id, 10 + 9 * item_id)) for item_id in range(12)]
ITEMS += [
    (20, "Tiny, É item"),
    (21, "item"),
    (22, ""),
    (23, None),
    (None, "no id"),
    ITEMS[3],
    (100, ITEMS[2][1]),
]
DOCS = [
    (doc_id, f"{random_text(-doc_id, 90 * doc_id)} {ITEMS[doc_id][1].upper()}")
    for doc_id in range(1, 12)
]
DOCS += [
    (30, "a TINY É-item; no id"),
    (31, "tiny é item"),
    (32, " ".join(ITEMS[9][1].split()[5:17])),
    *make_edge_case_rows(),
]
DOCS += [
    (33, ITEMS[2][1] + "." + ITEMS[10][1]),
    (34, "item" + " pad" * 19),
    (35, "item" + " pad" * 20),
]


def reference_contamination(doc_id, text):
    words, matched_positions, item_ids = split_words(text, SEPARATORS), set(), set()
    for item_id, item in ITEMS:
        item = split_words(item, SEPARATORS)
        size = min(len(item), 13)
        ngrams = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)
        } - {()}
        for pos in range(len(words) - size + 1):
            if tuple(words[pos : pos + size]) in ngrams:
                matched_positions.update(range(pos, pos + size))
                item_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in item_ids - {None})
    digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(item_ids),
        digest,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.lists(st.text("abcd"), max_size=3),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force_ngram_search(items, docs, window_size):
    docs = [*docs, "".join(items) * 20]
    automaton = SuffixAutomaton(
        Words(pa.array(map(" ".join, items), pa.string()), WHITESPACE), window_size
    )
    words = Words(pa.array(map(" ".join, docs), pa.string()), WHITESPACE)
    occurrences = zip(*automaton.occurrences(words), strict=True)
    assert {
        (first, last, item)
        for first, last, state in occurrences
        for item in automaton.holders[state]
    } == {
        (start + pos, start + pos + size - 1, item_index)
        for start, doc in zip(words.bounds, docs, strict=False)
        for item_index, item in enumerate(items)
        if (size := min(len(item), window_size))
        for pos in range(len(doc) - size + 1)
        if doc[pos : pos + size] in item
    }


def test_contamination_matches_brute_force_reference(spark, tmp_path):
    result_df = benchmark_contamination(spark, write_data_dir(tmp_path, DOCS, ITEMS))
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_contamination(*doc) for doc in DOCS
    )


def test_matches_are_independent_of_benchmark_block_size(spark):
    docs_df = make_documents_df(spark, DOCS)
    items_df = make_documents_df(spark, ITEMS).withColumnRenamed("doc_id", "item_id")
    multi_block_df = find_benchmark_matches(
        docs_df, items_df, DecontaminationConfig(block_bytes=1600)
    )
    assert sort_rows(multi_block_df.collect()) == sort_rows(
        find_benchmark_matches(docs_df, items_df).collect()
    )


def test_decontaminate_drops_contaminated_documents_and_removes_long_matches(spark):
    long_item = ITEMS[7][1]
    short_item = ITEMS[1][1]
    filler = random_text("around", 2000)
    docs = [
        (1, long_item),
        (2, f" {filler}: {long_item}. End"),
        (3, f"{filler} {short_item}"),
        (4, None),
    ]
    clean_df = decontaminate(
        make_documents_df(spark, docs),
        make_documents_df(spark, ITEMS).withColumnRenamed("doc_id", "item_id"),
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [(2, f" {filler}: End"), *docs[2:]]
    )
