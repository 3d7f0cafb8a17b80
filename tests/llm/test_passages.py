import random
import time
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.chaining import (
    GAP_COST,
    Anchor,
    score_chains,
    chains,
    edit_distance,
    extend,
)
from feedtide.llm.excerpts import Excerpts
from feedtide.llm.passages import (
    _partners,
    _word_lists,
    remove_passages,
    find_repeated_passages,
)
from feedtide.llm.tasks import map_chunks
from feedtide.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)

SHORT_LISTS = st.lists(st.integers(0, 3), max_size=14)
PASSAGE = random_text("passage", 120)
OTHER = random_text("other", 50)
LINE = random_text("line", 7)
WORDS = PASSAGE.split()
HIDDEN = random_text("hidden", 50).split()
# Two words are replaced, two deleted and two inserted.
EDITED_TEXT = " ".join(
    [
        *WORDS[:7],
        "x",
        *WORDS[8:33],
        *WORDS[35:60],
        "y",
        "z",
        *WORDS[60:112],
        "x",
        *WORDS[113:],
    ]
)
ROWS = [
    (1, f"{random_text(1, 200)} {PASSAGE} {random_text(2, 300)} {OTHER}"),
    (2, f"{random_text(3, 31)}\n{PASSAGE.upper()}\n{random_text(4, 10)}"),
    (3, f"{random_text(5, 500)} {EDITED_TEXT} {random_text(6, 40)}"),
    (4, f"{OTHER} {random_text(7, 60)} {PASSAGE} {random_text(8, 60)} {PASSAGE}"),
    (5, f"{random_text(9, 80)} {' '.join(PASSAGE.split()[:49])} {random_text(10, 80)}"),
    (6, f"{LINE} " * 12),
    (7, f"{random_text(11, 20)} " + f"{LINE} " * 12),
    # Two fragments cover all of a passage's seeds before any document contains the full passage.
    (10, " ".join(HIDDEN[:35])),
    (11, " ".join(HIDDEN[15:])),
    *((doc_id, f"{random_text(doc_id, 30)} {' '.join(HIDDEN)}") for doc_id in (12, 13)),
    *(
        (100 + copy, f"{random_text(100 + copy, copy)} {OTHER}")
        for copy in range(20, 80)
    ),
    *make_edge_case_rows(),
]


def reference_edit_distance(words, source):
    row = list(range(len(source) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def covered(passages):
    return {(row.doc_id, pos) for row in passages for pos in range(row.start, row.end)}


@pytest.fixture(scope="module")
def passages(spark):
    return find_repeated_passages(make_documents_df(spark, ROWS))


@settings(deadline=None, database=None, max_examples=300)
@given(SHORT_LISTS, SHORT_LISTS)
def test_alignments_match_reference_edit_distance(words, source):
    assert edit_distance(words, source) == reference_edit_distance(words, source)
    length, source_length, edits = extend(words, source)
    assert edits == reference_edit_distance(words[:length], source[:source_length])


@pytest.mark.parametrize("seed", range(10))
def test_chain_scores_match_brute_force(seed):
    rng, best_scores = random.Random(seed), []
    anchors = sorted(
        Anchor(rng.randrange(900), rng.randrange(900), rng.randrange(8, 30))
        for _ in range(80)
    )
    for anchor in anchors:
        gains = (
            score
            - GAP_COST
            * (
                anchor.start
                - predecessor.end
                + anchor.source_start
                - predecessor.source_end
            )
            for predecessor, score in zip(anchors, best_scores, strict=False)
            if predecessor.end <= anchor.start
            and predecessor.source_end <= anchor.source_start
        )
        best_scores.append(anchor.length + max([0, *gains]))
    assert [score for score, _ in score_chains(anchors)] == pytest.approx(best_scores)


def test_periodic_text_yields_non_overlapping_chains():
    result = chains([Anchor(start, 0, 50) for start in range(151)], max_gap=100)
    assert [[anchor.start for anchor in chain] for chain in result] == [
        [0],
        [50],
        [100],
        [150],
    ]


def test_finds_exactly_the_injected_passages(passages):
    actual = {
        (row.doc_id, row.source_doc_id, row.start, row.end)
        for row in passages.collect()
        if row.doc_id != 3
    }
    copies = {(100 + copy, 1, copy, copy + 50) for copy in range(20, 80)} | {
        (13, 12, 30, 80)
    }
    assert (
        actual
        == {
            (2, 1, 31, 151),
            (4, 1, 0, 50),
            (4, 1, 110, 230),
            (4, 1, 290, 410),
            (7, 6, 20, 104),
        }
        | copies
    )


def test_aligns_edited_passage(passages):
    assert passages.filter("doc_id = 3").collect() == [(3, 1, 500, 620, 200, 320, 6)]


def test_removes_repeated_passages_and_keeps_first_occurrence(spark, passages):
    texts = {
        row.doc_id: row.text
        for row in remove_passages(make_documents_df(spark, ROWS), passages).collect()
    }
    assert texts[2] == f"{random_text(3, 31)}\n{random_text(4, 10)}"
    assert all(
        texts[doc_id] == text
        for doc_id, text in [ROWS[0], ROWS[4], *make_edge_case_rows()]
    )


def test_covers_every_50_word_span_seen_in_an_earlier_document(spark):
    rng, texts = random.Random(0), []
    for i in range(20):
        # The third text repeats the end of the second, which mostly repeats the first.
        words = random_text(f"overlap {i}", 110).split()
        texts += [words[:100], words, words[55:]]
    for i in range(10):
        words = random_text(f"excerpts {i}", 300).split()
        texts += [
            words[start : start + rng.randrange(30, 90)]
            for start in rng.choices(range(250), k=20)
        ]
    first_doc_by_ngram, repeated_positions = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated_positions |= {
                    (doc_id, pos) for pos in range(start, start + 50)
                }
    assert (
        covered(
            find_repeated_passages(
                make_documents_df(spark, list(enumerate(map(" ".join, texts))))
            ).collect()
        )
        == repeated_positions
    )


def test_finds_passages_with_evenly_spaced_edits(spark):
    rows, expected = [], []
    for i, step in enumerate([6, 7, 8, 9, 10, 12] * 5):
        source = random_text(f"spread {i}", 60).split()
        edit_positions = range(5, 55, step)
        words = [
            "x" if pos in edit_positions else word for pos, word in enumerate(source)
        ]
        rows += [(2 * i, " ".join(source)), (2 * i + 1, " ".join(words))]
        expected.append((2 * i + 1, 2 * i, 0, 60, 0, 60, len(edit_positions)))
    assert (
        sorted(find_repeated_passages(make_documents_df(spark, rows)).collect())
        == expected
    )


def test_earlier_fragments_do_not_mask_edited_passages(spark, monkeypatch):
    # Use small blocks so that documents sharing a seed are compared across multiple tiles.
    monkeypatch.setattr("feedtide.llm.passages._BLOCK_ROWS", 8)
    texts = [HIDDEN[:35], HIDDEN[15:], HIDDEN, [*HIDDEN[:25], "x", *HIDDEN[26:]]]
    for i in range(30):
        words = random_text(f"scraps {i}", 70).split()
        texts += [words[start : start + 30] for start in range(0, 50, 10)] * 4
        for copy in range(4):
            passage = apply_random_edits(" ".join(words), f"{i} {copy}", i % 10)
            texts.append(
                f"{random_text(len(texts), 60 * copy)} {passage} {random_text(f'tail {len(texts)}', i)}".split()
            )
    ngram_index, repeated_positions = {}, set()
    for doc_id, words in enumerate(texts):
        for pos in range(len(words) - 4):
            occurrences = ngram_index.setdefault(tuple(words[pos : pos + 5]), [])
            for source, source_pos in occurrences if len(words) >= 50 else ():
                left = extend(words[:pos][::-1], source[:source_pos][::-1])
                right = extend(words[pos:], source[source_pos:])
                if left[0] + right[0] >= 50:
                    repeated_positions |= {
                        (doc_id, word_pos) for word_pos in range(pos, pos + 5)
                    }
                    break
            occurrences.append((words, pos))
    result = find_repeated_passages(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert [row for row in result if row.doc_id < 4] == [(3, 2, 0, 50, 0, 50, 1)]
    assert repeated_positions <= covered(result)
    for row in result:
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (
            len(target) >= 50
            and reference_edit_distance(target, source) <= row.edits <= len(target) / 5
        )


def periodic_word_sequences(rng, num_runs):
    """Concatenate ``num_runs`` runs, each repeating a pattern of one to three words from a small vocabulary."""
    patterns = [
        ["a"],
        ["b"],
        ["c"],
        ["d", "e"],
        ["a", "e"],
        ["f", "g", "h"],
        ["i"],
        ["j"],
    ]
    return [
        word
        for _ in range(num_runs)
        for word in (rng.choice(patterns) * 40)[: rng.randrange(1, 40)]
    ]


def test_batched_extension_matches_scalar_extension():
    rng, texts = random.Random(0), []
    for i in range(600):
        words = (
            periodic_word_sequences(rng, 5)
            if i % 2
            else random_text(i, 90, vocabulary=2 + i % 9).split()
        )
        texts += [
            words,
            apply_random_edits(" ".join([*words, *"z" * 12]), i, i % 12).split(),
        ]
    word_ids = {}
    excerpts = Excerpts(
        [
            np.array(
                [word_ids.setdefault(w, len(word_ids)) for w in doc_words], "<u4"
            ).tobytes()
            for doc_words in texts
        ]
    )
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    offsets = np.array(
        [
            rng.randrange(1 + min(len(texts[target]), len(texts[source])))
            for target, source in pairs.T
        ]
    )
    left, right = excerpts.extensions(
        pairs, excerpts.starts[pairs] + offsets, excerpts.starts[pairs] + offsets
    )
    for i, (target, source, offset) in enumerate(
        zip(texts[::2], texts[1::2], offsets, strict=True)
    ):
        assert tuple(left[:, i]) == extend(target[:offset][::-1], source[:offset][::-1])
        assert tuple(right[:, i]) == extend(target[offset:], source[offset:])


def test_periodic_text_is_searched_per_run_without_missing_passages(spark, monkeypatch):
    def spy_partners(df, *args):
        row_counts.append(df.count())
        return _partners(df, *args)

    monkeypatch.setattr("feedtide.llm.passages._partners", spy_partners)
    rng = random.Random(1)
    row_counts = []
    ngram_index = {}
    repeated_positions = set()
    texts = [periodic_word_sequences(rng, 4) for _ in range(30)]
    for doc_id, words in enumerate(texts):
        for pos in range(len(words) - 4):
            for source, source_pos in ngram_index.get(tuple(words[pos : pos + 5]), ()):
                if (
                    extend(words[:pos][::-1], source[:source_pos][::-1])[0]
                    + extend(words[pos:], source[source_pos:])[0]
                    >= 50
                ):
                    repeated_positions |= {
                        (doc_id, word_pos) for word_pos in range(pos, pos + 5)
                    }
                    break
        for pos in range(len(words) - 4):
            ngram_index.setdefault(tuple(words[pos : pos + 5]), []).append((words, pos))
    result = find_repeated_passages(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert repeated_positions and repeated_positions <= covered(result)
    assert row_counts[0] < sum(map(len, texts)) / 8


def test_candidates_sharing_only_short_lines_are_pruned_before_fetching_words(
    spark, monkeypatch
):
    def spy_word_lists(*args):
        word_lists_df = _word_lists(*args)
        fetched_sizes.extend(len(row.all_words) for row in word_lists_df.collect())
        return word_lists_df

    monkeypatch.setattr("feedtide.llm.passages._word_lists", spy_word_lists)
    fetched_sizes = []
    texts = [
        f"{LINE} {random_text(i, 60)} {random_text(f'footer {i % 9}', 7)}"
        for i in range(200)
    ]
    result = find_repeated_passages(
        make_documents_df(spark, [*ROWS[7:11], *enumerate(texts, 100)])
    ).collect()
    assert result == [(13, 12, 30, 80, 30, 80, 0)]
    assert sum(fetched_sizes) < 2 * sum(len(text.split()) for text in texts)


def test_finds_all_passages_when_partitioning_changes_between_waves(spark, monkeypatch):
    def repartition_and_map_chunks(df, *args):
        return map_chunks(df.repartition(len(materialized_columns) + 1), *args)

    def spy_materialize(df, purpose):
        materialized_columns.append(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr("feedtide.llm.seeds._LEAST_WAVE_BYTES", 1)
    monkeypatch.setattr("feedtide.llm.seeds.map_chunks", repartition_and_map_chunks)
    for module in ("seeds", "passages"):
        monkeypatch.setattr(f"feedtide.llm.{module}.materialize", spy_materialize)
    materialized_columns = []
    copies = ([*HIDDEN[:pos], "x", *HIDDEN[pos + 1 :]] for pos in (18, 25, 32))
    texts = map(" ".join, [HIDDEN[:35], HIDDEN[15:], HIDDEN, *copies])
    result = find_repeated_passages(
        make_documents_df(spark, list(enumerate(texts, -2)))
    ).collect()
    assert sorted(result) == [(doc_id, 0, 0, 50, 0, 50, 1) for doc_id in (1, 2, 3)]
    assert materialized_columns.count(["pile", "bundle"]) == 3
    assert (
        materialized_columns.count(["doc_id", "at", "source_doc_id", "source_at"]) > 2
    )


def test_cleans_up_shuffle_files_and_restores_spark_conf(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    docs_df = (
        make_documents_df(spark, ROWS[:11])
        .repartition(spark.sparkContext.defaultParallelism)
        .localCheckpoint()
    )
    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(cleanup_key)
    find_repeated_passages(docs_df)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.get(cleanup_key) == original_setting
