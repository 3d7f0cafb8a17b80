import pytest

import corpus_pipeline
from feedtide.llm import queries
from feedtide.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    write_data_dir,
)

QUERIES = [
    queries.shared_passages,
    queries.balanced_shards,
    queries.document_licenses,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.exact_duplicates,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path, [])).collect() == []


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # The toxic word and the benchmark item are synthetic.
    benchmark_item = random_text("item", 60)
    clean_rows = [(doc_id, random_text(doc_id, 200)) for doc_id in range(150)]
    toxic_rows = [(200 + i, f"{random_text(-i - 1, 50)} gnarf") for i in range(40)]
    injected_rows = [
        (300, clean_rows[0][1].replace(" ", "\n")),
        (301, apply_random_edits(clean_rows[1][1], 0, 1)),
        (302, f"{benchmark_item} and more"),
    ]
    row_with_quote = (303, f"{random_text('quoting', 2000)} {benchmark_item}")
    labels = [(doc_id, 0) for doc_id, _ in clean_rows] + [
        (doc_id, 1) for doc_id, _ in toxic_rows[:30]
    ]
    data_dir = write_data_dir(
        tmp_path,
        [
            *clean_rows,
            *toxic_rows,
            *injected_rows,
            row_with_quote,
            *make_edge_case_rows(),
        ],
        [(0, benchmark_item)],
        labels,
    )

    docs_df, dropped_ids = queries.read_corpus_table(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        )
        docs_df = filtered_df
    assert dropped_ids == {
        "toxicity": [doc_id for doc_id, _ in toxic_rows],
        "exact_dedup": [300, 9000, 9001, 9100],
        "near_duplicates": [301],
        "decontamination": [302],
    }
    trimmed_row = docs_df.filter("doc_id = 303").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        row_with_quote[1].removesuffix(benchmark_item),
        len(trimmed_row.text),
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {row.doc_id for row in pieces_df.collect()} == {
        row.doc_id for row in docs_df.select("doc_id").collect()
    }
