import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedtide.llm.ftrl import (
    Ftrl,
    SparseRows,
    sample_labelled_docs,
    margins_to_probabilities,
)
from feedtide.llm.language import fit_temperature
from feedtide.llm.queries import read_corpus_table, document_languages, toxicity_scores
from feedtide.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    write_data_dir,
)


def test_ftrl_recovers_sparse_model():
    rng = np.random.default_rng(0)
    dense = rng.random((4000, 60)) < 0.2
    true_weights = np.append([3.0, -3.0], np.zeros(58))
    targets = rng.random(4000) < margins_to_probabilities(
        (dense @ true_weights - 1)[None]
    )
    rows = SparseRows(
        np.append(0, np.cumsum(dense.sum(axis=1))),
        dense.nonzero()[1],
        np.ones(dense.sum()),
    )
    weights, bias = Ftrl(alpha=0.3, l1=30, l2=0).fit(rows, targets, 60)
    assert np.flatnonzero(weights[0]).tolist() == [0, 1]
    assert (
        weights[0, 0] > 2
        and weights[0, 1] < -2
        and bias[0, 0] == pytest.approx(-1, abs=0.3)
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, (3, 5000))
    labels = (rng.random(5000) > margins_to_probabilities(margins).cumsum(axis=0)).sum(
        axis=0
    )
    assert fit_temperature(3 * margins, labels) == pytest.approx(3, rel=0.1)


def test_sampling_respects_size_limits_and_balances_classes(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, random_text(doc_id, 10)) for doc_id in range(2000)]
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") < 100).alias("label"))
    row_limited, byte_limited = (
        sample_labelled_docs(docs_df, labels_df, 100, max_bytes).collect()
        for max_bytes in (10**6, 1600)
    )
    assert len(row_limited) == 100 and 35 < sum(row.label for row in row_limited) < 65
    assert 1500 < sum(len(row.text) for row in byte_limited) <= 1600


def test_toxic_skip_gram_is_learned_and_detected_at_any_position(spark):
    # The toxic phrase is synthetic. Clean texts contain the same two words in reverse order.
    def make_text(doc_id, num_words=30):
        return f"{random_text(doc_id, num_words)} " + (
            "you {} gnarf" if doc_id % 4 == 0 else "gnarf {} you"
        ).format(f"x{doc_id}")

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    model = fit_toxicity(
        docs_df,
        docs_df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")),
    )
    assert len(model.features) < 20
    unseen_rows = [
        (doc_id, make_text(doc_id, 20_000 if doc_id < 1004 else 30).upper())
        for doc_id in range(1000, 1100)
    ]
    filtered_df = drop_toxic(
        make_documents_df(spark, unseen_rows + make_edge_case_rows()), model
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        [row for row in unseen_rows if row[0] % 4] + make_edge_case_rows()
    )


@pytest.mark.parametrize(("toxic", "outcome"), [(None, False), (0, False), (1, True)])
def test_constant_labels_give_constant_predictions(spark, toxic, outcome):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scores = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, docs_df.withColumn("toxic", F.lit(toxic).cast("int"))),
    ).collect()
    assert [
        0 <= row.score <= 1 and (row.score >= 0.5) == outcome for row in scores
    ] == [True] * len(make_edge_case_rows())


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    toxic_predictions, clean_predictions = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_predictions) > 0.8 and np.mean(clean_predictions) < 0.01


def test_held_out_language_accuracy_and_calibration(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    accuracy, confidence = np.mean(
        [(row.lang_pred == row.lang, row.score) for row in rows if row.held_out], axis=0
    )
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.02)


def test_language_detection_handles_edge_cases_without_label_leakage(spark, tmp_path):
    alphabets = {"el": "αβγδε ", "ru": "абвгд "}
    langs = [list(alphabets)[doc_id % 2] for doc_id in range(60)]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(alphabets[lang], k=80)))
        for doc_id, lang in enumerate(langs)
    ]
    labels = [
        "leak" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang
        for doc_id, lang in enumerate(langs)
    ]
    mixed_language_rows = [(100, rows[0][1] + rows[1][1] * 500)]
    data_dir = write_data_dir(
        tmp_path,
        rows + mixed_language_rows + make_edge_case_rows(),
        langs=labels + [None] * (1 + len(make_edge_case_rows())),
    )
    result = document_languages(spark, data_dir).collect()
    predicted = {row.doc_id: row.lang_pred for row in result}
    assert [predicted[doc_id] for doc_id in (*range(60), 100)] == [*langs, "ru"]
    assert {doc_id for doc_id, lang in predicted.items() if lang == "und"} == {
        9000,
        9001,
        9002,
        9005,
    }
    assert len(result) == 61 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in result
    )
