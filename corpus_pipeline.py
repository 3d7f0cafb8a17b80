"""Build training sequences from raw documents: toxicity filtering, deduplication, decontamination and packing.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last returns document rows with all input columns. Null and empty texts pass the toxicity and
contamination filters but count as duplicates of each other, so only one is kept. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.llm.decontamination import decontaminate
from feedtide.llm.exact_dedup import drop_exact_duplicates
from feedtide.llm.jaccard_join import drop_near_duplicates
from feedtide.llm.queries import (
    read_corpus_table,
    build_sequence_layout,
    train_toxicity_model,
)
from feedtide.llm.toxicity import drop_toxic
from feedtide.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``data_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove overlong benchmark excerpts from the rest."""
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences, returning one row per document segment."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
