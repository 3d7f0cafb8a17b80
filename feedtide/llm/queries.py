"""Queries that run each corpus operator with its default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.decontamination import find_benchmark_matches
from feedtide.llm.exact_dedup import deduplicate_files
from feedtide.llm.jaccard_join import find_near_duplicate_components
from feedtide.llm.language import fit_languages, identify_languages
from feedtide.llm.licenses import scan_licenses
from feedtide.llm.packing import pack_pieces
from feedtide.llm.passages import find_repeated_passages
from feedtide.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from feedtide.llm.sharding import assign_shards, with_sizes
from feedtide.llm.tokens import tokenize_into_pieces
from feedtide.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from feedtide.sources.tables import get_table_glob

# The (fold index, number of folds) held out from each classifier's training data to measure its accuracy.
_TOXICITY_FOLD = 0, 5
_LANGUAGE_FOLD = 2, 4


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with all columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards. Shards are balanced by bytes, so ``grown_shard`` is null."""
    sizes = with_sizes(read_corpus_table(spark, data_dir)).select(
        "doc_id", "size", "text_crc32"
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(sizes).select(
        *sizes.columns, strategy, "shard", "slot", grown_shard
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SPDX license expression (null if none), license category and matched sentence ids."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
        "category",
        F.array_join("sentence_ids", " ").alias("sentence_ids"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item ids."""
    return find_benchmark_matches(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and predicted class. One fifth is ``held_out`` from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(*_TOXICITY_FOLD).alias("held_out"), "score", predicted
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*_TOXICITY_FOLD)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability. One quarter is ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(*_LANGUAGE_FOLD)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_sequence_layout(read_corpus_table(spark, data_dir))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace differences."""
    groups = deduplicate_files(spark, get_table_glob(data_dir, "documents")).groups()
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicate_components(read_corpus_table(spark, data_dir))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage of at least 50 words repeated from an earlier document, with its offsets in both."""
    return find_repeated_passages(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_pseudo_likelihood(docs, fit_masked_model(docs))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
