"""Detect and remove benchmark text in training documents.

A word is a run of characters other than ASCII punctuation, spaces and control characters, with A-Z lowercased.
Words are compared by 64-bit hash. Benchmark items are compiled into a broadcast suffix automaton that each
task uses to scan its documents, so matching needs no document shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.sharding import assign_shards, with_sizes
from feedtide.llm.suffix_automaton import SuffixAutomaton
from feedtide.llm.tasks import map_texts
from feedtide.llm.words import NOT_ALPHANUMERIC, Words, remove_spans
from feedtide.operators.skew import spread
from feedtide.scratch import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds and size limits for benchmark matching.

    ``window``: consecutive item words required for a match; shorter items must match in full.
    ``coverage_percent``: percentage of matched words at which a document counts as contaminated.
    ``span_words``: matched spans longer than this are removed even from uncontaminated documents.
    ``block_bytes``: bytes of item text per broadcast automaton. Larger benchmarks take multiple passes.
    """

    window: int = 13
    coverage_percent: int = 5
    span_words: int = 50
    block_bytes: int = 4 << 20


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Match each row of ``docs`` against the benchmark ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the matched ``spans`` (word ranges ``[start, end)``), their word count
    ``n_hit``, the distinct ``item_ids`` as sorted strings, and a ``contaminated`` flag.
    Documents and items with null or empty text have no words and never match. Items with a null id are
    matched but not listed. Duplicate documents each produce a row; duplicate items count once.
    """
    return _match_documents(docs.select("doc_id", "text"), items, config).select(
        "row.doc_id",
        "found.n_words",
        "found.spans",
        "n_hit",
        "found.item_ids",
        "contaminated",
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans longer than ``config.span_words`` from the rest."""
    long_spans = F.filter(
        "found.spans", lambda span: span["end"] - span["start"] > config.span_words
    )
    return remove_spans(
        _match_documents(docs, items, config).filter(~F.col("contaminated")),
        long_spans,
        NOT_ALPHANUMERIC,
    )


def _match_documents(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return each document as a ``row`` struct with its matches (``found``), ``n_hit`` and ``contaminated``."""
    df = spread(docs).select(F.struct("*").alias("row"))
    for block_index, block in enumerate(_split_into_blocks(items, config.block_bytes)):
        automaton = SuffixAutomaton(
            Words(block["text"].combine_chunks(), NOT_ALPHANUMERIC), config.window
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (automaton, block["item_id"].to_pylist())
        )
        matches = map_texts(
            lambda texts, broadcast=broadcast: _scan(texts, *broadcast.value),
            f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>",
        )
        # Materialize between passes so that a task does not hold several automata in memory.
        df = materialize(df, "decontamination") if block_index else df
        df = df.withColumn("text", F.col("row.text")).withColumn("more", matches)
        df = df.select(
            "row",
            (
                _merge_matches(F.col("found"), F.col("more"))
                if block_index
                else F.col("more")
            ).alias("found"),
        )
    hit_count = F.aggregate(
        "found.spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    meets_coverage = 100 * F.col("n_hit") >= config.coverage_percent * F.col(
        "found.n_words"
    )
    return df.withColumn("n_hit", hit_count).withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_coverage
    )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = with_sizes(
        items.select(
            F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
    num_blocks = -(-(items.agg(F.sum("size")).first()[0] or 1) // block_bytes)
    if num_blocks == 1:
        yield items.toArrow()
        return
    sharded_items = materialize(
        assign_shards(items, num_blocks, ["text_crc32"]), "benchmark"
    )
    for block_index in range(num_blocks):
        yield sharded_items.filter(F.col("shard") == block_index).toArrow()


def _scan(
    texts: pa.Array, automaton: SuffixAutomaton, item_ids: list[str | None]
) -> tuple[np.ndarray, list, list]:
    """Return the word count, matched spans and matched item ids for each text."""
    words = Words(texts, NOT_ALPHANUMERIC)
    first, last, states = automaton.occurrences(words)
    hit_mask = (
        np.cumsum(
            np.bincount(first, minlength=len(words) + 1)
            - np.bincount(last + 1, minlength=len(words) + 1)
        )
        > 0
    )
    spans: list[list] = [[] for _ in texts]
    matched_ids: list[set] = [set() for _ in texts]
    for text_index, state in set(
        zip(words.owners[last].tolist(), states.tolist(), strict=True)
    ):
        matched_ids[text_index].update(
            item_ids[item_index] for item_index in automaton.holders[state]
        )
    for text_index in set(words.owners[last].tolist()):
        text_mask = hit_mask[words.bounds[text_index] : words.bounds[text_index + 1]]
        boundaries = np.flatnonzero(
            np.diff(text_mask, prepend=False, append=False)
        ).tolist()
        spans[text_index] = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    return words.counts, spans, [sorted(ids - {None}) for ids in matched_ids]


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the match results from two passes over the same document."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(
        F.sort_array(F.concat(left["spans"], right["spans"])),
        F.array().cast(_SPANS_TYPE),
        merge_span,
    )
    item_ids = F.sort_array(F.array_union(left["item_ids"], right["item_ids"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )
