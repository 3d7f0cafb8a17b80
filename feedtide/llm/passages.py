"""Find and remove exact and near-duplicate passages across documents.

Every word k-mer is a seed, short enough to fit between the allowed edits. Each seed is joined to its first
occurrence, in the document with the smallest id, so matches grow linearly with the number of copies, not
quadratically. The matches between a document and a source are chained and aligned in ``chaining``, which
only requires fetching the words around each chain.

The documents where a passage's seeds first occur may contain only fragments of it. A second pass, in ``partners``,
therefore checks each uncovered seed against all its earlier occurrences. Afterwards, a document's passages
cover every seed that extends to a passage with any earlier document, as well as every exact repeat.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from feedtide.llm.chaining import (
    EDIT_COST,
    Anchor,
    Passage,
    align,
    build_anchors,
    chains,
)
from feedtide.llm.excerpts import WORD_BYTES, Excerpts
from feedtide.llm.partners import SeedExcerpts
from feedtide.llm.seeds import CELL_SIZE, find_shared_seeds, wave_count
from feedtide.llm.tasks import (
    join_with_auto_broadcast,
    map_chunks,
    map_rows,
    select_texts,
)
from feedtide.llm.words import WHITESPACE, Words, remove_spans
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import materialize, shuffles_freed

_PAIR_SCHEMA = "doc_id bigint, source_doc_id bigint"
# A cell's rows are split into blocks of roughly this size, which are searched pairwise.
_BLOCK_ROWS = 4096
# Repetitions of periodic text within a window of this many words are merged into one row.
_PERIODIC_WORDS = 256
# Word hashes truncated to this many bytes are enough to prune most rows.
_SHORT_WORD_BYTES = 1
# Shuffle size of a row, excluding its excerpt.
_EXCERPT_ROW_BYTES = 48


@dataclass(frozen=True)
class PassageConfig:
    """Settings for detecting repeated passages of at least ``min_words`` words.

    Every run of ``seed_words`` words is a seed. An alignment needs ``EDIT_COST`` consecutive matching words to
    improve its score, so longer seeds would miss passages. A chain bridges at most ``max_gap`` words without a
    seed, and its ends are extended by up to the same distance.
    """

    min_words: int = 50
    seed_words: int = EDIT_COST
    max_gap: int = 100

    def __post_init__(self) -> None:
        if self.min_words <= self.seed_words:
            raise ValueError("min_words must leave room for two seeds")


def find_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row for each passage that also appears in a document with a smaller id.

    Each row has ``doc_id`` and its word range [``start``, ``end``), the same for ``source_doc_id``, and the number
    of ``edits`` between the two (at most one per five words). Words are split on ASCII whitespace, with A-Z
    lowercased. Null, empty and short texts have no passages, and rows with a null id are dropped.
    Rows that share an id are one document: they are not matched against each other, and duplicate rows count once.
    """

    def select_likely_chains(anchors: list[Anchor]) -> Iterable[list[Anchor]]:
        """Build chains, deferring short single anchors to the second pass, which prunes most without aligning."""
        return (
            chain
            for chain in chains(anchors, config.max_gap)
            if chain[1:] or chain[0].length >= config.min_words
        )

    def select_all_chains(anchors: list[Anchor]) -> Iterable[list[Anchor]]:
        """Return multi-anchor chains plus each anchor on its own, since chaining drops overlapping anchors."""
        return [
            *(chain for chain in chains(anchors, config.max_gap) if chain[1:]),
            *([anchor] for anchor in anchors),
        ]

    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    is_single_short_run = (F.size("runs") == 3) & (
        F.col("runs")[2] + config.seed_words <= config.min_words
    )
    with shuffles_freed(docs.sparkSession):
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shared_seeds = materialize(
            find_shared_seeds(texts, config.seed_words, config.max_gap, text_bytes),
            "passages",
        )
        chains_df = _build_chains(
            _group_matches_by_pair(shared_seeds).filter(~is_single_short_run),
            config,
            select_likely_chains,
        )
        first_pass = materialize(
            _align_chains(chains_df, texts, config).distinct(), "passages"
        )
        spans = materialize(_collect_spans(first_pass), "passages")
        matches = _partners(
            _find_uncovered_cells(shared_seeds, spans, config),
            texts,
            config,
            text_bytes,
        )
        second_pass = _align_chains(
            _build_chains(_group_matches_by_pair(matches), config, select_all_chains),
            texts,
            config,
        )
    return first_pass.union(_filter_new_passages(second_pass, spans))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the texts of ``docs``, keeping each passage in the earliest document that has it."""
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        _collect_spans(passages), "doc_id", "left"
    )
    return remove_spans(rows, F.col("spans"), WHITESPACE)


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _find_uncovered_cells(
    shared_seeds: DataFrame, spans: DataFrame, config: PassageConfig
) -> DataFrame:
    """Build ``SeedExcerpts`` rows for cells with a seed that occurs in a later document outside its ``spans``.

    A seed is identified by the position of its first occurrence, so all occurrences map to the same cell and bit.
    """

    def seed_mask(first: Column, end: Column) -> Column:
        """Return a bitmask of the cell's seeds that start in the word range [``first``, ``end``)."""
        bit_indices = (
            F.least(F.greatest(offset - base, F.lit(0)), F.lit(CELL_SIZE)).cast("int")
            for offset in (first, end)
        )
        low, high = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            for bit_index in bit_indices
        )
        return high - low

    def clear_covered_seeds(mask: Column, span: Column) -> Column:
        return mask.bitwiseAND(
            F.bitwise_not(seed_mask(span["start"], span["end"] - config.seed_words + 1))
        )

    seed_index = F.col("source_at") % CELL_SIZE
    base = F.col("at") - seed_index
    excerpt_length = F.col("to") - F.col("from")
    can_query = (F.col("doc_id") > F.col("source_doc_id")) & (
        excerpt_length >= config.min_words
    )
    # Each edit can make the source a word shorter than the passage.
    eligible_seeds = shared_seeds.filter(
        F.col("plain")
        & (excerpt_length >= config.min_words - config.min_words // EDIT_COST)
    )
    rows = (
        eligible_seeds.repartition("doc_id")
        .join(spans, "doc_id", "left")
        .withColumn("holds", seed_mask(F.col("at"), F.col("at") + F.col("seeds")))
        .withColumn(
            "seeks",
            F.when(
                can_query,
                F.coalesce(F.aggregate("spans", "holds", clear_covered_seeds), "holds"),
            ).otherwise(0),
        )
        .groupBy(
            "doc_id",
            F.xxhash64("source_doc_id", F.col("source_at") - seed_index).alias("cell"),
            base.alias("base"),
        )
        .agg(
            *(F.bit_or(name).alias(name) for name in ("holds", "seeks")),
            *_extent_aggregates(),
        )
    )
    rows = materialize(_merge_periodic_runs(rows), "passages")
    queries_by_cell = rows.filter("seeks > 0").groupBy("cell")
    query_cells = materialize(
        queries_by_cell.agg(
            F.bit_or("seeks").alias("sought"), F.max("doc_id").alias("last")
        ),
        "passages",
    )
    is_source = (F.col("holds").bitwiseAND(F.col("sought")) > 0) & (
        F.col("doc_id") < F.col("last")
    )
    rows = join_with_auto_broadcast(rows, query_cells, ["cell"]).filter(
        is_source | (F.col("seeks") > 0)
    )
    return materialize(rows.drop("sought", "last"), "passages")


def _merge_periodic_runs(rows: DataFrame) -> DataFrame:
    """Merge adjacent repetitions of the same consecutive seeds into one row, with the count in ``times``."""
    group_keys = ("doc_id", "cell", "holds", "seeks")
    seed_mask = F.col("holds")
    is_contiguous = (seed_mask + seed_mask.bitwiseAND(-seed_mask)).bitwiseAND(
        seed_mask
    ) == 0
    run_offset = F.when(
        is_contiguous,
        F.bit_count(seed_mask)
        * F.row_number().over(Window.partitionBy(*group_keys).orderBy("base")),
    )
    return (
        rows.withColumn("run", F.col("base") - run_offset.otherwise(0))
        .withColumn("part", F.floor(F.col("base") / _PERIODIC_WORDS))
        .groupBy(*group_keys, "run", "part")
        .agg(
            F.min("base").alias("base"),
            F.count("*").alias("times"),
            *_extent_aggregates(),
        )
        .drop("run", "part")
    )


def _extent_aggregates() -> list[Column]:
    """Return aggregate expressions for the word range that spans all excerpts in a group."""
    return [F.min("from").alias("from"), F.max("to").alias("to")]


def _partners(
    rows: DataFrame, texts: DataFrame, config: PassageConfig, text_bytes: int
) -> DataFrame:
    """Find seed matches with ``SeedExcerpts``, pruning most rows on truncated hashes before fetching full ones."""
    match_columns = ("doc_id", "source_doc_id", "at", "source_at")
    input_columns = rows.columns

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return (
            SeedExcerpts(tile, config.seed_words, config.min_words, _SHORT_WORD_BYTES)
            .candidates()
            .select(input_columns)
        )

    def find_matches(tile: pa.Table) -> pa.Table:
        return pa.table(
            SeedExcerpts(tile, config.seed_words, config.min_words).matches(),
            match_columns,
        )

    def deduplicate_candidates(df: DataFrame) -> DataFrame:
        return df.groupBy(df.drop("seeks").columns).agg(
            F.bit_or("seeks").alias("seeks")
        )

    def select_earliest_matches(matches: DataFrame) -> DataFrame:
        source = F.min(F.struct("source_doc_id", "source_at")).alias("source")
        return (
            matches.groupBy("doc_id", "at")
            .agg(source)
            .select("doc_id", "at", "source.*")
        )

    waves = _iter_tile_waves(rows, texts, _SHORT_WORD_BYTES, text_bytes)
    candidates = _merge_incrementally(
        (tiles.applyInArrow(filter_candidates, rows.schema) for tiles in waves),
        deduplicate_candidates,
    )
    waves = _iter_tile_waves(candidates, texts, WORD_BYTES, text_bytes)
    wave_matches = (
        tiles.applyInArrow(find_matches, f"{_PAIR_SCHEMA}, at bigint, source_at bigint")
        for tiles in waves
    )
    return _merge_incrementally(wave_matches, select_earliest_matches).withColumn(
        "seeds", F.lit(1)
    )


def _iter_tile_waves(
    rows: DataFrame, texts: DataFrame, word_bytes: int, text_bytes: int
) -> Iterator[GroupedData]:
    """Join ``rows`` to their excerpts and group them by tile, one batch (wave) of tiles at a time.

    Any two rows of a cell share a tile, and small cells are packed together. Excerpt overlap and replication
    across tiles grow with the corpus, so each wave is sized in proportion to ``text_bytes``.
    """
    num_blocks = F.greatest(F.ceil(F.count("*") / _BLOCK_ROWS), F.lit(2))
    cell_bytes = F.sum(word_bytes * (F.col("to") - F.col("from")) + _EXCERPT_ROW_BYTES)
    cell_sizes = rows.groupBy("cell").agg(
        F.count("*").alias("count"),
        cell_bytes.alias("bytes"),
        num_blocks.alias("blocks"),
    )
    cell_sizes = materialize(cell_sizes, "passages")
    totals = cell_sizes.agg(
        *(F.sum(F.col(name) * (F.col("blocks") - 1)) for name in ("count", "bytes"))
    ).first()
    shuffle_rows, shuffle_bytes = (total or 0 for total in totals)
    num_waves = wave_count(shuffle_bytes, text_bytes)
    num_tiles = max(
        shuffle_rows // _BLOCK_ROWS,
        num_waves * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    block_id = F.pmod(F.xxhash64("doc_id", "base"), "blocks")
    tile_id = F.pmod(
        F.xxhash64("cell", F.least(block_id, "other"), F.greatest(block_id, "other")),
        F.lit(num_tiles),
    )
    tiled_rows = (
        join_with_auto_broadcast(
            rows,
            cell_sizes.filter("blocks > 2").select("cell", "blocks"),
            ["cell"],
            "left",
        )
        .fillna({"blocks": 2})
        .join(_word_lists(texts, rows, "doc_id", word_bytes), "doc_id")
        .withColumn("excerpt", _slice_words(F.col("from"), F.col("to"), word_bytes))
        .withColumn(
            "other",
            F.explode(
                F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block_id)
            ),
        )
        .select(*rows.columns, "excerpt", tile_id.alias("tile"))
    )
    return (
        tiled_rows.filter(F.col("tile") % num_waves == wave).groupBy("tile")
        for wave in range(num_waves)
    )


def _merge_incrementally(
    parts: Iterable[DataFrame], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge`` to each of ``parts`` and materialize them sequentially, then merge their union."""
    first, *rest = (materialize(merge(part), "passages") for part in parts)
    return (
        materialize(merge(reduce(DataFrame.union, rest, first)), "passages")
        if rest
        else first
    )


def _filter_new_passages(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep the ``passages`` with a word not covered by ``spans`` or by a longer passage of the same document."""

    def select_uncovered(
        doc_id: int, candidates: list[dict], existing_spans: list[dict] | None
    ) -> Iterator[tuple]:
        covered = np.zeros(max(passage["end"] for passage in candidates), bool)
        for span in existing_spans or ():
            covered[span["start"] : span["end"]] = True
        for passage in sorted(
            candidates, key=lambda p: (p["start"] - p["end"], *p.values())
        ):
            if not covered[passage["start"] : passage["end"]].all():
                covered[passage["start"] : passage["end"]] = True
                yield doc_id, *passage.values()

    candidates = passages.groupBy("doc_id").agg(
        F.collect_set(F.struct(*passages.columns[1:])).alias("candidates")
    )
    return map_rows(
        candidates.join(spans, "doc_id", "left"),
        select_uncovered,
        passages.schema.toDDL(),
    )


def _group_matches_by_pair(matches: DataFrame) -> DataFrame:
    """Group matches by document and earlier source into ``runs``: flattened (start, source start, seed count) triples.

    A pair has at most twice as many runs as the document has words.
    """
    runs = F.flatten(F.collect_list(F.array("at", "source_at", "seeds"))).alias("runs")
    return (
        matches.filter(F.col("doc_id") > F.col("source_doc_id"))
        .groupBy("doc_id", "source_doc_id")
        .agg(runs)
    )


def _build_chains(
    pairs: DataFrame,
    config: PassageConfig,
    select_chains: Callable[[list[Anchor]], Iterable[list]],
) -> DataFrame:
    """Return one row per chain from ``select_chains``, with its ``anchors`` and the word ranges alignment may read."""
    seed_words = config.seed_words
    max_gap = config.max_gap

    def build_chain_rows(
        doc_id: int, source_id: int, runs: list[int]
    ) -> Iterator[tuple]:
        for chain in select_chains(
            build_anchors(
                zip(runs[::3], runs[1::3], runs[2::3], strict=True), seed_words
            )
        ):
            first, last = chain[0], chain[-1]
            start, source_start = max(first.start - max_gap, 0), max(
                first.source_start - max_gap, 0
            )
            anchors = [
                (
                    anchor.start - start,
                    anchor.source_start - source_start,
                    anchor.length,
                )
                for anchor in chain
            ]
            yield doc_id, source_id, start, last.end + max_gap, source_start, last.source_end + max_gap, anchors

    schema = f"{_PAIR_SCHEMA}, from int, to int, source_from int, source_to int, anchors array<array<int>>"
    return materialize(map_rows(pairs, build_chain_rows, schema), "passages")


def _word_lists(
    texts: DataFrame, rows: DataFrame, id_col: str, word_bytes: int = WORD_BYTES
) -> DataFrame:
    """Encode the texts referenced by ``rows[id_col]`` as ``all_words``, using a ``word_bytes``-byte hash per word."""

    def encode(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"], WHITESPACE)
        hashes = words.hashes.astype(f"<u{word_bytes}")
        return [
            chunk["doc_id"],
            [
                hashes[start:end].tobytes()
                for start, end in pairwise(words.bounds.tolist())
            ],
        ]

    referenced_texts = join_with_auto_broadcast(
        texts,
        rows.select(F.col(id_col).alias("doc_id")).distinct(),
        ["doc_id"],
        "left_semi",
    )
    return map_chunks(referenced_texts, encode, f"{id_col} bigint, all_words binary")


def _slice_words(first: Column, last: Column, word_bytes: int = WORD_BYTES) -> Column:
    """Slice ``all_words`` to the word range [``first``, ``last``)."""
    return F.substring("all_words", word_bytes * first + 1, word_bytes * (last - first))


def _align_chains(
    chains_df: DataFrame, texts: DataFrame, config: PassageConfig
) -> DataFrame:
    """Align the chains, extend each alignment at both ends, and return passages of at least ``min_words`` words."""

    def align_chunk(chunk: pa.RecordBatch) -> list:
        doc_texts = chunk["text"].to_pylist()
        source_texts = chunk["source"].to_pylist()
        alignments = [
            (row_index, *alignment)
            for row_index, (anchors, *text_pair) in enumerate(
                zip(chunk["anchors"].to_pylist(), doc_texts, source_texts, strict=True)
            )
            for alignment in align(
                map(Anchor._make, anchors), *(array("I", text) for text in text_pair)
            )
        ]
        row_index, start, end, source_start, source_end, edits = (
            np.array(alignments, np.int64).reshape(-1, 6).T
        )
        excerpts = Excerpts(doc_texts + source_texts)
        pairs = np.stack([row_index, row_index + len(doc_texts)])
        starts, ends = np.stack([start, source_start]), np.stack([end, source_end])
        left, right = excerpts.extensions(
            pairs, excerpts.starts[pairs] + starts, excerpts.starts[pairs] + ends
        )
        doc_id, source_id, *offsets = (
            chunk[name].to_numpy()[row_index] for name in location_columns
        )
        starts, ends = starts + offsets - left[:2], ends + offsets + right[:2]
        columns = (
            doc_id,
            source_id,
            starts[0],
            ends[0],
            starts[1],
            ends[1],
            edits + left[2] + right[2],
        )
        return [column[ends[0] - starts[0] >= config.min_words] for column in columns]

    def load_word_hashes(id_col: str) -> DataFrame:
        return _word_lists(texts, chains_df, id_col).repartition(id_col).distinct()

    location_columns = "doc_id", "source_doc_id", "from", "source_from"
    alignment_inputs = (
        join_lookup_table(
            chains_df, load_word_hashes("source_doc_id"), ["source_doc_id"], small=False
        )
        .withColumn("source", _slice_words(F.col("source_from"), F.col("source_to")))
        .drop("all_words")
        .join(load_word_hashes("doc_id"), "doc_id")
        .select(
            *location_columns,
            "anchors",
            _slice_words(F.col("from"), F.col("to")).alias("text"),
            "source",
        )
    )
    return map_chunks(
        alignment_inputs,
        align_chunk,
        ", ".join([_PAIR_SCHEMA, *(f"{name} bigint" for name in Passage._fields)]),
    )
