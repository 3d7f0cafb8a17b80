"""Exact self-join on the Jaccard similarity of word shingles, producing connected components of near duplicates.

Edges are found with count-vector R-trees (``count_tree``). A tree over the whole corpus would not fit in one
task, so documents are first blocked into *cells* such that any two similar documents share a cell:

1. Shingles are ordered from rare to common using a corpus-wide frequency sketch. Similar sets share a prefix
   shingle under any fixed order (prefix filtering, Xiao et al., 2008); the sketch only keeps the cells small.
2. Documents that share a prefix shingle go to the cell of their *leader*, the one with the most common shingles.
3. A prefilter on coarse count vectors prunes false positives. Texts are fetched only for the remaining candidates.
4. A large cell is split into tiles that each include the leader, which connects a large group of near duplicates
   in linear time. Documents left outside the cell's largest component are then compared against all other tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.count_tree import CountTree, build_count_vector, verify_similarity
from feedtide.llm.tasks import (
    join_with_auto_broadcast,
    map_chunks,
    sum_partition_vectors,
    select_texts,
)
from feedtide.llm.words import GOLDEN_GAMMA, WHITESPACE, Words, distinct, mix, positions
from feedtide.operators.graphs import connected_components
from feedtide.operators.skew import join_lookup_table, with_group_sums
from feedtide.scratch import materialize

_SKETCH_BITS = 21
# One in this many members of a large cell also goes to a second tile, connecting tiles independently of the leader.
_TILE_OVERLAP = 16
# Maximum shingles per group in a coarse vector. These vectors are small, so one task can prefilter several tiles.
_COARSENING_FACTOR = 4
_MAX_PREFILTER_TILES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``words`` is the shingle size and ``percent`` the minimum Jaccard similarity.

    The tile settings never affect the result. A tile holds about ``tile_documents`` documents, or fewer
    if their total shingle count would exceed ``tile_shingles``.
    """

    words: int = 5
    percent: int = 80
    tile_documents: int = 512
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )


def find_near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Texts are split on ASCII whitespace with A-Z lowercased; shingles are compared by 64-bit hash.
    A text shorter than the shingle size is a single shingle. A null, empty or blank text has no shingles and never
    matches. A row with a null id never matches either, and its component is null. Rows sharing an id are one node.
    """
    texts = select_texts(docs)
    postings = materialize(_build_shared_postings(texts, config), "near-duplicates")
    doc_vectors = postings.filter("first").select("doc_id", "size", "vector")
    members = _with_tile_counts(
        _assign_cells(postings.filter("matchable").drop("vector")), config
    )
    members = _with_tile_counts(_prefilter_cells(members, doc_vectors, config), config)
    candidate_texts = join_with_auto_broadcast(
        texts, members.select("doc_id"), ["doc_id"], "left_semi"
    )
    candidate_texts = materialize(candidate_texts.distinct(), "near-duplicates")

    components = connected_components(
        _find_edges(_assign_tiles(members), candidate_texts, config)
    )
    components = materialize(components.toDF("doc_id", "class"), "near-duplicates")
    tile_pairs = materialize(
        _assign_tile_pairs(members.filter(F.col("tiles") > 1), components, config),
        "near-duplicates",
    )
    cross_tile_edges = materialize(
        _find_edges(tile_pairs, candidate_texts, config), "near-duplicates"
    )

    result = _with_component(doc_vectors, components)
    if not cross_tile_edges.isEmpty():
        merged = materialize(
            connected_components(cross_tile_edges).toDF("class", "merged"),
            "near-duplicates",
        )
        result = join_lookup_table(result, merged, ["class"], "left").withColumn(
            "class", F.coalesce("merged", "class")
        )
    return result.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("class").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with the smallest id in their component and rows with a null id."""
    components = find_near_duplicate_components(docs, config)
    duplicate_ids = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"),
        "near-duplicates",
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return join_with_auto_broadcast(
        rows, duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words(texts, WHITESPACE)
    starts, hashes = words.grams(range(shingle_size))
    sets = [
        distinct(hashes[start:end])
        for start, end in pairwise(np.searchsorted(starts, words.bounds).tolist())
    ]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < shingle_size)):
        word_hashes = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        sets[i] = mix(
            word_hashes + GOLDEN_GAMMA * np.arange(len(word_hashes), dtype=np.uint64)
        ).sum(keepdims=True)
    return sets


def _sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SKETCH_BITS)).view(np.int64)


def _estimate_frequency_levels(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return each sketch bucket's quantized count, after subtracting the noise floor caused by rare shingles."""

    def update_sketch(sketch: np.ndarray, chunks: Iterator[pa.Array]) -> None:
        for chunk in chunks:
            np.add.at(
                sketch,
                _sketch_buckets(
                    np.concatenate(build_shingle_sets(chunk, shingle_size))
                ),
                np.float32(1),
            )

    sketch = sum_partition_vectors(texts, update_sketch, 1 << _SKETCH_BITS, np.float32)
    return _quantize_frequency(np.maximum(sketch - np.median(sketch), 0))


def _quantize_frequency(doc_frequency: np.ndarray | int) -> np.ndarray:
    return (5 * np.log2(1 + doc_frequency)).astype(np.uint8)


def _build_shared_postings(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the prefix-shingle postings that may yield a match (``matchable``), plus each document's ``first``.

    The first posting holds the document's coarse count ``vector``.
    ``reach`` is the size of the largest set that can match if this is the first shingle they share.
    """
    percent = config.percent
    hot_level = _quantize_frequency(config.tile_documents // 4)
    levels_bc = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, config.words)
    )

    def build_postings(chunk: pa.RecordBatch) -> list:
        sets = build_shingle_sets(chunk["text"], config.words)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes * (100 - percent) // 100 + 1
        prefixes = []
        mean_levels = []
        for shingles, length in zip(sets, prefix_lengths, strict=True):
            levels = levels_bc.value[_sketch_buckets(shingles)]
            prefixes.append(
                shingles[levels.argsort(kind="stable")[:length]]
                if len(levels)
                else np.zeros(1, np.uint64)
            )
            mean_levels.append(256 * int(levels.sum()) // max(len(levels), 1))
        doc_index = np.repeat(np.arange(len(sets)), prefix_lengths)
        position = positions(prefix_lengths)
        shingle = np.concatenate(prefixes)
        size = sizes[doc_index]
        is_hot = levels_bc.value[_sketch_buckets(shingle)] >= hot_level
        max_match_size = (size - position) * (100 + percent) // percent - size
        ids = chunk["doc_id"].take(doc_index)
        vectors = pa.array(
            [
                build_count_vector(
                    shingles, len(shingles) // _COARSENING_FACTOR
                ).tobytes()
                for shingles in sets
            ]
        )
        vector = vectors.take(pa.array(doc_index, mask=position > 0))
        return [
            shingle.view(np.int64),
            ids,
            size,
            max_match_size,
            np.array(mean_levels)[doc_index],
            is_hot,
            vector,
        ]

    schema = "shingle bigint, doc_id bigint, size bigint, reach bigint, typical bigint, crowded boolean, vector binary"
    # Postings of a rare shingle share a window partition. Hot shingles are salted and always pass the size filter.
    partition_key = F.when(
        F.col("crowded") | (F.col("size") == 0), F.xxhash64("shingle", "doc_id")
    ).otherwise(F.col("shingle"))
    shingle_window = Window.partitionBy("spot")
    size_window = shingle_window.orderBy("size", "doc_id")
    has_smaller = F.max("reach").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("size")
    has_larger = F.lead("size").over(size_window) <= F.col("reach")
    is_eligible = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return (
        map_chunks(texts, build_postings, schema)
        .withColumn("spot", partition_key)
        .withColumn("holders", F.count("*").over(shingle_window))
        .withColumn("first", F.col("vector").isNotNull())
        .filter((F.col("holders") > 1) | F.col("crowded") | F.col("first"))
        .withColumn(
            "matchable", is_eligible & (F.col("crowded") | has_smaller | has_larger)
        )
        .filter(F.col("matchable") | F.col("first"))
        .drop("spot", "holders", "crowded")
    )


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Return one row per document and ``cell`` it belongs to. A cell is keyed by its leader's id."""
    blocks = postings.groupBy("shingle").agg(
        F.min(F.struct(-F.col("typical"), "doc_id"))["doc_id"].alias("cell"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        F.min(F.when(F.col("reach") >= F.col("size"), F.col("size"))).alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    in_range = (F.col("reach") >= F.col("smallest")) & (
        F.col("size") <= F.col("farthest")
    )
    joined = join_lookup_table(
        postings, blocks.filter("shared"), ["shingle"], small=False
    )
    return (
        joined.filter(in_range)
        .groupBy("cell", "doc_id")
        .agg(F.max("size").alias("size"))
    )


def _with_tile_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add the number of ``tiles`` each member's cell needs and materialize the result."""
    members = with_group_sums(
        materialize(members, "near-duplicates"), ["cell"], tiles=_tile_load(config)
    )
    return materialize(
        members.withColumn("tiles", F.ceil("tiles").cast("bigint")), "near-duplicates"
    )


def _prefilter_cells(
    members: DataFrame, doc_vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split all but the largest cells into groups connected under the similarity bound, and drop singletons.

    Each group becomes a cell keyed by its smallest id, so a group found in several cells is verified only once.
    """

    def split_cell(cell: pa.Table) -> pa.Table:
        ids = cell["doc_id"].to_numpy()
        vectors = [np.frombuffer(vec.as_buffer(), np.uint8) for vec in cell["vector"]]
        groups = CountTree(vectors, cell["size"].to_numpy(), config.percent).connect(
            ids
        )
        regrouped = pa.table({"cell": groups, "doc_id": ids, "size": cell["size"]})
        return regrouped.filter(np.isin(groups, groups[groups != ids]))

    is_small_cell = F.col("tiles") <= _MAX_PREFILTER_TILES
    columns = ["cell", "doc_id", "size"]
    member_vectors = (
        members.filter(is_small_cell)
        .select("cell", "doc_id")
        .join(doc_vectors.distinct(), "doc_id")
    )
    prefiltered = member_vectors.groupBy("cell").applyInArrow(
        split_cell, "cell bigint, doc_id bigint, size bigint"
    )
    return prefiltered.union(members.filter(~is_small_cell).select(*columns)).distinct()


def _tile_load(config: SimilarityConfig) -> Column:
    """Return the fraction of a tile that a document occupies, as a decimal so that sums are deterministic."""
    fraction = F.greatest(
        F.col("size") / config.tile_shingles, F.lit(1 / config.tile_documents)
    )
    return fraction.cast("decimal(18, 9)")


def _hash_bucket(num_buckets: Column | int, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), num_buckets)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile, a sample of members to a second tile, and the leader to every tile."""
    num_tiles = F.col("tiles")
    tile_ids = F.array(
        _hash_bucket(num_tiles, 0),
        F.when(
            _hash_bucket(_TILE_OVERLAP, 1) == 0, _hash_bucket(num_tiles, 2)
        ).otherwise(_hash_bucket(num_tiles, 0)),
    )
    tile_ids = F.when(
        F.col("doc_id") == F.col("cell"), F.sequence(F.lit(0), num_tiles - 1)
    ).otherwise(tile_ids)
    tile = F.explode(F.array_distinct(tile_ids)).alias("tile")
    return members.select("cell", tile, "doc_id", F.col("doc_id").alias("class"))


def _assign_tile_pairs(
    members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign tile pairs so that any two members of a cell share one, unless both are in its largest component.

    Members of the other (minor) components fill the first tiles, each paired with itself and every later tile.
    """
    members = _with_component(
        members.select("cell", "doc_id", _tile_load(config).alias("load")), components
    )
    loads = members.groupBy("cell", "class").agg(F.sum("load").alias("load"))
    layouts = loads.groupBy("cell").agg(
        F.max(F.struct("load", "class"))["class"].alias("main"),
        F.ceil(F.max("load")).cast("bigint").alias("main_tiles"),
        F.ceil(F.sum("load") - F.max("load")).cast("bigint").alias("stray_tiles"),
    )
    is_minor = F.col("class") != F.col("main")
    minor_tiles = F.col("stray_tiles")
    main_tiles = F.col("main_tiles")
    tile_id = F.when(is_minor, _hash_bucket(minor_tiles, 3)).otherwise(
        minor_tiles + _hash_bucket(main_tiles, 3)
    )
    paired_ids = F.sequence(
        F.lit(0), F.when(is_minor, minor_tiles + main_tiles).otherwise(minor_tiles) - 1
    )
    assigned = join_lookup_table(
        members, layouts.filter(minor_tiles > 0), ["cell"], small=False
    )
    assigned = assigned.select(
        "cell",
        tile_id.alias("own"),
        F.explode(paired_ids).alias("partner"),
        "doc_id",
        "class",
    )
    pair_key = F.shiftleft(F.least("own", "partner"), 32) + F.greatest("own", "partner")
    return assigned.select("cell", pair_key.alias("tile"), "doc_id", "class")


def _find_edges(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) between the components of similar documents within each cell and tile.

    Shingle hashes are recomputed per tile because they take twice as much shuffle space as the text.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        sets = build_shingle_sets(tile["text"], config.words)
        sizes = list(map(len, sets))
        old_labels = tile["class"].to_numpy()
        percent = config.percent
        num_groups = sum(sizes) // len(sizes)
        tree = CountTree(
            [build_count_vector(shingles, num_groups) for shingles in sets],
            sizes,
            percent,
        )
        new_labels = tree.connect(
            old_labels, lambda i, j: verify_similarity(sets[i], sets[j], percent)
        )
        return pa.table({"a": new_labels, "b": old_labels}).filter(
            new_labels != old_labels
        )

    return (
        join_with_auto_broadcast(texts, assignments, ["doc_id"])
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, "a bigint, b bigint")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "class", F.coalesce("class", "doc_id")
    )
