"""Find the word k-mers shared by multiple documents, and the source document (lowest ``doc_id``) of each.

K-mers are serialized into binary bundles and shuffled twice: by hash (``bucket``) to look up their source
documents, then back by the key of their input chunk (``lot``). When a k-mer repeats within a chunk, only its
first and last occurrences go to its hash bucket. The rest (followers) are distributed evenly across buckets and
later copy the result of the first occurrence (their leader), so a hot k-mer does not skew any bucket.

The full set of k-mers is larger than the input text, so it is split by hash into multiple passes, and each pass
materializes only its shared k-mers. The results of all passes are then partitioned by document (``pile``), and
adjacent seeds are merged into runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedtide.llm.chaining import EDIT_COST
from feedtide.llm.tasks import map_chunks
from feedtide.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE,
    Words,
    distinct,
    mix,
    positions,
    run_starts,
)
from feedtide.scratch import materialize

# Number of consecutive source-document seeds per cell. Documents containing a cell's seeds are searched together.
CELL_SIZE = 32
# Bytes of input text whose k-mers are sorted together.
_BUCKET_BYTES = 4 << 20
# Target shuffle size per pass, as a fraction of the text size. Small inputs need only one pass.
_WAVE_SHARE = 0.5
_LEAST_WAVE_BYTES = 64 << 20
# Approximate bytes of k-mers shuffled per byte of prose.
_SEED_WEIGHT = 1.4
# 48 hash bits distinguish k-mers within a bucket. Words are compared before a seed counts towards a passage.
_SPARE_BITS = np.uint64(16)
# Range of the chunk key (``lot``), large enough that collisions between chunks are rare.
_DOC_HASH_RANGE = 1 << 32
_ALONE, _LEADS, _FOLLOWS = range(3)
_POSITION_FIELDS = [("doc_id", "<i8"), ("at", "<i4"), ("plain", "?"), ("role", "u1")]
_LOOKUP_DTYPE = np.dtype([*_POSITION_FIELDS, ("seed", "<u8")])
_MATCH_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("source_doc_id", "<i8"), ("source_at", "<i4"), ("seed", "<u8")]
)
# The offset from a seed to its source (``shift``) is constant along a match, so it compresses well.
_SHARED_SEED_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("at", "<i4"),
        ("plain", "?"),
        ("source_doc_id", "<i8"),
        ("shift", "<i4"),
    ]
)
_RUNS_SCHEMA = "doc_id bigint, at int, source_doc_id bigint, source_at int, plain boolean, seeds int, from int, to int"


def wave_count(shuffle_bytes: float, text_bytes: int) -> int:
    """Return the number of passes needed to keep each pass's shuffle size proportional to the text size."""
    return 1 + int(shuffle_bytes / max(_WAVE_SHARE * text_bytes, _LEAST_WAVE_BYTES))


def find_shared_seeds(
    texts: DataFrame, kmer_length: int, max_extension: int, text_bytes: int
) -> DataFrame:
    """Return runs of ``seeds`` consecutive shared k-mers, starting at ``at`` (``source_at`` in the source document).

    Every occurrence of a k-mer is a ``plain`` seed. Its n-th occurrence in a text is also a separate seed, so that
    periodic text can be chained. Each run is contained in one cell. The word offsets ``from`` and ``to`` bound any
    passage through the run that extends at most ``max_extension`` words beyond that cell.
    """
    num_passes = wave_count(_SEED_WEIGHT * text_bytes, text_bytes)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_doc_partitions, num_buckets = (
        max(size // _BUCKET_BYTES, shuffle_partitions)
        for size in (text_bytes, text_bytes // num_passes)
    )

    def run_pass(pass_index: int) -> DataFrame:
        schema = "bucket bigint, bundle binary, lot bigint"
        seeds_df = map_chunks(
            texts,
            lambda chunk: _emit_seeds(
                chunk, kmer_length, num_buckets, pass_index, num_passes
            ),
            schema,
            _BUCKET_BYTES,
        )
        matches_df = seeds_df.groupBy("bucket").applyInArrow(
            _match_seeds, "lot bigint, bundle binary"
        )
        return materialize(
            matches_df.groupBy("lot").applyInArrow(
                resolve_matches, "pile bigint, bundle binary"
            ),
            "passages",
        )

    def resolve_matches(bundles: pa.Table) -> pa.Table:
        return _partition_matches(
            _propagate_to_followers(
                _deserialize_bundles(bundles["bundle"].to_pylist(), _MATCH_DTYPE)[0]
            ),
            num_doc_partitions,
        )

    def merge_runs(bundles: pa.Table) -> pa.Table:
        return _merge_seed_runs(
            _deserialize_bundles(
                map(zlib.decompress, bundles["bundle"].to_pylist()), _SHARED_SEED_DTYPE
            )[0],
            kmer_length,
            max_extension,
        )

    return (
        reduce(DataFrame.union, map(run_pass, range(num_passes)))
        .groupBy("pile")
        .applyInArrow(merge_runs, _RUNS_SCHEMA)
    )


def _emit_seeds(
    chunk: pa.RecordBatch,
    kmer_length: int,
    num_buckets: int,
    pass_index: int,
    num_passes: int,
) -> list:
    """Extract a text chunk's seeds for one pass and serialize them into one bundle per bucket."""
    chunk = chunk.sort_by("doc_id")
    words = Words(chunk["text"], WHITESPACE)
    doc_ids = chunk["doc_id"].to_numpy()
    starts, hashes = words.grams(range(kmer_length))
    selected_idx = np.flatnonzero(hashes % np.uint64(num_passes) == pass_index)
    starts = starts[selected_idx]
    hashes = hashes[selected_idx]
    duplicate_idx = _find_duplicate_indices(hashes)
    occurrence = positions(
        _run_lengths(
            hashes[duplicate_idx] + words.owners[starts[duplicate_idx]].view(np.uint64)
        )
    )
    repeat_idx = duplicate_idx[occurrence > 0]
    repeat_hashes = hashes[repeat_idx] + GOLDEN_GAMMA * occurrence[occurrence > 0].view(
        np.uint64
    )
    starts = np.append(starts, starts[repeat_idx])
    seeds = np.append(hashes, repeat_hashes)
    duplicate_idx = np.append(
        duplicate_idx, len(hashes) + _find_duplicate_indices(repeat_hashes)
    )

    records = np.zeros(len(seeds), _LOOKUP_DTYPE)
    doc_idx = words.owners[starts]
    records["seed"], records["doc_id"], records["at"] = (
        seeds >> _SPARE_BITS,
        doc_ids[doc_idx],
        starts - words.bounds[doc_idx],
    )
    records["plain"][: len(hashes)] = True
    group_sizes = _run_lengths(seeds[duplicate_idx])
    rank = positions(group_sizes)
    last_rank = np.repeat(group_sizes - 1, group_sizes)
    follower_idx = duplicate_idx[(rank > 0) & (rank < last_rank)]
    (
        records["role"][duplicate_idx[(rank == 0) & (last_rank > 1)]],
        records["role"][follower_idx],
    ) = (_LEADS, _FOLLOWS)

    chunk_key = (int(seeds.sum()) + int(doc_ids[0])) % _DOC_HASH_RANGE
    bucket_ids = (seeds // np.uint64(num_passes) % np.uint64(num_buckets)).view(
        np.int64
    )
    bucket_ids[follower_idx] = (
        chunk_key
        + np.arange(len(follower_idx)) * num_buckets // max(len(follower_idx), 1)
    ) % num_buckets
    partition_keys, bundles = _serialize_bundles(records, bucket_ids)
    return [partition_keys, bundles, np.full(len(partition_keys), chunk_key)]


def _match_seeds(bundles: pa.Table) -> pa.Table:
    """Match a bucket's shared seeds to their sources, one output bundle per chunk key. Followers pass through."""
    records, counts = _deserialize_bundles(bundles["bundle"].to_pylist(), _LOOKUP_DTYPE)
    lookup_idx = np.flatnonzero(records["role"] != _FOLLOWS)
    duplicate_idx = lookup_idx[
        _find_duplicate_indices(records["seed"][lookup_idx], in_order=False)
    ]
    seeds, doc_ids, offsets = (
        records[name][duplicate_idx] for name in ("seed", "doc_id", "at")
    )
    group_starts = run_starts(seeds)
    group_sizes = _run_lengths(seeds)
    source_doc_ids = np.zeros(len(records), np.int64)
    source_offsets = np.zeros(len(records), np.int32)
    source_doc_ids[duplicate_idx] = min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    source_offsets[duplicate_idx] = np.repeat(
        np.minimum.reduceat(
            np.where(doc_ids == min_doc_ids, offsets, offsets.max(initial=0)),
            group_starts,
        ),
        group_sizes,
    )
    keep_mask = records["role"] == _FOLLOWS
    keep_mask[duplicate_idx] = min_doc_ids < np.repeat(
        np.maximum.reduceat(doc_ids, group_starts), group_sizes
    )

    selected_idx = np.flatnonzero(keep_mask)
    selected_idx = selected_idx[
        np.argsort(records["role"][selected_idx], kind="stable")
    ]
    selected_records = records.take(selected_idx)
    matches = np.zeros(len(selected_idx), _MATCH_DTYPE)
    for name in _LOOKUP_DTYPE.names:
        matches[name] = selected_records[name]
    matches["source_doc_id"], matches["source_at"] = (
        source_doc_ids[selected_idx],
        source_offsets[selected_idx],
    )
    # These hashes are not read again, and zeros compress away in the shuffle.
    matches["seed"][selected_records["role"] == _ALONE] = 0
    chunk_keys, match_bundles = _serialize_bundles(
        matches, np.repeat(bundles["lot"].to_numpy(), counts)[selected_idx]
    )
    return pa.table({"lot": chunk_keys, "bundle": pa.array(match_bundles, pa.binary())})


def _propagate_to_followers(matches: np.ndarray) -> np.ndarray:
    """Copy each leader's source to its followers. Drop followers with no matched leader, as they are not shared."""
    follower_idx, leader_idx = (
        np.flatnonzero(matches["role"] == role) for role in (_FOLLOWS, _LEADS)
    )
    keep_mask = matches["role"] != _FOLLOWS
    seeds = matches["seed"]
    if len(leader_idx):
        leader_idx = leader_idx[np.argsort(seeds[leader_idx])]
        leader_idx = leader_idx.take(
            np.searchsorted(seeds[leader_idx], seeds[follower_idx]), mode="clip"
        )
        keep_mask[follower_idx] = seeds[leader_idx] == seeds[follower_idx]
        for name in ("source_doc_id", "source_at"):
            matches[name][follower_idx] = matches[name][leader_idx]
    return matches.compress(keep_mask)


def _partition_matches(matches: np.ndarray, num_partitions: int) -> pa.Table:
    """Hash-partition matches into one compressed bundle per partition.

    The partition depends only on ``doc_id``, because each pass may chunk the texts differently.
    """
    matches, shared_seeds = _sort_seeds(matches)[0], np.zeros(
        len(matches), _SHARED_SEED_DTYPE
    )
    for name in _SHARED_SEED_DTYPE.names[:-1]:
        shared_seeds[name] = matches[name]
    shared_seeds["shift"] = matches["source_at"] - matches["at"]
    partition_keys, bundles = _serialize_bundles(
        shared_seeds,
        (
            mix(shared_seeds["doc_id"].astype(np.uint64)) % np.uint64(num_partitions)
        ).view(np.int64),
    )
    return pa.table(
        {
            "pile": partition_keys,
            "bundle": pa.array(
                [zlib.compress(bundle, 1) for bundle in bundles], pa.binary()
            ),
        }
    )


def _sort_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``seeds`` by document and word offset, plain seeds last. Also return each seed's packed position key."""
    position_keys = (
        np.searchsorted(distinct(seeds["doc_id"]), seeds["doc_id"]) << 32
    ) + seeds["at"]
    order = np.argsort(position_keys + (seeds["plain"].astype(np.int64) << 62))
    return seeds.take(order), position_keys[order]


def _merge_seed_runs(
    shared_seeds: np.ndarray, kmer_length: int, max_extension: int
) -> pa.Table:
    """Merge seeds that are consecutive in both the document and the source cell into runs."""
    shared_seeds, position_keys = _sort_seeds(shared_seeds)
    source_offsets = shared_seeds["at"] + shared_seeds["shift"]
    cell_starts = position_keys - source_offsets % CELL_SIZE
    is_run_start = np.ones(len(position_keys), bool)
    is_run_start[1:] = np.diff(position_keys) > 1
    for values in (
        cell_starts,
        shared_seeds["source_doc_id"],
        source_offsets // CELL_SIZE,
        shared_seeds["plain"],
    ):
        is_run_start[1:] |= values[1:] != values[:-1]
    first_seeds = shared_seeds.compress(is_run_start)
    last_seeds = shared_seeds.compress(np.roll(is_run_start, -1))
    cell_starts = cell_starts[is_run_start]

    doc_starts = position_keys[is_run_start] - first_seeds["at"]
    low = cell_starts - max_extension
    high = cell_starts + CELL_SIZE + max_extension
    if kmer_length <= EDIT_COST:
        # A passage starts and ends with EDIT_COST exactly matching words, and therefore with a shared seed.
        position_keys = np.sort(position_keys)
        low = position_keys[np.searchsorted(position_keys, low)]
        high = position_keys[np.searchsorted(position_keys, high, "right") - 1]
    columns = {
        name: first_seeds[name].copy() for name in ("doc_id", "at", "source_doc_id")
    }
    columns |= {
        "source_at": source_offsets[is_run_start],
        "plain": first_seeds["plain"].copy(),
    }
    span_columns = {
        "seeds": last_seeds["at"] - first_seeds["at"] + 1,
        "from": (low - doc_starts).clip(0),
        "to": high - doc_starts + kmer_length,
    }
    return pa.table(
        columns
        | {name: values.astype(np.int32) for name, values in span_columns.items()}
    )


def _find_duplicate_indices(values: np.ndarray, in_order: bool = True) -> np.ndarray:
    """Return the indices of all duplicated values, grouped by value. If ``in_order``, each group is ascending."""
    order = np.argsort(values)
    group_sizes = _run_lengths(values[order])
    duplicate_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    if in_order:
        duplicate_idx.sort()
        return duplicate_idx[np.argsort(values[duplicate_idx], kind="stable")]
    return duplicate_idx


def _run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(run_starts(values), append=len(values))


def _serialize_bundles(
    records: np.ndarray, partition_keys: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize records into one bundle per partition key, and return the distinct keys and their bundles.

    Bundles are byte-transposed (the first byte of every record, then the second, and so on) to compress better.
    """
    order = np.argsort(
        partition_keys.astype(np.min_scalar_type(partition_keys.max(initial=0))),
        kind="stable",
    )
    starts = run_starts(partition_keys[order])
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    bundles = [
        record_bytes[start:end].T.copy().tobytes()
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return partition_keys[order[starts]], bundles


def _deserialize_bundles(
    bundles: Iterable[bytes], dtype: np.dtype
) -> tuple[np.ndarray, list[int]]:
    """Return the concatenated records of all bundles and the record count of each bundle."""
    parts = [
        np.frombuffer(bundle, np.uint8).reshape(dtype.itemsize, -1).T
        for bundle in bundles
    ]
    counts = [len(part) for part in parts]
    return (
        np.concatenate(parts, out=np.empty((sum(counts), dtype.itemsize), np.uint8))
        .view(dtype)
        .ravel(),
        counts,
    )
