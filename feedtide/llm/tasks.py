"""Helpers for running NumPy code over text in Spark tasks, in chunks of bounded byte size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.operators.skew import fits_broadcast, spread

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64
_ROWS_PER_BATCH = 256
_SLICE_SIZE = 1 << 13


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty, with at least one partition per core."""
    return spread(
        docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's driver-side location to the workers' ``PYTHONPATH``, in case it is not installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def map_texts(
    func: Callable[[pa.Array], Sequence], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Compute a struct column from ``text``. ``func`` maps a chunk of texts to one array per field."""
    add_package_to_worker_path(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[start:end]), arrow_schema)
            for start, end in _iter_chunk_bounds(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when a filter uses its result.
    return F.arrow_udf(apply, spark_schema).asNondeterministic()(
        F.coalesce("text", F.lit(""))
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to any number of output rows. ``func`` returns one array per column."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(func(chunk), arrow_schema)
            for chunk in _iter_chunks(batches, chunk_bytes)
        )

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values. Intended for functions that cost far more than deserializing a row."""
    add_package_to_worker_path(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        )
        output_rows = (
            output_row
            for row in input_rows
            for output_row in func(*(value.as_py() for value in row))
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(apply, schema)


def sum_partition_vectors(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.Array]], None],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum one vector per partition, each zero-initialised and updated in place by ``accumulate(vector, text_chunks)``.

    The vectors are shuffled in slices and summed on the executors, so the driver collects only ``size`` values.
    """
    add_package_to_worker_path(df.sparkSession)
    schema = "start bigint, numbers binary"

    def serialize_slice(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "numbers": [values.tobytes()]})

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, dtype)
        accumulate(
            vector, (chunk["text"] for chunk in _iter_chunks(batches, CHUNK_BYTES))
        )
        slices = (
            (start, vector[start : start + _SLICE_SIZE])
            for start in range(0, size, _SLICE_SIZE)
        )
        return (
            serialize_slice(start, values) for start, values in slices if values.any()
        )

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["numbers"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        return (serialize_slice(start, values) for start, values in sums.items())

    total = np.zeros(size, dtype)
    slices_df = (
        df.select("text")
        .mapInArrow(aggregate_partition, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    for start, values in slices_df.collect():
        total[start : start + _SLICE_SIZE] = np.frombuffer(values, dtype)
    return total


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a narrow, materialized ``lookup_df``.

    ``lookup_df`` is broadcast if its measured size is small enough, which avoids shuffling ``df``.
    """
    return df.join(
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        list(join_keys),
        how,
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in _iter_chunk_bounds(batch["text"], chunk_bytes)
    )


def _iter_chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` row range of each chunk. A chunk exceeds ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    )


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
