"""Pack document pieces into training sequences by solving a cutting-stock problem.

A linear program over the length histogram determines how often to use each pattern of lengths. The slots
in those patterns are numbered per length, and each is assigned to the piece with the same length and rank.
Each task therefore processes only its own partition of the pieces, and a document that fits is never split.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.llm.cutting_stock import Pattern, solve_cutting_stock
from feedtide.llm.tokens import CAPACITY
from feedtide.operators.skew import SALT_COLUMN, join_salted_summary
from feedtide.scratch import materialize

LENGTH_CLASSES = 512
_PLACEMENT_SCHEMA = "units bigint, runs array<struct<first_rank: bigint, first_sequence: bigint, per_sequence: bigint>>"


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, num_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    For planning, lengths are rounded up to multiples of ``capacity / num_classes``, which bounds the size of the
    linear program. Tied and duplicate rows each get their own slot. A length outside 1 to ``capacity``
    raises ValueError.
    """
    unit_size = next(
        size
        for size in range(-(-capacity // num_classes), capacity + 1)
        if capacity % size == 0
    )
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.ceil(F.col("length") / unit_size).alias("units"),
        F.pmod(
            F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id()), "start"),
            F.lit(num_salts),
        ).alias(SALT_COLUMN),
    )
    bucketed = materialize(bucketed, "pieces")
    demand = dict(bucketed.groupBy("units").count().take(num_classes + 1))
    if not all(units and 0 < units * unit_size <= capacity for units in demand):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = pieces.sparkSession.createDataFrame(
        _build_placements(solve_cutting_stock(demand, capacity // unit_size))
    )

    matching_run = F.element_at(
        F.filter("runs", lambda run: run["first_rank"] <= F.col("rank")), -1
    )
    sequence_index = F.call_function(
        "div", F.col("rank") - F.col("run.first_rank"), F.col("run.per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank")
    return (
        _with_rank(bucketed)
        .join(F.broadcast(placements), "units")
        .withColumn("run", matching_run)
        .withColumn("sequence_id", F.col("run.first_sequence") + sequence_index)
        .withColumn(
            "offset",
            F.sum("piece.length").over(sequence_window) - F.col("piece.length"),
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` padded to ``capacity``, unpadded length (``tokens``) and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("tokens")
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "tokens",
        F.col("parts.offset").alias("offsets"),
    )


def _with_rank(bucketed: DataFrame) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its length class. Salting spreads skewed classes across tasks."""
    counts = bucketed.groupBy("units", SALT_COLUMN).count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("units").orderBy(SALT_COLUMN)
    ) - F.col("count")
    local_rank = F.row_number().over(
        Window.partitionBy("units", SALT_COLUMN).orderBy("piece.doc_id", "piece.start")
    )
    salt_offsets = counts.select("units", SALT_COLUMN, rank_offset.alias("earlier"))
    joined = join_salted_summary(
        bucketed.withColumn("within", local_rank), salt_offsets, ["units"]
    )
    return joined.withColumn("rank", F.col("earlier") + F.col("within") - 1)


def _build_placements(plan: dict[Pattern, int]) -> pa.Table:
    """Build a lookup table that maps runs of consecutive ranks to sequences for each length class."""
    runs = defaultdict(list)
    next_rank = Counter()
    next_sequence = 0
    for pattern, num_sequences in plan.items():
        for units, per_sequence in Counter(pattern).items():
            runs[units].append((next_rank[units], next_sequence, per_sequence))
            next_rank[units] += per_sequence * num_sequences
        next_sequence += num_sequences
    return pa.table(
        [list(runs), list(runs.values())],
        schema=to_arrow_schema(StructType.fromDDL(_PLACEMENT_SCHEMA)),
    )
