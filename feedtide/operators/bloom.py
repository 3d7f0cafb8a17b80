"""A DataFrame-backed Bloom filter that is built, stored and probed in parallel.

The filter is register-blocked (Putze, Sanders and Singler, 2007): all bits for an id are in one
64-bit word. Each row stores one word, so a probe is a single equi-join on the word index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# These settings give a false positive rate of about 0.2%.
IDS_PER_WORD = 3
BITS_PER_ID = 7

_SCHEMA = "word bigint, bits bigint, words bigint"


@dataclass(frozen=True)
class IdBloomFilter:
    """A Bloom filter over ids, using about 21 bits per id. It has no false negatives."""

    table: DataFrame
    words: int

    @classmethod
    def build(cls, df: DataFrame) -> IdBloomFilter:
        """Build a filter on the ``id`` column, sized by row count to keep the false positive rate constant."""
        num_words = df.count() // IDS_PER_WORD + 1
        return cls(
            df.groupBy(_word_index(num_words).alias("word")).agg(
                F.bit_or(_bit_mask()).alias("bits")
            ),
            num_words,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IdBloomFilter:
        """Load a filter written by ``save``."""
        table = spark.read.schema(_SCHEMA).parquet(path)
        first_row = table.select("words").first()
        return cls(table.drop("words"), first_row.words if first_row else 1)

    def save(self, path: str) -> None:
        """Write the filter to a new directory as Parquet."""
        self.table.withColumn("words", F.lit(self.words).cast("bigint")).write.parquet(
            path
        )

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only for ids that are absent. Expects distinct ids."""
        might_contain = F.col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        return (
            df.withColumn("word", _word_index(self.words))
            .join(self.table, "word", "left")
            .select(*df.columns, might_contain.alias(output_col))
        )


def _word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_words))


def _bit_mask() -> Column:
    """Build the bit mask for an id. Each 6-bit slice of a second hash selects one bit position."""
    second_hash = F.xxhash64(F.lit("bits"), "id")
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_ID)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
