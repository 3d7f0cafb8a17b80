"""Streaming exact deduplication over a directory of Parquet files that may keep growing.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The RocksDB
state store retains each digest's first row indefinitely: its id and its locator (file and row index).
When a digest recurs, both texts are fetched by locator and compared byte by byte, so a hash
collision never merges different texts. Every row and its outcome are recorded in a ledger table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.llm.tasks import join_with_auto_broadcast
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import materialize, new_scratch_path
from feedtide.sources.tables import build_file_stream_reader
from feedtide.stores.table import NEW_KEY_COLUMN, KeyedTable
from feedtide.streaming.runner import StreamConfig, for_each_batch

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LOCATOR_COLUMNS = ["file", "row_index"]
# ``variant`` is null if the text equals the first text with its digest; otherwise it holds the normalised text.
_LEDGER_SCHEMA = "file string, row_index bigint, doc_id bigint, chars bigint, digest binary, first_id bigint, variant string"
# Maximum number of files to list in a scan filter. Above this limit, all files are scanned.
_MAX_LISTED_FILES = 10_000


def normalised(text: Column) -> Column:
    """Remove ASCII whitespace from ``text``, treating null as empty."""
    text = F.coalesce(text, F.lit(""))
    for whitespace in " \t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace))
    return text


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates the files at ``source`` (a directory or glob), storing its state and ledger in ``folder``.

    Source files must not be modified or deleted, because the state references their rows.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def start(
        self, trigger_seconds: int | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start streaming unprocessed files. Each row is recorded exactly once, even after a stop or crash."""
        docs = _with_locator(
            build_file_stream_reader(
                self.spark, _SOURCE_SCHEMA, files_per_batch
            ).parquet(self.source)
        )
        char_count = (
            F.coalesce(F.length("row.text"), F.lit(0)).cast("bigint").alias("chars")
        )
        rows = docs.select(
            *_LOCATOR_COLUMNS,
            "row.doc_id",
            char_count,
            self.digest(normalised(F.col("row.text"))).alias("digest"),
        )
        # Ordering by batch timestamp stops later batches from replacing the first occurrence. Partial aggregation
        # sends one row per digest and task to the state store, however many duplicates there are.
        first_occurrences = (
            rows.withColumn(
                "arrival",
                F.struct(
                    F.current_timestamp().alias("seen"), "doc_id", *_LOCATOR_COLUMNS
                ),
            )
            .groupBy("digest")
            .agg(F.min("arrival").alias("first"), F.count("*").alias("copies"))
        )
        combined = rows.unionByName(
            first_occurrences.filter(F.col("copies") > 1), allowMissingColumns=True
        )
        return for_each_batch(
            combined,
            self._enter,
            StreamConfig(f"{self.folder}/checkpoint", trigger_seconds),
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator of each processed row.

        Duplicates are ranked by most code points, then smallest id (nulls last), then locator, so exactly
        one row per group is ``kept``. Also returns ``first_id``, the first id seen with the digest.
        Unlike ``keep_id``, it never changes as new files arrive.
        """
        rows = self._ledger.rows().withColumn("group", F.struct("digest", "variant"))
        sort_key = F.struct(
            (-F.col("chars")).alias("brevity"),
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            *_LOCATOR_COLUMNS,
        )
        groups = rows.groupBy("group").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("copies")
        )
        duplicate_groups = materialize(
            groups.filter(F.col("copies") > 1), "exact-dedup"
        )
        is_unique = F.col("copies").isNull()
        return join_lookup_table(
            rows, duplicate_groups, ["group"], "left", small=False
        ).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("best.doc_id"))
            .alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            (is_unique | _matches_locator("best")).alias("kept"),
            "digest",
            "first_id",
            *_LOCATOR_COLUMNS,
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding known duplicates."""
        duplicates = materialize(
            self.groups().filter(~F.col("kept")).select(*_LOCATOR_COLUMNS),
            "exact-dedup",
        )
        docs = _with_locator(self.spark.read.parquet(self.source))
        return join_with_auto_broadcast(
            docs, duplicates, _LOCATOR_COLUMNS, "left_anti"
        ).select("row.*")

    @cached_property
    def _ledger(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/ledger", _LEDGER_SCHEMA, _LOCATOR_COLUMNS
        )

    def _enter(self, batch: DataFrame, _: int, label: str) -> None:
        """Verify a micro-batch's digest matches and upsert its rows. Retries must still evaluate it to commit state."""
        staging_path = new_scratch_path(self.spark, "exact-dedup")
        batch.write.parquet(staging_path)
        if self._ledger.has(label):
            return
        batch = self.spark.read.schema(batch.schema).parquet(staging_path)
        rows = batch.filter(F.col("first").isNull()).drop("first", "copies")
        first_occurrences = batch.filter(F.col("first").isNotNull()).select(
            "digest", "first"
        )
        rows = materialize(
            join_lookup_table(rows, first_occurrences, ["digest"], "left", small=False),
            "exact-dedup",
        )
        first_id = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(
            F.col("first.doc_id")
        )
        entries = rows.join(
            self._collisions(rows.filter(~_matches_locator("first"))),
            _LOCATOR_COLUMNS,
            "left",
        )
        self._ledger.upsert(
            entries.withColumns({"first_id": first_id, NEW_KEY_COLUMN: F.lit(True)}),
            label,
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the locator and text (as ``variant``) of each candidate that differs from its digest's first text."""
        first_locators = candidates.select(
            "digest", "first.file", "first.row_index", F.lit(True).alias("is_first")
        ).distinct()
        locators = materialize(
            first_locators.union(
                candidates.select("digest", *_LOCATOR_COLUMNS, F.lit(False))
            ),
            "exact-dedup",
        )
        docs = _with_locator(
            self.spark.read.schema(_SOURCE_SCHEMA).parquet(self.source)
        )
        files = [
            row.file
            for row in locators.select("file").distinct().take(_MAX_LISTED_FILES + 1)
        ]
        if len(files) <= _MAX_LISTED_FILES:
            docs = docs.filter(F.col("file").isin(files))
        fetched = join_with_auto_broadcast(docs, locators, _LOCATOR_COLUMNS).withColumn(
            "variant", normalised(F.col("row.text"))
        )
        fetched = materialize(fetched.drop("row"), "exact-dedup")
        if fetched.count() != locators.count():
            raise FileNotFoundError(
                f"files that the state points into have gone from {self.source}"
            )
        originals = fetched.filter("is_first").select(
            "digest", F.col("variant").alias("original")
        )
        text_pairs = join_lookup_table(
            fetched.filter(~F.col("is_first")), originals, ["digest"], small=False
        )
        collisions = text_pairs.filter(F.col("variant") != F.col("original")).select(
            *_LOCATOR_COLUMNS, "variant"
        )
        return materialize(collisions, "exact-dedup")


def deduplicate_files(spark: SparkSession, source: str) -> Deduplicator:
    """Deduplicate all files at ``source``, using fresh state in the shared scratch directory."""
    deduplicator = Deduplicator(spark, source, new_scratch_path(spark, "exact-dedup"))
    deduplicator.start().awaitTermination()
    return deduplicator


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per distinct text. The input is staged first because locators require files."""
    staging_path = new_scratch_path(docs.sparkSession, "documents")
    docs.write.parquet(staging_path)
    return deduplicate_files(docs.sparkSession, staging_path).survivors()


def _with_locator(df: DataFrame) -> DataFrame:
    """Wrap each row of a file scan in a ``row`` struct and add its locator columns."""
    metadata = df.metadataColumn("_metadata")
    row = F.struct("*").alias("row")
    return df.select(
        row,
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
    )


def _matches_locator(struct_name: str) -> Column:
    return (F.col("file") == F.col(f"{struct_name}.file")) & (
        F.col("row_index") == F.col(f"{struct_name}.row_index")
    )
