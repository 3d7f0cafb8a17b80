"""The post store: posts deduplicated by id, keeping the earliest record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtide.functions.times import MICROS
from feedtide.operators.decode import POST_FIELDS
from feedtide.operators.dedup import position
from feedtide.operators.documents import build_export_documents, build_post_documents
from feedtide.operators.skew import join_lookup_table
from feedtide.stores.spans import Spans
from feedtide.stores.table import NEW_KEY_COLUMN, REMOVED_COLUMN, KeyedTable


def is_imported() -> Column:
    """Check whether a post was imported from another store, and so has no topic offset."""
    return F.col("record_offset").isNull()


class PostStore(KeyedTable):
    """Stores posts partitioned by arrival date. ``schema`` must include ``id`` and the position columns.

    Imported posts are never superseded. They were already counted in their source system, so ``read`` and
    ``read_within``, which feed the metrics and views, exclude them. ``rows`` returns every post.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(
            spark, path, schema, ["id", "arrival_ts"], dated_by="arrival_ts"
        )

    def read_within(self, spans: Spans | None) -> DataFrame:
        return super().read_within(spans).filter(~is_imported())

    def rows(self) -> DataFrame:
        return super().read_within(None).select(*self.columns)

    def admit(
        self,
        candidates: DataFrame,
        label: str,
        since: int | None = None,
        known_posts: DataFrame | None = None,
    ) -> None:
        """Upsert the candidates (one per id) that are new or that arrived before the stored post.

        Superseded posts are marked as removed so that downstream aggregates can be corrected.
        Pass ``since`` (epoch seconds) if no candidate arrived before it; only ids are then read from older
        partitions. Pass ``known_posts`` if it includes every stored post with a candidate's id; the
        table is then not scanned.
        """
        if self.has(label):
            return
        candidate_positions = candidates.select("id", position().alias("rival"))
        recent, existing = (
            (self.read(since), self.rows())
            if known_posts is None
            else (known_posts, known_posts)
        )
        unchanged_ids = (
            existing.join(candidate_positions, "id")
            .filter(is_imported() | (position() <= F.col("rival")))
            .select("id")
        )
        superseded = (
            recent.join(candidate_positions, "id")
            .filter(position() > F.col("rival"))
            .drop("rival", "doc", "nested_fields")
            .withColumn(REMOVED_COLUMN, F.lit(True))
        )
        inserts = self.stored_form(
            candidates.join(unchanged_ids, "id", "left_anti")
        ).withColumn(NEW_KEY_COLUMN, F.lit(True))
        self.upsert(inserts.unionByName(superseded, allowMissingColumns=True), label)

    def stored_form(self, records: DataFrame) -> DataFrame:
        """Convert accepted candidate records to the storage format."""
        return records


class DocumentStore(PostStore):
    """A post store that ingests raw topic records and stores each full post as a flattened document."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        fields_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in POST_FIELDS.items()
        )
        position_ddl = "arrival_ts timestamp, partition_id bigint, record_offset bigint"
        super().__init__(
            spark,
            path,
            f"id string, {position_ddl}, {fields_ddl}, doc string, nested_fields array<string>",
        )

    def stored_form(self, records: DataFrame) -> DataFrame:
        return build_post_documents(records)

    def adopt(self, stored_posts: DataFrame, label: str) -> None:
        """Import the first document for each id missing from this store, using ``stored_at`` as its arrival time."""
        missing = build_export_documents(stored_posts).join(
            self.rows(), "id", "left_anti"
        )
        self.upsert(
            missing.withColumns(
                {"arrival_ts": F.col("stored_at"), NEW_KEY_COLUMN: F.lit(True)}
            ),
            label,
        )


@dataclass(frozen=True)
class PostChanges:
    """The change set of one write to a post store, used to update derived tables.

    No change is earlier than ``since`` (epoch seconds). ``clock`` is the latest arrival time, in epoch
    microseconds, among the write's input records, including duplicates.
    """

    posts: PostStore
    label: str
    since: int
    clock: int

    @classmethod
    def spanning(
        cls, records: DataFrame, post_store: PostStore, label: str
    ) -> PostChanges | None:
        """Build the change set for a write of ``records``, or return None if there are no records."""
        since, clock = records.agg(
            F.unix_seconds(F.min("arrival_ts")), F.unix_micros(F.max("arrival_ts"))
        ).first()
        return None if since is None else cls(post_store, label, since, clock)

    @property
    def extent(self) -> int:
        """The duration in seconds from ``since`` to ``clock``."""
        return self.clock // MICROS - self.since

    def rows(self) -> DataFrame:
        """Return the inserted posts and the posts they superseded, with the latter marked ``removed``."""
        return self.posts.changes(self.label)

    def first_window(self, window_seconds: int) -> int:
        """Return the start, in epoch seconds, of the earliest changed window of the given length."""
        return self.since - self.since % window_seconds

    def touched(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Filter ``df`` to rows that match a changed post on ``keys``. On the first write, return all rows."""
        if self.posts.writes() == 1:
            return df
        changed_keys = self.rows().select(*keys).distinct()
        return join_lookup_table(df, changed_keys, changed_keys.columns, "left_semi")
