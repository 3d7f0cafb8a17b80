"""Merge-on-read upserts on plain Parquet: each write adds a commit, and reads return the latest row per key.

    <path>/commit=<last>_<first>_<label>_<attempt>/[day=<date>/]part-*.parquet

Each write gets a version number. A commit directory holds one version or, if compacted, ``first`` to ``last``.
Writes are atomic: a commit becomes visible only once Spark has written its ``_SUCCESS`` marker.
A write is skipped if its label is already committed, which makes micro-batch retries idempotent.
Files are never overwritten, and directories from earlier runs are never deleted. A table supports a single
writer at a time and any number of readers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import or_
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtide.functions.times import DAY, epoch_seconds, utc_date
from feedtide.operators import skew
from feedtide.operators.skew import (
    SALT_COLUMN,
    estimate_broadcast_bytes,
    join_lookup_table,
)
from feedtide.stores.folders import Folder
from feedtide.stores.spans import DUSK, Spans, within

# Optional flags on written rows. The first marks a tombstone; the second guarantees that the key is not in the table.
REMOVED_COLUMN = "removed"
NEW_KEY_COLUMN = "new_key"
WRITES_PER_COMPACTION = 16

_SALT_BUCKETS_PER_DAY = 32
_COMMIT_DIR_PATTERN = re.compile(
    r"commit=(?P<last>\d{10})_(?P<first>\d+)_(?P<label>[A-Za-z0-9-]+)_[0-9a-f]{8}"
)
_DAY_PARTITION_PATTERN = re.compile(r"day=(\d{4}-\d\d-\d\d)")
_TURN = "feedtide.turn"
# Maximum number of lookup values to push down for Parquet page skipping, and the row limit per page.
_PROBES, _PAGE_ROWS = 64, 128


@dataclass(eq=False)
class _Commit:
    """A completed commit directory. It is immutable, so its metadata can be cached."""

    first: int
    last: int
    label: str
    folder: str
    spark: SparkSession
    overwriting_bytes: float | None = None

    @cached_property
    def days(self) -> list[date]:
        return [
            date.fromisoformat(match[1])
            for match in Folder(self.spark, self.folder).names(_DAY_PARTITION_PATTERN)
        ]

    def days_within(self, spans: Spans) -> list[date]:
        day_starts = {day: epoch_seconds(day) for day in self.days}
        return [
            day
            for day, day_start in day_starts.items()
            if any(start - DAY < day_start < end for start, end in spans)
        ]


@contextmanager
def writers_turn(spark: SparkSession) -> Iterator[None]:
    """Cache each table's commit listing for this thread and its workers. Assumes no other writer is active."""
    spark.sparkContext.setLocalProperty(_TURN, uuid.uuid4().hex)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_TURN, None)


def new_run_label(job_name: str) -> str:
    """Generate a unique commit label for one run of a batch job."""
    return f"{job_name}-{uuid.uuid4().hex}"


class KeyedTable:
    """A table with one row per key. Keys must be non-null. Each row also stores its write time in ``saved_at``.

    ``dated_by`` names a timestamp key column. If set, files are partitioned by its UTC ``day`` and
    sorted by it, so time range reads skip unrelated data. Otherwise, files are sorted by the last
    key column to speed up lookups with ``matching``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        if dated_by and dated_by not in keys:
            raise ValueError(f"{dated_by} must be one of the keys")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.dated_by = dated_by
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = schema.fieldNames()
        self._values = [name for name in self.columns if name not in keys]
        self._day = ["day"] if dated_by else []
        metadata_ddl = f"saved_at timestamp, {REMOVED_COLUMN} boolean, {NEW_KEY_COLUMN} boolean, commit string"
        self._stored_schema = ", ".join(
            [
                schema.toNullable().toDDL(),
                metadata_ddl,
                *(f"{day} date" for day in self._day),
            ]
        )
        self._folder = Folder(spark, self.path)
        self._completed: dict[str, _Commit] = {}
        self._current: list[_Commit] = []
        self._listed_in: str | None = None
        self._listing = Lock()

    def read(self, since: int | None = None) -> DataFrame:
        """Return the current rows, optionally only those with ``dated_by`` at or after ``since`` (epoch seconds).

        The result is a snapshot and is not affected by later writes.
        """
        return self.read_within(None if since is None else [(since, DUSK)])

    def read_within(self, spans: Spans | None) -> DataFrame:
        """Return a snapshot of the rows with ``dated_by`` in ``spans``, or of all rows if ``spans`` is None."""
        commits = [
            commit
            for commit in self._live()
            if spans is None or commit.days_within(spans)
        ]
        df = self._scan(commits)
        if spans is not None:
            days = sorted(
                {day for commit in commits for day in commit.days_within(spans)}
            )
            df = df.filter(F.col("day").isin(days) & within(self.dated_by, spans))
        return self._standing(df, commits)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``lookup_df``. Small lookups use predicate pushdown to skip pages."""
        commits = self._live()
        key = self.keys[-1]
        lookup_df = lookup_df.select(*self.keys).distinct()
        df = self._scan(commits)
        key_values = (
            lookup_df.select(key).distinct().take(_PROBES + 1) if commits else []
        )
        if len(key_values) <= _PROBES:
            df = df.filter(
                reduce(
                    or_, (F.col(key) == value for (value,) in key_values), F.lit(False)
                )
            )
        return join_lookup_table(
            self._standing(df, commits),
            lookup_df,
            self.keys,
            "left_semi",
            None if key_values else False,
        )

    def rows(self) -> DataFrame:
        """Return the current rows without metadata columns."""
        return self.read().select(*self.columns)

    def changes(self, label: str) -> DataFrame:
        """Return the changes committed under ``label``. The ``removed`` column marks deletes."""
        return self._scan(
            [commit for commit in self._commits() if commit.label == label]
        ).drop("commit")

    def writes(self) -> int:
        """Return the number of committed writes, which is the current table version."""
        return max((commit.last for commit in self._live()), default=0)

    def has(self, label: str) -> bool:
        """Return whether a write has been committed under ``label``."""
        return any(commit.label == label for commit in self._commits())

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert, update or delete the rows in ``df``, which must have one row per key.

        Also runs tiered compaction: the last 16 writes after every 16th, the last 256 after every
        256th, and so on. This keeps the number of directories per read logarithmic in the number of writes.
        """
        if self.has(label):
            return
        version = self.writes() + 1
        self._write(
            df.withColumn("saved_at", F.current_timestamp()), version, version, label
        )
        tier_size = 1
        while version % (tier_size * WRITES_PER_COMPACTION) == 0:
            tier_size *= WRITES_PER_COMPACTION
        self._fold(
            [
                commit
                for commit in self._live()[1:]
                if commit.first > version - tier_size
            ]
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Replace ``old_df``, a subset of this table, with ``new_df``. Only changed rows are written."""
        if not self.writes():
            self.upsert(
                new_df.select(*self.columns, F.lit(True).alias(NEW_KEY_COLUMN)), label
            )
            return
        values = F.struct(*self._values)
        combined_df = old_df.select(*self.keys, values.alias("old")).unionByName(
            new_df.select(*self.keys, values.alias("new")), allowMissingColumns=True
        )
        diff_df = (
            combined_df.groupBy(*self.keys)
            .agg(
                *(
                    F.any_value(side, ignoreNulls=True).alias(side)
                    for side in ("old", "new")
                )
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .withColumn("row", F.coalesce("new", "old"))
        )
        change_flags = F.col("new").isNull().alias(REMOVED_COLUMN), F.col(
            "old"
        ).isNull().alias(NEW_KEY_COLUMN)
        self.upsert(diff_df.select(*self.keys, "row.*", *change_flags), label)

    def compact(self) -> None:
        """Rewrite the whole table as one commit. Must not run concurrently with another write."""
        self._fold(self._live())

    def purge(self) -> list[str]:
        """Compact the table into one commit that holds only the current version of each row.

        Other directories written by this instance are deleted, which invalidates earlier snapshots.
        Directories from earlier runs are left for their owner to delete, and their paths are returned.
        """
        self.compact()
        live_paths = {commit.folder for commit in self._live()}
        stale_dirs = (
            match[0]
            for match in self._folder.names(_COMMIT_DIR_PATTERN)
            if f"{self.path}/{match[0]}" not in live_paths
        )
        return sorted(
            f"{self.path}/{name}"
            for name in stale_dirs
            if not self._folder.discard(name)
        )

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction, for a retention job. Omits the last write to keep its label."""
        live_commits = self._live()
        superseded = (
            commit
            for commit in self._commits()
            if commit not in live_commits and commit.last < live_commits[-1].last
        )
        return sorted(commit.folder for commit in superseded) if live_commits else []

    def _commits(self) -> Iterable[_Commit]:
        """Return all completed commits."""
        self._list()
        return self._completed.values()

    def _live(self) -> list[_Commit]:
        """Return the minimal set of commits that covers every write, oldest first."""
        self._list()
        return self._current

    def _list(self) -> None:
        """Refresh the commit listing, at most once per ``writers_turn``. Completed commits are not rechecked."""
        scope_id = self.spark.sparkContext.getLocalProperty(_TURN)
        if scope_id is None or scope_id != self._listed_in:
            with self._listing:
                self._completed = {
                    match[0]: self._completed.get(match[0]) or self._commit(match)
                    for match in self._folder.names(_COMMIT_DIR_PATTERN)
                    if match[0] in self._completed
                    or self._folder.holds(f"{match[0]}/_SUCCESS")
                }
                self._current, self._listed_in = (
                    _get_live_commits(self._completed.values()),
                    scope_id,
                )

    def _commit(self, match: re.Match) -> _Commit:
        return _Commit(
            int(match["first"]),
            int(match["last"]),
            match["label"],
            f"{self.path}/{match[0]}",
            self.spark,
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            # limit(0) lets the optimizer eliminate joins and unions with an empty table.
            null_array = F.lit(None).cast(f"array<struct<{self._stored_schema}>>")
            return self.spark.range(0).select(F.inline(null_array)).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(commit.folder for commit in commits))

    def _standing(self, df: DataFrame, commits: list[_Commit]) -> DataFrame:
        return (
            self._latest(df, commits)
            .filter(~F.col(REMOVED_COLUMN))
            .select(*self.columns, "saved_at", *self._day)
        )

    def _latest(self, df: DataFrame, commits: list[_Commit]) -> DataFrame:
        """Return the latest row per key, including tombstones. Avoids shuffling the data of an append-mostly table."""
        updated_key_bytes = self._overwriting_bytes(commits[1:])
        if not updated_key_bytes:
            return df
        # Within a write, a new row takes precedence over the tombstone for the row it replaces.
        row_version = F.substring("commit", 1, 10).cast("bigint") * 2 - F.col(
            REMOVED_COLUMN
        ).cast("int")
        updates_df = df.filter(
            ~F.col(NEW_KEY_COLUMN)
            & ~F.col("commit").startswith(f"{commits[0].last:010d}")
        )
        latest_versions_df = updates_df.groupBy(*self.keys).agg(
            F.max(row_version).alias("overwritten")
        )
        if updated_key_bytes <= skew.BROADCAST_BYTES:
            latest_versions_df = F.broadcast(latest_versions_df)
        is_latest = F.col("overwritten").isNull() | (
            row_version >= F.col("overwritten")
        )
        return df.join(latest_versions_df, self.keys, "left").filter(is_latest)

    def _overwriting_bytes(self, commits: list[_Commit]) -> float:
        """Estimate the broadcast size of the keys that ``commits`` update or delete. Sizes are cached per commit."""
        if unmeasured := [
            commit for commit in commits if commit.overwriting_bytes is None
        ]:
            updates_df = self._scan(unmeasured).filter(~F.col(NEW_KEY_COLUMN))
            sizes = dict(
                updates_df.groupBy("commit")
                .agg(estimate_broadcast_bytes(updates_df.select(*self.keys)))
                .collect()
            )
            for commit in unmeasured:
                commit.overwriting_bytes = sizes.get(
                    commit.folder.rpartition("=")[2], 0
                )
        return sum(commit.overwriting_bytes for commit in commits)

    def _fold(self, commits: list[_Commit]) -> None:
        if len(commits) > 1:
            first = commits[0].first
            last = commits[-1].last
            df = self._latest(self._scan(commits), commits)
            # Keep tombstones while an older commit may still contain the deleted rows.
            self._write(
                df if first > 1 else df.filter(~F.col(REMOVED_COLUMN)),
                first,
                last,
                "compacted",
            )

    def _write(self, df: DataFrame, first: int, last: int, label: str) -> None:
        commit_dir = f"commit={last:010d}_{first}_{label}_{uuid.uuid4().hex[:8]}"
        if not (match := _COMMIT_DIR_PATTERN.fullmatch(commit_dir)):
            raise ValueError(
                f"a label consists of letters, digits and hyphens, unlike {label!r}"
            )
        # The union fills in missing columns. It also rebinds a micro-batch to the table's own session,
        # where adaptive query execution (AQE) is not disabled as it is for stateful streams.
        df = self._scan([]).unionByName(df, allowMissingColumns=True)
        df = df.select(
            *self.columns, "saved_at", REMOVED_COLUMN, NEW_KEY_COLUMN
        ).fillna(False, [REMOVED_COLUMN, NEW_KEY_COLUMN])
        if self.dated_by:
            # Salt to spread a skewed day across tasks. AQE coalesces small partitions and splits large ones.
            df = df.withColumns(
                {
                    "day": utc_date(self.dated_by),
                    SALT_COLUMN: F.pmod(F.xxhash64(*self.keys), _SALT_BUCKETS_PER_DAY),
                }
            )
            writer = (
                df.hint("rebalance", "day", SALT_COLUMN)
                .drop(SALT_COLUMN)
                .sortWithinPartitions("day", self.dated_by)
                .write
            )
        else:
            writer = df.sortWithinPartitions(self.keys[-1]).write.option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        self._folder.claim(commit_dir)
        writer.partitionBy(*self._day).parquet(f"{self.path}/{commit_dir}")
        with self._listing:
            self._completed = {commit_dir: self._commit(match)} | self._completed
            self._current = _get_live_commits(
                [*self._current, self._completed[commit_dir]]
            )


def _get_live_commits(commits: Iterable[_Commit]) -> list[_Commit]:
    live_commits: list[_Commit] = []
    for commit in sorted(
        commits, key=lambda commit: (commit.first, -commit.last, commit.folder)
    ):
        if not live_commits or commit.last > live_commits[-1].last:
            live_commits.append(commit)
    return live_commits
