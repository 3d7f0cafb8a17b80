"""Mergeable aggregates per community and window, rolled up into metrics for longer periods."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.times import WINDOW_SECONDS, window_start
from feedtide.operators.accumulators import (
    COUNTS_SCHEMA,
    TOTALS_SCHEMA,
    merge_counts,
    merge_totals,
    compute_metrics,
    value_counts,
    window_totals,
)
from feedtide.operators.metrics import METRIC_FIELDS, METRICS, DEFAULT_METRIC_CONFIG
from feedtide.operators.skew import join_lookup_table
from feedtide.session import run_concurrently
from feedtide.stores.posts import PostChanges
from feedtide.stores.spans import covering_spans
from feedtide.stores.table import NEW_KEY_COLUMN, REMOVED_COLUMN, KeyedTable

_KEYS = ["community", "window_start"]
# Keys cannot be null, so community names are prefixed and the empty string represents a null community.
_COMMUNITY_PREFIX = "r/"


class WindowSummaries:
    """For each community and window, one row of ``totals`` and the ``counts`` of its words, authors and domains.

    Counts are stored as separate rows so that a high-volume window does not have to fit in a single cell.
    Each batch appends a set of deltas, in which a retracted post counts as -1.
    """

    fields = ("subreddit", *METRIC_FIELDS)

    def __init__(self, spark: SparkSession, path: str) -> None:
        counts_schema = f"community string, {COUNTS_SCHEMA}, part string"
        counts_keys = [*_KEYS, "part", "field", "field_value"]
        self.counts = KeyedTable(
            spark, f"{path}/counts", counts_schema, counts_keys, "window_start"
        )
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"community string, {TOTALS_SCHEMA}",
            _KEYS,
            "window_start",
        )
        self.tables = (self.counts, self.totals)

    def refresh(self, changes: PostChanges) -> None:
        run_concurrently(
            self.totals.spark,
            [partial(self._add_counts, changes), partial(self._merge_totals, changes)],
        )

    def result(self) -> DataFrame:
        """Return each community's ``posts`` and seven metrics per ``day``, plus an all-time row with a null ``day``."""
        totals = self.totals.read()
        counts = self.counts.read()
        rollups = []
        for keys in (["community", "day"], ["community"]):
            totals = merge_totals(totals, keys)
            counts = merge_counts(counts, keys)
            rollups.append(compute_metrics(totals, counts, keys, DEFAULT_METRIC_CONFIG))
        daily, overall = rollups
        subreddit = F.when(
            F.col("community") != "",
            F.substr("community", F.lit(len(_COMMUNITY_PREFIX) + 1)),
        ).alias("subreddit")
        return daily.unionByName(overall, allowMissingColumns=True).select(
            subreddit, "day", "posts", *METRICS
        )

    def _add_counts(self, changes: PostChanges) -> None:
        counts = value_counts(
            _with_group_keys(changes.rows()),
            F.when(F.col(REMOVED_COLUMN), -1).otherwise(1),
            _KEYS,
        )
        deltas = merge_counts(counts, _KEYS).withColumns(
            {"part": F.lit(changes.label), NEW_KEY_COLUMN: F.lit(True)}
        )
        self.counts.upsert(deltas, changes.label)

    def _merge_totals(self, changes: PostChanges) -> None:
        """Merge changes into the totals. Min and max are not invertible, so groups with retractions are recomputed."""
        changed_posts = _with_group_keys(changes.rows())
        if changes.posts.writes() == 1:
            self.totals.upsert(window_totals(changed_posts, _KEYS), changes.label)
        elif not self.totals.has(changes.label):
            invalidated_keys = (
                changed_posts.filter(REMOVED_COLUMN).select(*_KEYS).distinct()
            )
            changed_spans, invalidated_spans = (
                covering_spans(
                    df, "window_start", "window_start", WINDOW_SECONDS, changes.extent
                )
                for df in (changed_posts, invalidated_keys)
            )
            existing_totals = self.totals.read_within(changed_spans).select(
                *self.totals.columns
            )
            merged = merge_totals(
                existing_totals.unionByName(window_totals(changed_posts, _KEYS)), _KEYS
            )
            recomputed = window_totals(
                join_lookup_table(
                    _with_group_keys(changes.posts.read_within(invalidated_spans)),
                    invalidated_keys,
                    _KEYS,
                    "left_semi",
                ),
                _KEYS,
            )
            self.totals.replace(
                existing_totals,
                merged.join(invalidated_keys, _KEYS, "left_anti").unionByName(
                    recomputed
                ),
                changes.label,
            )


def _with_group_keys(posts: DataFrame) -> DataFrame:
    community = F.coalesce(F.concat(F.lit(_COMMUNITY_PREFIX), "subreddit"), F.lit(""))
    return posts.withColumns(
        {"community": community, "window_start": window_start("arrival_ts")}
    )
