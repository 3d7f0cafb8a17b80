"""Backfill the stores from retained topic records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import DAY, epoch_seconds, timestamp_literal, utc_date
from feedtide.operators.decode import classify_responses, get_rejected_records
from feedtide.operators.dedup import POSITION_COLUMNS, get_first_per_key, position
from feedtide.operators.documents import build_post_documents
from feedtide.scratch import cached
from feedtide.stores.layout import Stores
from feedtide.stores.posts import is_imported
from feedtide.stores.spans import within
from feedtide.stores.table import KeyedTable, new_run_label


def backfill(
    records: DataFrame, stores: Stores, date_range: tuple[date, date] | None = None
) -> None:
    """Load ``records`` into the post, metric and quarantine stores in one idempotent batch.

    Without ``date_range``, insert missing rows and preserve history that the topic no longer
    retains. With an inclusive UTC date range, overwrite those days and leave all others unchanged.
    If a post in the range is already stored under a later date, write nothing and raise a
    ValueError with the date to which the range must be extended.
    """
    has_post = F.col("id").isNotNull()
    # Key records without a post by topic position, so the same deduplication pass also feeds the quarantine.
    classified = classify_responses(records).select(
        "id",
        F.when(~has_post, position()).alias("place"),
        *POSITION_COLUMNS,
        "record_value",
    )
    with cached(
        get_first_per_key(classified, ["id", "place"], POSITION_COLUMNS)
    ) as deduplicated:
        posts = deduplicated.filter(has_post)
        rejected = get_rejected_records(deduplicated.filter(~has_post))
        if date_range:
            _overwrite_range(
                stores,
                posts,
                rejected,
                epoch_seconds(date_range[0]),
                epoch_seconds(date_range[1]) + DAY,
            )
        else:
            _insert_missing(stores, posts, rejected)


def _insert_missing(stores: Stores, posts: DataFrame, rejected: DataFrame) -> None:
    label = new_run_label("backfill")
    quarantine = stores.quarantine
    stores.posts.admit(posts, label)
    stores.metrics.remeasure(stores.posts)
    quarantine.upsert(
        rejected.join(quarantine.read(), quarantine.keys, "left_anti"), label
    )


def _overwrite_range(
    stores: Stores, posts: DataFrame, rejected: DataFrame, start: int, end: int
) -> None:
    """Overwrite stored rows in the range ``[start, end)``, given in epoch seconds."""
    label = new_run_label("backfill")
    arrival_ts = F.col("arrival_ts")
    time_ranges = [(start, end)]

    def overwrite_rows(table: KeyedTable, df: DataFrame) -> None:
        table.replace(
            table.read_within(time_ranges),
            df.filter(within(arrival_ts, time_ranges)),
            label,
        )

    posts = posts.join(
        stores.posts.rows().filter(
            is_imported() | (arrival_ts < timestamp_literal(start))
        ),
        "id",
        "left_anti",
    )
    conflicting_posts = stores.posts.read(end).join(
        posts.filter(within(arrival_ts, time_ranges)), "id", "left_semi"
    )
    conflict_count, last_day = conflicting_posts.agg(
        F.count("*"), utc_date(F.max(arrival_ts))
    ).first()
    if conflict_count:
        raise ValueError(
            f"{conflict_count} of these posts are stored under later days: include those up to {last_day}"
        )
    documents = build_post_documents(posts)
    overwrite_rows(stores.posts, documents)
    # The last window may extend into the next day.
    boundary_posts = documents.filter(
        within(arrival_ts, [(end, end + stores.metrics.rules.window_seconds)])
    )
    stores.metrics.rebuild(
        stores.posts.read_within(time_ranges)
        .select(*boundary_posts.columns)
        .union(boundary_posts),
        time_ranges,
        label,
    )
    overwrite_rows(stores.quarantine, rejected)
