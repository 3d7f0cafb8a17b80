"""A view of URLs reposted under a different post ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.times import DAY, seconds_between
from feedtide.operators.dedup import POSITION_COLUMNS
from feedtide.operators.ordered import assign_balanced_blocks, with_previous_row
from feedtide.scratch import cached
from feedtide.stores.posts import PostChanges
from feedtide.stores.table import KeyedTable


class LinkReposts:
    """Posts whose exact URL was last posted at most ``within_seconds`` earlier.

    A single scan of the lookback period finds the posts with an affected URL. Of the posts before the
    earliest change, only the latest per URL is shuffled.
    """

    fields = ("url", "author", "subreddit")

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = DAY
    ) -> None:
        schema = (
            "id string, url string, previous_id string, seconds_after double, "
            "same_author boolean, same_community boolean, arrival_ts timestamp"
        )
        self.reposts = KeyedTable(
            spark,
            f"{path}/reposts",
            schema,
            ["id", "arrival_ts"],
            dated_by="arrival_ts",
        )
        self.tables = (self.reposts,)
        self.within_seconds = within_seconds

    def refresh(self, changes: PostChanges) -> None:
        recent_posts = changes.touched(
            self._linking(changes.posts.read(changes.since)), "url"
        )
        lookback_posts = self._linking(
            changes.posts.read_within(
                [(changes.since - self.within_seconds, changes.since)]
            )
        )
        latest_per_url = (
            changes.touched(lookback_posts, "url")
            .groupBy("url")
            .agg(F.max(F.struct(*lookback_posts.columns)).alias("last"))
        )
        with cached(latest_per_url.select("last.*")) as latest_per_url:
            existing_reposts = changes.touched(self.reposts.read(changes.since), "url")
            self.reposts.replace(
                existing_reposts,
                self._reposts(recent_posts.unionByName(latest_per_url), recent_posts),
                changes.label,
            )

    def result(self) -> DataFrame:
        """Return one row per repost."""
        return self.reposts.rows().drop("arrival_ts")

    def _linking(self, posts: DataFrame) -> DataFrame:
        return posts.filter(F.col("url") != "").select(
            *POSITION_COLUMNS, "id", *self.fields
        )

    def _reposts(self, posts: DataFrame, reference_df: DataFrame) -> DataFrame:
        blocks = assign_balanced_blocks(posts, ["url"], POSITION_COLUMNS, reference_df)
        return (
            with_previous_row(
                blocks, ["url"], POSITION_COLUMNS, "id", "author", "subreddit"
            )
            .withColumns(
                {
                    "previous_id": F.col("previous.id"),
                    "seconds_after": seconds_between(
                        "previous.arrival_ts", "arrival_ts"
                    ),
                    "same_author": _same_as_previous("author"),
                    "same_community": _same_as_previous("subreddit"),
                }
            )
            .filter(F.col("seconds_after") <= self.within_seconds)
        )


def _same_as_previous(name: str) -> Column:
    return F.coalesce(F.col(name) == F.col("previous")[name], F.lit(False))
