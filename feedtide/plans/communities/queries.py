"""Reports over the archived posts.

Reports that apply window functions to a community's or domain's history first aggregate it to one row
per window, hour or day. Partition size is then bounded by the time range, not by the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage, percentage_where
from feedtide.functions.times import (
    HOUR,
    creation_time,
    is_valid_creation_time,
    utc_date,
    utc_hour,
    window_start,
)
from feedtide.operators.dedup import position
from feedtide.operators.frequency import (
    most_frequent_value,
    count_values,
    compute_histogram_quantiles,
    with_count_rank,
)
from feedtide.operators.metrics import FLAG_FIELDS, content_share_aggregates
from feedtide.operators.ordered import assign_balanced_blocks, with_preceding_max
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import checkpoint
from feedtide.sources.tables import read_posts, read_sightings


def gap_between_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes between the latest posts of each community's previous and current windows."""
    community_window = Window.partitionBy("subreddit").orderBy("window_start")
    gap_seconds = F.col("newest_created_utc") - F.lag("newest_created_utc").over(
        community_window
    )
    return (
        _read_community_posts(spark, data_dir, "created_utc")
        .filter(is_valid_creation_time("created_utc"))
        .groupBy("subreddit", window_start("arrival_ts").alias("window_start"))
        .agg(F.max("created_utc").alias("newest_created_utc"))
        .select(
            "*",
            F.lag("window_start").over(community_window).alias("previous_window_start"),
            (gap_seconds / 60).try_cast("bigint").alias("minutes_since_previous"),
        )
    )


def subscriber_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's net subscriber change within each window and since its previous window."""
    previous_subscribers = F.lag("last_subscribers").over(
        Window.partitionBy("subreddit").orderBy("window_start")
    )
    return (
        _read_community_posts(spark, data_dir, "subreddit_subscribers")
        .filter(F.col("subreddit_subscribers") > 0)
        .groupBy("subreddit", window_start("arrival_ts").alias("window_start"))
        .agg(
            F.min_by("subreddit_subscribers", position()).alias("first_subscribers"),
            F.max_by("subreddit_subscribers", position()).alias("last_subscribers"),
        )
        .select(
            "*",
            (F.col("last_subscribers") - F.col("first_subscribers")).alias(
                "net_change"
            ),
            (F.col("last_subscribers") - previous_subscribers).alias(
                "change_since_previous"
            ),
        )
    )


def subscriber_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time series of subscriber counts per community, forward-filling missing hours."""
    community_window = Window.partitionBy("subreddit").orderBy("hour")
    hourly_counts = (
        read_sightings(spark, data_dir, "subreddit", "subreddit_subscribers")
        .filter(F.col("subreddit").isNotNull() & (F.col("subreddit_subscribers") > 0))
        .groupBy(
            "subreddit", F.unix_seconds(window_start("arrival_ts", HOUR)).alias("hour")
        )
        .agg(F.max_by("subreddit_subscribers", position()).alias("subscribers"))
        .select(
            "*",
            (F.col("subscribers") - F.lag("subscribers").over(community_window)).alias(
                "change"
            ),
            F.coalesce(F.lead("hour").over(community_window) - HOUR, "hour").alias(
                "holds_until"
            ),
        )
    )
    is_forward_filled = F.col("covered") > F.col("hour")
    return hourly_counts.withColumn(
        "covered", F.explode(F.sequence("hour", "holds_until", F.lit(HOUR)))
    ).select(
        "subreddit",
        F.timestamp_seconds("covered").alias("hour_start"),
        "subscribers",
        is_forward_filled.alias("carried"),
        F.when(is_forward_filled, 0).otherwise(F.col("change")).alias("hourly_change"),
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts, exact distinct authors and domains, and content shares over a community/day cube."""
    level = F.get(
        F.lit(["community_day", "community", "day", "all"]), F.grouping_id().cast("int")
    )
    post_count, *shares = content_share_aggregates()
    distinct_counts = F.count_distinct("author").alias("authors"), F.count_distinct(
        "domain"
    ).alias("domains")
    report = (
        read_posts(spark, data_dir, "subreddit", "author", "domain", *FLAG_FIELDS)
        .withColumn("day", utc_date("arrival_ts"))
        .cube("subreddit", "day")
        .agg(level.alias("level"), post_count, *distinct_counts, *shares)
        .filter(F.col("subreddit").isNotNull() | F.col("level").isin("day", "all"))
    )
    return report.select("level", *report.drop("level").columns)


def posting_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between each community's posts, to assess whether polling once a minute is enough.

    Quantiles are computed from a histogram of the intervals. The histogram stays small because
    k distinct intervals require a time span that grows quadratically with k.
    """
    keys = ["subreddit"]
    timestamp_counts = (
        _read_community_posts(spark, data_dir, "created_utc")
        .filter(is_valid_creation_time("created_utc"))
        .groupBy(*keys, "created_utc")
        .agg(F.count("*").alias("posts"))
    )
    sightings = read_sightings(spark, data_dir, *keys, "created_utc")
    blocks = assign_balanced_blocks(
        timestamp_counts, keys, ["created_utc"], like=sightings
    )
    # The first post at each timestamp gets the interval since the previous timestamp; the rest get 0.
    one = F.lit(1).cast("bigint")
    since_previous = F.col("created_utc") - F.col("previous")
    intervals = F.stack(
        F.lit(2), since_previous, one, F.lit(0.0), F.col("posts") - 1
    ).alias("seconds", "times")
    histogram = (
        with_preceding_max(blocks, keys, ["created_utc"], previous=F.col("created_utc"))
        .select(*keys, intervals)
        .filter(F.col("seconds").isNotNull() & (F.col("times") > 0))
        .groupBy(*keys, "seconds")
        .agg(F.sum("times").alias("times"))
    )
    return compute_histogram_quantiles(
        histogram,
        keys,
        "seconds",
        "times",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        F.sum("times").alias("intervals"),
        F.sum(F.when(F.col("seconds") < 60, F.col("times")).otherwise(0)).alias(
            "under_a_minute"
        ),
        (F.sum(F.col("seconds") * F.col("times")) / F.sum("times")).alias(
            "mean_seconds"
        ),
        F.max("seconds").alias("max_seconds"),
    ).select(
        *keys,
        "intervals",
        "under_a_minute",
        "mean_seconds",
        "median_seconds",
        "p90_seconds",
        "max_seconds",
    )


def weekly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's post volume and adult share by UTC weekday (Monday is 1) and hour of creation."""
    community_total = F.sum("posts").over(Window.partitionBy("subreddit"))
    return (
        _read_community_posts(spark, data_dir, "created_utc", "over_18")
        .withColumn("created", creation_time("created_utc"))
        .dropna(subset="created")
        .withColumns(
            {
                "week_day": F.weekday(utc_date("created")) + 1,
                "hour_of_day": utc_hour("created"),
            }
        )
        .groupBy("subreddit", "week_day", "hour_of_day")
        .agg(
            F.count("*").alias("posts"),
            percentage_where("over_18").alias("percentage_18plus"),
        )
        .withColumn("percentage_of_week", percentage(F.col("posts"), community_total))
        .select(
            "subreddit",
            "week_day",
            "hour_of_day",
            "posts",
            "percentage_of_week",
            "percentage_18plus",
        )
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an all-time profile per author: post volume, reach, most frequent domain and content shares."""
    posts = read_posts(
        spark, data_dir, "author", "subreddit", "domain", *FLAG_FIELDS
    ).dropna(subset="author")
    totals = posts.groupBy("author").agg(
        *content_share_aggregates(),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    day = F.unix_date(utc_date("arrival_ts")).cast("string")
    field = F.col("field")
    dimensions = {
        "community": F.array("subreddit"),
        "day": F.array(day),
        "site": F.array("domain"),
    }
    activity_stats = (
        count_values(posts, ["author"], dimensions)
        .groupBy("author")
        .agg(
            F.count_if(field == "community").alias("communities"),
            F.count_if(field == "day").alias("active_days"),
            most_frequent_value(
                F.when(field == "site", F.col("field_value")), F.col("occurrences")
            ).alias("top_domain"),
        )
    )
    return totals.join(activity_stats, "author", "left").select(
        "author",
        "posts",
        "communities",
        "active_days",
        "first_seen",
        "last_seen",
        "top_domain",
        "percentage_18plus",
        "percentage_original_content",
    )


def domain_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's daily share of posts and rank, along with its share on the previous day."""
    counts = checkpoint(
        read_posts(spark, data_dir, "domain", "author")
        .dropna(subset="domain")
        .groupBy(utc_date("arrival_ts").alias("day"), "domain")
        .agg(F.count("*").alias("posts"), F.count_distinct("author").alias("authors"))
    )
    daily_totals = counts.groupBy("day").agg(F.sum("posts").alias("day_posts"))
    next_day = F.date_add("day", 1).alias("day")
    daily_totals = daily_totals.join(
        daily_totals.select(next_day, F.col("day_posts").alias("previous_day_posts")),
        "day",
        "left",
    )
    previous_day_window = (
        Window.partitionBy("domain").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    previous_posts = F.coalesce(F.sum("posts").over(previous_day_window), F.lit(0))
    return join_lookup_table(
        with_count_rank(counts, ["day"], "posts", "domain_rank"), daily_totals, ["day"]
    ).select(
        *counts.columns,
        percentage(F.col("posts"), F.col("day_posts")).alias("percentage"),
        "domain_rank",
        percentage(previous_posts, F.col("previous_day_posts")).alias(
            "previous_percentage"
        ),
    )


def _read_community_posts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_posts(spark, data_dir, "subreddit", *columns).dropna(subset="subreddit")
