"""Word frequency queries. Words are matched exactly, and ties are broken in ascending code point order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import tokens, words
from feedtide.functions.times import utc_date
from feedtide.operators.frequency import summarize_frequencies, top_k
from feedtide.operators.skew import spread, with_group_sums
from feedtide.operators.summaries import count_words_by_day, count_words_by_window
from feedtide.scratch import checkpoint, new_scratch_path, write_table
from feedtide.sources.tables import read_posts, read_table


def merge_word_counts(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Write title token counts per window, then roll them up to daily counts without rereading the posts."""
    counts = count_words_by_window(read_posts(spark, data_dir, "title"))
    return count_words_by_day(
        write_table(counts, output_path or new_scratch_path(spark, "word-counts"))
    )


def top_word_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent token per language across the full texts in ``documents``."""
    documents = spread(read_table(spark, data_dir, "documents"))
    return summarize_frequencies(documents, ["lang"], tokens("text")).select(
        "lang",
        F.col("winner").alias("top_word"),
        "occurrences",
        F.col("total").alias("tokens"),
    )


def daily_top_words(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the most frequent title words per subreddit and day, with the number of titles containing each."""
    is_first_occurrence = F.array_position("words", F.col("word")) == F.col("index") + 1
    counts = (
        read_posts(spark, data_dir, "subreddit", "title")
        .dropna(subset="subreddit")
        .select(
            "subreddit",
            utc_date("arrival_ts").alias("day"),
            words("title").alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("index", "word"))
        .dropna(subset="word")
        .groupBy("subreddit", "day", "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("posts"),
        )
    )
    top_words = top_k(
        counts,
        ["subreddit", "day"],
        [F.desc("occurrences"), "word"],
        places,
        "word_rank",
    )
    return top_words.select(
        "subreddit", "day", "word_rank", "word", "occurrences", "posts"
    )


def trending_title_words(
    spark: SparkSession, data_dir: str, *, places: int = 20, min_posts: int = 3
) -> DataFrame:
    """Rank title words by day-over-day lift, since the most frequent words rarely change."""
    # Keep posts without words as a null word, so their day still counts as having posts.
    counts = checkpoint(
        read_posts(spark, data_dir, "title")
        .select(
            utc_date("arrival_ts").alias("day"),
            F.explode_outer(F.array_distinct(words("title"))).alias("word"),
        )
        .groupBy("day", "word")
        .agg(F.count("*").alias("posts"))
    )
    previous_counts = counts.select(
        F.date_add("day", 1).alias("day"),
        "word",
        F.col("posts").alias("previous_posts"),
    )
    trending = (
        counts.filter(F.col("word").isNotNull() & (F.col("posts") >= min_posts))
        .join(previous_counts, ["day", "word"], "left")
        .fillna(0, "previous_posts")
        .withColumn("lift", (F.col("posts") + 1) / (F.col("previous_posts") + 1))
        .filter(F.col("lift") > 1)
    )
    return (
        top_k(
            trending,
            ["day"],
            [F.desc("lift"), F.desc("posts"), "word"],
            places,
            "word_rank",
        )
        .join(previous_counts.select("day").distinct(), "day", "left_semi")
        .select("day", "word_rank", "word", "posts", "previous_posts", "lift")
    )


def distinctive_community_words(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the most distinctive title words per subreddit.

    A word's weight is the subreddit's number of posts containing it, times its share of all posts containing it.
    """
    counts = (
        read_posts(spark, data_dir, "subreddit", "title")
        .dropna(subset="subreddit")
        .select("subreddit", F.explode(F.array_distinct(words("title"))).alias("word"))
        .groupBy("subreddit", "word")
        .agg(F.count("*").alias("posts"))
    )
    weighted = with_group_sums(counts, ["word"], all_posts=F.col("posts")).withColumn(
        "weight", F.col("posts").cast("double") * F.col("posts") / F.col("all_posts")
    )
    top_words = top_k(
        weighted, ["subreddit"], [F.desc("weight"), "word"], places, "word_rank"
    )
    return top_words.select(
        "subreddit", "word_rank", "word", "posts", "all_posts", "weight"
    )
