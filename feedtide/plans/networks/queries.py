"""Queries over the crosspost and shared-link graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.posts import has_known_author, is_text_post
from feedtide.operators.frequency import top_k
from feedtide.operators.graphs import find_roots, connected_components, page_rank
from feedtide.operators.skew import join_lookup_table, with_group_sums
from feedtide.scratch import materialize
from feedtide.sources.tables import read_posts


def crosspost_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post to the earliest known post in its crosspost chain, so that a story is counted once.

    A root is not the original post if it references a parent missing from the data. A post whose
    chain leads to a cycle has no root.
    """
    posts = read_posts(spark, data_dir, "crosspost_parent").select(
        "id", F.col("crosspost_parent").alias("parent")
    )
    posts = materialize(posts, "crossposts")
    edges = join_lookup_table(
        posts.dropna(subset="parent"),
        posts.select(F.col("id").alias("parent")),
        ["parent"],
        "left_semi",
    )
    resolved_crossposts = find_roots(edges).withColumn(
        "depth", F.col("depth").cast("int")
    )
    descendant_counts = resolved_crossposts.groupBy(F.col("root_id").alias("id")).agg(
        F.count("*").alias("descendants")
    )
    roots = (
        posts.join(resolved_crossposts, "id", "left_anti")
        .join(descendant_counts, "id", "left")
        .select(
            "id",
            F.col("id").alias("root_id"),
            F.lit(0).alias("depth"),
            (F.coalesce("descendants", F.lit(0)) + 1).alias("family_size"),
            F.col("parent").isNull().alias("root_is_original"),
        )
    )
    root_lookup = roots.filter(F.col("family_size") > 1).drop("id", "depth")
    return roots.unionByName(
        join_lookup_table(resolved_crossposts, root_lookup, ["root_id"], "left")
    )


def link_sharing_groups(
    spark: SparkSession, data_dir: str, *, max_authors: int = 5
) -> DataFrame:
    """Find connected components of authors who share rare domains and may be promoting the same sites.

    A domain is rare if 2 to ``max_authors`` authors use it, so collecting ``max_authors + 1`` authors is
    enough to rule it out. Edges link each author to the domain's alphabetically first author, not to all others.
    """
    domain_authors = (
        read_posts(spark, data_dir, "author", "domain")
        .filter(
            has_known_author()
            & (F.col("author") != "")
            & (F.col("domain") != "")
            & ~is_text_post()
        )
        .select("domain", "author")
        .distinct()
    )
    rare_domains = (
        top_k(domain_authors, ["domain"], ["author"], max_authors + 1, "place")
        .groupBy("domain")
        .agg(F.collect_list("author").alias("authors"))
        .filter(F.size("authors").between(2, max_authors))
    )
    edges = materialize(
        rare_domains.select(
            F.array_min("authors").alias("a"), F.explode("authors").alias("b")
        ),
        "ties",
    )
    # Each domain produces one self-loop on its first author, so counting self-loops counts each domain once.
    domain_counts = (
        edges.filter(F.col("a") == F.col("b"))
        .groupBy(F.col("a").alias("author"))
        .agg(F.count("*").alias("domains"))
    )
    members = (
        connected_components(edges)
        .toDF("author", "group_id")
        .join(domain_counts, "author", "left")
    )
    return with_group_sums(
        members, ["group_id"], group_authors=F.lit(1), group_domains=F.col("domains")
    ).select("author", "group_id", "group_authors", "group_domains")


def community_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by PageRank, treating each crosspost as an edge to its parent post's community."""
    posts = read_posts(spark, data_dir, "subreddit", "crosspost_parent").dropna(
        subset="subreddit"
    )
    posts = materialize(
        posts.select("id", "subreddit", "crosspost_parent"), "crossposts"
    )
    crosspost_counts = (
        posts.dropna(subset="crosspost_parent")
        .groupBy(
            F.col("crosspost_parent").alias("id"), F.col("subreddit").alias("source")
        )
        .agg(F.count("*").alias("weight"))
    )
    edges = (
        join_lookup_table(
            crosspost_counts,
            posts.select("id", F.col("subreddit").alias("target")),
            ["id"],
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    ranks = page_rank(
        posts.select(F.col("subreddit").alias("node")), materialize(edges, "crossposts")
    )
    return ranks.select(
        F.col("node").alias("subreddit"),
        F.col("rank").alias("influence"),
        "in_weight",
        "out_weight",
    )
