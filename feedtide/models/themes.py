"""Topic modeling of post titles with latent Dirichlet allocation (LDA). Each topic is reported as a theme.

A single title is too short to capture word co-occurrence, so titles are pooled, for example by
subreddit and day (Mehrotra, Sanner, Buntine and Xie, 2013). Terms are hashed into buckets, which
bounds the vector size regardless of corpus or vocabulary size. Common terms are downweighted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.text import terms
from feedtide.operators.frequency import most_frequent_value
from feedtide.operators.skew import spread
from feedtide.scratch import materialize, new_scratch_path

BUCKETS = 1 << 16
# Terms in more than this fraction of titles are downweighted, to nearly zero if they appear in every title.
COMMON_TERM_FRACTION = 0.05
WORDS_PER_LABEL = 6
PASSES = 15
# Keep the prior weak, or the thousands of words absent from a small theme would outweigh its observed words.
WORD_PRIOR = 0.01


def compute_theme_shares(
    posts: DataFrame, keys: Sequence[str], num_themes: int
) -> DataFrame:
    """Fit ``num_themes`` themes to the titles and return each theme's ``percentage`` per group of ``keys``.

    ``theme_words`` labels a theme with its most probable words. Percentages are null for groups
    whose titles contain no terms.
    """
    # Add a null sentinel term to every title; its count is the number of posts in the group.
    title_terms = F.array_union(
        F.coalesce(terms("title"), F.array()), F.array(F.lit(None))
    )
    counts = (
        posts.select(*keys, F.explode(title_terms).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )
    counts = materialize(counts, "title-terms")
    groups = counts.filter(F.col("term").isNull()).select(
        *keys, F.col("count").alias("posts")
    )
    counts = counts.dropna(subset="term").withColumn(
        "bucket", F.pmod(F.hash("term"), F.lit(BUCKETS))
    )

    labels = [""] * num_themes
    distributions = groups.select(*keys, F.array().cast("array<double>").alias("mix"))
    if not counts.isEmpty():
        vocabulary = materialize(
            _build_vocabulary(counts, groups.agg(F.sum("posts")).first()[0]),
            "title-buckets",
        )
        vectors = _build_group_vectors(counts, keys, vocabulary)
        estimator = LDA(
            k=num_themes,
            maxIter=PASSES,
            subsamplingRate=1.0,
            learningOffset=1.0,
            seed=0,
        )
        model = estimator.setTopicConcentration(WORD_PRIOR).fit(vectors)
        labels = _build_theme_labels(model, vocabulary)
        distributions = model.transform(vectors).select(
            *keys, vector_to_array(F.col("topicDistribution")).alias("mix")
        )
    return (
        groups.join(distributions, list(keys), "left")
        .select("*", F.posexplode(F.lit(labels)).alias("theme", "theme_words"))
        .select(
            *keys,
            "theme",
            "theme_words",
            "posts",
            (F.get("mix", "theme") * 100).alias("percentage"),
        )
    )


def _build_vocabulary(counts: DataFrame, num_titles: int) -> DataFrame:
    """Return each non-empty bucket with a contiguous ``index``, its most frequent term (``name``) and ``weight``."""
    idf = F.log(
        1 / COMMON_TERM_FRACTION,
        (num_titles + 1) / F.least(F.sum("titles"), F.lit(num_titles)),
    )
    return (
        counts.groupBy("bucket", "term")
        .agg(F.sum("count").alias("titles"))
        .groupBy("bucket")
        .agg(
            most_frequent_value(F.col("term"), F.col("titles")).alias("name"),
            F.least(idf, F.lit(1.0)).alias("weight"),
        )
        .withColumn("index", F.row_number().over(Window.orderBy("bucket")) - 1)
    )


def _build_group_vectors(
    counts: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Build a sparse ``features`` vector of weighted counts per group by writing VectorUDT's storage format."""
    weighted_count = F.sum(F.col("count") * F.col("weight")).alias("amount")
    weighted_df = (
        counts.join(F.broadcast(vocabulary.drop("name")), "bucket")
        .groupBy(*keys, "index")
        .agg(weighted_count)
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "amount")))
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(vocabulary.count()).alias("size"),
        entries["index"].alias("indices"),
        entries["amount"].alias("values"),
    )
    path = new_scratch_path(counts.sparkSession, "title-pools")
    weighted_df.groupBy(*keys).agg(vector.alias("features")).write.parquet(path)
    schema = counts.select(*keys).schema.add("features", VectorUDT())
    return spread(counts.sparkSession.read.schema(schema).parquet(path))


def _build_theme_labels(model: LDAModel, vocabulary: DataFrame) -> list[str]:
    """Build a label for each theme from the names of its most probable buckets."""
    top_terms = model.describeTopics(WORDS_PER_LABEL).select(
        "topic", F.posexplode("termIndices").alias("at", "index")
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("at", "name")))["name"], " "
    )
    labels = top_terms.join(vocabulary, "index").groupBy("topic").agg(label)
    return [words for _, words in sorted(labels.collect())]
