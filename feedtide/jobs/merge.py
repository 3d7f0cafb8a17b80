"""Merge missing posts from the topic into a legacy post store (a plain Parquet table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.decode import get_first_post_records
from feedtide.operators.documents import build_post_documents
from feedtide.sources.tables import SCHEMAS


def read_document_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store with the ``stored_posts`` schema. Only merged documents have ``nested_fields``."""
    return spark.read.schema(
        f"{SCHEMAS['stored_posts']}, nested_fields array<string>"
    ).parquet(path)


def merge_posts(records: DataFrame, path: str) -> int:
    """Append a document for each post in ``records`` whose id is missing from the store at ``path``.

    The merge is idempotent and does not rewrite existing documents. Returns an inclusive lower
    bound for the new ``doc_id`` values that is greater than every existing ``doc_id``.
    """
    stored_posts = read_document_store(records.sparkSession, path)
    first_doc_id = stored_posts.agg(F.coalesce(F.max("doc_id") + 1, F.lit(0))).first()[
        0
    ]
    missing_posts = get_first_post_records(records).join(
        stored_posts.select("id").distinct(), "id", "left_anti"
    )
    documents = build_post_documents(missing_posts).select(
        (F.monotonically_increasing_id() + first_doc_id).alias("doc_id"),
        "id",
        F.col("arrival_ts").alias("stored_at"),
        "doc",
        "nested_fields",
    )
    documents.write.mode("append").parquet(path)
    return first_doc_id
