"""Load an exported post store into a document database, with each post's fields at the top level."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.json_values import get_json_type
from feedtide.operators.documents import (
    build_export_documents,
    parse_json_fields,
    to_json_with_id,
)
from feedtide.stores.folders import Folder
from feedtide.stores.outlets import DocumentDatabaseSink

MONGODB_SCHEME = "mongodb:"


@dataclass(frozen=True)
class FolderCollection:
    """A collection stored as JSON Lines files for database import tools, with one document per ``_id``."""

    path: str

    def send_posts(self, posts: DataFrame) -> None:
        """Append only missing posts, so a retry completes a partially failed write."""
        if Folder(posts.sparkSession, self.path).holds(""):
            existing_ids = self.read(posts.sparkSession).select(
                F.get_json_object("document", "$._id").alias("id")
            )
            posts = posts.join(existing_ids, "id", "left_anti")
        posts.select(to_json_with_id()).write.mode("append").text(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the collection as JSON strings in a ``document`` column."""
        return spark.read.text(self.path).toDF("document")


def open_collection(
    database: str, collection: str
) -> FolderCollection | DocumentDatabaseSink:
    """Open a MongoDB collection if ``database`` is ``mongodb:<name>``, otherwise a folder-backed collection."""
    if database.startswith(MONGODB_SCHEME):
        return DocumentDatabaseSink.mongodb(
            database.removeprefix(MONGODB_SCHEME), collection
        )
    return FolderCollection(f"{database}/{collection}")


def export_posts(
    stored_posts: DataFrame, collection: FolderCollection | DocumentDatabaseSink
) -> None:
    """Idempotently export the first document per id. If it is not a JSON object, only its key is exported."""
    collection.send_posts(build_export_documents(stored_posts))


def profile_fields(documents: DataFrame) -> DataFrame:
    """Profile each top-level field except ``_id``: document counts by type, distinct strings and array elements."""
    value, json_type = F.col("value"), F.col("kind")
    value_counts = (
        documents.select(
            F.explode(parse_json_fields("document")).alias("field", "value")
        )
        .filter(F.col("field") != "_id")
        .withColumn("kind", get_json_type(value))
        .withColumn("text", F.when(json_type == "string", value.cast("string")))
        .withColumn(
            "length", F.when(json_type == "array", F.size(value.cast("array<variant>")))
        )
        .groupBy("field", "text")
        .agg(
            F.count("*").alias("times"),
            F.count("length").alias("arrays"),
            F.sum("length").alias("elements"),
        )
    )
    return value_counts.groupBy("field").agg(
        F.sum("times").alias("documents"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("times")).otherwise(0)).alias(
            "text_documents"
        ),
        F.sum("arrays").alias("array_documents"),
        F.count("text").alias("distinct_texts"),
        F.coalesce(F.sum("elements"), F.lit(0)).alias("elements"),
    )
