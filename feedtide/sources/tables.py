"""Readers for a deployment's Parquet tables, each at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedtide.operators.dedup import POSITION_COLUMNS, first_seen

SCHEMAS = {
    "poll_responses": "poll_id bigint, subreddit string, polled_at timestamp, body string",
    "topic_records": (
        "record_offset bigint, partition_id bigint, topic string, arrival_ts timestamp, "
        "record_key binary, record_value string"
    ),
    "group_offsets": (
        "commit_id bigint, consumer_group string, partition_id bigint, next_offset bigint, committed_at timestamp"
    ),
    "post_sightings": (
        "id string, subreddit string, title string, author string, domain string, url string, over_18 boolean, "
        "is_original_content boolean, created_utc double, subreddit_subscribers bigint, score bigint, "
        "num_comments bigint, crosspost_parent string, arrival_ts timestamp, partition_id bigint, record_offset bigint"
    ),
    "stored_posts": "doc_id bigint, id string, stored_at timestamp, doc string",
    "stored_metrics": "doc_id bigint, subreddit string, metric string, metric_value string, written_at timestamp",
    "documents": "doc_id bigint, text string, lang string",
}
# By default, a file stream ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    return build_file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        get_table_glob(data_dir, name)
    )


def get_table_glob(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, the only form in which a file stream accepts a single file."""
    return f"{data_dir}/{{{name}.parquet}}"


def build_file_stream_reader(
    spark: SparkSession,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataStreamReader:
    """Build a stream reader for files of any age. Either limit splits a backlog across several micro-batches."""
    rate_limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return reader.options(
        **{name: limit for name, limit in rate_limits.items() if limit}
    )


def read_sightings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``id``, the position columns and ``columns`` from every row of the ``post_sightings`` archive."""
    return read_table(spark, data_dir, "post_sightings").select(
        "id", *POSITION_COLUMNS, *columns
    )


def read_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``id``, the position columns and ``columns`` from the earliest record of each archived post."""
    return first_seen(read_sightings(spark, data_dir, *columns))
