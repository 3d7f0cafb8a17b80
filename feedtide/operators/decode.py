"""Decoding of raw API responses into posts. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.json_values import (
    parse_ambiguous_fields,
    is_nested,
    once,
    parse_object,
)
from feedtide.functions.numbers import cast_text, read_number
from feedtide.operators.dedup import POSITION_COLUMNS, first_seen

# Post fields extracted into their own columns, mapped to their SQL types.
POST_FIELDS = {
    "subreddit": "string",
    "title": "string",
    "author": "string",
    "domain": "string",
    "url": "string",
    "over_18": "boolean",
    "is_original_content": "boolean",
    "created_utc": "double",
    "subreddit_subscribers": "bigint",
    "score": "bigint",
    "num_comments": "bigint",
    "crosspost_parent": "string",
}
# JSON path of the latest post in a listing.
POST_PATH = "$.data.children[0].data"
# Outcomes for HTTP error responses, keyed by status code.
HTTP_ERROR_REASONS = {403: "forbidden", 429: "rate_limited"}
# Outcomes for responses that are neither a post nor a recognized HTTP error.
QUARANTINE_REASONS = ("empty", "not_json", "not_object", "no_post", "no_id")


def parse_responses(records: DataFrame, post_type: str) -> DataFrame:
    """Parse ``record_value`` into a ``reply`` column, reading each post as the SQL type ``post_type``."""
    schema = f"message variant, error string, data struct<children array<struct<data {post_type}>>>"
    return records.withColumn("reply", parse_object("record_value", schema))


def get_listing_children() -> Column:
    """Return the listing entries of a parsed response, each with a post under ``data``."""
    return F.col("reply.value.data.children")


def get_latest_post() -> Column:
    """Return the first post listed in a parsed response."""
    return F.get(get_listing_children(), 0)["data"]


def get_http_error_reason() -> Column:
    """Return a response's HTTP error reason, or null. Requires a known code and a ``message`` key, even if null."""
    reason_by_code = F.create_map(
        *(F.lit(part) for entry in HTTP_ERROR_REASONS.items() for part in entry)
    )
    code = read_number(F.col("reply.value.error"))
    return F.when(
        F.col("reply.value.message").isNotNull(), F.try_element_at(reason_by_code, code)
    )


def classify_responses(
    records: DataFrame, fields: Sequence[str] = (), null_flags: bool = False
) -> DataFrame:
    """Parse each ``record_value`` once and classify it. Never drops rows or raises on malformed input.

    Adds ``outcome`` ('post', an HTTP error reason or a quarantine reason), ``id`` (null unless the
    outcome is 'post') and the post's ``fields``. Values of the wrong type are treated as missing.
    Only those fields are parsed. An HTTP error takes precedence over a listing in the same response.
    Missing flags default to false, or to null if ``null_flags`` is set.
    """
    post_schema = ", ".join(f"{name} string" for name in ("id", *fields))
    post = F.col("post")
    ambiguous = parse_ambiguous_fields("record_value", POST_PATH)
    http_error = get_http_error_reason()

    def read_field(name: str, sql_type: str) -> Column:
        if sql_type == "string" or (sql_type == "boolean" and null_flags):
            is_scalar = post[name].isNotNull() & ~is_nested(post[name], ambiguous[name])
            return F.when(is_scalar, cast_text(post[name], sql_type))
        return cast_text(post[name], sql_type)

    outcome = (
        F.when(F.col("id").isNotNull(), "post")
        .when(F.coalesce(F.octet_length("record_value"), F.lit(0)) == 0, "empty")
        .when(F.col("reply").isNull(), "not_json")
        .when(F.col("reply.value").isNull(), "not_object")
        .when(post.isNull(), "no_post")
        .otherwise("no_id")
    )
    return (
        parse_responses(records, f"struct<{post_schema}>")
        .withColumn("post", once(get_latest_post()))
        .withColumn("id", once(F.when(http_error.isNull(), read_field("id", "string"))))
        .withColumn("outcome", F.coalesce(http_error, outcome))
        .withColumns({name: read_field(name, POST_FIELDS[name]) for name in fields})
        .drop("reply", "post")
    )


def decode_records(
    records: DataFrame,
    fields: Sequence[str] = tuple(POST_FIELDS),
    null_flags: bool = False,
) -> DataFrame:
    """Return ``id``, ``fields`` and the position columns of each record containing a post, without deduplicating."""
    return (
        classify_responses(records, fields, null_flags)
        .dropna(subset="id")
        .select("id", *fields, *POSITION_COLUMNS)
    )


def get_first_post_records(records: DataFrame) -> DataFrame:
    """Return ``id``, the position columns and ``record_value`` of each post's earliest record in a batch."""
    return first_seen(
        classify_responses(records)
        .filter(F.col("id").isNotNull())
        .select("id", *POSITION_COLUMNS, "record_value")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct records to quarantine, with their rejection ``reason``."""
    return (
        classify_responses(records)
        .filter(F.col("outcome").isin(*QUARANTINE_REASONS))
        .select(
            "partition_id",
            "record_offset",
            "arrival_ts",
            "record_value",
            F.col("outcome").alias("reason"),
        )
        .distinct()
    )
