"""Conversion between posts and flat JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.json_values import (
    parse_ambiguous_fields,
    has_long_numbers,
    is_nested,
    get_json_type,
    once,
    parse_object,
    quote_long_numbers,
    variant_to_text,
    unquote_long_numbers,
)
from feedtide.functions.numbers import cast_text
from feedtide.operators.decode import (
    POST_FIELDS,
    POST_PATH,
    get_latest_post,
    parse_responses,
)
from feedtide.operators.dedup import POSITION_COLUMNS, get_first_per_key


def build_post_documents(records: DataFrame) -> DataFrame:
    """Convert records that contain a post and have an ``id`` column into post store rows.

    ``doc`` holds all post fields as one JSON object, with nulls dropped, arrays kept and other values
    stringified. Objects then look like strings, so ``nested_fields`` lists the array and object
    fields. ``POST_FIELDS`` are also returned as typed columns. Numeric precision is preserved.
    """
    post, nested = F.col("post"), F.col("nested")
    scalars = {name: F.when(nested[name].isNull(), post[name]) for name in POST_FIELDS}
    needs_quoting = F.col("delicate")
    raw_json = F.col("record_value")
    records = (
        records.withColumn(
            "doubtful", once(parse_ambiguous_fields(raw_json, POST_PATH))
        )
        .withColumn("delicate", once(has_long_numbers(raw_json)))
        .withColumn(
            "record_value",
            F.when(needs_quoting, quote_long_numbers(raw_json)).otherwise(raw_json),
        )
    )
    unquoted = F.transform_values(
        get_latest_post(), lambda _, value: unquote_long_numbers(value)
    )
    return (
        parse_responses(records, "map<string,string>")
        .withColumn(
            "post", F.when(needs_quoting, unquoted).otherwise(get_latest_post())
        )
        .withColumn(
            "nested",
            F.map_filter(
                post, lambda name, value: is_nested(value, F.col("doubtful")[name])
            ),
        )
        .select(
            "id",
            *POSITION_COLUMNS,
            *(
                cast_text(text, POST_FIELDS[name]).alias(name)
                for name, text in scalars.items()
            ),
            _to_flat_json(post, nested).alias("doc"),
            F.map_keys(nested).alias("nested_fields"),
        )
    )


def _to_flat_json(post: Column, nested: Column) -> Column:
    """Serialize a string map to a JSON object, leaving the arrays in ``nested`` unquoted."""

    def is_string_field(name: Column, value: Column) -> Column:
        return value.isNotNull() & ~(value.startswith("[") & nested[name].isNotNull())

    def format_entry(field: Column) -> Column:
        quoted_name = F.btrim(F.to_json(F.array(field.key)), F.lit("[]"))
        return F.concat(quoted_name, F.lit(":"), field.value, F.lit(","))

    array_fields = F.transform(
        F.filter(F.map_entries(nested), lambda field: field.value.startswith("[")),
        format_entry,
    )
    # The string fields always include the id, so the last array never leaves a trailing comma.
    string_fields = F.substr(F.to_json(F.map_filter(post, is_string_field)), F.lit(2))
    return F.concat(F.lit("{"), F.array_join(array_fields, ""), string_fields)


def update_document_fields(documents: DataFrame, updates: Column) -> DataFrame:
    """Upsert the fields in the string map ``updates`` into each stored ``doc``, leaving other fields unchanged."""
    fields = F.col("_fields")
    nested = F.col("nested_fields")
    parsed = F.from_json(_preserve_number_precision("doc"), "map<string,string>")
    unchanged_fields = F.map_filter(
        parsed, lambda name, _: ~F.map_contains_key(updates, name)
    )
    unchanged_fields = F.transform_values(
        unchanged_fields, lambda _, value: unquote_long_numbers(value)
    )
    return (
        documents.withColumn(
            "_fields",
            once(F.coalesce(F.map_concat(unchanged_fields, updates), updates)),
        )
        .withColumn("nested_fields", F.array_except(nested, F.map_keys(updates)))
        .withColumn(
            "doc",
            _to_flat_json(
                fields,
                F.map_filter(fields, lambda name, _: F.array_contains(nested, name)),
            ),
        )
        .drop("_fields")
    )


def build_export_documents(stored_posts: DataFrame) -> DataFrame:
    """Return the first inserted ``doc`` per id, unchanged, with the columns that ``build_post_documents`` derives.

    ``fields`` holds the non-null fields as variants, and is empty if ``doc`` is not a valid JSON object.
    """
    fields = F.col("fields")
    empty_map = F.create_map().cast("map<string,variant>")
    parsed = F.when(
        F.col("parsed.value").isNotNull(),
        parse_json_fields(_preserve_number_precision("doc")),
    )
    non_null_fields = F.map_filter(
        F.coalesce(parsed, empty_map), lambda _, value: ~F.is_variant_null(value)
    )
    nested = F.map_keys(
        F.map_filter(
            fields, lambda _, value: get_json_type(value).isin("array", "object")
        )
    )
    scalars = {
        name: unquote_long_numbers(variant_to_text(fields[name]))
        for name in POST_FIELDS
    }
    return (
        get_first_per_key(
            stored_posts.select("id", "doc_id", "stored_at", "doc"), ["id"], ["doc_id"]
        )
        .withColumn("parsed", parse_object("doc", "id variant"))
        .withColumn("fields", once(non_null_fields))
        .withColumns({"nested_fields": nested, **scalars})
        .withColumns(
            {
                name: cast_text(F.col(name), sql_type)
                for name, sql_type in POST_FIELDS.items()
            }
        )
        .drop("parsed")
    )


def to_json_with_id() -> Column:
    """Serialize a ``build_export_documents`` row to a JSON object, with the post id under ``_id``."""
    id_map = F.create_map(F.lit("_id"), F.col("id").cast("variant"))
    return unquote_long_numbers(
        F.to_json(
            F.map_concat(id_map, F.map_filter("fields", lambda name, _: name != "_id"))
        )
    )


def parse_json_fields(json_col: Column | str) -> Column:
    """Parse the top-level fields of a JSON object into a map of variants."""
    return F.try_variant_get(F.try_parse_json(json_col), "$", "map<string,variant>")


def _preserve_number_precision(json_col: str) -> Column:
    """Quote long numbers in a JSON column so that parsing does not round them; see ``quote_long_numbers``."""
    return F.when(has_long_numbers(json_col), quote_long_numbers(json_col)).otherwise(
        F.col(json_col)
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode each ``record_value`` into one row per post field: ``field``, variant ``value`` and ``kind``."""
    return (
        parse_responses(records, "map<string,variant>")
        .select("*", F.explode(get_latest_post()).alias("field", "value"))
        .withColumn("kind", get_json_type("value"))
        .drop("reply", "record_value")
    )


def get_first_documents(stored_posts: DataFrame, *fields: str) -> DataFrame:
    """Return each id's first inserted document with ``docs``, ``first_stored_at`` and scalar ``fields`` as strings."""
    return _extract_first_documents(
        stored_posts, {name: variant_to_text(F.col(name)) for name in fields}
    )


def parse_typed_documents(stored_posts: DataFrame, *fields: str) -> DataFrame:
    """Return one row per id of a string-valued post store, with typed ``fields`` parsed from its first document."""

    def cast_field(name: str) -> Column:
        if POST_FIELDS[name] == "string":
            return variant_to_text(F.col(name), "string")
        return cast_text(F.col(name).try_cast("string"), POST_FIELDS[name])

    first_documents = _extract_first_documents(
        stored_posts, {name: cast_field(name) for name in fields}
    )
    return first_documents.select("id", "doc_id", "stored_at", "docs", *fields)


def _extract_first_documents(
    stored_posts: DataFrame, field_exprs: dict[str, Column]
) -> DataFrame:
    """Return each id's first document, projected before the shuffle by ``field_exprs``, whose inputs are variants."""
    parsed_df = stored_posts.withColumn(
        "parsed",
        parse_object("doc", ", ".join(f"{name} variant" for name in field_exprs)),
    )
    variants_df = parsed_df.withColumns(
        {name: F.col("parsed.value")[name] for name in field_exprs}
    )
    projected_df = variants_df.withColumns(field_exprs).drop("doc", "parsed")
    extra_aggs = F.count("*").alias("docs"), F.min("stored_at").alias("first_stored_at")
    return get_first_per_key(projected_df, ["id"], ["doc_id"], *extra_aggs)
