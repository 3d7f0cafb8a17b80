"""Additional sinks for the consumer's posts and metrics: the console or a document database."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.metrics import METRICS
from feedtide.stores.table import REMOVED_COLUMN

# Maximum number of post fields written as columns per micro-batch. The rest go into the ``more_fields`` map.
MAX_COLUMNS = 1000


class Sink(Protocol):
    """Receives a micro-batch's changes after they are written to the stores. Retries redeliver them."""

    def send_posts(self, posts: DataFrame) -> None:
        """Write the newly stored posts."""

    def send_metrics(self, documents: DataFrame) -> None:
        """Write metric documents. ``removed`` flags windows that became empty, and ``closed`` flags final values."""


@dataclass(frozen=True)
class ConsoleSink:
    """Prints every post and metric as a line of JSON, fetching one partition at a time to the driver.

    ``max_rows`` limits the posts and metrics printed per micro-batch.
    """

    max_rows: int | None = None

    def send_posts(self, posts: DataFrame) -> None:
        self._print(posts.select("doc"))

    def send_metrics(self, documents: DataFrame) -> None:
        fields = (
            "window_start",
            "metric",
            _document_value().alias("metric_value"),
            "closed",
            REMOVED_COLUMN,
        )
        self._print(documents.select(F.to_json(F.struct(*fields), {"timeZone": "UTC"})))

    def _print(self, lines: DataFrame) -> None:
        for (line,) in (
            lines if self.max_rows is None else lines.limit(self.max_rows)
        ).toLocalIterator():
            print(line)


@dataclass(frozen=True)
class DocumentDatabaseSink:
    """Replicates posts and metrics to collections through a Spark connector that replaces documents by ``_id``.

    Post fields are written at the top level: arrays as string arrays, everything else as strings. Each metric
    value is written as a string under the metric's name, along with the window bounds and the write ``timestamp``.
    """

    connector: str
    post_options: Mapping[str, str] = field(repr=False)
    metric_options: Mapping[str, str] = field(repr=False)

    @classmethod
    def mongodb(
        cls,
        database: str,
        post_collection: str = "posts",
        metric_collection: str = "metrics",
    ) -> DocumentDatabaseSink:
        """Create a MongoDB Spark connector sink that uses the session's ``spark.mongodb.write.connection.uri``."""
        base_options = dict(
            database=database,
            operationType="replace",
            upsertDocument="true",
            ignoreNullValues="true",
        )
        return cls(
            "mongodb",
            {**base_options, "collection": post_collection},
            {**base_options, "collection": metric_collection},
        )

    def send_posts(self, posts: DataFrame) -> None:
        """Write posts grouped by schema, since a column has one type but a field may be an array in only some posts."""
        fields, arrays = F.col("fields"), F.col("arrays")
        posts = posts.withColumn(
            "fields", F.from_json("doc", "map<string,string>")
        ).select(
            "id",
            fields,
            F.filter("nested_fields", lambda name: fields[name].startswith("[")).alias(
                "arrays"
            ),
        )
        array_ratios = _compute_array_ratios(posts)
        overflow = F.map_filter(fields, lambda name, _: ~name.isin(*array_ratios))
        mixed_type_fields = [
            name for name, ratio in array_ratios.items() if 0 < ratio < 1
        ]
        schema_key = F.to_json(
            F.sort_array(F.filter(arrays, lambda name: name.isin(mixed_type_fields)))
        )
        for (schema_variant,) in posts.select(schema_key).distinct().toLocalIterator():
            array_fields = {
                name for name, ratio in array_ratios.items() if ratio == 1
            } | set(json.loads(schema_variant))
            columns = (
                (
                    F.from_json(fields[name], "array<string>")
                    if name in array_fields
                    else fields[name]
                ).alias(name)
                for name in array_ratios
            )
            id_col = F.col("id").alias("_id")
            overflow_col = F.when(F.size(overflow) > 0, overflow).alias("more_fields")
            self._save(
                posts.filter(schema_key == schema_variant).select(
                    id_col, *columns, overflow_col
                ),
                self.post_options,
            )

    def send_metrics(self, documents: DataFrame) -> None:
        id_col = F.concat_ws("/", F.unix_seconds("window_start"), "metric").alias("_id")
        metric_cols = (
            F.when(F.col("metric") == name, _document_value()).alias(name)
            for name in METRICS
        )
        metadata_cols = (
            "window_start",
            "window_end",
            F.col("saved_at").alias("timestamp"),
            "closed",
            REMOVED_COLUMN,
        )
        self._save(
            documents.select(id_col, *metric_cols, *metadata_cols), self.metric_options
        )

    def _save(self, df: DataFrame, options: Mapping[str, str]) -> None:
        df.write.format(self.connector).options(**options).mode("append").save()


def _document_value() -> Column:
    """Return the metric value, or null for a window that became empty, in case readers ignore ``removed``."""
    return F.when(~F.col(REMOVED_COLUMN), F.col("metric_value"))


def _compute_array_ratios(posts: DataFrame) -> dict[str, float]:
    """Map each field written as a column to its fraction of array values. Names are deduplicated case-insensitively."""
    top_fields = (
        posts.select(F.explode(F.map_keys("fields")).alias("name"), "arrays")
        .filter(~F.lower("name").isin("_id", "more_fields"))
        .groupBy("name")
        .agg(
            F.count("*").alias("posts"),
            F.avg(F.array_contains("arrays", F.col("name")).cast("int")).alias("share"),
        )
        .orderBy(F.desc("posts"), "name")
        .take(MAX_COLUMNS)
    )
    return dict(
        sorted(
            {
                row.name.lower(): (row.name, row.share) for row in reversed(top_fields)
            }.values()
        )
    )
