"""Command-line interface for all jobs and named queries, with configurable input and output paths."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import WINDOW_SECONDS, epoch_seconds
from feedtide.jobs.backfill import backfill
from feedtide.jobs.erasure import DELETION_MARKERS, erase_withdrawn
from feedtide.jobs.export import export_posts, open_collection
from feedtide.jobs.merge import merge_posts, read_document_store
from feedtide.jobs.takeover import import_installation, reconcile_migration
from feedtide.operators.decode import decode_records
from feedtide.operators.metrics import MetricConfig
from feedtide.plans.catalog import discover_queries
from feedtide.session import build_session
from feedtide.sources.replies import polls_to_records, stream_landing
from feedtide.sources.tables import SCHEMAS, build_file_stream_reader
from feedtide.sources.topic import Topic, open_topic
from feedtide.stores.layout import Stores
from feedtide.stores.offsets import DEFAULT_GROUP, get_latest_commits
from feedtide.stores.outlets import ConsoleSink, DocumentDatabaseSink
from feedtide.stores.table import KeyedTable, new_run_label
from feedtide.streaming.archive import GRACE_SECONDS, SightingArchive, TopicHealth
from feedtide.streaming.consumer import Consumer, run_deployment
from feedtide.streaming.final_metrics import FinalMetrics
from feedtide.streaming.ingest import publish, publish_landed
from feedtide.streaming.repeats import ExpiringDedup, LatestPostState
from feedtide.streaming.runner import StreamConfig
from feedtide.streaming.views.authors import AuthorSessions, NewAuthors
from feedtide.streaming.views.communities import LatePosts, Leaderboards, SilenceAlerts
from feedtide.streaming.views.links import LinkReposts
from feedtide.streaming.views.summaries import WindowSummaries
from feedtide.streaming.views.windows import ClosedWindows, SlidingMetrics

# Views that the consumer maintains from the posts it stores.
POST_VIEWS = {
    "author-sessions": AuthorSessions,
    "closed-windows": ClosedWindows,
    "late-posts": LatePosts,
    "leaderboards": Leaderboards,
    "link-reposts": LinkReposts,
    "new-authors": NewAuthors,
    "silence-alerts": SilenceAlerts,
    "sliding-metrics": SlidingMetrics,
    "window-summaries": WindowSummaries,
}
# Views that read the topic directly because they also need duplicate records.
DEDUP_VIEWS = {"expiring-dedup": ExpiringDedup, "latest-state": LatestPostState}
HEALTH, FINAL = "topic-health", "final-metrics"
VIEWS = POST_VIEWS | DEDUP_VIEWS | {HEALTH: TopicHealth, FINAL: FinalMetrics}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(discover_queries().items()):
            settings = (
                f"[{setting}={default}]"
                for setting, default in (query.__kwdefaults__ or {}).items()
            )
            print(f"{name}:", inspect.getdoc(query).splitlines()[0], *settings)
    else:
        options.command(SparkSession.getActiveSession() or build_session(), options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Publish poll responses to the topic."""
    _build_publisher(spark, options)(
        open_topic(options.topic), _build_run_config(options)
    ).awaitTermination()


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Consume the topic, storing deduplicated posts and seven metrics per window."""
    _build_consumer(spark, options).start(_build_run_config(options)).awaitTermination()


def _deploy(spark: SparkSession, options: Namespace) -> None:
    """Run the ingest job and the consumer together."""
    run_deployment(
        _build_publisher(spark, options),
        _build_consumer(spark, options),
        _build_run_config(options),
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Append every post observation in the topic to the reporting table."""
    SightingArchive(spark, options.to).start(
        _read_topic_stream(spark, options), _build_run_config(options)
    ).awaitTermination()


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Track record counts per topic partition and window."""
    _open_view(spark, options, HEALTH).start(
        _read_topic_stream(spark, options), _build_run_config(options)
    ).awaitTermination()


def _maintain_dedup_view(spark: SparkSession, options: Namespace) -> None:
    """Maintain a deduplication view over the topic's post observations."""
    observations = decode_records(_read_topic_stream(spark, options))
    _open_view(spark, options, options.view).start(
        observations, _build_run_config(options)
    ).awaitTermination()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish each window's seven metrics once, after all partitions have passed the window end."""
    console = ConsoleSink() if options.print else None
    final_metrics = FinalMetrics(
        spark,
        f"{options.stores}/views/{FINAL}",
        _build_metric_rules(options),
        options.partitions,
        console,
    )
    final_metrics.start(
        decode_records(_read_topic_stream(spark, options)), _build_run_config(options)
    ).awaitTermination()
    if options.input_ends:
        final_metrics.finish()


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Import a legacy installation's posts and offsets, resume consuming, and count the posts it lost."""
    consumer = replace(
        _build_consumer(spark, options), group=options.group or DEFAULT_GROUP
    )
    commits = _read_parquet(spark, "group_offsets", options.commits)
    posts = read_document_store(spark, options.old_posts)
    start_offsets = import_installation(consumer.stores, consumer.group, commits, posts)
    consumer.start(StreamConfig(options.checkpoint)).awaitTermination()
    _output_result(
        reconcile_migration(
            consumer.topic.read(spark), consumer.stores, consumer.group, start_offsets
        ),
        options,
    )
    if options.every:
        consumer.start(_build_run_config(options)).awaitTermination()


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Redact stored authors and titles deleted at the source, and list stale folders that you must then delete."""
    if options.sightings:
        observations = _read_parquet(spark, "post_sightings", options.sightings)
    else:
        observations = decode_records(
            open_topic(options.topic).read(spark), tuple(DELETION_MARKERS)
        )
    stores = _open_stores(spark, options)
    for folder in erase_withdrawn(
        observations, stores.posts, stores.metrics
    ).stale_folders:
        print(folder)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Load an exported post store into a document collection, one flat document per post."""
    export_posts(
        read_document_store(spark, options.store),
        open_collection(options.database, options.collection),
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the stores from retained topic records, or overwrite a date range."""
    backfill(
        open_topic(options.topic).read(spark),
        _open_stores(spark, options),
        options.days,
    )


def _recompute_metrics(spark: SparkSession, options: Namespace) -> None:
    """Recompute the metrics from the stored posts."""
    stores = _open_stores(spark, options)
    stores.metrics.remeasure(
        stores.posts, options.since and epoch_seconds(options.since)
    )


def _import_offsets(spark: SparkSession, options: Namespace) -> None:
    """Set a consumer group's offsets, for example to those committed on the broker."""
    offset_store = _open_stores(spark, options).offsets
    if options.commits:
        offsets = get_latest_commits(
            _read_parquet(spark, "group_offsets", options.commits)
        )
    else:
        offset_rows = [
            (options.group, *partition_offset)
            for partition_offset in dict(options.position).items()
        ]
        offsets = spark.createDataFrame(offset_rows, offset_store.columns)
    offset_store.upsert(
        offsets.filter(offsets.consumer_group == options.group), new_run_label("import")
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Append missing posts from the topic to an exported post store."""
    merge_posts(open_topic(options.topic).read(spark), options.to)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each store and view into a single folder."""
    for table in _list_tables(spark, options):
        table.compact()


def _list_stale_folders(spark: SparkSession, options: Namespace) -> None:
    """List store and view folders superseded by compaction."""
    for table in _list_tables(spark, options):
        for folder in table.unused_folders():
            print(folder)


def _show(spark: SparkSession, options: Namespace) -> None:
    """Output the contents of a store or view."""
    stores = _open_stores(spark, options)
    readers = {
        "posts": stores.posts.rows,
        "metrics": stores.metrics.windows,
        "quarantine": stores.quarantine.rows,
    }
    read = (
        _open_view(spark, options, options.name).result
        if options.name in VIEWS
        else readers[options.name]
    )
    _output_result(read(), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a folder of tables."""
    query = discover_queries()[options.name]
    defaults = query.__kwdefaults__ or {}
    settings = {}
    for name, raw_value in options.set:
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no setting {name!r}, only {sorted(defaults)}"
            )
        settings[name] = {int: int, float: float, date: date.fromisoformat}.get(
            type(defaults[name]), str
        )(raw_value)
    _output_result(query(spark, options.data_dir, **settings), options)


def _build_run_config(options: Namespace) -> StreamConfig:
    return StreamConfig(options.checkpoint, options.every)


def _read_parquet(spark: SparkSession, schema_name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _read_topic_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_topic(options.topic, options.batch_size).stream(spark)


def _build_publisher(
    spark: SparkSession, options: Namespace
) -> Callable[[Topic, StreamConfig], StreamingQuery]:
    if options.landing:
        return partial(
            publish_landed, stream_landing(spark, options.landing, options.batch_size)
        )
    polls = build_file_stream_reader(
        spark, SCHEMAS["poll_responses"], options.batch_size
    ).parquet(options.polls)
    return partial(publish, polls_to_records(polls))


def _build_metric_rules(options: Namespace) -> MetricConfig:
    return MetricConfig(
        options.window,
        float32_times=not options.precise,
        first_gap_is_zero=not options.precise,
    )


def _open_stores(spark: SparkSession, options: Namespace) -> Stores:
    return Stores.under(
        spark,
        options.stores,
        _build_metric_rules(options),
        options.post_store,
        options.metric_store,
    )


def _open_view(spark: SparkSession, options: Namespace, name: str):
    settings = (
        {"grace_seconds": options.grace}
        if VIEWS[name] in (ClosedWindows, TopicHealth)
        else {}
    )
    return VIEWS[name](spark, f"{options.stores}/views/{name}", **settings)


def _list_tables(spark: SparkSession, options: Namespace) -> list[KeyedTable]:
    components = [
        _open_stores(spark, options),
        *(_open_view(spark, options, name) for name in VIEWS),
    ]
    return [table for component in components for table in component.tables]


def _build_consumer(spark: SparkSession, options: Namespace) -> Consumer:
    sinks = [ConsoleSink(options.print_limit)] if options.print else []
    if options.mongodb:
        sinks.append(DocumentDatabaseSink.mongodb(*options.mongodb))
    return Consumer(
        open_topic(options.topic, options.batch_size),
        _open_stores(spark, options),
        group=options.group,
        wall_clock=options.wall_clock,
        views=[_open_view(spark, options, name) for name in options.views],
        outlets=sinks,
        final_after=options.grace if options.final else None,
    )


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    topic, target, stream, responses, stores, consumer, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    topic.add_argument(
        "--topic", required=True, help="kafka://SERVERS/NAME, or a folder"
    )
    target.add_argument("--to", required=True, help="folder of the Parquet table")

    stream.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without it, catch up and end",
    )
    stream.add_argument(
        "--batch-size", type=int, help="most files, or Kafka records, in a micro-batch"
    )

    response_source = responses.add_mutually_exclusive_group(required=True)
    response_source.add_argument(
        "--polls", help="folder of Parquet files laid out like poll_responses"
    )
    response_source.add_argument(
        "--landing",
        help="folder of day=YYYY-MM-DD folders with one reply per line of text",
    )

    stores.add_argument(
        "--stores", required=True, help="folder of the stores and views"
    )
    stores.add_argument("--post-store", help="another place for the posts")
    stores.add_argument("--metric-store", help="another place for the metrics")
    stores.add_argument(
        "--window",
        type=int,
        default=WINDOW_SECONDS,
        metavar="SECONDS",
        help="of the stored metrics",
    )
    stores.add_argument(
        "--precise", action="store_true", help="unrounded times, and no first-post rule"
    )
    stores.add_argument(
        "--grace",
        type=int,
        default=GRACE_SECONDS,
        metavar="SECONDS",
        help="until a window closes",
    )

    consumer.add_argument(
        "--group", help="start at this group's saved positions, and move them along"
    )
    consumer.add_argument(
        "--wall-clock", action="store_true", help="date records by the job's own clock"
    )
    consumer.add_argument(
        "--views",
        nargs="+",
        default=[],
        choices=POST_VIEWS,
        help="live views to keep current",
    )
    consumer.add_argument(
        "--print",
        action="store_true",
        help="print every new post and metric on the console",
    )
    consumer.add_argument(
        "--print-limit",
        type=int,
        metavar="ROWS",
        help="print only so many per micro-batch",
    )
    consumer.add_argument(
        "--final",
        action="store_true",
        help="print or copy a window's metrics only once it closes",
    )
    consumer.add_argument(
        "--mongodb",
        nargs=3,
        metavar=("DATABASE", "POSTS", "METRICS"),
        help="copy to collections",
    )

    output.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="without --out, how many rows to print"
    )

    parser = ArgumentParser(
        prog="feedtide", description="Analytics for a polled feed of social posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("ingest", _ingest, responses, topic, stream)
    add_command("consume", _consume, topic, stores, consumer, stream)
    add_command("deploy", _deploy, responses, topic, stores, consumer, stream)
    add_command("archive", _archive, topic, target, stream)
    add_command("monitor", _monitor, topic, stores, stream)
    add_command("follow", _maintain_dedup_view, topic, stores, stream).add_argument(
        "view", choices=DEDUP_VIEWS
    )
    publish_parser = add_command("publish", _publish, topic, stores, stream)
    publish_parser.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="close nothing until so many have shown a record",
    )
    publish_parser.add_argument(
        "--print",
        action="store_true",
        help="print every published metric on the console",
    )
    publish_parser.add_argument(
        "--input-ends",
        action="store_true",
        help="having caught up, close the open windows too",
    )
    migrate_parser = add_command(
        "take-over", _migrate, topic, stores, consumer, stream, output
    )
    migrate_parser.add_argument(
        "--commits", required=True, help="Parquet table laid out like group_offsets"
    )
    migrate_parser.add_argument(
        "--old-posts", required=True, help="Parquet table laid out like stored_posts"
    )
    erasure_source = add_command("erase", _erase, stores).add_mutually_exclusive_group(
        required=True
    )
    erasure_source.add_argument("--topic", help="kafka://SERVERS/NAME, or a folder")
    erasure_source.add_argument(
        "--sightings", help="Parquet table laid out like post_sightings"
    )
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--store", required=True, help="Parquet table laid out like stored_posts"
    )
    export_parser.add_argument(
        "--database", required=True, help="mongodb:NAME, or a folder"
    )
    export_parser.add_argument("--collection", default="posts")
    backfill_parser = add_command("backfill", _backfill, topic, stores)
    backfill_parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="UTC days to replace",
    )
    add_command("remeasure", _recompute_metrics, stores).add_argument(
        "--since", type=date.fromisoformat, metavar="DAY"
    )
    offsets_parser = add_command("import-offsets", _import_offsets, stores)
    offsets_parser.add_argument("--group", required=True)
    offset_source = offsets_parser.add_mutually_exclusive_group(required=True)
    offset_source.add_argument(
        "--commits", help="Parquet table laid out like group_offsets"
    )
    offset_source.add_argument(
        "--position",
        nargs=2,
        type=int,
        action="append",
        metavar=("PARTITION", "NEXT_OFFSET"),
    )
    add_command("merge", _merge, topic, target)
    add_command("compact", _compact, stores)
    add_command("unused", _list_stale_folders, stores)
    add_command("show", _show, stores, output).add_argument(
        "name", choices=["posts", "metrics", "quarantine", *VIEWS]
    )
    query_parser = add_command("query", _query, output)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with one TABLE.parquet per table"
    )
    query_parser.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("SETTING", "VALUE")
    )
    subparsers.add_parser(
        "queries", help="List the named queries and their settings."
    ).set_defaults(command=None)
    return parser
