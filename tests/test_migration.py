"""Tests for migrating an installation, exporting posts and erasing content deleted at the source. All data is synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from feedtide.cli import main
from feedtide.jobs.erasure import erase_withdrawn
from feedtide.jobs.export import export_posts
from feedtide.jobs.late_records import upsert_observations
from feedtide.stores.layout import Stores
from feedtide.stores.metrics import MetricStore
from feedtide.stores.outlets import DocumentDatabaseSink
from feedtide.stores.posts import PostStore
from tests.compare import collect_sorted_tuples
from tests.feed import (
    at,
    append_parquet_file,
    make_df,
    listing,
    make_record,
    make_sighting,
)


def stored(doc_id, post_id, doc):
    return {"doc_id": doc_id, "id": post_id, "stored_at": at(400), "doc": doc}


def find_files_containing(text, folder):
    return [
        str(file)
        for file in Path(folder).rglob("*.parquet")
        if text in str(pq.read_table(file).to_pylist())
    ]


def test_erasure_purges_all_files_and_leaves_other_windows_unchanged(spark, tmp_path):
    def make_sightings_df(*sightings):
        return make_df(spark, "post_sightings", list(sightings))

    initial_df = make_sightings_df(
        make_sighting("a", 0, author="private", title="kept"),
        make_sighting("other", 500, author="bo"),
    )
    posts = PostStore(spark, f"{tmp_path}/posts", initial_df.schema)
    metrics = MetricStore(spark, f"{tmp_path}/metrics")
    upsert_observations(initial_df, posts, metrics)
    upsert_observations(
        make_sightings_df(make_sighting("b", 1, title="private private")),
        posts,
        metrics,
    )
    assert find_files_containing("private", tmp_path / "metrics" / "counts")
    unaffected_metrics = collect_sorted_tuples(metrics.read())[7:]

    deletions_df = make_sightings_df(
        make_sighting("a", 9, author="[deleted]"),
        make_sighting("b", 9, author="[deleted]", title="[removed]"),
    )
    erasure = erase_withdrawn(deletions_df, posts, metrics)
    assert collect_sorted_tuples(erasure.windows) == [(at(0), 2, 1)]
    assert erasure.stale_folders == find_files_containing("private", tmp_path) == []
    assert collect_sorted_tuples(posts.rows(), "author", "title") == [
        ("[deleted]", "[removed]"),
        ("[deleted]", "kept"),
        ("bo", None),
    ]
    assert collect_sorted_tuples(metrics.read())[7:] == unaffected_metrics

    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert erase_withdrawn(deletions_df, posts, metrics).windows.isEmpty()
    assert sorted(tmp_path.rglob("*")) == files_before_rerun


def test_migration_is_idempotent_and_supports_later_erasure(spark, tmp_path, capsys):
    legacy_doc = '{"id":"old","author":["private"],"title":"[1]","tags":[9007199254740993.0,null]}'
    legacy_posts_path = append_parquet_file(
        tmp_path / "old",
        "stored_posts",
        [stored(2, "old", "{}"), stored(1, "old", legacy_doc)],
    )
    commit = {
        "commit_id": 1,
        "consumer_group": "post-consumer",
        "partition_id": 0,
        "next_offset": 1,
    }
    commits_path = append_parquet_file(tmp_path / "commits", "group_offsets", [commit])
    posts = (
        {"id": "lost"},
        {"id": "old", "author": "[deleted]"},
        {"id": "new", "author": "zoe"},
    )
    payloads = [*map(listing, posts), "{"]
    topic_path = append_parquet_file(
        tmp_path / "topic",
        "topic_records",
        [
            make_record(payload, i, record_offset=i)
            for i, payload in enumerate(payloads)
        ],
    )
    common_args = ["--topic", topic_path, "--stores", f"{tmp_path}/stores"]
    for attempt in ("first", "second"):
        attempt_args = [
            "--checkpoint",
            f"{tmp_path}/{attempt}/run",
            "--out",
            f"{tmp_path}/{attempt}/account",
        ]
        main(
            [
                "take-over",
                *common_args,
                *attempt_args,
                "--commits",
                commits_path,
                "--old-posts",
                legacy_posts_path,
            ]
        )
        assert collect_sorted_tuples(spark.read.parquet(attempt_args[-1])) == [
            (0, 1, 1, 1, 1, 4)
        ]
    stores = Stores.under(spark, f"{tmp_path}/stores")
    assert collect_sorted_tuples(stores.posts.rows(), "id", "doc") == [
        ("new", '{"id":"new","author":"zoe"}'),
        ("old", legacy_doc),
    ]
    assert collect_sorted_tuples(stores.quarantine.rows(), "reason") == [("not_json",)]

    main(["erase", *common_args])
    stale_folders = tuple(capsys.readouterr().out.split())
    assert all(Path(folder).exists() for folder in stale_folders)
    assert [
        file.startswith(stale_folders)
        for file in find_files_containing("private", tmp_path / "stores")
    ] == [True]
    _, doc, nested_fields = collect_sorted_tuples(
        stores.posts.rows(), "id", "doc", "nested_fields"
    )[1]
    assert json.loads(doc, parse_float=Decimal) == json.loads(
        legacy_doc, parse_float=Decimal
    ) | {"author": "[deleted]"}
    assert nested_fields == ["tags"]
    assert collect_sorted_tuples(
        stores.metrics.windows(), "posts", "most_frequent_author"
    ) == [(1, "zoe")]


def test_export_preserves_values_and_retry_inserts_only_missing_documents(
    spark, tmp_path
):
    doc = '{"Title":"a\\nb","title":"[1]","tags":[1,null,{"x":null},1e400],"gone":null}'
    for rows in (
        [stored(5, "a", "{}"), stored(1, "a", doc)],
        [stored(2, "A", '{"cut":'), stored(3, "b", '{"x":1} y')],
    ):
        store_path = append_parquet_file(tmp_path / "store", "stored_posts", rows)
        main(
            [
                "export",
                "--store",
                store_path,
                "--database",
                f"{tmp_path}/database",
                "--collection",
                "all",
            ]
        )
    lines = (
        line
        for file in tmp_path.glob("database/all/part-*")
        for line in file.read_text().splitlines()
    )
    assert sorted(
        (json.loads(line, parse_float=Decimal) for line in lines),
        key=lambda document: document["_id"],
    ) == [
        {"_id": "A"},
        {
            "_id": "a",
            "Title": "a\nb",
            "title": "[1]",
            "tags": [1, None, {"x": None}, Decimal("1e400")],
        },
        {"_id": "b"},
    ]


def test_connector_export_writes_one_column_per_field(spark, tmp_path):
    legacy_posts_df = make_df(
        spark, "stored_posts", [stored(1, "a", '{"title":"[1]","tags":["x"]}')]
    )
    export_posts(
        legacy_posts_df, DocumentDatabaseSink("parquet", {"path": str(tmp_path)}, {})
    )
    assert pq.read_table(tmp_path).to_pylist() == [
        {"_id": "a", "tags": ["x"], "title": "[1]", "more_fields": None}
    ]
