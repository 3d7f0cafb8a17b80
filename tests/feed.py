"""Synthetic test data, including deliberately malformed API responses."""

import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedtide.operators.metrics import METRICS
from feedtide.sources.tables import SCHEMAS

# Aligned to both an hour boundary and a 500-second window boundary.
START = datetime(2024, 1, 23, 20, tzinfo=UTC)

_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_offset_counter = count()


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def listing(*posts, **top_level):
    """Build the JSON body of a listing response containing ``posts``."""
    children = [{"kind": "t3", "data": post} for post in posts]
    return json.dumps({"kind": "Listing", "data": {"children": children}, **top_level})


def make_record(payload, seconds=0, **columns):
    """Build a topic record with a monotonically increasing offset."""
    return {
        "record_value": payload,
        "topic": "posts",
        **_next_position(seconds),
        **columns,
    }


def make_sighting(post_id, seconds=0, **columns):
    """Build a sighting with a monotonically increasing offset."""
    return {"id": post_id, **_next_position(seconds), **columns}


def make_df(spark, table, rows):
    """Build a DataFrame from ``rows`` with the schema of ``table``; missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def append_parquet_file(directory, table, rows):
    """Write ``rows`` to a new Parquet file in ``directory``."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    temp_path = Path(directory, f".{uuid.uuid4().hex}.parquet")
    pq.write_table(_to_arrow_table(table, rows), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))
    return str(directory)


def write_tables(data_dir, **tables):
    """Append rows to the tables in ``data_dir``."""
    for name, rows in tables.items():
        append_parquet_file(Path(data_dir, f"{name}.parquet"), name, rows)
    return str(data_dir)


def read_rows(data_dir, table):
    """Read a table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def sort_by_arrival(rows):
    return sorted(
        rows,
        key=lambda row: (row["arrival_ts"], row["partition_id"], row["record_offset"]),
    )


def read_first_sightings(data_dir):
    """Read the earliest sighting of each post in ``data_dir``, without Spark."""
    return list(
        {
            row["id"]: row
            for row in reversed(sort_by_arrival(read_rows(data_dir, "post_sightings")))
        }.values()
    )


def make_edge_case_tables():
    """Generate every table from low-cardinality values to exercise tie-breaking, null handling and boundaries."""
    rng = random.Random(7)
    sightings = [
        {**_random_post(rng), **position} for position in _random_positions(rng, 900)
    ]
    records = [
        {"record_value": _random_response(rng), "topic": "posts", **position}
        for position in _random_positions(rng, 400)
    ]
    metric_values = [
        None,
        "",
        "a",
        "B",
        "0",
        "7",
        "-3",
        "12.5",
        "NaN",
        "Infinity",
        "9999999999999999999999",
    ]
    return {
        "post_sightings": sightings + rng.choices(sightings, k=60),
        "topic_records": records + rng.choices(records, k=40),
        "poll_responses": [
            {
                "poll_id": i,
                "subreddit": rng.choice("aab"),
                "polled_at": _random_timestamp(rng),
                "body": _random_response(rng),
            }
            for i in range(300)
        ],
        "group_offsets": [
            {
                "commit_id": i,
                "consumer_group": rng.choice(["post-consumer", "audit-reader"]),
                "partition_id": i % 3 * 2,
                "next_offset": 9_999 if i % 3 == 1 else rng.randrange(150),
                "committed_at": at(i),
            }
            for i in range(20)
        ],
        "stored_posts": [
            {
                "doc_id": i,
                "id": _id(rng),
                "stored_at": _random_timestamp(rng),
                "doc": _random_document(rng),
            }
            for i in range(150)
        ],
        "stored_metrics": [
            {
                "doc_id": i,
                "subreddit": rng.choice("aA"),
                "metric": rng.choice([*METRICS, "Percentage_18plus"]),
                "metric_value": rng.choice(metric_values),
                "written_at": _random_timestamp(rng),
            }
            for i in range(500)
        ],
        "documents": [
            {"doc_id": 0, "text": " ", "lang": "blank"},
            *(
                {
                    "doc_id": i,
                    "text": _random_title(rng),
                    "lang": rng.choice([None, "x"]),
                }
                for i in range(1, 40)
            ),
        ],
    }


def _to_arrow_table(table, rows):
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _TYPES[type_name]) for name, type_name in columns)
    )


def _next_position(seconds):
    return {
        "arrival_ts": at(seconds),
        "partition_id": 0,
        "record_offset": next(_offset_counter),
    }


def _random_timestamp(rng):
    """Pick from timestamps that are exactly, or almost exactly, a window, session gap, hour or day apart."""
    base_seconds = rng.choice([0, 14_400, 86_400, 100_800, 345_600]) + rng.choice(
        [0, 0, 500, 1_100, 1_800, 3_600, 7_200]
    )
    return at(base_seconds + rng.choice([0, 0, 0, -1e-6, 1e-6, 77.25]))


def _random_positions(rng, num_rows):
    """Yield record positions with offset gaps and about 10% of timestamps out of order."""
    timestamps = [
        ts if rng.random() < 0.9 else _random_timestamp(rng)
        for ts in sorted(_random_timestamp(rng) for _ in range(num_rows))
    ]
    offsets = dict.fromkeys(range(4), 0)
    for ts in timestamps:
        partition = rng.randrange(4)
        offsets[partition] += rng.choice([1, 1, 1, 4])
        yield {
            "arrival_ts": ts,
            "partition_id": partition,
            "record_offset": offsets[partition],
        }


def _id(rng):
    return "stuck" if rng.random() < 0.2 else f"{rng.choice('pP')}{rng.randrange(200)}"


def _random_title(rng):
    fragments = [
        "a",
        "A",
        "b",
        "a,",
        "\uffee",
        "\U0001f600",
        "é",
        "\xa0",
        " ",
        " ",
        " ",
        "  ",
        "\t",
        "\n",
        "\x0b",
    ]
    return (
        None
        if rng.random() < 0.1
        else "".join(rng.choices(fragments, k=rng.randrange(8)))
    )


def _random_post(rng):
    created_utc = START.timestamp() + rng.choice(
        [0, 0, 59.5, 64, 500, 500.5, rng.randrange(-90_000, 9_000)]
    )
    suffix = rng.randrange(60)
    author, domain = (
        (f"author{suffix // 2 + rng.randrange(2)}", f"rare{suffix}.example")
        if rng.random() < 0.3
        else (
            rng.choice(
                [None, "", "[deleted]", "ann", "Ann", "bo", "\uffee", "\U0001f600"]
            ),
            rng.choice([None, "", "self.a", "SELF.A", "x.example", "y.example"]),
        )
    )
    return {
        "id": _id(rng),
        "subreddit": rng.choice([None, "", "a", "a", "a", "A", "b"]),
        "title": _random_title(rng),
        "author": author,
        "domain": domain,
        "url": rng.choice(
            [None, "", "https://x.example/", f"https://x.example/{suffix}"]
        ),
        "over_18": rng.choice([None, True, False]),
        "is_original_content": rng.choice([None, True, False]),
        "created_utc": rng.choice(
            [None, 0.0, -5.0, created_utc, created_utc, created_utc, created_utc]
        ),
        "subreddit_subscribers": rng.choice(
            [None, None, 0, -1, *range(100, 140), 2**40]
        ),
        "score": rng.choice([None, -2, 1, 50]),
        "num_comments": rng.choice([None, 0, 3]),
        "crosspost_parent": rng.choice([None, _id(rng), _id(rng)]),
    }


def _random_irregular_post(rng):
    irregular_values = [
        None,
        "TRUE",
        1,
        2048,
        "17",
        "[x]",
        '["x"]',
        ["x"],
        {"a": None},
        True,
        "unknown",
    ]
    fields = {
        name: rng.choice(irregular_values) if rng.random() < 0.08 else value
        for name, value in _random_post(rng).items()
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.95} | {
        "Tags": rng.choice(irregular_values)
    }


def _random_response(rng):
    valid_body = listing(
        *(_random_irregular_post(rng) for _ in range(rng.choice([1, 1, 1, 3])))
    )
    invalid_bodies = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            "<html>\r\n</html>",
            "access token is not valid",
            valid_body[:-1],
            f"{valid_body}x",
        ),
        *(
            f"[{valid_body}]",
            listing(),
            listing(7),
            '{"data":{"children":{}}}',
            '{"error":403}',
            '{"message":"x"}',
        ),
        *(
            '{"message":"Forbidden","error":403}',
            '{"message": null, "error": "429"}',
            '{"message":"","error":404}',
        ),
        *(
            listing(_random_post(rng), message="x", error=403),
            listing(_random_post(rng), message="x", error=500),
        ),
        listing(_random_post(rng), "no post", _random_post(rng)),
    ]
    return valid_body if rng.random() < 0.55 else rng.choice(invalid_bodies)


def _random_document(rng):
    serialized_fields = {
        name: value if isinstance(value, str | list) else json.dumps(value)
        for name, value in _random_irregular_post(rng).items()
    }
    return rng.choice(
        [json.dumps(serialized_fields)] * 8
        + [
            json.dumps(_random_irregular_post(rng)),
            json.dumps(serialized_fields)[:-1],
            "[]",
        ]
    )
