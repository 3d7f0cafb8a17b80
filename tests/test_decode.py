import json
from decimal import Decimal

from feedtide.operators.decode import (
    classify_responses,
    decode_records,
    get_first_post_records,
)
from feedtide.operators.documents import build_post_documents
from feedtide.plans.consumer.queries import store_new_posts
from feedtide.plans.topic.queries import archive_topic_sightings
from feedtide.sources.tables import read_table
from tests.compare import assert_tables_equal, collect_dicts, collect_sorted_tuples
from tests.feed import (
    make_df,
    sort_by_arrival,
    listing,
    read_rows,
    make_record,
    write_tables,
)

VALID_LISTING = listing({"id": "a"})
# Synthetic responses grouped by expected outcome. Most are intentionally malformed.
OUTCOMES = {
    "post": [
        VALID_LISTING,
        f" \n{VALID_LISTING}\t",
        listing({"id": 5}),
        listing({"id": ""}),
        listing({"id": "[1]"}),
        listing({"id": "a"}, 7, {"id": []}),
        listing({"id": "a"}, error=403),
        listing({"id": "a"}, message="x", error=404),
        listing({"id": "a"}, message="x", error="403d"),
        listing({"id": "a"}, message="x", error="429f"),
        listing({"id": "a"}, seal="x", misfit=1),
        VALID_LISTING.replace('"a"', '"\\u005b1]"'),
        VALID_LISTING.replace('"id": "a"', '"id": "a", "id": "b"'),
    ],
    "forbidden": [
        '{"message":"Forbidden","error":403}',
        listing({"id": "a"}, message=None, error="403"),
    ],
    "rate_limited": ['{ "error" : 429 , "message" : {} }'],
    "empty": [None, ""],
    "not_json": [
        " ",
        "access token is not valid",
        VALID_LISTING[:-1],
        VALID_LISTING + "x",
        VALID_LISTING + VALID_LISTING,
        f"{VALID_LISTING},{VALID_LISTING}",
        VALID_LISTING + ',{"seal":0}]}',
        VALID_LISTING.replace('"', "'"),
        VALID_LISTING.replace('"a"', "NaN"),
        VALID_LISTING.replace("Listing", "Lis\nting"),
        "[" * 100_000,
    ],
    "not_object": ["null", "5", '""', "[]", f"[{VALID_LISTING}]"],
    "no_post": [
        "{}",
        '{"error":403}',
        '{"message":"x","error":404}',
        '{"data":[]}',
        listing(),
        listing("x"),
    ],
    "no_id": [
        listing({}),
        listing({"id": None}),
        listing({"id": [1]}),
        listing({"id": {}}),
        listing({"ID": "a"}),
    ],
}


def make_records_df(spark, payloads):
    return make_df(
        spark, "topic_records", [make_record(payload) for payload in payloads]
    )


def test_classifies_responses_by_outcome(spark):
    expected = {
        payload: outcome
        for outcome, payloads in OUTCOMES.items()
        for payload in payloads
    }
    assert (
        dict(
            collect_sorted_tuples(
                classify_responses(make_records_df(spark, expected)),
                "record_value",
                "outcome",
            )
        )
        == expected
    )


def test_truncated_responses_are_not_partially_parsed(spark):
    payload = listing(
        {"id": "a", "title": 'x"}', "tags": [1, {"b": None}], "score": -1.5e3},
        message=None,
    )
    classified_df = classify_responses(
        make_records_df(spark, [payload[:length] for length in range(1, len(payload))])
    )
    assert collect_sorted_tuples(classified_df.select("outcome", "id").distinct()) == [
        ("not_json", None)
    ]


def test_fields_with_incompatible_types_are_treated_as_missing(spark):
    fields = ("title", "over_18", "created_utc", "subreddit_subscribers")
    values_by_id = {
        "a": (2048, "TRUE", "1706575127.5", "17"),
        "b": (["x"], 1, {"seconds": 1}, 17.5),
        "c": ('["x"]', True, 1706575127.0, 38735406.0),
        "d": (False, None, "unknown", 2**62 + 1),
    }
    payloads = [
        listing({"id": post_id, **dict(zip(fields, values, strict=True))})
        for post_id, values in values_by_id.items()
    ]
    assert collect_sorted_tuples(
        decode_records(make_records_df(spark, payloads)), "id", *fields
    ) == [
        ("a", "2048", True, 1706575127.5, 17),
        ("b", None, False, None, None),
        ("c", '["x"]', True, 1706575127.0, 38735406),
        ("d", "false", False, None, 2**62 + 1),
    ]


def test_streaming_decode_matches_batch(spark, awkward_dir):
    batch_df = decode_records(
        read_table(spark, awkward_dir, "topic_records"), null_flags=True
    )
    assert_tables_equal(
        archive_topic_sightings(spark, awkward_dir).toArrow(), batch_df.toArrow()
    )


def test_archive_preserves_missing_flags_as_null(spark, tmp_path):
    flags = [
        {},
        {"over_18": None},
        {"over_18": [True]},
        {"over_18": False},
        {"over_18": "TRUE"},
    ]
    records = [
        make_record(listing({"id": post_id, **flag}))
        for post_id, flag in enumerate(flags)
    ]
    archived_rows = collect_sorted_tuples(
        archive_topic_sightings(spark, write_tables(tmp_path, topic_records=records)),
        "id",
        "over_18",
    )
    assert [flag for _, flag in archived_rows] == [None, None, None, False, True]


def test_document_preserves_numbers_not_representable_as_doubles(spark):
    fields = r'"big": 9007199254740993.0, "huge": -1e400, "list": [1.00000000000000001], "text": "\" 1.5e400,"'
    payload = listing({"id": "a", "more": 0}).replace('"more": 0', fields)
    (row,) = collect_dicts(
        build_post_documents(get_first_post_records(make_records_df(spark, [payload])))
    )
    assert json.loads(row["doc"], parse_float=Decimal) == {
        "id": "a",
        "big": "9007199254740993.0",
        "huge": "-1e400",
        "list": [Decimal("1.00000000000000001")],
        "text": '" 1.5e400,',
    }


def test_document_drops_nulls_preserves_arrays_and_stringifies_other_values(spark):
    post = {
        "id": 7,
        "none": None,
        "flag": True,
        "like": "[1]",
        'odd "key"}': [1, None, "]"],
        "media": {"a": []},
    }
    (row,) = collect_dicts(
        build_post_documents(
            get_first_post_records(make_records_df(spark, [listing(post)]))
        )
    )
    assert json.loads(row["doc"]) == {
        "id": "7",
        "flag": "true",
        "like": "[1]",
        'odd "key"}': [1, None, "]"],
        "media": '{"a":[]}',
    }
    assert row["nested_fields"] == ['odd "key"}', "media"]


def test_stored_documents_round_trip_first_version_of_each_post(
    spark, awkward_dir, sample_dir
):
    for data_dir in (awkward_dir, sample_dir):
        posts_by_id = {}
        for row in sort_by_arrival(read_rows(data_dir, "topic_records")):
            if post := reference_parse_post(row["record_value"]):
                posts_by_id.setdefault(as_text(post["id"]), (row["arrival_ts"], post))
        stored_rows = collect_dicts(store_new_posts(spark, data_dir))
        assert sorted(row["id"] for row in stored_rows) == sorted(posts_by_id)
        for row in stored_rows:
            arrival_ts, post = posts_by_id[row["id"]]
            decoded_post = {
                name: value if isinstance(post[name], str | list) else json.loads(value)
                for name, value in json.loads(row["doc"]).items()
            }
            assert decoded_post == {
                name: value for name, value in post.items() if value is not None
            }
            assert (row["arrival_ts"], row["field_count"]) == (
                arrival_ts,
                len(decoded_post),
            )
            assert row["array_count"] == sum(
                isinstance(value, list) for value in post.values()
            )
            assert (row["author"], row["over_18"]) == (
                as_text(post.get("author")),
                as_text(post.get("over_18")),
            )


def as_text(value):
    if value is None or isinstance(value, list | dict):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def reference_parse_post(payload):
    try:
        response = json.loads(payload)
        post = response["data"]["children"][0]["data"]
        is_api_error = "message" in response and str(response.get("error")) in (
            "403",
            "429",
        )
        return None if is_api_error or as_text(post["id"]) is None else post
    except (ValueError, LookupError, TypeError):
        return None
