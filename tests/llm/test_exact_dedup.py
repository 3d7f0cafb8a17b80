import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedtide.llm.exact_dedup import Deduplicator, drop_exact_duplicates
from feedtide.llm.queries import exact_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    table,
    write_data_dir,
)

ROWS = [
    (5, "a b"),
    (3, "ab"),
    (8, "a\tb\n"),
    (7, " a b"),
    (1, "A b"),
    (2, "a b"),
    (None, "a  b"),
    *make_edge_case_rows(),
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for text, members in groups.items():
        for rank, member in enumerate(sorted(members)):
            yield member[2], min(members)[2], len(members), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def collect_duplicate_groups(deduplicator):
    return sort_rows(
        deduplicator.groups()
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_groups_match_reference(spark, tmp_path):
    rows = ROWS + [(100 + i, "hot" + " " * (i % 3)) for i in range(300)]
    assert sort_rows(
        exact_duplicates(spark, write_data_dir(tmp_path, rows)).collect()
    ) == sort_rows(reference_duplicate_groups(rows))


def test_state_survives_restart_and_hash_collisions_are_resolved_by_content(
    spark, tmp_path
):
    batches = [
        [(10, "ab"), (11, "cd"), (12, "xyz")],
        [(2, "a b"), (3, "c d"), (4, "ef"), (5, "xyz")],
    ]
    source_dir = tmp_path / "my files"
    source_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(table(rows), source_dir / f"{batch_id}.parquet")
        weak_hash_deduplicator = Deduplicator(
            spark,
            str(source_dir),
            str(tmp_path / "state"),
            lambda text: F.unhex(F.hex(F.length(text))),
        )
        weak_hash_deduplicator.start().awaitTermination()
    assert collect_duplicate_groups(weak_hash_deduplicator) == sort_rows(
        row[:4] for row in reference_duplicate_groups(batches[0] + batches[1])
    )
    assert {row.first_id for row in weak_hash_deduplicator.groups().collect()} == {
        10,
        12,
    }
    assert list((tmp_path / "state/checkpoint/state").rglob("*.changelog"))


def test_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch, crash_after_every_write
):
    (tmp_path / "files").mkdir()
    pq.write_table(table(ROWS[:4]), tmp_path / "files/0.parquet")
    deduplicator = Deduplicator(spark, str(tmp_path / "files"), str(tmp_path / "state"))
    with pytest.raises(StreamingQueryException, match="staged crash"):
        deduplicator.start().awaitTermination()
    monkeypatch.undo()
    deduplicator.start().awaitTermination()
    assert collect_duplicate_groups(deduplicator) == sort_rows(
        row[:4] for row in reference_duplicate_groups(ROWS[:4])
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    deduplicated_df = drop_exact_duplicates(make_documents_df(spark, ROWS))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in reference_duplicate_groups(ROWS) if row[3]
    )
