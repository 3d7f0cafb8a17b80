import re
import zlib
from collections import Counter

import pytest

from feedtide.llm.queries import balanced_shards
from feedtide.llm.sharding import assign_shards, with_sizes, write_shards
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    write_data_dir,
)


def reference_shard_assignments(rows, num_shards):
    sized_rows = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, text in rows
        for data in [(text or "").encode()]
    ]
    total_size = sum(size for _, size, _ in sized_rows)
    prefix_sum = 0
    shard_counts = Counter()
    for doc_id, size, checksum in sorted(
        sized_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        shard = (2 * prefix_sum + size) * num_shards // (2 * total_size)
        yield doc_id, size, checksum, "bytes", shard, shard_counts[shard], None
        prefix_sum, shard_counts[shard] = prefix_sum + size, shard_counts[shard] + 1


@pytest.mark.usefixtures("like_a_cluster")
def test_shard_assignments_match_serial_prefix_sum(spark, tmp_path, capsys):
    rows = (
        [(i - 50, random_text(i, i % 400)) for i in range(1500)]
        + make_edge_case_rows()
        + [(7, "same")] * 700
    )
    result_df = balanced_shards(spark, write_data_dir(tmp_path, rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_shard_assignments(rows, 16)
    )
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|SinglePartition", capsys.readouterr().out
    )


def test_written_shards_are_balanced_and_contain_all_documents(spark, tmp_path):
    rows = [(i, random_text(i, 20 + i % 30)) for i in range(300)]
    write_shards(make_documents_df(spark, rows), str(tmp_path / "shards"), 4)
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [(row.doc_id, row.text, row["row"]) for row in written_rows] == [
        (*row, "extra") for row in rows
    ]
    shard_sizes = [
        sum(row.size for row in written_rows if row.shard == shard)
        for shard in range(4)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(
        row.size for row in written_rows
    )


def test_assign_shards_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(with_sizes(make_documents_df(spark, [(1, "a")])), 0)
