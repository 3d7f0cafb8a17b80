"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "row size shard slot score label lot found more spans n_hit class cell file row_index digest first "
    "_metadata _salt _block start length ids piece units a.b"
).split()


def random_text(seed, num_words, vocabulary=5000):
    """Generate a reproducible text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + removed] = [f"x{rng.randrange(10**6)}"] * added
    return " ".join(words)


def split_words(text, separators=r"\x20\x09-\x0D"):
    return re.findall(f"[^{separators}]+", (text or "").translate(_ASCII_LOWER))


def make_edge_case_rows(first_id=9000):
    """Return rows covering null, empty, blank, very long and non-ASCII text, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "ÄÖ é ß 漢字 🙂 \x00",
        "12 34 !!",
        "z" * 70_000,
        random_text("long", 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        *[(first_id + 100, random_text("twice", 70))] * 2,
        (None, random_text("unnamed", 60)),
    ]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` rows, adding all ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(table(rows))


def table(rows):
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return pa.table(
        columns
        | {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def write_data_dir(data_dir, rows, benchmark_items=(), toxicity_labels=(), langs=None):
    """Write documents, ``(item_id, text)`` items and ``(doc_id, toxic)`` labels as Parquet; return the directory."""
    docs = table(rows).append_column(
        "lang", pa.array(langs or [None] * len(rows), pa.string())
    )
    docs = docs.append_column(
        "n_chars", pa.array([len(row[1] or "") for row in rows], pa.int64())
    )
    pq.write_table(docs, data_dir / "documents.parquet")
    benchmark = (
        table(benchmark_items)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    labels = [
        pa.array([row[0] for row in toxicity_labels], pa.int64()),
        pa.array([row[1] for row in toxicity_labels], pa.int32()),
    ]
    pq.write_table(
        pa.table(labels, names=["doc_id", "toxic"]), data_dir / "labels.parquet"
    )
    return str(data_dir)


def sort_rows(rows):
    """Return rows as tuples in a null-safe sort order, for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
