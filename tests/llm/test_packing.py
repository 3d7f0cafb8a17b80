import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtide.llm.cutting_stock import find_best_patterns, solve_cutting_stock
from feedtide.llm.packing import assemble_sequences, pack_pieces
from feedtide.llm.queries import packed_sequences
from feedtide.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    write_data_dir,
)

FRAGMENTS = [*"aBΣİ1.' \t\n\v\x1c\x85\xa0́漢🙂", "'s", "the", "<|endoftext|>"]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_path = get_tokenizer_path(request.param)
    return Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_path)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_word_cache_preserves_token_ids(tokenizers, texts):
    encoder, tokenizer = tokenizers
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_pricing_finds_best_pattern_containing_each_length():
    lengths = np.array([9, 7, 4, 3])
    prices = np.array([0.5, 0.36, 0.19, -0.1])
    feasible_patterns = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if lengths @ counts <= 20
    ]
    best_patterns = find_best_patterns(lengths, prices, 20)
    assert (best_patterns @ lengths <= 20).all()
    assert best_patterns @ prices == pytest.approx(
        [
            max(prices @ pattern for pattern in feasible_patterns if pattern[item])
            for item in range(4)
        ]
    )


def test_cutting_stock_is_optimal_on_first_fit_decreasing_worst_case():
    # First-fit decreasing needs 11,000 sequences for this input.
    assert (
        sum(
            solve_cutting_stock(
                {51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100
            ).values()
        )
        == 9000
    )


@pytest.mark.parametrize("scale", [1, 50, 10**9])
@pytest.mark.parametrize(
    "lengths", [range(1, 129), range(30, 70), range(60, 129), [128], [1]]
)
def test_cutting_stock_meets_demand_exactly(lengths, scale):
    rng = random.Random(scale)
    demand = {length: rng.randint(1, scale) for length in lengths}
    allocated = Counter()
    for pattern, copies in solve_cutting_stock(demand, 128).items():
        assert sum(pattern) <= 128 and copies > 0
        allocated.update(
            {length: count * copies for length, count in Counter(pattern).items()}
        )
    assert allocated == demand


@pytest.mark.usefixtures("like_a_cluster")
def test_packs_every_token_once_with_low_padding(spark, tmp_path):
    rows = (
        [(doc_id, random_text(doc_id, 1 + doc_id * 7 % 300)) for doc_id in range(500)]
        + make_edge_case_rows()
        + [(3, "same")] * 300
    )
    pieces = (
        packed_sequences(spark, write_data_dir(tmp_path, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = (
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in chunks
        ]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(sequence_lengths.values()) > 0.985 * 2048 * len(sequence_lengths)


def test_assembled_sequences_decode_to_original_documents(spark):
    rows = [(doc_id, random_text(doc_id, 1 + doc_id % 9)) for doc_id in range(40)]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, rows), tokenizer_path, capacity=64, end_id=50256
        ),
        capacity=64,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = []
    for sequence in assemble_sequences(packed_df, capacity=64, pad_id=7).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == 64 and (token_ids[sequence.tokens :] == 7).all()
        texts += [
            tokenizer.decode(part.tolist())
            for part in np.split(token_ids[: sequence.tokens], sequence.offsets[1:])
        ]
    assert sorted(texts) == sorted(text for _, text in rows)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "id AS start", "9L AS length"),
            capacity=8,
        )
