"""Tokenize documents and split their token ids into pieces that fit the maximum sequence length."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedtide.llm.tasks import map_chunks, select_texts
from feedtide.llm.words import WHITESPACE, Words, positions

CAPACITY = 2048
END_OF_DOCUMENT = 1
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_BYTES = 48 << 20
_CHUNK_BYTES = 3 << 20
_STRINGS_PER_CALL = 4096


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row's text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the piece's ``start`` and ``length``, ``doc_tokens``, and the piece's ``ids`` as little-endian
    32-bit integers. Null or empty text produces one piece containing only ``end_id``; rows are not deduplicated.
    ``tokenizer_file`` defaults to ``$TOKENIZER_DIR/word_bpe_49k.json`` and only needs to exist on the driver.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        token_ids, offsets = _get_encoder(broadcast_json.value).encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        start = capacity * positions(piece_counts)
        length = np.minimum(token_counts[doc_idx] - start, capacity)
        buffers = [
            None,
            pa.py_buffer(np.append(0, 4 * np.cumsum(length))),
            pa.py_buffer(token_ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
        return [
            chunk["doc_id"].take(doc_idx),
            start,
            length,
            token_counts[doc_idx],
            packed_ids,
        ]

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_chunks(select_texts(docs), tokenize_chunk, schema, _CHUNK_BYTES)


class Encoder:
    """Tokenizer wrapper with a bounded per-word cache, used when words are known to be encoded independently."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A vocabulary with an end-of-word suffix and no whitespace tokens never merges across whitespace.
        end_of_word_suffix = json.loads(tokenizer_json)["model"].get(
            "end_of_word_suffix"
        )
        self._by_word = (
            bool(end_of_word_suffix)
            and not self._tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
        )
        self._memo = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], _ID_LIST_TYPE),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self._by_word:
            id_lists = self._tokenize(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words = Words(texts, WHITESPACE, lower_ascii=False)
        dict_encoded = words.strings().dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``words`` in the cache, tokenizing any misses.

        There is no eviction: frequent words appear early, so a full cache already contains them.
        """
        word_idx = pc.index_in(self._memo["word"], words)
        hit_idx = word_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_entries = pa.table(
            {"word": words.take(miss_idx), "ids": self._tokenize(words.take(miss_idx))}
        )
        id_lists = pa.concat_arrays(
            [
                *self._memo["ids"].filter(word_idx.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self._memo.nbytes < _CACHE_BYTES:
            self._memo = pa.concat_tables([self._memo, new_entries])
        return id_lists.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _tokenize(self, strings: pa.Array) -> pa.Array:
        parts = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            byte_strings = (
                strings[start : start + _STRINGS_PER_CALL]
                .cast(pa.large_binary())
                .to_pylist()
            )
            decoded = [string.decode(errors="replace") for string in byte_strings]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    """Return one shared encoder per Python worker, so that its cache is reused across tasks."""
    return Encoder(tokenizer_json)
