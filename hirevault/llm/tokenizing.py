"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirevault.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_batches,
)
from hirevault.llm.columns import DOCUMENT_KEY, UTF8_TEXT

SLICE_BYTES = 4 * 2**20
MAX_CACHED_WORDS = 2_000_000
WORDS_PER_CALL = 500
_PIECE_SCHEMA = "doc_id BIGINT, digest BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of up to ``max_length`` tokens.

    Each row has ``doc_id``, the text's ``digest``, the zero-based ``piece`` index, its ``start``
    offset in the document, its ``length``, the ``ids_crc32`` checksum of its ids as little-endian
    32-bit integers and, if ``with_ids`` is set, the ``ids``.

    ``by_word`` encodes each distinct word once, producing the same ids several times faster. It
    requires a tokenizer that drops whitespace and splits both on whitespace and between a letter
    and a period or comma. Null or empty text yields one piece containing only ``eos_id``. Every row
    is tokenized, including duplicates and rows with a null id.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(Tokenizer.from_str(tokenizer_json))
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, n_tokens = (encoder.by_word if by_word else encoder.by_text)(
                batch["text"]
            )
            ids = np.insert(ids, np.cumsum(n_tokens), eos_id).astype("<i4")
            n_tokens = n_tokens + 1
            n_pieces = -(-n_tokens // max_length)
            rows = np.repeat(np.arange(len(n_pieces)), n_pieces)
            pieces = concat_ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[rows] - pieces * max_length, max_length)
            offsets = lengths_to_offsets(lengths)
            doc_keys = batch["doc"].take(rows)
            columns = {
                "doc_id": doc_keys.field("id"),
                "digest": doc_keys.field("digest"),
                "piece": pieces.astype(np.int32),
                "start": pieces * max_length,
                "length": lengths,
                "ids_crc32": list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch(columns)

    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", f"{UTF8_TEXT} AS text")
    return texts.mapInArrow(
        tokenize, f"{_PIECE_SCHEMA}, ids ARRAY<INT>" if with_ids else _PIECE_SCHEMA
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            for token, token_id in tokenizer.get_vocab().items():
                self._ends_word[token_id] = token.endswith(suffix)
        self._forget()

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._encode, texts.to_pylist()))
        return np.concatenate(encoded), np.array(list(map(len, encoded)))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        words, word_indices, row_indices = split_words(_separate_punctuation(texts))
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        is_alpha = pc.utf8_is_alpha(words).to_numpy(False)
        for alphabetic in (True, False):
            cache_misses = np.flatnonzero(is_new & (is_alpha == alphabetic))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._learn(words.take(cache_misses), alphabetic)
        ids = self._ids.take(cache_indices).take(word_indices)
        n_tokens = np.bincount(row_indices, ids.value_lengths().to_numpy(), len(texts))
        return ids.flatten().to_numpy(), n_tokens.astype(np.int64)

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def _encode_each(self, words: list[str], alphabetic: bool) -> pa.Array:
        """Encode words, batching alphabetic ones if each yields exactly one end-of-word token."""
        if alphabetic and self._ends_word.any():
            ids = self._encode(" ".join(words))
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return pa.LargeListArray.from_arrays(
                    np.concatenate([[0], word_ends]), ids
                )
        return pa.array(list(map(self._encode, words)), self._ids.type)

    def _learn(self, words: pa.Array, alphabetic: bool) -> None:
        word_list = words.to_numpy(False).tolist()
        starts = range(0, len(words), WORDS_PER_CALL)
        ids = (
            self._encode_each(word_list[i : i + WORDS_PER_CALL], alphabetic)
            for i in starts
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between ``[a-z]`` and a period or comma to reduce the distinct word count."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    offsets = np.frombuffer(offsets, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(positions, offsets), np.insert(
        data, positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
