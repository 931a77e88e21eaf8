"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_bytes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a slice's strings have at most ``max_bytes`` plus one row.

    Each row counts ``row_bytes`` more, for what it costs whatever its length.
    """
    for batch in batches:
        sizes = np.full(batch.num_rows, row_bytes, np.int64)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                sizes += pc.binary_length(column).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, length in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, length)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space.

    Returns the distinct words and, for each occurrence in order, its word's and its text's index.
    """
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), split.value_lengths().to_numpy()
    )
    present = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(present).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), rows[present]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` hashes that begin at each position. Zeros follow the last one."""
    padded = np.concatenate([values, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(values), np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO
        hashes += padded[shift : shift + len(values)]
    return mix_hashes(hashes)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers with the shifts and multipliers of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return np.flatnonzero(is_new)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges that begin at ``starts`` and have ``lengths``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
