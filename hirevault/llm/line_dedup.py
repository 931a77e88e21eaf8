"""Deduplicate blocks of lines across documents, keeping them in the earliest document.

Overlapping documents are found through anchors: hashes of the shortest runs of lines that are long
enough to be removed. A document is paired only with the first document containing each anchor, so
a passage in n documents produces n - 1 pairs. Each pair is aligned with patience diff on line
hashes, and the common blocks are removed from the later document. The pair's anchors also catch
reordered or repeated blocks that the alignment misses. Texts are processed twice, once for hashing
and once for line removal; all intermediate steps operate on hashes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.arrays import slice_batches
from hirevault.llm.columns import (
    DOCUMENT_KEY,
    UTF8_TEXT,
    WORD_PATTERN,
    restore_columns,
    stash_columns,
    remove_lines,
)
from hirevault.llm.patience import align, iter_matching_blocks
from hirevault.operators.joins import salted_join
from hirevault.session import checkpoint, materialize_as_parquet

SLICE_BYTES = 8 * 2**20
PAIRS_PER_SALT = 1000
_DOC_FIELD = "doc STRUCT<id BIGINT, digest BIGINT>"
_INT64_LIST = pa.list_(pa.int64())


@dataclass(frozen=True)
class OverlapConfig:
    """Settings that control which documents are compared and which common blocks are removed.

    A common block is removed if it has at least ``min_block_words`` words, regardless of line
    length or how many documents contain it.
    """

    min_block_words: int = 10


def remove_shared_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove blocks of lines from ``text`` that also appear in a document with a smaller ID.

    Lines are compared after whitespace normalization. Blank lines are ignored when matching and are
    removed only inside a block. A line is always kept in the first document that contains it. Adds
    ``removed_lines``, ``removed_words`` and ``copied_from``, the smallest document ID that a removed
    block was aligned with.

    Texts with nothing to remove, including nulls, are returned unchanged. Duplicate rows count as
    one document and get the same result. Null IDs sort first, and different texts with the same ID
    are ordered by hash.
    """
    return restore_columns(
        _with_removed_lines(docs, config),
        docs,
        text=remove_lines("text", "removed.line_no"),
        removed_lines="bigint(size(removed))",
        removed_words="aggregate(removed.words, 0L, (a, b) -> a + b)",
        copied_from="copied_from",
    )


def drop_shared_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Deduplicate like ``remove_shared_blocks``, dropping documents whose words were all removed.

    Returns only the input columns. If present, ``n_chars`` is recomputed for modified texts.
    """
    deduped = _with_removed_lines(docs, config).selectExpr(
        "*",
        f"{remove_lines('text', 'removed.line_no')} AS rest",
        "size(removed) > 0 AS was_cut",
    )
    updates = {"text": "rest"}
    if "n_chars" in docs.columns:
        updates["n_chars"] = "IF(was_cut, length(rest), n_chars)"
    return restore_columns(
        deduped.filter(f"NOT was_cut OR rest RLIKE {WORD_PATTERN}"), docs, **updates
    )


def _with_removed_lines(docs: DataFrame, config: OverlapConfig) -> DataFrame:
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", f"{UTF8_TEXT} AS text")
    fingerprints = materialize_as_parquet(
        _fingerprint_documents(texts, config).distinct(), "line-hashes"
    )
    pairs = checkpoint(_find_overlapping_pairs(fingerprints, config))
    later_docs = pairs.join(fingerprints.select("doc", "lines", "words"), "doc")
    earlier_docs = fingerprints.selectExpr(
        "doc AS first", "filter(lines, (line, place) -> words[place] > 0) AS old_lines"
    )
    removals = (
        _align_pairs(
            salted_join(
                later_docs, earlier_docs, ["first"], rows_per_salt=PAIRS_PER_SALT
            ),
            config,
        )
        .selectExpr("doc", "first_id", "explode(arrays_zip(line_no, words)) AS line")
        .groupBy("doc")
        .agg(*aliased_columns(lines="collect_set(line)", copied_from="min(first_id)"))
    )
    passthrough_cols = {
        name: name for name in ("text", "n_chars") if name in docs.columns
    }
    joined = stash_columns(docs, doc=DOCUMENT_KEY, **passthrough_cols).join(
        checkpoint(removals), "doc", "left"
    )
    return joined.selectExpr("*", "coalesce(lines, array()) AS removed")


def _fingerprint_documents(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute each document's line hashes, per-line word counts and distinct anchors."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            encoded = batch["text"].cast(pa.large_binary()).to_pylist()
            columns = zip(
                *(_fingerprint_text(text, config.min_block_words) for text in encoded)
            )
            arrays = [
                batch["doc"],
                *(pa.array(column, _INT64_LIST) for column in columns),
            ]
            yield pa.record_batch(arrays, ["doc", "lines", "words", "anchors"])

    schema = (
        f"{_DOC_FIELD}, lines ARRAY<BIGINT>, words ARRAY<BIGINT>, anchors ARRAY<BIGINT>"
    )
    return texts.mapInArrow(fingerprint_batches, schema)


def _fingerprint_text(
    text: bytes, min_words: int
) -> tuple[list[int], list[int], list[int]]:
    lines = [line.split() for line in text.split(b"\n")]
    line_hashes = [_hash(b" ".join(line)) for line in lines]
    word_counts = list(map(len, lines))
    nonblank_hashes = [
        line_hash for line_hash, count in zip(line_hashes, word_counts) if count
    ]
    anchors = _iter_anchors(nonblank_hashes, list(filter(None, word_counts)), min_words)
    return (
        line_hashes,
        word_counts,
        list(dict.fromkeys(anchor for anchor, _ in anchors)),
    )


def _iter_anchors(
    line_hashes: list[int], word_counts: list[int], min_words: int
) -> Iterator[tuple[int, range]]:
    """Yield the hash and index range of each minimal window of lines with at least ``min_words``.

    Each line contributes the window starting at it and the window of two or more lines ending at
    it. The windows inside a long enough block cover it completely, including a short last line and
    the gaps between lines.
    """
    packed = array("q", line_hashes)
    start = 0
    window_words = 0
    for stop, count in enumerate(word_counts, 1):
        window_words += count
        if start and (window_words < min_words or start == stop - 1):
            yield _hash(packed[start - 1 : stop]), range(start - 1, stop)
        while window_words >= min_words and start < stop:
            yield _hash(packed[start:stop]), range(start, stop)
            window_words = window_words - word_counts[start]
            start = start + 1


def _hash(content: bytes | array) -> int:
    return xxh3_64_intdigest(content) - 2**63


def _find_overlapping_pairs(
    fingerprints: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Pair each ``doc`` with the ``first`` document containing each of its shared ``anchors``."""
    anchors = fingerprints.selectExpr("doc", "explode(anchors) AS anchor")
    # Most anchors occur once, so filter by count before the slower min() over a struct.
    counts = checkpoint(anchors.groupBy("anchor").count().filter("count > 1"))
    duplicate_anchors = counts.select("anchor")
    occurrences = checkpoint(
        salted_join(anchors, duplicate_anchors, ["anchor"], "left_semi", counts=counts)
    )
    first_docs = occurrences.groupBy("anchor").agg(*aliased_columns(first="min(doc)"))
    later_docs = salted_join(occurrences, first_docs, ["anchor"], counts=counts).filter(
        "first < doc"
    )
    return later_docs.groupBy("doc", "first").agg(
        *aliased_columns(anchors="collect_list(anchor)")
    )


def _align_pairs(pairs: DataFrame, config: OverlapConfig) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = ("old_lines", "lines", "words", "anchors")
            line_numbers, removed_word_counts = [], []
            for old, new, word_counts, anchors in zip(
                *(batch[name].to_numpy(False) for name in columns)
            ):
                shared_anchors = set(anchors.tolist())
                common_lines = _find_common_lines(
                    old.tolist(),
                    new.tolist(),
                    word_counts.tolist(),
                    shared_anchors,
                    config,
                )
                line_numbers.append(common_lines)
                removed_word_counts.append(word_counts[common_lines])
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "first_id": batch["first"].field("id"),
                    "line_no": pa.array(line_numbers, _INT64_LIST),
                    "words": pa.array(removed_word_counts, _INT64_LIST),
                }
            )

    schema = (
        f"{_DOC_FIELD}, first_id BIGINT, line_no ARRAY<BIGINT>, words ARRAY<BIGINT>"
    )
    return pairs.mapInArrow(align_batches, schema)


def _find_common_lines(
    old_hashes: list[int],
    line_hashes: list[int],
    word_counts: list[int],
    shared_anchors: set[int],
    config: OverlapConfig,
) -> list[int]:
    """Return the sorted line numbers of aligned or moved blocks that meet ``min_block_words``."""
    line_numbers = [i for i, count in enumerate(word_counts) if count]
    new_hashes = [line_hashes[i] for i in line_numbers]
    nonblank_counts = list(filter(None, word_counts))

    def has_min_words(block: range) -> bool:
        return sum(nonblank_counts[block.start : block.stop]) >= config.min_block_words

    common_blocks = list(
        filter(has_min_words, iter_matching_blocks(align(old_hashes, new_hashes)))
    )
    anchors = _iter_anchors(new_hashes, nonblank_counts, config.min_block_words)
    common_blocks += (block for anchor, block in anchors if anchor in shared_anchors)
    return sorted(
        {
            n
            for block in common_blocks
            for n in range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
        }
    )
