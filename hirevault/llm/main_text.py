"""Extract the main text of web pages using per-host suffix arrays.

A host's pages are concatenated into one token stream: each block's element label, then its words.
A suffix array over the stream finds long substrings shared by many distinct pages. Blocks covered
by these substrings are the host's boilerplate, and the unique runs between them are the articles.

Hosts can be arbitrarily large, so their pages are sharded, which does not affect the result. A
repeated substring may appear on only one page per shard, so counts are aggregated across shards:

1. Count all substrings in a sketch of hashed cells, using under three bytes per substring.
   Collisions can only overestimate a count.
2. Use each shard's suffix array to list its substrings in the cells that reach the threshold.
3. Sum their page counts by full hash and send each shard its repeated substrings for extraction.

All three passes reuse the same shuffle of compressed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.arrays import (
    hash_windows,
    hash_words,
    lengths_to_offsets,
    run_starts,
    split_words,
)
from hirevault.llm.html_blocks import Block, select_article_blocks, parse_blocks
from hirevault.llm.suffix_array import count_pages, find_shared_substrings
from hirevault.operators.joins import skew_safe_join

_HOST_HASH = r"xxhash64(lower(regexp_extract(url, r'^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)', 1)))"
_CODEC = "zstd"
_CELLS_PER_BUCKET = 2**22


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting a host's boilerplate.

    A boilerplate substring has at least ``min_tokens`` tokens and appears on at least ``min_pages``
    pages and ``min_share`` of the host's pages. The share requirement is capped at ``enough_pages``
    pages. A block is repeated if such substrings cover at least ``min_coverage`` of its words.
    ``pages_per_shard`` only controls task size.
    """

    min_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.02
    min_coverage: float = 0.6
    pages_per_shard: int = 500
    enough_pages: int = 10


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Article blocks are joined by single spaces. ``n_blocks`` counts all blocks on the page,
    ``repeated_blocks`` those covered by repeated substrings, and ``kept_blocks`` those in the text.

    Null html yields empty text. Pages with a null url are grouped as one host. Rows with the same
    id and url count as one page, but all of them are returned. A single-page host has no repeats,
    so extraction relies on markup alone. Other columns are ignored.
    """
    shards = _parse_pages(_assign_shards(pages, config)).groupBy("host", "shard")

    def sketch_shard(shard: pa.Table) -> pa.Table:
        return _build_sketches(shard, config.min_tokens)

    def count_shard_candidates(shard: pa.Table, candidate_cells: pa.Table) -> pa.Table:
        return _count_candidates(shard, candidate_cells["cell"], config.min_tokens)

    def extract_shard_articles(shard: pa.Table, boilerplate: pa.Table) -> pa.Table:
        return _extract_articles(shard, boilerplate["repeat"], config)

    bucket_schema = "host BIGINT, shard BIGINT, needed BIGINT, bucket BIGINT"
    candidate_cells = (
        shards.applyInArrow(
            sketch_shard, f"{bucket_schema}, entries BIGINT, gaps BINARY"
        )
        .groupBy("host", "bucket")
        .applyInArrow(_find_candidate_cells, "host BIGINT, shard BIGINT, cell BIGINT")
    )
    boilerplate = (
        shards.cogroup(candidate_cells.groupBy("host", "shard"))
        .applyInArrow(
            count_shard_candidates,
            f"{bucket_schema}, substrings ARRAY<BIGINT>, pages ARRAY<BIGINT>",
        )
        .groupBy("host", "bucket")
        .applyInArrow(
            _find_repeated_substrings, "host BIGINT, shard BIGINT, repeat BIGINT"
        )
    )
    return shards.cogroup(boilerplate.groupBy("host", "shard")).applyInArrow(
        extract_shard_articles,
        "page_id BIGINT, url STRING, text STRING, "
        "n_blocks BIGINT, repeated_blocks BIGINT, kept_blocks BIGINT",
    )


def _assign_shards(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Add each page's ``shard``, plus its host's shard count and page threshold for repeats."""
    keyed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        f"{_HOST_HASH} AS host",
        "xxhash64(page_id, url) AS page",
        "make_valid_utf8(coalesce(html, '')) AS html",
    )
    host_counts = keyed_pages.groupBy("host").agg(
        *aliased_columns(pages="count(DISTINCT page)")
    )
    large_hosts = host_counts.selectExpr(
        "host",
        f"ceil(pages / {config.pages_per_shard}) AS shards",
        f"least(bigint(ceil(pages * {config.min_share}BD)), {config.enough_pages}) AS needed",
    ).filter(f"shards > 1 OR needed > {config.min_pages}")
    return skew_safe_join(keyed_pages, large_hosts, ["host"], "left").selectExpr(
        "* EXCEPT (shards, needed)",
        "coalesce(shards, 1) AS shards",
        "pmod(page, coalesce(shards, 1)) AS shard",
        f"greatest(needed, {config.min_pages}) AS needed",
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with parsed blocks: compressed label/text lines and numeric metadata."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(_CODEC)
        for batch in batches:
            rows = []
            for html in batch["html"]:
                blocks = parse_blocks(html.as_py())
                lines = "".join(
                    f"<{block.label}> {block.text}\n" for block in blocks
                ).encode()
                metadata = np.array([block[2:] for block in blocks], np.int32)
                rows.append(
                    (
                        codec.compress(lines, asbytes=True),
                        len(lines),
                        metadata.tobytes(),
                    )
                )
            parsed = batch.drop_columns("html")
            for name, values in zip(
                ("lines", "size", "marks"), zip(*rows), strict=True
            ):
                parsed = parsed.append_column(name, pa.array(values))
            yield parsed

    base_schema = pages.drop("html").schema.toNullable().toDDL()
    return pages.mapInArrow(
        parse_batches, f"{base_schema}, lines BINARY, size BIGINT, marks BINARY"
    )


def _build_sketches(shard: pa.Table, length: int) -> pa.Table:
    """Hash a shard's substrings to cells, then delta-encode and compress the sorted cell ids.

    A host has as many buckets as shards. Single-shard hosts emit no sketch, because that shard
    already sees every page.
    """
    num_shards = shard["shards"][0].as_py()
    codec = pa.Codec(_CODEC)
    cells = np.zeros(0, np.int64)
    if num_shards > 1:
        cells = np.sort(
            _TokenStream(shard).substrings(length) % (num_shards * _CELLS_PER_BUCKET)
        )
    buckets, cell_offsets = np.divmod(cells, _CELLS_PER_BUCKET)
    bucket_starts = run_starts(buckets)
    entry_counts = np.diff(bucket_starts, append=len(cells))
    compressed = []
    for start, size in zip(bucket_starts, entry_counts, strict=True):
        deltas = np.diff(cell_offsets[start : start + size], prepend=0).astype("<u4")
        # Byte-shuffle for better compression, since the high-order bytes are nearly all zero.
        compressed.append(
            codec.compress(
                deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True
            )
        )
    return (
        _bucket_rows(shard, buckets[bucket_starts])
        .append_column("entries", pa.array(entry_counts))
        .append_column("gaps", pa.array(compressed, pa.binary()))
    )


def _find_candidate_cells(sketches: pa.Table) -> pa.Table:
    """Return a bucket's cells that reach the count threshold, once per shard containing them."""
    codec = pa.Codec(_CODEC)
    entry_counts = sketches["entries"].to_pylist()
    decoded = []
    for compressed, size in zip(
        sketches["gaps"].to_pylist(), entry_counts, strict=True
    ):
        byte_planes = np.frombuffer(
            codec.decompress(compressed, 4 * size), np.uint8
        ).reshape(4, -1)
        decoded.append(
            np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.int64)
        )
    cell_offsets = np.concatenate(decoded)
    rows = np.repeat(np.arange(len(decoded)), entry_counts)
    is_candidate = (
        np.bincount(cell_offsets)[cell_offsets] >= sketches["needed"][0].as_py()
    )
    candidates = np.unique(
        rows[is_candidate] * _CELLS_PER_BUCKET + cell_offsets[is_candidate]
    )
    rows, cell_offsets = np.divmod(candidates, _CELLS_PER_BUCKET)
    cells = sketches["bucket"][0].as_py() * _CELLS_PER_BUCKET + cell_offsets
    return (
        sketches.select(["host", "shard"])
        .take(rows)
        .append_column("cell", pa.array(cells))
    )


def _bucket_rows(shard: pa.Table, buckets: np.ndarray) -> pa.Table:
    rows = shard.select(["host", "shard", "needed"]).take(np.zeros(len(buckets), int))
    return rows.append_column("bucket", pa.array(buckets))


def _count_candidates(
    shard: pa.Table, candidate_cells: pa.ChunkedArray, length: int
) -> pa.Table:
    """Return a shard's candidate substrings and page counts, hash-partitioned into buckets."""
    stream = _TokenStream(shard)
    num_shards = shard["shards"][0].as_py()
    hashes = stream.shared(length, shard["needed"][0].as_py() if num_shards == 1 else 1)
    if num_shards > 1:
        cells = hashes % (num_shards * _CELLS_PER_BUCKET)
        hashes = hashes[
            pc.is_in(cells, candidate_cells.combine_chunks()).to_numpy(False)
        ]
    hashes = hashes[np.argsort(hashes % num_shards)]
    starts, substring_ids = stream.find(pa.chunked_array([hashes]), length)
    page_counts = count_pages(substring_ids, stream.pages[starts], len(hashes))
    bucket_starts = run_starts(hashes % num_shards)
    offsets = pa.array(np.append(bucket_starts, len(hashes)), pa.int32())
    return (
        _bucket_rows(shard, hashes[bucket_starts] % num_shards)
        .append_column("substrings", pa.ListArray.from_arrays(offsets, hashes))
        .append_column("pages", pa.ListArray.from_arrays(offsets, page_counts))
    )


def _find_repeated_substrings(tallies: pa.Table) -> pa.Table:
    """Return a bucket's substrings that meet the page threshold, once per shard containing them."""
    substring_lists = tallies["substrings"].combine_chunks()
    substrings = substring_lists.flatten()
    substring_ids = substrings.dictionary_encode().indices.to_numpy()
    page_counts = np.bincount(
        substring_ids, pc.list_flatten(tallies["pages"]).to_numpy()
    )
    indices = np.flatnonzero(page_counts[substring_ids] >= tallies["needed"][0].as_py())
    shard_keys = tallies.select(["host", "shard"]).take(
        pc.list_parent_indices(substring_lists).take(indices)
    )
    return shard_keys.append_column("repeat", substrings.take(indices))


def _extract_articles(
    shard: pa.Table, boilerplate: pa.ChunkedArray, config: BoilerplateConfig
) -> pa.Table:
    stream = _TokenStream(shard)
    is_repeated = stream.coverage(boilerplate, config.min_tokens) >= config.min_coverage
    texts, counts = [], []
    for page, raw_metadata, first_line in zip(
        stream.texts, shard["marks"].to_pylist(), stream.first_lines
    ):
        lines = (line.split(" ", 1) for line in page.as_py().split("\n"))
        metadata = (
            np.frombuffer(raw_metadata, np.int32)
            .reshape(-1, len(Block._fields) - 2)
            .tolist()
        )
        blocks = [
            Block(label[1:-1], text, *fields)
            for fields, (label, text) in zip(metadata, lines)
        ]
        repeated_mask = is_repeated[first_line : first_line + len(blocks)].tolist()
        article_indices = select_article_blocks(blocks, repeated_mask)
        texts.append(" ".join(blocks[index].text for index in article_indices))
        counts.append((len(blocks), sum(repeated_mask), len(article_indices)))
    n_blocks, repeated_blocks, kept_blocks = np.array(counts, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pa.array(texts, shard["url"].type),
            "n_blocks": n_blocks,
            "repeated_blocks": repeated_blocks,
            "kept_blocks": kept_blocks,
        }
    )


class _TokenStream:
    """The concatenated tokens of a shard's pages, with each token's line and page index."""

    def __init__(self, shard: pa.Table):
        codec = pa.Codec(_CODEC)
        compressed = zip(
            shard["lines"].to_pylist(), shard["size"].to_pylist(), strict=True
        )
        texts = [
            codec.decompress(lines, size, asbytes=True) for lines, size in compressed
        ]
        self.texts = pa.array(texts, pa.large_string())
        lines = pc.split_pattern(self.texts, "\n")
        self.first_lines = lengths_to_offsets(lines.value_lengths().to_numpy())
        self.words, self.tokens, self.lines = split_words(lines.flatten())
        self.rows = pc.list_parent_indices(lines).to_numpy()[self.lines]
        self.pages = np.unique(shard["page"].to_numpy(), return_inverse=True)[1][
            self.rows
        ]

    def substrings(self, length: int) -> np.ndarray:
        """Return the hash of every window of ``length`` tokens that lies within one page."""
        end_rows = self.rows[length - 1 :]
        return self._windows(length)[
            np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
        ]

    def shared(self, length: int, min_pages: int) -> np.ndarray:
        """Return hashes of the ``length``-token substrings on at least ``min_pages`` pages."""
        # End each page with a unique sentinel token so that matches cannot cross page boundaries.
        page_ends = np.flatnonzero(np.diff(self.rows, append=-1)) + 1
        tokens = np.insert(
            self.tokens, page_ends, len(self.words) + np.arange(len(page_ends))
        )
        starts = find_shared_substrings(
            tokens, np.insert(self.pages, page_ends, 0), length, min_pages
        )
        sentinels_before = lengths_to_offsets(tokens >= len(self.words))
        stops = np.minimum(starts + length, len(tokens))
        starts = starts[sentinels_before[starts] == sentinels_before[stops]]
        return self._windows(length)[starts - sentinels_before[starts]]

    def find(
        self, substrings: pa.ChunkedArray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and the index of its hash in ``substrings``."""
        windows = self._windows(length)
        substring_ids = (
            pc.index_in(windows, substrings.combine_chunks()).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero(
            substring_ids[: max(0, len(substring_ids) - length + 1)] >= 0
        )
        starts = starts[self.rows[starts] == self.rows[starts + length - 1]]
        return starts, substring_ids[starts]

    def coverage(self, substrings: pa.ChunkedArray, length: int) -> np.ndarray:
        """Return the fraction of each line's words covered by any of the substrings."""
        covered = np.zeros(len(self.tokens), bool)
        if len(substrings):
            covered[self.find(substrings, length)[0][:, None] + np.arange(length)] = (
                True
            )
        is_word = np.diff(self.lines, prepend=-1) == 0
        num_lines = self.first_lines[-1]
        word_counts = np.bincount(self.lines[is_word], minlength=num_lines)
        return np.bincount(
            self.lines[is_word & covered], minlength=num_lines
        ) / np.maximum(word_counts, 1)

    def _windows(self, length: int) -> np.ndarray:
        return hash_windows(hash_words(self.words)[self.tokens], length).view(np.int64)
