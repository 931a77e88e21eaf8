"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Compute a signature per text. Collapse texts with identical shingles to the lowest id.
2. Split signatures into bands. Texts that agree in a band share a bucket.
3. Verify every bucket member against one pivot. Connected components of matches form clusters.
4. A bucket is resolved once its other members are all in one cluster, as in any group of copies.
   Otherwise its most central members become pivots, with more in each iteration. A member is
   compared with a pivot only if they are in different clusters and an exact upper bound computed
   from their profiles allows a match.

No bucket is capped or expanded into all its pairs, yet the clusters are the same as those from
verifying all pairs in every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.arrays import slice_batches
from hirevault.llm.columns import UTF8_TEXT, restore_columns, stash_columns
from hirevault.llm.probminhash import (
    band_hashes,
    probability_jaccard,
    shingle,
    signatures,
    weight,
)
from hirevault.operators.components import connected_components
from hirevault.operators.joins import SizedTable, skew_safe_join, materialize_with_size
from hirevault.operators.ranking import top_per_group
from hirevault.session import checkpoint, materialize_as_parquet

SLICE_BYTES = 2**20
# The Poisson arrivals for one signature use about as much memory as a text of this size.
SIGNATURE_BYTES = 4096
FIRST_PIVOTS, PIVOT_GROWTH = 4, 512
MEMBERS_PER_SALT = 2000
# Columns holding a text's parity bitmap, 64 bits each.
_PARITY_COLUMNS = [f"parity{index}" for index in range(16)]
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** bands``. With
    the defaults, this false negative rate is 2e-5 at 0.8 and 4e-8 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_size: int = 6


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with the lowest id in its cluster as ``class_id``.

    ``kept`` is true for that lowest id. Texts match if the probability Jaccard similarity of their
    weighted word shingles reaches the threshold, and clusters are the transitive closure of
    matches. A null text forms a singleton cluster, while all texts without words share one. If an
    id has several texts, the one with the lowest hash is used. Rows with a null id cannot be
    identified and are excluded.
    """
    ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    clusters = _assign_clusters(ids, _find_duplicates(docs, similarity))
    return clusters.selectExpr("*", "doc_id = class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row for each cluster's lowest id, plus all rows with a null id, unchanged."""
    rows = stash_columns(docs, doc_id="bigint(doc_id)", digest="xxhash64(text)")
    deduplicated = _find_duplicates(docs, similarity).onto(
        rows, ["doc_id"], "left_anti"
    )
    id_counts = rows.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize_with_size(
        id_counts.filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.is_empty:
        duplicate_rows, unique_rows = (
            duplicate_ids.onto(deduplicated, ["doc_id"], how)
            for how in ("semi", "anti")
        )
        deduplicated = unique_rows.unionByName(_deduplicate_by_id(duplicate_rows))
    return restore_columns(deduplicated, docs)


def _find_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> SizedTable:
    """Return ``doc_id`` and ``class_id`` for all documents except each cluster's lowest id."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS digest", f"{UTF8_TEXT} AS text"
    )
    sketches = materialize_as_parquet(
        _deduplicate_by_id(_build_sketches(texts, similarity)), "signatures"
    )
    with_originals = _min_id_per_duplicate_key(
        sketches, "fingerprint", "original"
    ).onto(sketches, ["fingerprint"], "left")
    members = with_originals.filter("original IS NULL OR original = doc_id").selectExpr(
        "doc_id", "explode(buckets) AS bucket"
    )
    members = checkpoint(
        _min_id_per_duplicate_key(members, "bucket", "pivot").onto(members, ["bucket"])
    )
    candidate_texts = _deduplicate_by_id(
        skew_safe_join(texts, members.select("doc_id").distinct(), ["doc_id"])
    )
    clusters = _resolve_buckets(
        members,
        materialize_as_parquet(candidate_texts.drop("digest"), "texts"),
        similarity,
    )
    copies = with_originals.filter("original < doc_id").selectExpr(
        "doc_id AS copy", "original AS doc_id"
    )
    return materialize_with_size(
        clusters.table.union(
            _assign_clusters(copies, clusters).select("copy", "class_id")
        )
    )


def _resolve_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> SizedTable:
    members = members.filter("doc_id <> pivot")
    clusters = _build_clusters(_verified(members, texts, similarity))
    members = _get_unresolved_members(members.drop("pivot"), clusters)
    if members.isEmpty():
        return clusters
    # Clusters only ever merge, so the bounds from these profiles stay valid across iterations.
    members = checkpoint(
        skew_safe_join(members, _build_profiles(members, texts, similarity), ["doc_id"])
    )
    max_ratio = 1 + 1 / (similarity.threshold - TOLERANCE)
    pivots_per_bucket = FIRST_PIVOTS
    while True:
        pivots = materialize_with_size(
            top_per_group(members, ["bucket"], "ratio, doc_id", pivots_per_bucket)
        )
        pivots = pivots.renamed(
            *(c if c == "bucket" else f"pivot_{c}" for c in pivots.table.columns)
        )
        pairs = _find_candidate_pairs(members, pivots, max_ratio)
        links = checkpoint(_verified(pairs, texts, similarity))
        if not links.isEmpty():
            clusters = _build_clusters(links.union(clusters.table))
        last_pivots = replace(
            pivots, table=pivots.table.filter(f"pivot_place = {pivots_per_bucket}")
        )
        if last_pivots.table.isEmpty():
            return clusters
        # A member failing the ratio bound for the last pivot fails it for less central members too.
        remaining = _pair_with_pivots(members, last_pivots, max_ratio).select(
            *members.columns
        )
        members = _get_unresolved_members(remaining.drop("class_id"), clusters)
        pivots_per_bucket *= PIVOT_GROWTH


def _pair_with_pivots(
    members: DataFrame, pivots: SizedTable, max_ratio: float
) -> DataFrame:
    """Join each member to the more central pivots in its bucket that satisfy the ratio bound.

    If the total weights of two texts are p and q times the weight of their common shingles, their
    similarity is at most ``1 / (p + q - 1)``. A match therefore requires ``p + q <= max_ratio``,
    and a text's ``ratio`` is a lower bound on p.
    """
    return (
        pivots.onto(members, ["bucket"], rows_per_salt=MEMBERS_PER_SALT)
        .filter(
            "pivot_ratio < ratio OR (pivot_ratio = ratio AND pivot_doc_id < doc_id)"
        )
        .filter(f"ratio + pivot_ratio <= {max_ratio}D")
    )


def _find_candidate_pairs(
    members: DataFrame, pivots: SizedTable, max_ratio: float
) -> DataFrame:
    """Return cross-cluster pairs whose shingle overlap could reach the similarity threshold.

    The overlap is bounded by each text's ``shared`` count and by the parity bitmaps, where every
    differing bit implies a shingle that only one of the texts contains.
    """
    hamming_distance = " + ".join(
        f"bit_count({parity} ^ pivot_{parity})" for parity in _PARITY_COLUMNS
    )
    max_overlap = f"least(shared, pivot_shared, (shingles + pivot_shingles - ({hamming_distance})) * 0.5D)"
    max_overlap_weight = f"({max_overlap} + greatest(surplus, pivot_surplus))"
    return (
        _pair_with_pivots(members, pivots, max_ratio)
        .filter("class_id <> pivot_class_id")
        .filter(f"weight + pivot_weight <= {max_ratio}D * {max_overlap_weight}")
        .selectExpr("doc_id", "pivot_doc_id AS pivot")
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return top_per_group(rows, ["doc_id"], "digest", 1).drop("place")


def _min_id_per_duplicate_key(rows: DataFrame, key: str, name: str) -> SizedTable:
    """Return the lowest ``doc_id`` for each ``key`` value shared by multiple documents."""
    id_ranges = rows.groupBy(key).agg(
        *aliased_columns(**{name: "min(doc_id)"}, last="max(doc_id)")
    )
    return materialize_with_size(id_ranges.filter(f"{name} < last").drop("last"))


def _build_clusters(links: DataFrame) -> SizedTable:
    return materialize_with_size(
        connected_components(links.toDF("a", "b")).toDF("doc_id", "class_id")
    )


def _assign_clusters(rows: DataFrame, clusters: SizedTable) -> DataFrame:
    return clusters.onto(rows, ["doc_id"], "left").selectExpr(
        *rows.columns, "coalesce(class_id, doc_id) AS class_id"
    )


def _find_cross_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one cluster."""
    flagged_keys = rows.groupBy(key).agg(
        *aliased_columns(is_shared="min(class_id) < max(class_id)")
    )
    return flagged_keys.filter("is_shared")


def _get_unresolved_members(members: DataFrame, clusters: SizedTable) -> DataFrame:
    members = _assign_clusters(members, clusters)
    return checkpoint(
        skew_safe_join(
            members,
            _find_cross_cluster_keys(members, "bucket"),
            ["bucket"],
            "left_semi",
        )
    )


def _build_profiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute pruning statistics for each member that could match another cluster.

    ``_find_candidate_pairs`` uses the total ``weight``, the number of ``shingles``, the number
    ``shared`` with members of other clusters, the ``surplus`` weight from repeats of those, the
    ``ratio`` of total to shared weight, and a parity bitmap in which each shingle flips one bit.
    Most documents that only quote a common passage are filtered out here.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            shingles = shingle(batch["text"], similarity.shingle_words)
            yield (
                batch.select(["doc_id", "class_id"])
                .take(shingles.rows())
                .append_column("shingle", pa.array(shingles.hashes.view(np.int64)))
                .append_column("weight", pa.array(weight(shingles.counts)))
            )

    doc_clusters = members.select("doc_id", "class_id").repartition("doc_id").distinct()
    schema = "doc_id BIGINT, class_id BIGINT, shingle BIGINT, weight DOUBLE"
    shingles = materialize_as_parquet(
        doc_clusters.join(texts, "doc_id").mapInArrow(explode_shingles, schema),
        "shingles",
    )
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    parity_exprs = {
        parity: f"bit_xor(IF(pmod(shiftright(shingle, 6), {len(_PARITY_COLUMNS)}) = {index}, {bit_mask}, 0))"
        for index, parity in enumerate(_PARITY_COLUMNS)
    }
    aggregations = aliased_columns(
        weight="sum(weight)",
        shingles="count(*)",
        shared="count_if(is_shared)",
        surplus="sum(IF(is_shared, weight - 1, 0))",
        ratio="round(try_divide(sum(weight), sum(IF(is_shared, weight, 0))), 10)",
        **parity_exprs,
    )
    return (
        skew_safe_join(
            shingles, _find_cross_cluster_keys(shingles, "shingle"), ["shingle"], "left"
        )
        .groupBy("doc_id")
        .agg(*aggregations)
        .filter(f"ratio <= {1 / (similarity.threshold - TOLERANCE)}D")
    )


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, SIGNATURE_BYTES):
            shingles = shingle(batch["text"], similarity.shingle_words)
            registers = signatures(shingles, similarity.bands * similarity.band_size)
            shingle_bytes = (
                b"".join(shingles.of(row)) for row in range(batch.num_rows)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "fingerprint": list(map(xxh3_128_digest, shingle_bytes)),
                    "buckets": list(band_hashes(registers, similarity.bands)),
                }
            )

    schema = "doc_id BIGINT, digest BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>"
    return texts.mapInArrow(sketch_batches, schema)


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``pivot``) pairs whose full-text similarity reaches the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            num_pairs = batch.num_rows
            all_texts = pa.concat_arrays([batch["text"], batch["pivot_text"]])
            get_shingles = shingle(all_texts, similarity.shingle_words).of
            scores = np.array(
                [
                    probability_jaccard(
                        get_shingles(row), get_shingles(num_pairs + row)
                    )
                    for row in range(num_pairs)
                ]
            )
            yield batch.select(["doc_id", "pivot"]).filter(
                scores >= similarity.threshold - TOLERANCE
            )

    # The texts are materialized, so Spark splits the pairs of a skewed pivot across many tasks.
    pairs = pairs.select("doc_id", "pivot").repartition("doc_id").distinct()
    with_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return with_texts.mapInArrow(verify_batches, "doc_id BIGINT, pivot BIGINT")
