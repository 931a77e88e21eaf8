"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hash-partitioned into fixed-size shards, each representative of the corpus's length
distribution. Each shard is packed with best-fit decreasing, then improved by swapping and moving
pieces between underfilled sequences. Sharding costs about one partially filled sequence per shard,
or one in several thousand. Packing tasks receive only lengths and keys, and the result is
independent of the input partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.arrays import lengths_to_offsets
from hirevault.llm.bins import best_fit_decreasing, improve_packing
from hirevault.llm.tokenizing import tokenize_into_pieces
from hirevault.session import materialize_as_parquet

PIECES_PER_SHARD = 10_000
_PIECE_KEY = ("doc_id", "digest", "piece")


def plan_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from ``tokenize_into_pieces``.

    Token ids are omitted. A null or empty text takes one token. Duplicate rows count as one
    document and are packed once; a null id is packed like any other.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, capacity, end_id, by_word, with_ids=False
    )
    return place_pieces(materialize_as_parquet(pieces, "pieces"), capacity)


def build_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Build the sequences described by ``plan_sequences``, one per row.

    Each row has a ``sequence_id``, its ``input_ids``, and the ``doc_ids`` and ``offsets`` of its
    pieces for building an attention mask. Token ids are shuffled twice: to join them to their
    assignments, and to concatenate them into sequences.
    """
    pieces = materialize_as_parquet(
        tokenize_into_pieces(docs, tokenizer_file, capacity, end_id, by_word), "pieces"
    )
    key_expr = f"struct({', '.join(_PIECE_KEY)}) AS key"
    assignments = place_pieces(pieces.drop("ids"), capacity).selectExpr(
        key_expr, "sequence_id", "offset"
    )
    return (
        pieces.selectExpr(key_expr, "ids")
        .dropDuplicates(["key"])
        .join(assignments, "key")
        .groupBy("sequence_id")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_list(struct(offset, key.doc_id, ids)))"
            )
        )
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS input_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def place_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Deduplicate a materialized table of pieces and add ``sequence_id`` and ``offset``."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = shard["length"].to_numpy()
        sizes = lengths.tolist()
        bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
        bins = improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)
        for bin_id, items in enumerate(bins):
            bin_ids[items], offsets[items] = (
                bin_id,
                lengths_to_offsets(lengths[items])[:-1],
            )
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        assignments = shard.drop_columns("shard").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return assignments.append_column("offset", pa.array(offsets))

    num_shards = max(1, -(-pieces.count() // pieces_per_shard))
    assignment_schema = StructType.fromDDL("sequence_id BIGINT, offset BIGINT")
    return (
        pieces.distinct()
        .selectExpr(
            "*", f"pmod(xxhash64({', '.join(_PIECE_KEY)}), {num_shards}) AS shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, StructType([*pieces.schema, *assignment_schema]))
    )
