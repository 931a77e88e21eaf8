"""Exact Jaccard set similarity join, using prefix and positional filtering to prune candidates.

Tokens are sorted by ascending frequency. If two sets must overlap in ``t`` tokens, their first
``k`` shared tokens lie within a prefix of length ``size - t + k`` in each. Only sets that share a
signature, a ``k``-subset of that prefix, are therefore compared (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008). Because ``t`` depends on both sizes, sets with the same
signature are grouped by size and by the number of tokens after the signature, and two groups are
joined only if they can still reach ``t``. This prunes sets that share long boilerplate but differ
too much elsewhere. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.operators.joins import skew_safe_join
from hirevault.session import checkpoint

# Maximum set sizes for three- and two-token signatures. Larger sets would generate too many.
MAX_SIZE_FOR_TRIPLES = 40
MAX_SIZE_FOR_PAIRS = 128
# When more sets than this share a signature, they are split into tiles to spread them across tasks.
TILE_SIZE = 500

_SET_COLUMNS = ("set_id", "size", "larger")
_GROUP_KEYS = ("signature", "size", "reach")


def find_similar_pairs(
    sets_df: DataFrame,
    key_col: str,
    tokens_col: str,
    threshold: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs ``<key_col>_a < <key_col>_b`` with ``similarity`` of at least ``threshold``.

    ``key_col`` must be unique, and ``tokens_col`` must be a non-empty array without duplicates.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1")
    sets_df = checkpoint(
        sets_df.selectExpr(
            "monotonically_increasing_id() AS set_id", key_col, tokens_col
        )
    )
    pairs_df = generate_candidate_pairs(sets_df, tokens_col, threshold, tile_size)
    for side in "ab":
        side_df = sets_df.toDF(f"set_id_{side}", f"{key_col}_{side}", f"tokens_{side}")
        pairs_df = pairs_df.join(side_df, f"set_id_{side}")
    return (
        pairs_df.selectExpr("*", "size(array_intersect(tokens_a, tokens_b)) AS shared")
        .selectExpr("*", "size(tokens_a) + size(tokens_b) - shared AS either")
        .filter(f"shared >= {threshold:.6f} * either")
        .selectExpr(
            f"least({key_col}_a, {key_col}_b) AS {key_col}_a",
            f"greatest({key_col}_a, {key_col}_b) AS {key_col}_b",
            "shared / either AS similarity",
        )
    )


def generate_candidate_pairs(
    sets_df: DataFrame, tokens_col: str, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``set_id`` pairs (smaller set ``a``, larger set ``b``) that may meet the threshold."""
    threshold_sql = f"{threshold:.6f}"
    signatures_df = checkpoint(
        _generate_signatures(
            _sort_tokens_by_frequency(sets_df, tokens_col), threshold_sql
        )
    )
    shared_flags_df = signatures_df.groupBy("signature").agg(
        *aliased_columns(several="min(set_id) < max(set_id)")
    )
    shared_df = checkpoint(
        skew_safe_join(
            signatures_df, shared_flags_df.filter("several"), ["signature"], "left_semi"
        )
    )
    larger_df = shared_df.filter("larger")
    tile_counts_df = larger_df.groupBy(*_GROUP_KEYS).agg(
        *aliased_columns(tiles=f"ceil(count(*) / {tile_size})")
    )
    smaller_df = shared_df.filter("NOT larger").selectExpr(
        "signature", "set_id AS set_id_a", "size AS size_a", "reach AS reach_a"
    )
    positional_filter_sql = f"least(reach_a, reach) * (1 + {threshold_sql}) >= {threshold_sql} * (size_a + size)"
    probe_df = (
        skew_safe_join(smaller_df, tile_counts_df, ["signature"])
        .filter(f"size_a <= size AND {positional_filter_sql}")
        .selectExpr(
            *_GROUP_KEYS,
            "set_id_a",
            "size_a",
            "explode(sequence(0L, tiles - 1)) AS tile",
        )
    )
    tiled_df = skew_safe_join(larger_df, tile_counts_df, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS, "set_id AS set_id_b", "pmod(xxhash64(set_id), tiles) AS tile"
    )
    return (
        skew_safe_join(
            probe_df, tiled_df, [*_GROUP_KEYS, "tile"], rows_per_salt=100 * tile_size
        )
        .filter("size_a < size OR set_id_a < set_id_b")
        .select("set_id_a", "set_id_b")
        .distinct()
    )


def _sort_tokens_by_frequency(sets_df: DataFrame, tokens_col: str) -> DataFrame:
    tokens_df = sets_df.selectExpr("set_id", f"explode({tokens_col}) AS token")
    frequencies_df = tokens_df.groupBy("token").agg(*aliased_columns(sets="count(*)"))
    sorted_hashes_sql = (
        "sort_array(collect_list(struct(sets, xxhash64(token) AS code))).code"
    )
    return (
        skew_safe_join(tokens_df, frequencies_df, ["token"])
        .groupBy("set_id")
        .agg(*aliased_columns(codes=sorted_hashes_sql))
    )


def _generate_signatures(sorted_tokens_df: DataFrame, threshold_sql: str) -> DataFrame:
    """Generate each set's signatures, both as the ``larger`` and as the smaller side of a pair.

    The smaller set must share more of its tokens, so it uses a shorter prefix of rarer tokens. The
    larger set determines the signature ``width``, so the smaller generates every width it may be
    matched on. ``reach`` is the maximum overlap if the signature holds the first shared tokens.
    """

    def width_sql(size: str) -> str:
        return f"1 + int({size} <= {MAX_SIZE_FOR_PAIRS}) + int({size} <= {MAX_SIZE_FOR_TRIPLES})"

    max_match_size_sql = f"IF(larger, size, floor(size / {threshold_sql}))"
    min_overlap_sql = f"IF(larger, ceil({threshold_sql} * size), ceil(2 * {threshold_sql} * size / (1 + {threshold_sql})))"
    # Pad all sets with the same tokens so that even the smallest sets get a signature.
    prefix_sql = (
        f"slice(concat(codes, array(1L, 2L)), 1, int(size - {min_overlap_sql}) + width)"
    )
    signatures_df = (
        sorted_tokens_df.selectExpr(
            "*", "size(codes) AS size", "explode(array(false, true)) AS larger"
        )
        .selectExpr(
            "*",
            f"explode(sequence({width_sql(max_match_size_sql)}, {width_sql('size')})) AS width",
        )
        .selectExpr(
            *_SET_COLUMNS,
            "width",
            "0L AS signature",
            "size AS reach",
            f"{prefix_sql} AS rest",
        )
    )
    for token_index in range(3):
        next_token_sql = (
            f"posexplode(IF(width > {token_index}, rest, array(0L))) AS (skipped, code)"
        )
        signatures_df = signatures_df.selectExpr("*", next_token_sql).selectExpr(
            *_SET_COLUMNS,
            "width",
            "xxhash64(signature, code) AS signature",
            "reach - skipped AS reach",
            "slice(rest, skipped + 2, size(rest)) AS rest",
        )
    return signatures_df.drop("width", "rest")
