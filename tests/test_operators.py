"""Check the generic operators against brute-force results on multi-partition data."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, StructType

from hirevault.functions.expressions import literal
from hirevault.operators.components import connected_components
from hirevault.operators.frames import create_local_df, replicate_rows
from hirevault.operators.joins import broadcast_if_small, skew_safe_join
from hirevault.operators.numbering import number_rows, with_new_ids
from hirevault.operators.quantiles import exact_percentiles
from hirevault.operators.ranking import top_per_group
from hirevault.operators.sessions import sessionize_slots
from hirevault.operators.similarity import generate_candidate_pairs, find_similar_pairs
from hirevault.schema import BIGINT, TIME, optional
from tests.support.builders import day
from tests.support.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("several_partitions")


def table(spark, rows, **columns):
    return create_local_df(spark, rows, StructType(optional(**columns)))


def test_literals_round_trip_through_sql(spark):
    values = (None, True, -5, "it's a \\n", day(0.5), day(0).date(), timedelta(2, 0, 1))
    assert tuple(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_rows_are_numbered_in_order_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(500).selectExpr("string(id) AS key"), "n", ["key"], start=7
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == list(enumerate(sorted(map(str, range(500))), 7))


def test_new_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            with_new_ids(
                spark.range(3000).repartition(num_partitions), "new", ["id"], above=40
            )
        )
        for num_partitions in (2, 7)
    )
    assert first == second
    assert len({new_id for new_id, _ in first}) == 3000 and min(first)[0] > 40


def test_row_replication_is_distributed_across_tasks(spark):
    replicated_df = replicate_rows(spark.range(1, 61, 29), "id", "copy_no", chunk=3)
    assert collect_sorted_rows(replicated_df) == [
        (num_copies, n) for num_copies in (1, 30, 59) for n in range(num_copies)
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    replicated_df.filter("id = 59"), "spark_partition_id()"
                )
            )
        )
        > 1
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(5, True), (6, False)])
def test_broadcasts_only_small_tables(spark, capsys, size, is_broadcast):
    spark.range(9).join(
        broadcast_if_small(spark.range(size), max_bytes=40), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id < 2000, 7, IF(id < 2900, id, NULL)) AS k", "id"
    )
    lookup_df = spark.range(2500).selectExpr("id AS k", "-id AS value")
    joined_df = skew_safe_join(
        skewed_df, lookup_df, ["k"], how, max_bytes=0, rows_per_salt=50
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "k", how)
    )
    key_partition_counts = Counter(
        collect_sorted_rows(joined_df, "k", "spark_partition_id()")
    )
    assert max(key_partition_counts.values()) < 1000


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_per_group_handles_skewed_group(spark, limit):
    df = spark.range(9000).selectExpr("IF(id = 4, 1, NULL) AS g", "id")
    expected = [(1, 4, 1), *((None, 9000 - rank, rank) for rank in range(1, limit + 1))]
    assert_same_rows(top_per_group(df, ["g"], "id DESC", limit).collect(), expected)


def test_exact_percentiles_match_numpy(spark):
    rng = Random(1)
    quantiles = {"low": 0.0, "mid": 0.5, "high": 0.9, "top": 1.0}
    groups = {None: [rng.randrange(200) for _ in range(900)], 1: [5], 2: [1, 1, 8, 9]}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles_df = exact_percentiles(
        table(spark, rows, g=BIGINT, v=BIGINT), ["g"], "v", quantiles
    )
    expected = [
        (group, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for group, values in groups.items()
    ]
    cast_exprs = (f"double({name})" for name in quantiles)
    assert_same_rows(
        collect_sorted_rows(percentiles_df, "g", "size", *cast_exprs), expected
    )


def test_sessions_split_only_when_gap_exceeds_limit(spark):
    rng, max_gap = Random(2), timedelta(hours=3)
    timestamps = sorted(
        day(0) + timedelta(hours=rng.randrange(400)) for _ in range(150)
    )
    expected_starts = {timestamps[0]} | {
        curr for prev, curr in pairwise(timestamps) if curr - prev > max_gap
    }
    slots_df = sessionize_slots(
        table(spark, [(1, t) for t in timestamps], k=BIGINT, t=TIME),
        ["k"],
        "t",
        max_gap,
    )
    assert {row.session_start for row in slots_df.collect()} == expected_starts


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(-20_000, 40), 20_040)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 140)), (900, 900)]
    components_df = connected_components(table(spark, edges, a=BIGINT, b=BIGINT))
    expected = [(n, -20_000) for n in range(-19_999, 40)] + [
        (n, 100) for n in [*range(101, 140), 500]
    ]
    assert collect_sorted_rows(components_df) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng, token_sets = Random(4), []
    for size in (1, 2, 3, 4, 5, 9, 16, 36, 40, 44, 78, 170):
        base_tokens = rng.sample(range(300), size)
        for _ in range(6):
            extra_tokens = rng.sample(range(300), rng.randrange(2 + size // 6))
            token_sets.append(
                {*base_tokens[rng.randrange(1 + size // 5) :], *extra_tokens}
            )
    expected = [
        (a, b, similarity)
        for (a, left), (b, right) in combinations(enumerate(token_sets), 2)
        if (similarity := len(left & right) / len(left | right)) >= threshold
    ]
    df = table(
        spark, enumerate(map(list, token_sets)), key=BIGINT, tokens=ArrayType(BIGINT)
    )
    assert len(expected) > 20
    pairs_df = find_similar_pairs(df, "key", "tokens", threshold, tile_size=2)
    assert_same_rows(pairs_df.collect(), expected)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark):
    rng = Random(5)
    token_sets = [
        {*range(45), *rng.sample(range(100, 5000), 6 + (n % 9 > 0))}
        for n in range(2000)
    ]
    token_sets += [tokens ^ {-1} for tokens in token_sets[:50]]
    df = table(
        spark, enumerate(map(list, token_sets)), set_id=BIGINT, tokens=ArrayType(BIGINT)
    )
    candidates = collect_sorted_rows(generate_candidate_pairs(df, "tokens", 0.8))
    assert {(n, 2000 + n) for n in range(50)} <= set(candidates)
    assert len(candidates) < 2 * len(token_sets)


def test_salted_join_supports_map_and_variant_columns(spark):
    df = spark.range(50).selectExpr(
        "id % 2 AS key", "array(map('n', id)) AS `a.b`", "parse_json(string(id)) AS raw"
    )
    joined_df = skew_safe_join(
        df, table(spark, [(1,)], key=BIGINT), ["key"], max_bytes=-1, rows_per_salt=5
    )
    assert sorted(row["a.b"][0]["n"] for row in joined_df.collect()) == list(
        range(1, 50, 2)
    )
