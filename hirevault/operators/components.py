"""Connected components of a graph of any size and diameter.

The graph is shrunk by randomised contraction (Bögeholz et al., "In-database connected component
analysis", 2018) until no edges remain: each node merges into the neighbour ranked first in a random
order. Each step removes a constant fraction of the nodes, even on a long chain, so the total cost
is a small multiple of the first step's. A step is one aggregation and two lookup joins, so no
node's adjacency list is ever collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.operators.joins import skew_safe_join, materialize_with_size
from hirevault.session import checkpoint, materialize_as_parquet


def build_star_edges(members_df: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node with the same ``group_col`` value."""
    min_nodes_df = (
        members_df.groupBy(group_col)
        .agg(*aliased_columns(b=f"min({node_col})", largest=f"max({node_col})"))
        .filter("b < largest")
    )
    return (
        skew_safe_join(members_df, min_nodes_df, [group_col])
        .selectExpr(f"{node_col} AS a", "b")
        .filter("a <> b")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the bigint edges ``(a, b)`` to the smallest node in its ``component``.

    The smallest nodes themselves are omitted: a node without a row is its own component ID.
    """
    edges_df = _distinct_edges(edges_df)
    leader_dfs = []
    while not edges_df.isEmpty():
        leaders = materialize_with_size(_find_leaders(edges_df, step=len(leader_dfs)))
        leader_dfs.append(leaders.table)
        for endpoint in "ab":
            edges_df = leaders.renamed(endpoint, f"{endpoint}_leader").onto(
                edges_df, [endpoint]
            )
        edges_df = _distinct_edges(
            edges_df.selectExpr("a_leader AS a", "b_leader AS b")
        )
    components_df = (leader_dfs.pop() if leader_dfs else edges_df).toDF(
        "node", "component"
    )
    if not leader_dfs:
        return components_df.filter("node <> component")
    for leaders in reversed(leader_dfs):
        resolved_df = skew_safe_join(
            leaders, components_df.toDF("leader", "component"), ["leader"], "left"
        )
        components_df = resolved_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    star_edges_df = build_star_edges(checkpoint(components_df), "node", "component")
    return checkpoint(star_edges_df.toDF("node", "component"))


def with_component_ids(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add each node's ``group_id`` (the smallest node in its component) and ``group_size``."""
    components_df = connected_components(edges_df)
    sizes_df = components_df.groupBy(*aliased_columns(group_id="component")).agg(
        *aliased_columns(others="count(*)")
    )
    labelled_df = nodes_df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    ).selectExpr("*", f"coalesce(component, {node_col}) AS group_id")
    return skew_safe_join(labelled_df, sizes_df, ["group_id"], "left").selectExpr(
        *nodes_df.columns, "group_id", "coalesce(others, 0) + 1 AS group_size"
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize them as Parquet.

    A checkpoint would retain Spark's size estimate, which is cubed at every step.
    """
    normalized_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_parquet(normalized_df.distinct(), "edges")


def _find_leaders(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the first-ranked among itself and its neighbours.

    The first step ranks by ID, which immediately resolves any star centred on its smallest node.
    """

    def rank_expr(node_col: str) -> str:
        return f"xxhash64({node_col}, {step})" if step else node_col

    candidate_expr = f"IF({rank_expr('a')} < {rank_expr('b')}, a, b) AS first"
    endpoints_df = edges_df.selectExpr("explode(array(a, b)) AS node", candidate_expr)
    return endpoints_df.groupBy("node").agg(
        *aliased_columns(leader=f"min_by(first, {rank_expr('first')})")
    )
