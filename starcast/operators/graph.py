"""Connected components by random contraction (Boegeholz et al., ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.records import PAIR_KEYS, labelled, union_all
from starcast.operators.skew import find_hot_keys, skew_join
from starcast.sources.storage import materialize, release


def _build_edges(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    return materialize(
        raw_edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _propagate_leaders(df: DataFrame, leaders: DataFrame | None) -> DataFrame:
    """Replace each ``leader`` with its own leader, if it has one (pointer jumping)."""
    if leaders is None:
        return df
    parents = leaders.select(
        F.col("node").alias("leader"), F.col("leader").alias("above")
    )
    joined = skew_join(df, parents, ["leader"])
    return joined.withColumn("leader", F.coalesce("above", "leader")).drop("above")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a leader by taking two hops to the lowest-hash neighbour (or itself)."""
    a_has_min_hash = F.xxhash64(F.lit(seed), "a") <= F.xxhash64(F.lit(seed), "b")
    min_hash_node = (
        F.when(a_has_min_hash, F.col("a")).otherwise(F.col("b")).alias("lower")
    )
    one_hop_leaders = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_hash_node)
        .groupBy("node")
        .agg(F.min_by("lower", F.xxhash64(F.lit(seed), "lower")).alias("leader"))
    )
    return _propagate_leaders(one_hop_leaders, one_hop_leaders)


def _resolve_component_leaders(edges: DataFrame) -> DataFrame | None:
    """Map each node in ``edges`` to its component's leader, or return None if there are no edges.

    Each iteration contracts the nodes that share a leader. That shrinks every component by a
    constant fraction, so even a long chain converges in a logarithmic number of iterations.
    """
    levels = []
    while not edges.isEmpty():
        levels.append(_select_leaders(edges, seed=len(levels)))
        relabelled = edges
        for endpoint in "ab":
            leaders = levels[-1].withColumnsRenamed(
                {"node": endpoint, "leader": f"leader_{endpoint}"}
            )
            relabelled = skew_join(
                relabelled, leaders, [endpoint], hot=find_hot_keys(edges, [endpoint])
            )
        edges, previous_edges = _build_edges(relabelled, "leader_a", "leader_b"), edges
        release(previous_edges)
    component_leaders = None
    for level in reversed(levels):
        component_leaders = _propagate_leaders(level, component_leaders)
    return component_leaders


def with_component(
    df: DataFrame, edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Replace the node in each row's ``leader`` with the representative of its connected component.

    ``edges`` connects the nodes in ``src_col`` and ``dst_col``, which may be of any atomic type.
    """
    return _propagate_leaders(
        df, _resolve_component_leaders(_build_edges(edges, src_col, dst_col))
    )


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each rated id's component: (side, entity_id, component_id, n_users, n_businesses).

    A component's id is its lowest business id. Each user is first contracted into one of their
    businesses, so the algorithm runs on the much smaller business-only graph.
    """
    rating_edges = labelled(ratings).select(*PAIR_KEYS)
    initial_leader = F.min_by("business_id", F.xxhash64("business_id")).alias("leader")
    user_leaders = materialize(rating_edges.groupBy("user_id").agg(initial_leader))
    business_edges = skew_join(rating_edges, user_leaders, ["user_id"])

    columns = ("side", "entity_id", "leader")
    users = user_leaders.select(F.lit("user"), "user_id", "leader").toDF(*columns)
    businesses = rating_edges.select(
        F.lit("business"), "business_id", "business_id"
    ).toDF(*columns)
    entities = union_all([users, businesses.distinct()])
    nodes = materialize(
        with_component(entities, business_edges, "business_id", "leader")
    )
    is_business = F.col("side") == "business"
    components = nodes.groupBy("leader").agg(
        F.min(F.when(is_business, F.col("entity_id"))).alias("component_id"),
        F.count_if(~is_business).alias("n_users"),
        F.count_if(is_business).alias("n_businesses"),
    )
    return skew_join(nodes, components, ["leader"]).drop("leader")
