"""Connected components and PageRank on undirected graphs represented as edge DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, checkpoint

_STEPS_PER_CHECKPOINT = 8


def _symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbor"))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(F.inline(F.array(*directed_edges)), *extra_cols)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID) and component ``size``.

    If one endpoint of an edge is null, the other still counts as a node. Each iteration merges
    every node into a nearby leader, chosen by a hash that is reseeded per iteration. A star
    collapses in one iteration and a path shrinks to a fraction of its length, so the number of
    iterations is logarithmic and each runs on a smaller graph than the last.
    """
    directed_edges = _symmetrize_edges(edges, src_col, dst_col)
    not_self_loop = F.col("node") != F.col("neighbor")
    with Scratch(edges.sparkSession) as scratch:
        active_edges = scratch.checkpoint(directed_edges.filter(not_self_loop))
        nodes = directed_edges.select("node").dropna().distinct()
        leader_maps = [nodes.withColumn("leader", F.col("node"))]
        while not active_edges.isEmpty():
            leader_maps.append(_choose_leaders(active_edges, len(leader_maps), scratch))
            active_edges = scratch.checkpoint(
                _contract_edges(active_edges, leader_maps[-1])
                .filter(not_self_loop)
                .distinct()
            )

        roots = leader_maps.pop()
        for leader_map in reversed(leader_maps):
            joined = lookup_join(leader_map, roots.toDF("leader", "root"), ["leader"])
            root = F.coalesce("root", "leader").alias("leader")
            roots = scratch.checkpoint(joined.select("node", root))

        component_stats = roots.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        labelled = lookup_join(roots, component_stats, ["leader"], "inner")
        return checkpoint(labelled.select("node", "component", "size"))


def _choose_leaders(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Pick each node's leader: the min-hash node at or adjacent to its min-hash neighbor."""

    def hash_rank(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("id")
        )

    min_neighbor = F.min(hash_rank("neighbor"))
    local_minima = scratch.checkpoint(
        edges.groupBy("node").agg(
            min_neighbor["id"].alias("via"),
            F.least(min_neighbor, hash_rank("node"))["id"].alias("leader"),
        )
    )
    candidates = local_minima.select(F.col("node").alias("via"), "leader")
    leaders = lookup_join(
        local_minima.select("node", "via"), candidates, ["via"], "inner"
    )
    return scratch.checkpoint(leaders.select("node", "leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, reversing it after each join."""
    contracted = edges
    for _ in range(2):
        joined = lookup_join(contracted, leaders, ["node"], "inner", skewed_like=edges)
        contracted = joined.select("neighbor", "leader").toDF("node", "neighbor")
    return contracted


def pagerank(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    weight_col: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and weighted PageRank ``score``.

    The graph is undirected, so its transition matrix has real eigenvalues and Chebyshev
    acceleration applies (Golub and Varga, 1961). This needs under a third of the iterations that
    power iteration can take, and the iteration count is known in advance.
    """
    with Scratch(edges.sparkSession) as scratch:
        directed_edges = scratch.checkpoint(
            _symmetrize_edges(edges, src_col, dst_col, weight_col)
        )
        nodes = scratch.checkpoint(
            directed_edges.groupBy("node").agg(
                F.count("*").alias("degree"), F.sum(weight_col).alias("strength")
            )
        )
        uniform_score = 1 / max(nodes.count(), 1)
        # The added self-loops contribute no score; they carry each node's last two scores forward.
        transitions = scratch.checkpoint(
            lookup_join(directed_edges, nodes, ["node"], "inner")
            .select(
                "node",
                "neighbor",
                (F.col(weight_col) / F.col("strength")).alias("share"),
            )
            .union(nodes.select("node", "node", F.lit(None)))
        )

        def self_loop_value(column: str) -> Column:
            return F.sum(F.when(F.col("share").isNull(), F.col(column)))

        power_step = (1 - damping) * uniform_score + damping * F.sum(
            F.col("score") * F.col("share")
        )
        initial_score = F.lit(uniform_score)
        scores = nodes.select(
            "node", initial_score.alias("score"), initial_score.alias("previous")
        )
        for step, omega in enumerate(_chebyshev_weights(damping, tolerance), start=1):
            scores = (
                transitions.join(scores.hint("shuffle_hash"), "node")
                .groupBy(F.col("neighbor").alias("node"))
                .agg(
                    (
                        omega * power_step + (1 - omega) * self_loop_value("previous")
                    ).alias("score"),
                    self_loop_value("score").alias("previous"),
                )
            )
            if step % _STEPS_PER_CHECKPOINT == 0:
                scores = scratch.checkpoint(scores)
        return checkpoint(nodes.join(scores, "node").select("node", "degree", "score"))


def _chebyshev_weights(damping: float, tolerance: float) -> list[float]:
    convergence_factor = (1 - math.sqrt(1 - damping**2)) / damping
    num_steps = math.ceil(math.log(tolerance / 2) / math.log(convergence_factor))
    weights = [1.0, 1 / (1 - damping**2 / 2)]
    while len(weights) < num_steps:
        weights.append(1 / (1 - damping**2 * weights[-1] / 4))
    return weights
