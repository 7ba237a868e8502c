"""Iterative graph algorithms implemented with joins and aggregations.

A graph is an edge list over integer node ids, with non-null ``source`` and ``target`` and at most
one edge per ordered pair. Iteration state stays on the executors and is checkpointed to shared
storage, so losing an executor only requires recomputing the iterations since the last checkpoint.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, least, lit, try_add, when

from tripmart.operators.columns import union_all
from tripmart.runtime import checkpoint

# Assumes a few numeric columns per row, which comes to tens of megabytes at this limit.
BROADCAST_LIMIT_ROWS = 1_000_000

# Score history columns: the score at the last checkpoint, then one per iteration until the next.
_TRAIL = [f"score_{step}" for step in range(6)]
_HUB_RETAINS = 0.5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank using each edge's ``weight``: one ``score`` per ``node``, summing to 1.

    Teleportation and the scores of dangling nodes are routed through a virtual hub node linked to
    all others. This preserves the real nodes' relative scores and makes each iteration one join
    and one sum, with no global aggregate in between. Iteration stops when the L1 change in scores
    falls below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1")
    edges = checkpoint(edges.select("source", "target", "weight"))
    nodes = checkpoint(
        edges.select(col("source").alias("node"), "weight")
        .unionByName(
            edges.select(col("target").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("leaving"))
    )
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    hub = lit(_find_unused_node_id(nodes))
    one_row = edges.sparkSession.range(1, numPartitions=1)
    edge_prob = damping * col("weight") / col("leaving")
    teleport_prob = when(isnull("leaving"), 1.0).otherwise(1 - damping)
    transitions = [
        edges.join(nodes, col("source") == col("node")).select(
            "source", "target", edge_prob
        ),
        nodes.select("node", "node", lit(0.0)),
        nodes.select("node", hub, teleport_prob),
        nodes.select(hub, "node", lit((1 - _HUB_RETAINS) / n_nodes)),
        one_row.select(hub, hub, lit(_HUB_RETAINS)),
    ]
    transitions = union_all(df.toDF("source", "target", "share") for df in transitions)
    initial_scores = nodes.select("node", lit(1 / n_nodes)).union(
        one_row.select(hub, lit((1 - damping) / (1 - _HUB_RETAINS)))
    )
    scores = _iterate_until_converged(
        checkpoint(transitions.hint("rebalance", "source")), initial_scores, tolerance
    )
    scores = scores.filter(col("node") != hub)
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )


def _find_unused_node_id(nodes: DataFrame) -> int:
    candidate_ids = nodes.select(try_add("node", lit(1)).alias("node"))
    return candidate_ids.join(nodes, "node", "left_anti").agg(F.min("node")).first()[0]


def _iterate_until_converged(
    transitions: DataFrame, scores: DataFrame, tolerance: float
) -> DataFrame:
    """Run power iteration over ``transitions`` to convergence. Every node must have a self-loop.

    The self-loop carries the node's score history forward. At each checkpoint, iteration restarts
    from the combination of those scores that minimizes the residual (reduced rank extrapolation),
    which halves the number of iterations.
    """
    is_self_loop = col("source") == col("target")
    history_aggs = [F.max(when(is_self_loop, col(name))).alias(name) for name in _TRAIL]
    score_aggs = [
        F.sum(col("share") * col(old)).alias(new) for old, new in pairwise(_TRAIL)
    ]
    deltas = [col(new) - col(old) for old, new in pairwise(_TRAIL)]
    delta_aggs = [
        F.sum(F.abs(deltas[-1])),
        *(F.sum(a * b) for a in deltas for b in deltas),
    ]

    best_residual = math.inf
    while True:
        history = scores.toDF("node", _TRAIL[0])
        for step, new_score in enumerate(score_aggs, 1):
            # The aggregation leaves the scores partitioned by the next join key.
            joined = transitions.join(
                history.hint("shuffle_hash"), col("source") == col("node")
            )
            history = joined.groupBy(col("target").alias("node")).agg(
                *history_aggs[:step], new_score
            )
        history = checkpoint(history)
        residual, *dot_products = history.agg(*delta_aggs).first()
        scores = history.select("node", col(_TRAIL[-1]).alias("score"))
        if residual < tolerance:
            return scores
        # Plain power iteration always converges, so only extrapolate while the residual improves.
        if residual < best_residual / 2:
            best_residual = residual
            terms = zip(_extrapolation_weights(dot_products), _TRAIL[1:], strict=True)
            scores = history.select(
                "node", sum(weight * col(name) for weight, name in terms)
            )


def _extrapolation_weights(dot_products: Sequence[float]) -> list[float]:
    """Return weights summing to 1 for the minimum-norm combination, given a flat Gram matrix."""
    size = math.isqrt(len(dot_products))
    gram = np.reshape(dot_products, (size, size))
    weights = np.linalg.solve(gram + 1e-12 * np.diag(gram.diagonal()), np.ones(size))
    return (weights / weights.sum()).tolist()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from each ``source`` to every other reachable ``target``.

    Costs must be non-negative. Each iteration extends only the paths that improved in the previous
    one, until none improve. The join fans out, so paths are first repartitioned by source across
    all cores, even when there are few of them.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    edges = checkpoint(edges.filter(col("source") != col("target")))
    hops = edges.select("source", "target", "cost").toDF("via", "beyond", "extra")
    hops = _broadcast_if_small(hops, edges.count())

    paths = edges.select("source", "target", "cost", lit(True).alias("improved"))
    while not paths.filter("improved").isEmpty():
        extended_paths = (
            paths.filter("improved")
            .repartition(cores, "source")
            .join(
                hops, (col("target") == col("via")) & (col("source") != col("beyond"))
            )
            .select(
                "source",
                col("beyond").alias("target"),
                (col("cost") + col("extra")).alias("cost"),
            )
        )
        paths = checkpoint(
            paths.select("source", "target", "cost", col("cost").alias("known"))
            .unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
    return paths.drop("improved")


def label_components_by_cycle(edges: DataFrame) -> DataFrame:
    """Label the connected components of a graph where every node has exactly one outgoing edge.

    Every walk reaches a cycle, and each component has exactly one. Returns each ``node`` with
    ``component``, the smallest node id on that cycle. Pointer jumping doubles the walk length on
    each iteration, so the iteration count is logarithmic even for one long chain.
    """
    walks = checkpoint(
        edges.select("source", "target", "source").toDF("node", "ahead", "lowest")
    )
    n_nodes = walks.count()

    def join_successors(walks: DataFrame) -> DataFrame:
        successors = _broadcast_if_small(
            walks.toDF("via", "further", "lowest_further"), n_nodes
        )
        return walks.join(successors, col("ahead") == col("via"))

    for _ in range(max(n_nodes - 1, 0).bit_length()):
        doubled = join_successors(walks).select(
            "node", "further", least("lowest", "lowest_further")
        )
        walks = checkpoint(doubled.toDF("node", "ahead", "lowest"))
    # A walk of at least n_nodes edges ends on the cycle, and the walk from there covers all of it.
    return join_successors(walks).select(
        "node", col("lowest_further").alias("component")
    )


def _broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise allow a shuffle join."""
    return broadcast(table) if row_count <= BROADCAST_LIMIT_ROWS else table
