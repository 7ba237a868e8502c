"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tripmart.llm.frames import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``component_id``, the minimum ID in its connected component.

    ``pairs`` is an edge list with two ID columns. The minimum ID of a component has no output row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in few
    iterations even on long chains and never increase the edge count. Each step is an aggregation
    and a join, so high-degree nodes are pre-aggregated before the shuffle and split after it.
    """
    high = greatest(*pairs.columns)
    low = least(*pairs.columns)
    edges = materialize(
        pairs.filter(high != low).select(high.alias("high"), low.alias("low"))
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Emit the node as an aggregate to force a new shuffle, so Spark can split skewed join keys.
    min_neighbours = edges.groupBy("high").agg(F.max("high"), F.min("low"))
    return min_neighbours.toDF("key", join_key, "least").drop("key")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
