"""Graph analytics with zones as nodes and routes as edges.

Trips are scanned once to build one edge per zone pair. The iterative algorithms read only edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, min_by, nullif, struct

from tripmart.functions.trips import trip_seconds
from tripmart.operators.cleaning import filter_duration
from tripmart.operators.graph import (
    label_components_by_cycle,
    page_rank,
    shortest_paths,
)
from tripmart.operators.order_statistics import MEDIAN, discrete_statistics
from tripmart.runtime import checkpoint
from tripmart.schema import DROPOFF_ZONE, PICKUP_ZONE, ROUTE


def zone_flow_rank(facts: DataFrame) -> DataFrame:
    """Compute each zone's PageRank: its share of visits in a random walk weighted by trip count."""
    return page_rank(_build_trip_edges(facts)).withColumnRenamed("node", "location_id")


def zone_travel_time_matrix(facts: DataFrame) -> DataFrame:
    """Compute shortest-path times between all connected zones, with direct times where available.

    The direct time is a route's median trip duration. Multi-hop paths fill in pairs with no
    observed trips and correct estimates based on only a few slow trips.
    """
    trips = _filter_inter_zone_trips(filter_duration(facts))
    medians = discrete_statistics(trips, ROUTE, trip_seconds(), {"cost": MEDIAN})
    edges = checkpoint(medians.drop("n").toDF("source", "target", "cost"))
    shortest_times = shortest_paths(edges).toDF("origin", "destination", "best_seconds")
    direct_times = edges.toDF("origin", "destination", "direct_seconds")
    return shortest_times.join(direct_times, ["origin", "destination"], "left")


def zone_catchments(facts: DataFrame) -> DataFrame:
    """Group zones into catchments by connecting each to its top destination other than itself."""
    # Add a zero-weight self-loop per target zone, selected only if it has no other outgoing edges.
    edge_and_self_loop = array(
        struct("source", "target", "weight"),
        struct(
            col("target").alias("source"), "target", lit(0).cast("long").alias("weight")
        ),
    )
    top_edges = checkpoint(
        _build_trip_edges(_filter_inter_zone_trips(facts))
        .select(inline(edge_and_self_loop))
        .groupBy("source")
        .agg(min_by("target", struct(-col("weight"), "target")).alias("target"))
    )
    node_components = checkpoint(
        label_components_by_cycle(top_edges).join(
            top_edges.toDF("node", "destination"), "node"
        )
    )
    catchments = node_components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), count("*").alias("catchment_size")
    )
    return node_components.join(catchments, "component").select(
        col("node").alias("location_id"),
        nullif("destination", "node").alias("main_destination"),
        "catchment_id",
        "catchment_size",
    )


def _filter_inter_zone_trips(facts: DataFrame) -> DataFrame:
    return facts.filter(col(PICKUP_ZONE) != col(DROPOFF_ZONE))


def _build_trip_edges(facts: DataFrame) -> DataFrame:
    return (
        facts.select(*ROUTE)
        .dropna()
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
