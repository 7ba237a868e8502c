"""Zone clustering by hourly demand profile, such as commuter, business or nightlife."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    get,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from tripmart.dashboard.tally import roll_up
from tripmart.runtime import checkpoint
from tripmart.schema import PICKUP_ZONE

_HOURS = range(24)
_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 1000


def hourly_profiles(facts: DataFrame) -> DataFrame:
    """Return each zone's ``trips`` count and ``profile``, its share of pickups in each hour."""
    total = F.sum("trips")

    def hourly_share(hour: int):
        return (
            F.sum(when(col("hour_of_day") == hour, col("trips")).otherwise(0)) / total
        )

    return (
        roll_up(
            facts.filter(isnotnull(PICKUP_ZONE)),
            [PICKUP_ZONE, "hour_of_day"],
            ["trips"],
        )
        .groupBy(PICKUP_ZONE)
        .agg(total.alias("trips"), array(*map(hourly_share, _HOURS)).alias("profile"))
    )


def cluster_zones(facts: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Run k-means on the zones' hourly profiles until the assignments converge.

    Clusters are numbered from 1 in order of their smallest zone id. ``distance`` is the Euclidean
    distance from a zone's profile to its cluster centroid. All zones are weighted equally.
    """
    profiles = checkpoint(hourly_profiles(facts).sortWithinPartitions(PICKUP_ZONE))
    assigned = _assign_clusters(
        profiles, min(k, profiles.select("profile").distinct().count()), seed
    )
    clusters = (
        assigned.groupBy("prediction")
        .agg(
            F.min(PICKUP_ZONE).alias("first_zone"),
            array(*(avg(get("profile", hour)) for hour in _HOURS)).alias("mean"),
        )
        .collect()
    )
    cluster_col = lit(None).cast("struct<number: int, mean: array<double>>")
    for cluster_id, cluster in enumerate(
        sorted(clusters, key=lambda row: row.first_zone), 1
    ):
        info = struct(lit(cluster_id).alias("number"), lit(cluster.mean).alias("mean"))
        cluster_col = when(col("prediction") == cluster.prediction, info).otherwise(
            cluster_col
        )
    squared_diffs = zip_with("profile", "own.mean", lambda a, b: F.pow(a - b, 2))
    return assigned.withColumn("own", cluster_col).select(
        PICKUP_ZONE,
        "trips",
        col("own.number").alias("cluster"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``prediction``, retrying with a new seed in the rare case of an empty cluster."""
    if k < 2:
        return profiles.withColumn("prediction", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    for attempt_seed in range(seed, seed + _MAX_INIT_ATTEMPTS):
        model = KMeans(k=k, seed=attempt_seed, tol=0, maxIter=_MAX_ITERATIONS).fit(
            features
        )
        if all(model.summary.clusterSizes):
            return model.transform(features)
    raise RuntimeError(f"No start gave {k} clusters that all have zones")
