"""Outlier detection for stored trips with inconsistent zones, distance, duration and fare.

Three checks each compare one metric against a peer group: distance by route, duration by distance
band and time of day, and fare by distance band and tariff. Baselines use the median and quartiles
of log values, which are robust to outliers in the training data. Small groups are shrunk toward
their parent groups, such as the pickup zone and the whole city, so rare routes are checked too.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log2,
    rint,
    sqrt,
    try_divide,
    when,
    year,
)

from tripmart.functions.reuse import built_once
from tripmart.functions.trips import trip_minutes
from tripmart.functions.values import clamp
from tripmart.operators.lookup import lookup
from tripmart.operators.order_statistics import (
    MEDIAN,
    cumulative_counts,
    discrete_statistics,
    percentile,
)
from tripmart.runtime import checkpoint, run_in_parallel
from tripmart.schema import DROPOFF_ZONE, PICKUP, PICKUP_ZONE

REVIEW_SCORE_THRESHOLD = 6
MAX_INLIER_Z_SCORE = 4

# Histogram bin width for log values, about 2% on the original scale.
_BIN_WIDTH = 0.02
_IQR_PER_SIGMA = 1.349
# Peer count at which a group's observed spread and its prior have equal weight.
_PRIOR_PEERS = 8
# Fallback spread when no group has at least two trips.
_PRIOR_SPREAD = 0.4
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class OutlierCheck:
    """A trip metric, normalized by ``unit``, and the keys that define its peer group.

    ``wider`` lists the subsets of ``peers`` that small groups are shrunk toward, coarsest first.
    """

    name: str
    value: Column
    unit: Column
    peers: dict[str, Column]
    wider: list[list[str]]

    @property
    def centre(self) -> str:
        return f"{self.name}_centre"

    @property
    def offset(self) -> str:
        return f"{self.name}_offset"

    def log_rate(self) -> Column:
        return log(_clamp_positive(self.value) / self.unit)


@built_once
def checks() -> tuple[OutlierCheck, ...]:
    """Return the three outlier checks, each named after the metric it tests."""
    miles = _clamp_positive(col("trip_distance"))
    # The outer bands are open-ended, so extreme distances are not compared only with each other.
    band = floor(log2(clamp(miles, 0.25, 12)) * 2)
    route = {"_from": col(PICKUP_ZONE), "_to": col(DROPOFF_ZONE)}
    traffic = {"_length": band, "_part_of_day": floor(hour(PICKUP) / 3)}
    tariff = {"_length": band, "_year": year(PICKUP), "_rate": col("ratecode_id")}
    return (
        OutlierCheck(
            "distance", col("trip_distance"), lit(1.0), route, [["_to"], ["_from"]]
        ),
        OutlierCheck("minutes", trip_minutes(), miles, traffic, [["_length"]]),
        OutlierCheck(
            "fare",
            col("fare_amount"),
            miles,
            tariff,
            [["_length"], ["_length", "_rate"]],
        ),
    )


def compute_baselines(facts: DataFrame, check: OutlierCheck) -> DataFrame:
    """Estimate the centre and spread of a check's metric for each peer group.

    A trip is not its own peer, so a group of ``n`` has ``n - 1`` peers. With no peers, the baseline
    comes from the parent groups; with many, it approaches the group's own statistics.
    """
    city_stats, *parent_stats, peer_stats = _group_statistics(facts, check)
    n_peers, centre, spread = map(col, ("_peers", "_centre", "_spread"))
    weight = n_peers / (n_peers + _PRIOR_PEERS)
    city_spread = _interpolate(lit(_PRIOR_SPREAD), col("_seen"), weight)
    priors = peer_stats.select(*check.peers).withColumns(
        {
            "_centre": city_stats.select("_median").scalar(),
            "_spread": city_stats.select(city_spread).scalar(),
        }
    )
    for join_keys, level_stats in zip(check.wider, parent_stats, strict=True):
        priors = priors.join(level_stats, join_keys).select(
            *check.peers,
            _interpolate(centre, col("_median"), weight).alias("_centre"),
            _interpolate(spread, col("_seen"), weight).alias("_spread"),
        )

    # One outlier can inflate a small group's spread, so shrink it toward the pooled estimate.
    pooled = peer_stats.agg(
        try_divide(F.sum(n_peers * log("_seen")), F.sum(n_peers))
    ).scalar()
    prior_log_spread = coalesce(pooled, log(lit(_PRIOR_SPREAD)))
    within_var = exp(2 * _interpolate(prior_log_spread, log("_seen"), weight))
    between_var = greatest(spread * spread - col("_within"), lit(_MIN_SPREAD**2))
    reliability = n_peers / (n_peers + col("_within") / between_var)
    return priors.join(
        peer_stats.withColumn("_within", within_var), list(check.peers)
    ).select(
        *(col(name).alias(f"_peer{name}") for name in check.peers),
        _interpolate(centre, col("_median"), reliability).alias("_centre"),
        sqrt(col("_within") + (1 - reliability) * between_var).alias("_spread"),
    )


def _group_statistics(facts: DataFrame, check: OutlierCheck) -> list[DataFrame]:
    """Compute peer count, median and spread at the city, parent and peer levels in one pass."""
    levels = [[], *check.wider, list(check.peers)]
    level = col("_level")

    def mask_key(name: str) -> Column:
        return when(
            level.isin([i for i, keys in enumerate(levels) if name in keys]), col(name)
        )

    trips = (
        facts.withColumns(check.peers)
        .dropna(subset=list(check.peers))
        .filter(check.value > 0)
    )
    exploded = (
        trips.withColumn("_rounded", rint(check.log_rate() / _BIN_WIDTH) * _BIN_WIDTH)
        .withColumn("_level", explode(lit(list(range(len(levels))))))
        .withColumns({name: mask_key(name) for name in check.peers})
    )
    quartiles = {"_low": percentile(0.25), "_median": MEDIAN, "_high": percentile(0.75)}
    stats = discrete_statistics(
        exploded, ["_level", *check.peers], col("_rounded"), quartiles
    )
    # Correct for the downward bias of the interquartile range in small samples.
    n = col("n")
    spread = try_divide((col("_high") - col("_low")) * n, (n - 1) * _IQR_PER_SIGMA)
    stats = checkpoint(
        stats.withColumns(
            {"_peers": n - 1, "_seen": greatest(spread, lit(_MIN_SPREAD))}
        )
    )
    return [
        stats.filter(level == level_id).select(*keys, "_peers", "_median", "_seen")
        for level_id, keys in enumerate(levels)
    ]


def _interpolate(start: Column, end: Column, weight: Column) -> Column:
    return start + weight * (end - start)


def score_trips(facts: DataFrame) -> DataFrame:
    """Add an outlier ``score`` to each trip, plus centre and offset columns for each check.

    An offset is an absolute z-score, and the score is the Euclidean norm of the three offsets. A
    check with a null input contributes zero.
    """
    baselines = run_in_parallel(
        facts.sparkSession,
        lambda check: checkpoint(compute_baselines(facts, check)),
        checks(),
    )
    scored = facts
    for check, baseline in zip(checks(), baselines, strict=True):
        is_peer = reduce(
            and_, (key == col(f"_peer{name}") for name, key in check.peers.items())
        )
        check_cols = {
            check.centre: col("_centre"),
            check.offset: F.abs(check.log_rate() - col("_centre")) / col("_spread"),
        }
        scored = (
            lookup(scored, baseline, is_peer)
            .withColumns(check_cols)
            .drop(*baseline.columns)
        )
    squared_offsets = (F.pow(coalesce(check.offset, lit(0.0)), 2) for check in checks())
    return scored.withColumn("score", sqrt(sum(squared_offsets)))


def rank_suspicious_trips(
    facts: DataFrame, min_score: float = REVIEW_SCORE_THRESHOLD
) -> DataFrame:
    """Return trips scoring at least ``min_score``, highest first, with a reason and typical values.

    Identical rows are deduplicated, with their count in ``copies``. ``rank_in_reason`` ranks the
    rows within each reason, with ties sharing a rank, so that one common reason does not hide the
    top outliers for the others.
    """
    scored = score_trips(facts).filter(col("score") >= min_score)
    flagged = checkpoint(
        scored.groupBy(*scored.columns).agg(count("*").alias("copies"))
    ).select(
        "score",
        _outlier_reason().alias("reason"),
        "copies",
        *facts.columns,
        *(
            F.round(exp(c.centre) * c.unit, 2).alias(f"typical_{c.name}")
            for c in checks()
        ),
    )
    histogram = flagged.groupBy("score", "reason").count()
    higher_score_count = col("count_total") - col("count_through")
    ranks = cumulative_counts(histogram, ["reason"], "score", ["count"]).select(
        "score", "reason", (higher_score_count + 1).alias("rank_in_reason")
    )
    return ranks.join(flagged, ["score", "reason"]).orderBy(desc("score"))


def _outlier_reason() -> Column:
    """Return the metric most likely to be wrong, or ``not_positive`` if any is zero or negative.

    Distance is an input to every check, so it is reported when more than one check fails.
    """
    offsets = {check.name: col(check.offset) for check in checks()}
    n_failed = sum(
        when(offset > MAX_INLIER_Z_SCORE, 1).otherwise(0) for offset in offsets.values()
    )
    max_offset = greatest(*offsets.values())
    return coalesce(
        when(least(*(check.value for check in checks())) <= 0, "not_positive"),
        when(n_failed > 1, "distance"),
        *(when(offset == max_offset, name) for name, offset in offsets.items()),
    )


def _clamp_positive(value: Column) -> Column:
    """Clamp to a small positive minimum, low enough that clamped values remain outliers."""
    return when(value < 0.01, 0.01).otherwise(value)
