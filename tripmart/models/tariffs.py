"""Least-squares estimation of each rate code's tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, isnotnull, sqrt, when, year

from tripmart.functions.trips import MAX_TRIP_MILES, trip_minutes
from tripmart.operators.cleaning import (
    filter_duration,
    filter_positive_distance,
    filter_positive_fare,
)
from tripmart.schema import PICKUP

MIN_TRIPS = 10

# Distance and duration are treated as collinear when 1 - r^2 is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(facts: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` per year and rate code.

    The least-squares solution needs only means and covariances, so one aggregation fits all
    groups. Estimates are null for groups with too few trips or no unique solution.
    """
    moments = (
        facts.transform(filter_duration)
        .transform(filter_positive_distance)
        .transform(filter_positive_fare)
        .filter(isnotnull("ratecode_id") & (F.col("trip_distance") <= MAX_TRIP_MILES))
        .withColumns(
            {
                "x": F.col("trip_distance"),
                "z": trip_minutes(),
                "y": F.col("fare_amount"),
            }
        )
        .groupBy(year(PICKUP).alias("year"), "ratecode_id")
        .agg(
            count("*").alias("trips"),
            ((F.min("x") < F.max("x")) & (F.min("z") < F.max("z"))).alias("varied"),
            *(avg(name).alias(name) for name in "xzy"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("xx", "zz", "yy", "xz", "xy", "zy")
            ),
        )
    )
    xx, zz, yy, xz, xy, zy = map(F.col, ("xx", "zz", "yy", "xz", "xy", "zy"))
    determinant = xx * zz - xz * xz
    is_solvable = F.col("varied") & (determinant > _COLLINEARITY_TOLERANCE * xx * zz)
    divisor = when(is_solvable & (F.col("trips") >= MIN_TRIPS), determinant)
    slopes = {
        "per_mile": (xy * zz - zy * xz) / divisor,
        "per_minute": (zy * xx - xy * xz) / divisor,
    }

    per_mile = F.col("per_mile")
    per_minute = F.col("per_minute")
    fit = {
        "base_fare": F.col("y") - per_mile * F.col("x") - per_minute * F.col("z"),
        "per_mile": per_mile,
        "per_minute": per_minute,
        # Floating-point error can make the residual variance of a perfect fit slightly negative.
        "rmse": sqrt(F.abs(yy - per_mile * xy - per_minute * zy)),
    }
    return moments.withColumns(slopes).select(
        "year",
        "ratecode_id",
        "trips",
        *(F.round(col, 4).alias(name) for name, col in fit.items()),
    )
