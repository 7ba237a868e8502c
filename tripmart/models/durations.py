"""Predict trip duration from distance, zones and pickup time.

The model is linear in log duration, so the hour and each zone have multiplicative effects. It
predicts a typical duration rather than the arithmetic mean, which stuck meters would inflate.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, floor, greatest, hour, lit, log, when

from tripmart.functions.clock import is_weekend
from tripmart.functions.rules import MAX_TRIP_MINUTES, MIN_TRIP_MINUTES
from tripmart.functions.trips import MAX_TRIP_MILES, trip_minutes
from tripmart.functions.values import clamp
from tripmart.models.linear import category, cell_weight, fit_to_cells
from tripmart.operators.cleaning import filter_duration, filter_positive_distance
from tripmart.schema import DROPOFF_ZONE, PICKUP, PICKUP_ZONE

_MIN_DISTANCE_MILES = 0.05


def filter_eligible_trips(facts: DataFrame) -> DataFrame:
    """Return the trips that are valid for training or evaluating a duration model."""
    return filter_positive_distance(filter_duration(facts))


def fit_duration_model(facts: DataFrame) -> PipelineModel | None:
    """Fit a duration model on the eligible trips in ``facts``; return ``None`` if none exist."""
    cells = (
        filter_eligible_trips(facts)
        .groupBy(*(expr.alias(name) for name, expr in _categorical_features().items()))
        .agg(
            avg(_log_miles()).alias("_log_miles"),
            avg(log(trip_minutes())).alias("label"),
            cell_weight(),
        )
    )
    return fit_to_cells(LinearRegression(), cells, shrinkage=5)


def predict_minutes(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the valid range, or null if ``model`` is ``None``."""
    if model is None:
        return trips.withColumn("predicted_minutes", lit(None).cast("double"))
    scored = model.transform(
        trips.withColumns({"_log_miles": _log_miles(), **_categorical_features()})
    )
    minutes = clamp(exp("prediction"), MIN_TRIP_MINUTES, MAX_TRIP_MINUTES)
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _log_miles() -> Column:
    """Return the log distance, or 0 for an implausible distance, which carries no signal."""
    miles = greatest("trip_distance", lit(_MIN_DISTANCE_MILES))
    return when(_is_plausible_distance(), log(miles)).otherwise(0.0)


def _is_plausible_distance() -> Column:
    return col("trip_distance") <= MAX_TRIP_MILES


def _categorical_features() -> dict[str, Column]:
    return {
        "_distance_band": category(
            when(_is_plausible_distance(), floor(_log_miles() * 2))
        ),
        "_hour_slot": category(
            hour(PICKUP) + when(is_weekend(PICKUP), 24).otherwise(0)
        ),
        "_from": category(PICKUP_ZONE),
        "_to": category(DROPOFF_ZONE),
    }
