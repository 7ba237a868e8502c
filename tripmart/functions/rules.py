"""Data quality rules for trips, shared by cleaning, audit and streaming jobs.

The rules expect lowercase column names and ``source_month``; see ``operators.cleaning.conform``.
A rule that evaluates to null counts as failed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, make_dt_interval, when

from tripmart.functions.clock import is_in_month
from tripmart.functions.reuse import built_once
from tripmart.functions.values import is_positive, is_present
from tripmart.schema import DROPOFF, PICKUP, SOURCE_MONTH

MIN_TRIP_MINUTES = 1
MAX_TRIP_MINUTES = 600

KEPT = "kept"


def has_required_fields() -> Column:
    """Check for a passenger count and pickup time; records missing either are logging errors."""
    return is_present("passenger_count") & isnotnull(PICKUP)


def has_plausible_duration(
    min_minutes: float = MIN_TRIP_MINUTES, max_minutes: float = MAX_TRIP_MINUTES
) -> Column:
    """Check that the full-precision trip duration is within the inclusive bounds."""
    min_duration = make_dt_interval(secs=lit(min_minutes * 60))
    max_duration = make_dt_interval(secs=lit(max_minutes * 60))
    return (col(DROPOFF) - col(PICKUP)).between(min_duration, max_duration)


def is_in_source_month() -> Column:
    """Check that the pickup falls in the trip's source month. The dropoff may be later."""
    return is_in_month(PICKUP, SOURCE_MONTH)


def quality_rules() -> dict[str, Column]:
    """Return all rules by name, in the priority order used to assign rejection reasons."""
    return {
        "missing_required": has_required_fields(),
        "distance": is_positive("trip_distance"),
        "fare": is_positive("fare_amount"),
        "total": is_positive("total_amount"),
        "duration": has_plausible_duration(),
        "month": is_in_source_month(),
    }


def fails_rule(rule: Column) -> Column:
    """Return true where the rule is false or null. The result is never null."""
    return ~coalesce(rule, lit(False))


@built_once
def is_clean(ignoring: str | None = None) -> Column:
    """Check that a row passes all rules, optionally skipping the one named by ``ignoring``."""
    return reduce(
        and_, (rule for name, rule in quality_rules().items() if name != ignoring)
    )


@built_once
def outcome() -> Column:
    """Return the name of the first rule a row fails, or ``kept`` if it passes them all."""
    failures = (when(fails_rule(rule), name) for name, rule in quality_rules().items())
    return coalesce(*failures, lit(KEPT))
