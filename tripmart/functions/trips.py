"""Per-trip metrics. Arguments default to the fact table's column names."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from tripmart.functions.values import ColumnOrName, as_column
from tripmart.schema import CARD_PAYMENT, DISPUTED_PAYMENT, DROPOFF, PICKUP

# Longer distances are meter errors. Cleaning keeps them, but one outlier could dominate a model.
MAX_TRIP_MILES = 100


def trip_seconds(
    pickup: ColumnOrName = PICKUP, dropoff: ColumnOrName = DROPOFF
) -> Column:
    """Return the wall-clock trip duration in fractional seconds; may be negative."""
    return (as_column(dropoff) - as_column(pickup)).cast("decimal(18,6)").cast("double")


def trip_minutes(
    pickup: ColumnOrName = PICKUP, dropoff: ColumnOrName = DROPOFF
) -> Column:
    """Return the wall-clock trip duration in fractional minutes; may be negative."""
    return trip_seconds(pickup, dropoff) / 60


def cost_per_mile(
    total: ColumnOrName = "total_amount", distance: ColumnOrName = "trip_distance"
) -> Column:
    """Return dollars billed per mile, or null if the distance is zero."""
    return try_divide(total, distance)


def incident_causes(
    payment: ColumnOrName = "payment_type_id",
    fare: ColumnOrName = "fare_amount",
    tip: ColumnOrName = "tip_amount",
) -> dict[str, Column]:
    """Return the named conditions that flag a trip as an incident. Null inputs never match."""
    return {
        "disputes": as_column(payment) == DISPUTED_PAYMENT,
        "bad_fares": as_column(fare) <= 0,
        "untipped_cards": (as_column(payment) == CARD_PAYMENT) & (as_column(tip) == 0),
    }


def incident_flag(
    payment: ColumnOrName = "payment_type_id",
    fare: ColumnOrName = "fare_amount",
    tip: ColumnOrName = "tip_amount",
) -> Column:
    """Return 1 if a trip meets any incident condition, otherwise 0; never null."""
    return when(reduce(or_, incident_causes(payment, fare, tip).values()), 1).otherwise(
        0
    )
