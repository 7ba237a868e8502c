"""Cleaning steps for raw trips. All are narrow transformations, so the chain runs in one stage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmart.functions import rules
from tripmart.functions.clock import month_from_path
from tripmart.functions.values import is_positive
from tripmart.months import validate_month
from tripmart.operators.columns import nans_to_null, normalize_columns
from tripmart.schema import DROPOFF, PICKUP, SOURCE_FILE, SOURCE_MONTH, SURCHARGES

_GREEN_TIMESTAMP_RENAMES = {
    "lpep_pickup_datetime": PICKUP,
    "lpep_dropoff_datetime": DROPOFF,
}


def standardize_column_names(raw: DataFrame) -> DataFrame:
    """Rename either fleet's columns to the lowercase yellow fleet names."""
    return normalize_columns(raw).withColumnsRenamed(_GREEN_TIMESTAMP_RENAMES)


def with_source_month(trips: DataFrame, month: str | None = None) -> DataFrame:
    """Add ``source_month``, the month of each row's source file.

    Precedence: an explicit ``month``, an existing ``source_month``, then the ``source_file`` name.
    """
    if month is not None:
        return trips.withColumn(SOURCE_MONTH, lit(validate_month(month)))
    if SOURCE_MONTH in trips.columns:
        return trips
    if SOURCE_FILE in trips.columns:
        return trips.withColumn(SOURCE_MONTH, month_from_path(SOURCE_FILE))
    raise ValueError(
        f"Give a month, or rows with a {SOURCE_MONTH} or {SOURCE_FILE} column"
    )


def conform(raw: DataFrame, month: str | None = None) -> DataFrame:
    """Standardize column names and add ``source_month`` for the quality rules. Keeps all rows."""
    return with_source_month(standardize_column_names(raw), month)


def fill_surcharges(trips: DataFrame) -> DataFrame:
    """Fill missing surcharges with 0. Surcharge columns absent from the schema are not added."""
    surcharge_cols = [name for name in SURCHARGES if name in trips.columns]
    return trips.fillna(0, subset=surcharge_cols)


def drop_missing_required(trips: DataFrame) -> DataFrame:
    """Keep rows that have a passenger count, which may be 0, and a pickup time."""
    return trips.filter(rules.has_required_fields())


def filter_positive_distance(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive ``trip_distance``."""
    return trips.filter(is_positive("trip_distance"))


def filter_positive_fare(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive ``fare_amount``."""
    return trips.filter(is_positive("fare_amount"))


def filter_positive_total(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive ``total_amount``."""
    return trips.filter(is_positive("total_amount"))


def filter_duration(
    trips: DataFrame,
    shortest_minutes: float = rules.MIN_TRIP_MINUTES,
    longest_minutes: float = rules.MAX_TRIP_MINUTES,
) -> DataFrame:
    """Keep trips with a plausible duration: by default one minute to ten hours, inclusive."""
    return trips.filter(rules.has_plausible_duration(shortest_minutes, longest_minutes))


def filter_source_month(trips: DataFrame, month: str | None = None) -> DataFrame:
    """Keep trips picked up within their source month; see ``with_source_month``."""
    return with_source_month(trips, month).filter(rules.is_in_source_month())


def clean_trips(raw: DataFrame, month: str | None = None) -> DataFrame:
    """Return the rows that pass every quality rule, with ``source_month`` added.

    Column names are lowercased, missing surcharges become 0 and other NaNs become null. Unknown
    columns, duplicate rows, negative tips and unrecognized codes all pass through unchanged.
    """
    return conform(raw, month).filter(rules.is_clean()).transform(tidy_values)


def tidy_values(trips: DataFrame) -> DataFrame:
    """Fill missing surcharges with 0 and replace all other NaNs with null."""
    return nans_to_null(fill_surcharges(trips))
