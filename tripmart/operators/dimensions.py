"""Payment type, rate code and zone dimensions, plus zone joins for trips and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmart.functions.zones import marker_to_null, fill_zone_defaults, zone_label
from tripmart.operators.columns import normalize_columns, require_columns
from tripmart.operators.literals import literal_table
from tripmart.operators.lookup import lookup
from tripmart.schema import PAYMENT_TYPES, PICKUP_ZONE, RATE_CODES


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """Build the payment type dimension."""
    schema = "payment_type_id bigint, payment_description string"
    return literal_table(spark, PAYMENT_TYPES.items(), schema)


def dim_ratecode(spark: SparkSession) -> DataFrame:
    """Build the rate code dimension."""
    schema = "ratecode_id bigint, ratecode_description string"
    return literal_table(spark, RATE_CODES.items(), schema)


def dim_taxi_zone(raw_zones: DataFrame) -> DataFrame:
    """Build the zone dimension from the raw zone lookup table.

    Columns are matched by name, ignoring case and surrounding whitespace, and extra columns are
    dropped. Missing-value markers become null; all other text is unchanged.
    """
    raw_zones = normalize_columns(raw_zones, strip=True)
    require_columns(raw_zones, ["locationid", "borough", "zone", "service_zone"])
    return raw_zones.select(
        col("locationid").cast("long").alias("location_id"),
        marker_to_null("borough").alias("borough"),
        marker_to_null("zone").alias("zone_name"),
        marker_to_null("service_zone").alias("service_zone"),
    )


def join_pickup_zone(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``zone_name``, ``borough`` and ``zone_label`` to each trip.

    Trips with a null or unmatched zone are kept and get placeholder values.
    """
    joined = lookup(
        facts, _select_zone_attributes(zones), col(PICKUP_ZONE) == col("_zone")
    )
    return _with_placeholders(joined.drop("_zone"), PICKUP_ZONE)


def add_zone_names(
    totals: DataFrame, zones: DataFrame | None, zone_id: str
) -> DataFrame:
    """Add ``zone_name``, ``borough`` and ``zone_label`` to rows already aggregated by zone.

    Both sides are small and have no key skew, so the join strategy is left to Spark. If ``zones``
    is ``None``, every zone gets placeholder values.
    """
    if zones is None:
        null_string = lit(None).cast("string")
        joined = totals.withColumns({"zone_name": null_string, "borough": null_string})
    else:
        joined = totals.join(
            _select_zone_attributes(zones), col(zone_id) == col("_zone"), "left"
        )
    return _with_placeholders(joined.drop("_zone"), zone_id)


def with_borough(
    totals: DataFrame,
    zones: DataFrame,
    zone_id: str = PICKUP_ZONE,
    name: str = "borough",
) -> DataFrame:
    """Add only the borough, as column ``name``, to rows already aggregated by zone."""
    return add_zone_names(totals, zones, zone_id).select(
        *totals.columns, col("borough").alias(name)
    )


def _select_zone_attributes(zones: DataFrame) -> DataFrame:
    return zones.select(col("location_id").alias("_zone"), "zone_name", "borough")


def _with_placeholders(joined: DataFrame, zone_id: str) -> DataFrame:
    name, borough = fill_zone_defaults("zone_name", "borough")
    return joined.withColumns(
        {"zone_name": name, "borough": borough, "zone_label": zone_label(name, zone_id)}
    )
