"""Table and column names, types and code lookups for the star schema and its source files."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)
PICKUP_DATE = "pickup_date"
PICKUP_MONTH = "pickup_month"
SOURCE_FILE = "source_file"
SOURCE_MONTH = "source_month"

FACT_TABLE = "fact_trips"
PAYMENT_TABLE = "dim_payment_type"
RATECODE_TABLE = "dim_ratecode"
ZONE_TABLE = "dim_taxi_zone"
STAR_TABLES = (FACT_TABLE, PAYMENT_TABLE, RATECODE_TABLE, ZONE_TABLE)

FACT_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecode_id", LongType()),
        StructField(PICKUP_ZONE, LongType()),
        StructField(DROPOFF_ZONE, LongType()),
        StructField("payment_type_id", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)

# Current schema of the yellow-fleet files. Batch jobs infer the schema from each file; streaming
# reads require an explicit one.
YELLOW_FILE_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
    ]
)

# Fees that apply only to some trips, so a missing value means "not charged".
SURCHARGES = ("congestion_surcharge", "airport_fee", "cbd_congestion_fee")

# Descriptions of the meter's payment type codes.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT = 1
DISPUTED_PAYMENT = 4

# Descriptions of the meter's rate codes.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
