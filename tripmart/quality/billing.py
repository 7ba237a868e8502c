"""Billing reconciliation checks for raw trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, nullifzero

from tripmart.functions import rules
from tripmart.functions.clock import month_key
from tripmart.functions.money import cents, sum_cents_as_dollars, sum_dollars
from tripmart.functions.values import is_present
from tripmart.operators.cleaning import conform, standardize_column_names
from tripmart.schema import DROPOFF, PICKUP, ROUTE, SOURCE_FILE, SURCHARGES

# Charge columns that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    *SURCHARGES,
)


def total_reconciliation(raw: DataFrame) -> DataFrame:
    """Count and sum discrepancies between totals and itemized charges per file and vendor."""
    trips = standardize_column_names(raw)
    charge_columns = [name for name in CHARGES if name in trips.columns]
    discrepancy = col("total_amount")
    for charge_column in charge_columns:
        discrepancy -= col(charge_column)
    return (
        trips.filter(is_present("total_amount"))
        .fillna(0, subset=charge_columns)
        .select(SOURCE_FILE, "vendorid", F.round(cents(discrepancy)).alias("gap_cents"))
        .groupBy(SOURCE_FILE, "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(col("gap_cents") > 0).alias("overbilled"),
            count_if(col("gap_cents") < 0).alias("underbilled"),
            sum_cents_as_dollars("gap_cents").alias("net_gap"),
        )
    )


def reversed_trip_revenue(raw: DataFrame) -> DataFrame:
    """Count clean trips cancelled by a reversal and sum the overstated revenue per month.

    A reversal duplicates a trip with negated amounts. Cleaning drops it but keeps the original.
    Trips and reversals are counted per composite key rather than joined, so each reversal cancels
    at most one trip and duplicates cause no join fan-out.
    """
    total = col("total_amount")
    reversed_trips = least("trips", "reversals")
    return (
        conform(raw)
        .filter((total < 0) | rules.is_clean())
        .groupBy("vendorid", PICKUP, DROPOFF, *ROUTE, F.abs(total).alias("amount"))
        .agg(count_if(total > 0).alias("trips"), count_if(total < 0).alias("reversals"))
        .filter(col("trips") > 0)
        .groupBy(month_key(PICKUP).alias("month"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(reversed_trips).alias("reversed_trips"),
            sum_dollars(col("amount") * nullifzero(reversed_trips)).alias(
                "reversed_revenue"
            ),
        )
    )
