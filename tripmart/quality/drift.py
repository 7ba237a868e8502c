"""Schema drift, distribution drift and row-level diffs between deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
)

from tripmart.functions.money import sum_dollars
from tripmart.functions.trips import trip_seconds
from tripmart.functions.values import as_column
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.columns import union_months
from tripmart.operators.literals import literal_table
from tripmart.operators.lookup import semi_join
from tripmart.operators.order_statistics import cumulative_counts
from tripmart.quality.profiling import file_columns
from tripmart.schema import SOURCE_FILE

DRIFT_MEASURES = ("trip_distance", "fare_amount", "total_amount", "trip_seconds")


def schema_drift(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare the column names and types of two schemas. Only file footers are read.

    Matching is case-sensitive, so a case change appears as one removed and one added column.
    """

    def get_column_types(raw: DataFrame, side: str) -> DataFrame:
        rows = [
            (field.name, field.dataType.simpleString()) for field in file_columns(raw)
        ]
        return literal_table(
            raw.sparkSession, rows, f"column_name string, {side}_type string"
        )

    presence = (
        when(isnull("right_type"), "left_only")
        .when(isnull("left_type"), "right_only")
        .otherwise("both")
    )
    return (
        get_column_types(left, "left")
        .join(get_column_types(right, "right"), "column_name", "full")
        .select("column_name", presence.alias("presence"), "left_type", "right_type")
    )


def value_drift(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Compare the clean trips of two deliveries by mean and exact Kolmogorov-Smirnov distance.

    The distance is the maximum absolute difference between a measure's two empirical CDFs: 0 for
    identical distributions, 1 for non-overlapping ones. Unlike the mean, it is robust to outliers.
    """

    def unpivot_measures(raw: DataFrame, is_old: bool) -> DataFrame:
        return (
            clean_trips(raw)
            .withColumns({"trip_seconds": trip_seconds(), "is_old": lit(is_old)})
            .unpivot("is_old", list(DRIFT_MEASURES), "measure", "value")
        )

    histogram = (
        unpivot_measures(old_raw, True)
        .unionByName(unpivot_measures(new_raw, False))
        .groupBy("measure", "value")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    cdf_diff = try_divide("old_through", "old_total") - try_divide(
        "new_through", "new_total"
    )
    means = [
        try_divide(F.sum(col("value") * nullifzero(side)), F.sum(side)).alias(
            f"{side}_mean"
        )
        for side in ("old", "new")
    ]
    drift = (
        cumulative_counts(histogram, ["measure"], "value", ["old", "new"])
        .groupBy("measure")
        .agg(*means, F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )
    measures = literal_table(drift.sparkSession, zip(DRIFT_MEASURES), "measure string")
    return measures.join(drift, "measure", "left")


def delivery_diff(original: DataFrame, resent: DataFrame) -> DataFrame:
    """Return unchanged, removed and added row counts and the revenue change per re-sent file.

    Trips have no primary key, so an updated row counts as one removal and one addition. A single
    aggregation counts each distinct row in both versions. Files that were not re-sent are skipped.
    """
    versions = union_months(
        [
            semi_join(original, resent, SOURCE_FILE).withColumn(
                "_is_later", lit(False)
            ),
            resent.withColumn("_is_later", lit(True)),
        ]
    )
    old_count = col("_before")
    new_count = col("_after")
    unchanged_count = least(old_count, new_count)
    return (
        versions.groupBy(
            *(as_column(name) for name in versions.columns if name != "_is_later")
        )
        .agg(
            count_if(~col("_is_later")).alias("_before"),
            count_if("_is_later").alias("_after"),
        )
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum(unchanged_count).alias("rows_unchanged"),
            F.sum(old_count - unchanged_count).alias("rows_removed"),
            F.sum(new_count - unchanged_count).alias("rows_added"),
            sum_dollars(col("total_amount") * (new_count - old_count)).alias(
                "revenue_change"
            ),
        )
    )
