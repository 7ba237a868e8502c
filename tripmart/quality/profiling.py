"""Data profiling for raw files: shapes, row previews and column statistics.

Datasets are passed as a mapping from name to a table of raw trips with a ``source_file`` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructField

from tripmart.functions.values import as_column, nan_to_null
from tripmart.operators.cleaning import standardize_column_names
from tripmart.operators.columns import union_all
from tripmart.operators.literals import literal_table
from tripmart.operators.ranking import top_n_per_group
from tripmart.runtime import run_in_parallel
from tripmart.schema import DROPOFF, PICKUP, PICKUP_ZONE, SOURCE_FILE
from tripmart.sources.trip_files import TripFile, scan_trips


def file_columns(raw: DataFrame) -> list[StructField]:
    """Return the schema fields, excluding the ``source_file`` metadata column."""
    return [field for field in raw.schema if field.name != SOURCE_FILE]


def dataset_shape(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each dataset."""
    return union_all(
        raw.select(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            lit(len(file_columns(raw))).alias("n_columns"),
        )
        for name, raw in datasets.items()
    )


def describe_files(
    spark: SparkSession, datasets: Mapping[str, Sequence[TripFile]]
) -> DataFrame:
    """Return the shape and pickup time range of each file, read with its own schema."""

    def read_pickups(entry: tuple[str, TripFile]) -> DataFrame:
        dataset, file = entry
        raw = scan_trips(spark, file.path)
        return standardize_column_names(raw).select(
            lit(dataset).alias("dataset"),
            lit(file.name).alias(SOURCE_FILE),
            lit(len(raw.columns)).alias("n_columns"),
            PICKUP,
        )

    entries = [(dataset, file) for dataset, files in datasets.items() for file in files]
    schema = (
        f"dataset string, {SOURCE_FILE} string, n_columns int, {PICKUP} timestamp_ntz"
    )
    return (
        union_all(
            run_in_parallel(spark, read_pickups, entries)
            or [literal_table(spark, [], schema)]
        )
        .groupBy("dataset", SOURCE_FILE)
        .agg(
            count("*").alias("n_rows"),
            F.max("n_columns").alias("n_columns"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def preview_files(datasets: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """Return the ``n`` earliest rows per file. All preview columns break ties for determinism."""
    preview_columns = {
        "pickup": col(PICKUP),
        "dropoff": col(DROPOFF),
        PICKUP_ZONE: col(PICKUP_ZONE),
        "trip_distance": nan_to_null("trip_distance"),
        "total_amount": nan_to_null("total_amount"),
    }
    columns = [expr.alias(name) for name, expr in preview_columns.items()]
    trips = union_all(
        standardize_column_names(raw).select(
            lit(name).alias("dataset"), SOURCE_FILE, *columns
        )
        for name, raw in datasets.items()
    )
    earliest_trips = top_n_per_group(
        trips, ["dataset", SOURCE_FILE], list(preview_columns), n
    )
    return earliest_trips.select("dataset", SOURCE_FILE, "position", *preview_columns)


def column_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, NaN count, exact distinct count and numeric range of each column.

    Distinct counts exclude null and NaN. Grouping by column and value means each task shuffles a
    value only once and high-cardinality columns spread across all reducers. Columns of the same
    type share an aggregation, so each column is read once and compared in its native type.
    """
    columns = [
        (name, field) for name, raw in datasets.items() for field in file_columns(raw)
    ]

    def unpivot(dataset: str, dtype: DataType) -> DataFrame | None:
        structs = [
            struct(lit(index).alias("number"), as_column(field.name).alias("value"))
            for index, (name, field) in enumerate(columns)
            if name == dataset and field.dataType == dtype
        ]
        return datasets[dataset].select(inline(array(*structs))) if structs else None

    profile = union_all(
        _profile_cells(
            union_all(filter(None, (unpivot(name, dtype) for name in datasets))), dtype
        )
        for dtype in dict.fromkeys(field.dataType for _, field in columns)
    )
    column_lookup = literal_table(
        profile.sparkSession,
        [(index, name, field.name) for index, (name, field) in enumerate(columns)],
        "number int, dataset string, column_name string",
    )
    count_cols = ["n_rows", "n_null", "n_nan", "n_distinct"]
    return (
        column_lookup.join(profile, "number", "left")
        .drop("number")
        .fillna(0, subset=count_cols)
    )


def _profile_cells(cells: DataFrame, dtype: DataType) -> DataFrame:
    as_double = (col("value") if isinstance(dtype, NumericType) else lit(None)).cast(
        "double"
    )
    is_null = isnull("value")
    is_nan = isnan(as_double)
    return (
        cells.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            F.sum(when(is_nan, col("count"))).alias("n_nan"),
            count_if(~is_null & ~is_nan).alias("n_distinct"),
            F.min(nan_to_null(as_double)).alias("min_value"),
            F.max(nan_to_null(as_double)).alias("max_value"),
        )
    )
