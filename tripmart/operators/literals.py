"""Small DataFrames built from in-memory rows, such as code lists and job reports."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame embedded in the query plan as a local relation.

    Unlike a Python list, an Arrow table gives the optimizer accurate size statistics and does not
    start any Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df``, used to set a union's columns."""
    return literal_table(df.sparkSession, [], df.schema)
