"""Helpers for numeric columns. Trip files encode missing values as either null or NaN."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, lit, nanvl, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it to allow dots and spaces. Columns pass through."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(value), lit(None))


def is_present(value: ColumnOrName) -> Column:
    """Check that a value is neither null nor NaN."""
    return isnotnull(value) & ~isnan(value)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is above zero, excluding NaN, which Spark orders above all numbers."""
    return (as_column(value) > 0) & ~isnan(value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls, which ``least`` and ``greatest`` would skip."""
    column = as_column(value)
    return when(column < low, low).when(column > high, high).otherwise(column)
