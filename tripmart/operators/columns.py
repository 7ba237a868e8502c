"""Helpers for schema drift between files: column name case, missing columns and NaN."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def normalize_columns(df: DataFrame, strip: bool = False) -> DataFrame:
    """Lowercase all column names, and trim whitespace if ``strip`` is set."""
    names = [(name.strip() if strip else name).lower() for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Columns that differ only in case or padding: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Missing columns: {missing}")


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values are always null."""
    return df.replace(math.nan, None)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null and widening differing types."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree to avoid quadratic plan analysis time on long file lists.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def union_months(monthly_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union monthly DataFrames whose columns differ in case, type or number. Keeps duplicates."""
    return nans_to_null(union_all(normalize_columns(df) for df in monthly_dfs))
