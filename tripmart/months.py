"""Helpers for months in job parameters and file names. Months are always ``YYYY-MM`` strings."""

import re
from collections.abc import Iterable

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
# Matching the extension first and using a lookbehind is twice as fast as trying every position.
FILE_MONTH_PATTERN = rf"\.parquet(?<=({MONTH_PATTERN})\.parquet)"


def validate_month(month: str) -> str:
    """Return ``month``, or raise ``ValueError`` if it is not a valid ``YYYY-MM`` string."""
    if not isinstance(month, str) or not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"A month must look like YYYY-MM, got {month!r}")
    return month


def validate_months(months: Iterable[str]) -> list[str]:
    """Return sorted, deduplicated months; raise ``ValueError`` for empty or malformed input."""
    if isinstance(months, str):
        raise ValueError(f"Expected a list of months, got the text {months!r}")
    unique_months = sorted({validate_month(month) for month in months})
    if not unique_months:
        raise ValueError("Select at least one month")
    return unique_months


def months_in_year(year: int) -> list[str]:
    """Return the twelve months of a year."""
    return [validate_month(f"{year}-{month:02d}") for month in range(1, 13)]


def parse_file_month(file_name: str) -> str | None:
    """Extract the month immediately preceding ``.parquet`` in a file name, if any."""
    match = re.search(FILE_MONTH_PATTERN, file_name)
    return match[1] if match else None


def monthly_file_name(month: str, fleet: str = "yellow") -> str:
    """Return the published file name for a fleet and month."""
    return f"{fleet}_tripdata_{month}.parquet"
