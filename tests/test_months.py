import pytest

from tests.comparing import assert_rows_equal
from tripmart.functions.clock import month_from_path
from tripmart.months import (
    validate_month,
    validate_months,
    parse_file_month,
    months_in_year,
)
from tripmart.operators.literals import literal_table

MONTH_BY_FILE_NAME = {
    "yellow_tripdata_2025-01.parquet": "2025-01",
    "2025-12.parquet": "2025-12",
    "yellow_tripdata_2025-03.parquet.bak": "2025-03",
    "2024-01.parquet_2024-02.parquet": "2024-01",
    "old.parquet_2024-02.parquet": "2024-02",
    "yellow_tripdata_2025-07 (1).parquet": None,
    "yellow_tripdata_2025-13.parquet": None,
    "yellow_tripdata_2025-00.parquet": None,
    "yellow_tripdata_2025-01.PARQUET": None,
    "yellow_tripdata_2025-01xparquet": None,
    "25-01.parquet": None,
    "é025-01.parquet": None,
    "é2025-01.parquet": "2025-01",
    "v1.2_2025-01.parquet": "2025-01",
    "": None,
}


@pytest.mark.parametrize(("name", "month"), MONTH_BY_FILE_NAME.items())
def test_parse_file_month(name, month):
    assert parse_file_month(name) == month


def test_month_from_path_matches_parse_file_month(spark):
    names_df = literal_table(spark, zip(MONTH_BY_FILE_NAME), "name string")
    assert_rows_equal(
        names_df.select("name", month_from_path("name")), MONTH_BY_FILE_NAME.items()
    )


@pytest.mark.parametrize(
    "month",
    [
        "2025/01",
        "2025-1",
        "2025-13",
        "25-01",
        "2025-01-01",
        "2025-01\n",
        "２０２５-01",
        None,
    ],
)
def test_malformed_month_is_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        validate_month(month)


def test_validate_months_sorts_and_deduplicates():
    assert validate_months(["2024-05", "2023-02", "2024-05"]) == ["2023-02", "2024-05"]


@pytest.mark.parametrize("selection", [[], "2024-05", ["2024-05", "May"]])
def test_invalid_month_selection_is_rejected(selection):
    with pytest.raises(ValueError):
        validate_months(selection)


def test_months_in_year_returns_twelve_months():
    assert months_in_year(2025)[::11] == ["2025-01", "2025-12"]
    with pytest.raises(ValueError):
        months_in_year(25)
