"""Tests that warehouse reports and directory audits match the built-in query of the same name."""

import pytest

from tests.builders import write_month_file, write_month_without_pages
from tests.comparing import as_tuples, assert_rows_equal
from tripmart.catalog import AUDITS, REPORTS, ready_made_queries, run_audit, run_report
from tripmart.plans.load import load_code_dimensions, replace_fact
from tripmart.runtime import run_in_parallel
from tripmart.schema import ZONE_TABLE
from tripmart.sources.bundles import unpack_to_landing
from tripmart.sources.tables import (
    YELLOW,
    YELLOW_OLD,
    read_bundle,
    read_facts,
    read_zones,
)
from tripmart.sources.trip_files import CorruptFileError
from tripmart.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    warehouse = Warehouse.scratch(spark)
    replace_fact(warehouse, read_facts(spark, odd_dir))
    load_code_dimensions(warehouse)
    warehouse.replace(ZONE_TABLE, read_zones(spark, odd_dir))
    return warehouse


def test_reports_match_builtin_queries(spark, odd_dir, loaded):
    def compare_report(name):
        expected_df = ready_made_queries()[name](spark, odd_dir)
        try:
            assert_rows_equal(
                run_report(loaded, name).select(expected_df.columns),
                as_tuples(expected_df),
            )
        except AssertionError as error:
            return f"{name}: {error}"
        return None

    report_names = [name for name in REPORTS if name in ready_made_queries()]
    assert (
        list(filter(None, run_in_parallel(spark, compare_report, report_names))) == []
    )


def test_report_filters_by_month(loaded):
    totals_df = run_report(loaded, "monthly_totals", ["2024-05", "2023-02"])
    assert_rows_equal(totals_df.select("month"), [("2023-02",), ("2024-05",)])


@pytest.mark.parametrize("name", AUDITS)
def test_audits_match_builtin_queries(spark, odd_dir, name):
    bundles = [YELLOW_OLD, YELLOW] if name == "row_count_audit" else [YELLOW]
    landing_dir = unpack_to_landing(
        *(read_bundle(spark, odd_dir, bundle) for bundle in bundles)
    )
    expected = as_tuples(ready_made_queries()[name](spark, odd_dir))
    assert_rows_equal(run_audit(spark, name, landing_dir), expected)


def test_audit_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no trip files"):
        run_audit(spark, "row_count_audit", str(tmp_path))


def test_audit_error_identifies_file_with_missing_data_pages(spark, tmp_path):
    write_month_file(tmp_path, "2025-01")
    write_month_without_pages(tmp_path, "2025-02")
    with pytest.raises(
        CorruptFileError, match="0 of 3000 rows .* yellow_tripdata_2025-02"
    ):
        run_audit(spark, "row_count_audit", str(tmp_path))
