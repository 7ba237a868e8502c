"""Tests for reading, unpacking and cleaning trip files, and for CSV parsing."""

import time

import pytest

from tests.builders import (
    NAN,
    OLD_YELLOW_ARROW_SCHEMA,
    make_raw_trips_df,
    make_trip,
    write_parquet_file,
)
from tests.comparing import assert_rows_equal
from tripmart.plans.load import load_zones
from tripmart.sources import bundles
from tripmart.sources.bundles import unpack_to_landing
from tripmart.sources.trip_files import list_trip_files, scan_files, scan_year


def test_scan_year_unifies_schemas_across_years(spark, tmp_path):
    legacy_trips = [
        make_trip("2022-12-01", passenger_count=1.5, airport_fee=1.25, tip_amount=NAN)
    ]
    write_parquet_file(
        tmp_path / "yellow_tripdata_2022-11.parquet",
        legacy_trips,
        OLD_YELLOW_ARROW_SCHEMA,
    )
    write_parquet_file(
        tmp_path / "yellow_tripdata_2025-01.parquet", [make_trip(airport_fee=1.75)]
    )
    for ignored_name in (
        "yellow_tripdata_2024-01",
        "green_tripdata_2025-01",
        "copy_2025-01",
    ):
        write_parquet_file(tmp_path / f"{ignored_name}.parquet", [make_trip()])
    trips_df = scan_year(spark, str(tmp_path), 2022, 2025).select(
        "source_month",
        "passenger_count",
        "tip_amount",
        "airport_fee",
        "cbd_congestion_fee",
    )
    assert_rows_equal(
        trips_df, [("2022-11", 1.5, None, 1.25, None), ("2025-01", 1.0, 2.0, 1.75, 0.0)]
    )


def test_scan_year_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_year(spark, str(tmp_path / "absent"), 2025)


def test_unpack_to_landing_preserves_special_characters_in_file_names(spark):
    names = [
        "a b (1).parquet",
        "50%25=x+y.parquet",
        "[a]{b,c}*?.parquet",
        "Île #1.parquet",
    ]
    landing_dir = unpack_to_landing(
        make_raw_trips_df(spark, [make_trip(source_file=name) for name in names])
    )
    trips_df = scan_files(spark, list_trip_files(spark, landing_dir))
    assert_rows_equal(trips_df.select("source_file"), zip(names))


def test_unpack_writes_rows_incrementally(spark, tmp_path, monkeypatch):
    def yield_then_wait_for_output_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("part-*.parquet"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its rows back")
            time.sleep(0.1)

    monkeypatch.setattr(bundles, "scratch_folder", lambda *_: str(tmp_path))
    bundle_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "string(id % 2) AS source_file", "id"
    )
    original_conf = spark.conf.getAll

    files = bundles.unpack(
        bundle_df.mapInArrow(yield_then_wait_for_output_files, bundle_df.schema)
    )

    row_counts = {
        name: spark.read.parquet(path).count() for name, path in files.items()
    }
    assert row_counts == {"0": 100_000, "1": 100_000}
    assert spark.conf.getAll == original_conf


def test_unpack_preserves_all_rows_when_open_file_limit_is_exceeded(spark):
    bundle_df = spark.range(0, 100, 1, 1).selectExpr(
        "string(id % 40) AS source_file", "id"
    )
    output_dir = bundles.unpack(bundle_df)["0"].rpartition("/")[0]
    assert_rows_equal(spark.read.parquet(output_dir), [(n, n % 40) for n in range(100)])


def test_unpack_to_landing_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="cannot be the name"):
        unpack_to_landing(
            make_raw_trips_df(
                spark, [make_trip(source_file="up/../../2025-01.parquet")]
            )
        )


def test_load_zones_maps_csv_columns_by_header(warehouse, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        '\ufeff"ZONE","note.1"," Borough ",service_zone,LocationID\r\n'
        '"Harbor, ""East""",x,North,Yellow Zone,1\r\n'
        '"N/A",x," South ",NULL,2\r\n'
        'C:\\Docks\\,x,N/A,"",3\r\n',
        encoding="utf-8",
    )
    for _ in range(2):
        load_zones(warehouse, str(path))
    expected = [
        (1, "North", 'Harbor, "East"', "Yellow Zone"),
        (2, " South ", None, None),
        (3, None, "C:\\Docks\\", None),
    ]
    assert_rows_equal(warehouse.zones(), expected)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("LocationID,Zone,service_zone\n2,B,C\n", "borough"),
        ("LocationID,Borough,Zone,service_zone\n2,A,B,C\n2,D,E,F\n", "different ids"),
        ("LocationID,Borough,Zone,service_zone\n,A,B,C\n", "different ids"),
    ],
)
def test_invalid_zone_csv_leaves_dimension_unchanged(
    warehouse, tmp_path, content, complaint
):
    (tmp_path / "good.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,A,B,C\n"
    )
    (tmp_path / "bad.csv").write_text(content)
    load_zones(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(ValueError, match=complaint):
        load_zones(warehouse, str(tmp_path / "bad.csv"))
    assert_rows_equal(warehouse.zones(), [(1, "A", "B", "C")])
