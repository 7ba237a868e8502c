"""Tests for loading and maintaining the star schema."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.builders import (
    GREEN_ARROW_SCHEMA,
    to_datetime,
    corrupt_data_pages,
    make_facts_df,
    make_trip,
    write_parquet_file,
    write_month_file,
    write_month_without_pages,
)
from tests.comparing import as_tuples, assert_matches_sql, assert_rows_equal
from tests.inspecting import (
    list_fact_files,
    get_fact_dir,
    count_scanned_rows,
    count_trips_by_month,
)
from tripmart import sql
from tripmart.operators import facts as fact_rows
from tripmart.plans import load, queries, upkeep
from tripmart.plans.publish import DASHBOARD_TABLE, publish_delivery
from tripmart.schema import FACT_TABLE, PAYMENT_TABLE, PICKUP, STAR_TABLES
from tripmart.sources.tables import read_facts
from tripmart.sources.trip_files import CorruptFileError
from tripmart.sources.warehouse import Warehouse

EXISTING_MONTH_COUNTS = {"2023-06": 1, "2024-12": 1, None: 1}


@pytest.fixture
def loaded(spark, warehouse):
    """A warehouse with one trip in 2023, one in 2024 and one with a null pickup time."""
    existing_trips = [
        make_trip("2023-06-01"),
        make_trip("2024-12-31 23:55"),
        make_trip(None),
    ]
    load.replace_fact(warehouse, make_facts_df(spark, existing_trips))
    return warehouse


def test_replace_rejects_empty_file_list(loaded):
    with pytest.raises(ValueError, match="no cleaned files"):
        load.load_star(loaded, [], "replace")
    assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS


def test_failed_write_preserves_existing_rows(loaded):
    failing_df = loaded.facts().withColumn("vendorid", raise_error("lost").cast("long"))
    with pytest.raises(Exception, match="lost"):
        load.replace_fact(loaded, failing_df)
    with pytest.raises(Exception, match="lost"):
        loaded.replace_months(FACT_TABLE, failing_df, ["2023-06"], emptied=["2024-12"])
    assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS


def test_merge_overwrites_only_delivered_month_partitions(loaded, tmp_path):
    raw_dir = tmp_path / "raw"
    staging_dir = str(tmp_path / "clean")
    load.append_fact(loaded, make_facts_df(loaded.spark, [make_trip("2025-02-01")]))
    unaffected_files = list_fact_files(loaded, "2023-06")
    write_month_file(raw_dir, "2024-12", trips=3)
    write_month_file(raw_dir, "2025-01", trips=2)
    write_month_file(raw_dir, "2025-02", trips=0)
    for _ in range(2):
        load.merge_delivery(loaded, str(raw_dir), staging_dir)
        assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS | {
            "2024-12": 3,
            "2025-01": 2,
        }
    assert unaffected_files and list_fact_files(loaded, "2023-06") == unaffected_files


def test_corrupt_delivery_leaves_facts_unchanged(loaded, tmp_path, session_setting):
    session_setting("spark.sql.files.ignoreCorruptFiles", "true")
    write_month_file(tmp_path / "raw", "2023-06", trips=2)
    corrupt_data_pages(write_month_file(tmp_path / "raw", "2024-12", trips=2))
    with pytest.raises(Py4JJavaError):
        load.merge_delivery(loaded, str(tmp_path / "raw"), str(tmp_path / "clean"))
    assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS


def test_merge_and_load_reject_file_with_missing_data_pages(loaded, tmp_path):
    corrupt_file = write_month_without_pages(tmp_path, "2024-12")
    with pytest.raises(CorruptFileError):
        load.merge_delivery(loaded, corrupt_file, str(tmp_path / "clean"))
    with pytest.raises(CorruptFileError):
        load.load_star(loaded, [corrupt_file])
    assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS


def test_file_from_other_fleet_does_not_overwrite_partition(loaded, tmp_path):
    file_name = "green_tripdata_2024-12.parquet"
    write_parquet_file(
        tmp_path / "raw" / file_name, [make_trip("2024-12-01")] * 4, GREEN_ARROW_SCHEMA
    )
    write_month_file(tmp_path / "raw", "2025-01", trips=2)
    report = load.merge_delivery(loaded, str(tmp_path / "raw"), str(tmp_path / "clean"))
    assert report.refused == {file_name: "it is from the green fleet"}
    assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS | {"2025-01": 2}


@pytest.mark.parametrize("statement", ["DROP TABLE", "RENAME TO", "REPAIR TABLE"])
def test_recovers_from_interrupted_table_swap(spark, loaded, monkeypatch, statement):
    original_sql = spark.sql

    def interrupt_on_statement(query):
        if statement in query:
            raise KeyboardInterrupt
        return original_sql(query)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "sql", interrupt_on_statement)
        load.replace_fact(loaded, make_facts_df(spark, [make_trip()]))
    reopened = Warehouse.create(spark, loaded.database)
    assert count_trips_by_month(reopened) == (
        EXISTING_MONTH_COUNTS if statement == "DROP TABLE" else {"2025-01": 1}
    )
    upkeep.reset_warehouse(reopened)
    assert not Warehouse.create(spark, loaded.database).has(FACT_TABLE)


def test_publish_populates_all_tables_and_dashboard_panels(warehouse, tmp_path):
    write_month_file(tmp_path / "raw", "2025-01", trips=2)
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Quay,In\n"
    )
    paths = (str(tmp_path / name) for name in ("raw", "clean", "zones.csv"))
    publish_delivery(warehouse, *paths)
    assert all(map(warehouse.has, STAR_TABLES))
    expected = [
        ("period", "2025-01-01/2025-01-02", 2.0),
        ("daily", "2025-01-01", 1.0),
        ("daily", "2025-01-02", 1.0),
        ("zones", "Quay (1)", 20.0),
        ("minutes", "all", 10.0),
        ("incidents", "all", 0.0),
        ("cost_per_mile", "08", 5.0),
    ]
    assert_rows_equal(warehouse.read(DASHBOARD_TABLE), expected)


def test_delete_year_uses_pickup_time_and_removes_files(loaded):
    load.load_code_dimensions(loaded)
    upkeep.delete_year(loaded, 2025)
    assert count_trips_by_month(loaded) == EXISTING_MONTH_COUNTS
    for _ in range(2):
        upkeep.delete_year(loaded, 2024)
        assert count_trips_by_month(loaded) == {"2023-06": 1, None: 1}
    assert not list_fact_files(loaded, "2024-12")
    assert loaded.read(PAYMENT_TABLE).count() == 6


def test_reset_drops_only_star_schema_tables_and_their_data(spark, loaded):
    loaded.replace("notes", spark.range(3))
    fact_dir = get_fact_dir(loaded)
    for _ in range(2):
        upkeep.reset_warehouse(loaded)
    assert not any(map(loaded.has, STAR_TABLES)) and not fact_dir.exists()
    assert loaded.read("notes").count() == 3


def test_deduplicates_only_selected_months(spark, warehouse):
    may_trip = make_trip("2024-05-01", tip_amount=None)
    june_trip = make_trip("2024-06-01")
    load.replace_fact(
        warehouse,
        make_facts_df(
            spark,
            [
                may_trip,
                may_trip,
                may_trip,
                make_trip("2024-05-02"),
                june_trip,
                june_trip,
            ],
        ),
    )
    upkeep.deduplicate_facts(warehouse, ["2024-05", "2019-01"])
    assert count_trips_by_month(warehouse) == {"2024-05": 2, "2024-06": 2}


def test_storage_footprint_matches_files_on_disk(spark, loaded):
    load.append_fact(loaded, make_facts_df(spark, [make_trip("2023-06-02")]))
    june_footprint_df = upkeep.storage_footprint(loaded).filter("month = '2023-06'")
    file_sizes = [file.stat().st_size for file in list_fact_files(loaded, "2023-06")]
    assert_rows_equal(june_footprint_df, [("2023-06", 2, 2, sum(file_sizes))])


def test_storage_footprint_counts_all_trips(spark, odd_dir):
    expected_sql = f"SELECT {sql.MONTH} AS month, count(*) AS trips FROM warehouse_trips GROUP BY ALL"
    footprint_df = queries.storage_footprint(spark, odd_dir)
    assert_matches_sql(footprint_df.select("month", "trips"), expected_sql, odd_dir)


@pytest.mark.parametrize("key", fact_rows.LOOKUP_KEYS)
def test_reclustering_enables_file_skipping(
    spark, warehouse, sample_dir, monkeypatch, key
):
    monkeypatch.setattr(fact_rows, "ROWS_PER_FILE", 150)
    may_df = fact_rows.select_months(read_facts(spark, sample_dir), ["2024-05"])
    load.replace_fact(warehouse, may_df.repartition(3))
    upkeep.recluster_facts(warehouse, by=key)
    assert_rows_equal(warehouse.facts().select(may_df.columns), as_tuples(may_df))

    key_columns = (
        pq.ParquetFile(file).read([key])[0] for file in list_fact_files(warehouse)
    )
    keys_per_file = sorted(
        filter(None, (sorted(column.drop_null().to_pylist()) for column in key_columns))
    )
    assert len(keys_per_file) >= 8
    assert all(lower[-1] <= upper[0] for lower, upper in pairwise(keys_per_file))


def test_reclustering_compacts_only_selected_month(spark, loaded):
    for day in range(2, 6):
        load.append_fact(loaded, make_facts_df(spark, [make_trip(f"2023-06-0{day}")]))
    expected = as_tuples(loaded.facts())
    unaffected_files = list_fact_files(loaded, "2024-12")
    upkeep.recluster_facts(loaded, months=["2023-06"])
    assert (
        len(list_fact_files(loaded, "2023-06")) <= 2
        and list_fact_files(loaded, "2024-12") == unaffected_files
    )
    assert_rows_equal(loaded.facts(), expected)


def test_clustering_high_volume_days_enables_data_skipping_on_all_lookup_keys(
    spark, warehouse, session_setting
):
    session_setting("parquet.page.row.count.limit", "100")
    four_days_df = spark.range(86_400).selectExpr(
        f"TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, 4 * id) AS {PICKUP}",
        "pmod(xxhash64(id, 1), 4) AS payment_type_id",
        "pmod(xxhash64(id, 2), 4) AS ratecode_id",
        "pmod(xxhash64(id, 3), 200) AS pulocationid",
    )
    warehouse.replace("busy_days", fact_rows.cluster_fact(four_days_df))
    clustered_df = warehouse.read("busy_days")
    for filtered_df in [
        fact_rows.select_period(
            clustered_df,
            to_datetime("2025-01-02 08:00"),
            to_datetime("2025-01-02 09:00"),
        ),
        *(
            clustered_df.filter(col(key) == 2)
            for key in fact_rows.LOOKUP_KEYS
            if key != PICKUP
        ),
    ]:
        assert (
            0
            < len(filtered_df.collect())
            <= count_scanned_rows(filtered_df)
            < 0.4 * 86_400
        )


def test_select_period_includes_start_and_excludes_end(spark, warehouse):
    times = [
        "2025-01-31 22:59:59",
        "2025-01-31 23:00",
        "2025-03-09 02:29:59",
        "2025-03-09 02:30",
    ]
    facts_df = make_facts_df(spark, [make_trip(time) for time in [*times, None]])
    load.replace_fact(warehouse, facts_df)
    for source_df in (facts_df, warehouse.facts()):
        filtered_df = fact_rows.select_period(
            source_df, to_datetime(times[1]), to_datetime(times[3])
        )
        assert_rows_equal(
            filtered_df.select(PICKUP),
            [(to_datetime(times[1]),), (to_datetime(times[2]),)],
        )


def test_duplicate_rows_are_distributed_across_write_tasks(spark, monkeypatch):
    monkeypatch.setattr(fact_rows, "ROWS_PER_FILE", 1000)
    constant_columns = dict.fromkeys(fact_rows.LOOKUP_KEYS, lit(1))
    constant_columns[PICKUP] = lit("2025-01-01").cast("timestamp_ntz")
    duplicates_df = (
        spark.range(8000, numPartitions=16).withColumns(constant_columns).drop("id")
    )
    partition_counts_df = (
        fact_rows.cluster_fact(duplicates_df).groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 2000


def test_reclustering_rejects_non_lookup_key(loaded):
    with pytest.raises(ValueError, match="tip_amount"):
        upkeep.recluster_facts(loaded, by="tip_amount")


def test_warehouse_location_supports_special_characters(spark, tmp_path):
    location = tmp_path / "the team's 100% data"
    warehouse = Warehouse.create(spark, "awkward_location", str(location))
    load.replace_fact(warehouse, make_facts_df(spark, [make_trip()]))
    load.replace_fact(
        warehouse, make_facts_df(spark, [make_trip("2024-01-01"), make_trip(None)])
    )
    load.merge_delivery(
        warehouse, write_month_file(tmp_path, "2025-01"), str(tmp_path / "clean")
    )
    assert count_trips_by_month(warehouse) == {"2024-01": 1, "2025-01": 1, None: 1}
    assert (location / FACT_TABLE / "pickup_month=2025-01").is_dir()


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="letters, digits"):
        Warehouse.create(spark, "a` CASCADE --")
