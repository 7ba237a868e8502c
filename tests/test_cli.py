import pytest

from tests.builders import write_month_file
from tests.comparing import assert_rows_equal
from tripmart.catalog import ready_made_queries
from tripmart.cli import main
from tripmart.streaming.feed import Feed
from tripmart.streaming.live_figures import read_top_zones


@pytest.fixture
def command(warehouse, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to a temp path and ``--db`` to the test warehouse."""
    write_month_file(tmp_path / "raw", "2024-12", trips=1)
    write_month_file(tmp_path / "raw", "2025-01", trips=2)
    (tmp_path / "zones").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Quay,In\n"
    )

    def run_cli(command_line, exit_code=0):
        args = command_line.replace("--db", f"--database {warehouse.database}").split()
        assert main([arg.replace("@", f"{tmp_path}/") for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_backfill_then_dashboard(command):
    output = command("backfill @raw --staging @clean --zones @zones --wait 0 --db")
    assert (
        "2025-01 loaded: 2 of 3 rows" in output and "2025-02 skipped: no file" in output
    )
    assert "Quay (1)" in command("dashboard --months 2025-01 --db")
    command("dashboard --months January --db", exit_code=1)
    command("backfill @raw --staging @clean --year 2021 --db", exit_code=1)


def test_publish_writes_metrics_to_output_path(spark, command, tmp_path):
    command("publish @raw @zones --staging @clean --output @figures --db")
    metrics_df = spark.read.parquet(str(tmp_path / "figures"))
    assert_rows_equal(
        metrics_df.filter("panel = 'zones'"), [("zones", "Quay (1)", 30.0)]
    )


def test_stream_writes_top_zones(spark, command, tmp_path):
    command("stream top-zones @raw @live --zones @zones")
    ranking_df = read_top_zones(
        Feed(spark, str(tmp_path / "raw")), str(tmp_path / "live")
    )
    assert_rows_equal(ranking_df, [(1, "Quay", "North", 30.0, "Quay (1)")])


def test_lists_queries_with_descriptions_and_runs_them_by_name(command, odd_dir):
    lines = command("queries").splitlines()
    assert [line.split()[0] for line in lines] == list(ready_made_queries())
    assert all(line.endswith(".") for line in lines)
    assert "2024-05" in command(f"query available_months {odd_dir}")
    command(f"query no_such_query {odd_dir}", exit_code=1)
