"""Command-line interface with one subcommand per job."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripmart import __doc__ as summary
from tripmart.catalog import AUDITS, REPORTS, ready_made_queries, run_audit, run_report
from tripmart.dashboard.refresh import refresh_dashboard
from tripmart.dashboard.summary import (
    complete_summaries,
    load_dashboard,
    summarize_facts,
)
from tripmart.operators.facts import LOOKUP_KEYS
from tripmart.plans import load, relational, upkeep
from tripmart.plans.backfill import BackfillError, backfill_year
from tripmart.plans.clean import CleaningReport, clean_files
from tripmart.plans.publish import publish_delivery
from tripmart.plans.receipts import MonthResult
from tripmart.schema import FACT_TABLE, PICKUP, ZONE_TABLE
from tripmart.sources.csv_files import export_fact_csv
from tripmart.sources.database import Database
from tripmart.sources.modes import LOAD_MODES
from tripmart.sources.trip_files import FLEET_PICKUP_COLUMNS, list_trip_files
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import ingest, live_figures
from tripmart.streaming.feed import Feed

log = logging.getLogger(__name__)

# Read credentials from the environment, since command-line arguments show up in process lists.
_JDBC_VARIABLES = {"user": "TRIPMART_JDBC_USER", "password": "TRIPMART_JDBC_PASSWORD"}

_STREAMS = {
    "ingest": ingest.ingest_new_months,
    "ingest-distinct": ingest.ingest_without_repeats,
    "quality": ingest.monitor_quality,
    "monthly-kpis": live_figures.track_monthly_kpis,
    "top-zones": live_figures.track_top_zones,
    "hourly-demand": live_figures.track_hourly_demand,
}

_ARGUMENTS = {
    "source": {"help": "a raw trip file, or a folder of them"},
    "cleaned": {"help": "a cleaned trip file, or a folder of them"},
    "landing": {"help": "the folder in which the raw monthly files arrive"},
    "destination": {"help": "the folder to write to"},
    "zones_csv": {"help": "the zone lookup CSV"},
    "url": {"help": "the database's JDBC address"},
    "year": {"type": int, "help": "a pickup year"},
    "months": {"nargs": "+", "metavar": "YYYY-MM"},
    "job": {"choices": list(_STREAMS)},
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "audit": {
        "choices": list(AUDITS),
        "metavar": "audit",
        "help": "one of: %(choices)s",
    },
    "name": {"help": "a name from the list that 'queries' prints"},
    "data_dir": {"help": "a data folder, with one Parquet table per name"},
    "--database": {
        "default": "tripmart",
        "help": "the warehouse (default: %(default)s)",
    },
    "--location": {
        "help": "where the warehouse keeps its tables, if it has to be created"
    },
    "--staging": {
        "required": True,
        "help": "the folder for the cleaned copy of each month",
    },
    "--zones": {"help": "the zone lookup CSV"},
    "--year": {"type": int, "default": 2025, "help": "default: %(default)s"},
    "--attempts": {
        "type": int,
        "default": 3,
        "help": "tries per month (default: %(default)s)",
    },
    "--wait": {
        "type": float,
        "default": 5,
        "help": "seconds between tries (default: %(default)s)",
    },
    "--keep-other-months": {
        "action": "store_true",
        "help": "do not replace the whole fact table",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the months that an earlier run finished",
    },
    "--month": {
        "metavar": "YYYY-MM",
        "help": "the files' month, whatever their names say",
    },
    "--months": {"nargs": "+", "metavar": "YYYY-MM", "help": "default: all"},
    "--mode": {
        "choices": LOAD_MODES,
        "default": "replace",
        "help": "default: %(default)s",
    },
    "--no-dimensions": {
        "action": "store_true",
        "help": "leave the dimensions as they are",
    },
    "--no-layout": {
        "action": "store_true",
        "help": "do not arrange or index facts for lookups",
    },
    "--url": {"help": "use the database at this JDBC address instead of the warehouse"},
    "--load-id": {
        "help": "the id of an append that broke off, to add only what is missing"
    },
    "--fleet": {
        "choices": list(FLEET_PICKUP_COLUMNS),
        "default": "yellow",
        "help": "default: yellow",
    },
    "--connections": {"type": int, "default": 8, "help": "default: %(default)s"},
    "--by": {"choices": LOOKUP_KEYS, "default": PICKUP, "help": "default: %(default)s"},
    "--table": {
        "default": FACT_TABLE,
        "help": "the table to write (default: %(default)s)",
    },
    "--interval": {"help": "keep running at this pace, such as '10 minutes'"},
    "--output": {
        "help": "save the whole result as a new Parquet folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "rows to show (default: %(default)s)",
    },
}
_WAREHOUSE_OPTIONS = ("--database", "--location")
_STORAGE_OPTIONS = ("--url", "--connections", *_WAREHOUSE_OPTIONS)
_LOAD_OPTIONS = ("--mode", "--no-dimensions", "--no-layout")
_RETRY_OPTIONS = ("--attempts", "--wait")
_RECOVERY_OPTIONS = (*_RETRY_OPTIONS, "--keep-other-months", "--resume")
_OUTPUT_OPTIONS = ("--output", "--rows")


def backfill(args: Namespace) -> None:
    """Clean and load a year of monthly files, skipping months that are missing or corrupt."""
    warehouse = _open_warehouse(args)
    results = backfill_year(
        warehouse,
        args.landing,
        args.staging,
        args.year,
        zones_csv=args.zones,
        attempts=args.attempts,
        wait_seconds=args.wait,
        replace=not args.keep_other_months,
        resume=args.resume,
    )
    complete_summaries(warehouse)
    _print_month_results(results)


def backfill_database(args: Namespace) -> None:
    """Clean a year of monthly files and load it into a relational database over JDBC."""
    results = relational.backfill_database(
        _open_database(args),
        args.landing,
        args.staging,
        args.year,
        zones_csv=args.zones,
        attempts=args.attempts,
        wait_seconds=args.wait,
    )
    _print_month_results(results)


def clean(args: Namespace) -> None:
    """Clean raw files and save one copy per month."""
    _print_cleaning_summary(
        clean_files(
            _get_spark_session(), args.source, args.destination, args.month, args.fleet
        )
    )


def load_cleaned(args: Namespace) -> None:
    """Load cleaned files into the warehouse's fact table."""
    warehouse = _open_warehouse(args)
    paths = [file.path for file in list_trip_files(warehouse.spark, args.cleaned)]
    load.load_star(
        warehouse, paths, args.mode, not args.no_dimensions, not args.no_layout
    )
    complete_summaries(warehouse)


def load_zones(args: Namespace) -> None:
    """Replace the zone dimension with the zone lookup CSV."""
    load.load_zones(_open_warehouse(args), args.zones_csv)


def load_database(args: Namespace) -> None:
    """Bulk-load cleaned files and the dimensions into a relational database over JDBC."""
    database = _open_database(args)
    paths = [file.path for file in list_trip_files(database.spark, args.cleaned)]
    create_indexes = not args.no_layout
    relational.load_database(
        database, paths, args.mode, args.table, create_indexes, args.load_id
    )
    if not args.no_dimensions:
        relational.load_database_dimensions(database, args.zones)


def index_database(args: Namespace) -> None:
    """Create any missing lookup indexes on a relational database's fact table."""
    for name in relational.ensure_fact_indexes(_open_database(args), args.table):
        print(f"{name} created")


def import_database(args: Namespace) -> None:
    """Validate a relational database's star schema and import it, replacing the warehouse's."""
    warehouse = _open_warehouse(args)
    relational.import_database(_open_database(args), warehouse)
    complete_summaries(warehouse)


def merge(args: Namespace) -> None:
    """Merge raw files into the fact table, overwriting re-sent months and adding new ones."""
    warehouse = _open_warehouse(args)
    cleaning_report = load.merge_delivery(
        warehouse, args.source, args.staging, args.fleet
    )
    complete_summaries(warehouse)
    _print_cleaning_summary(cleaning_report)


def publish(args: Namespace) -> None:
    """Merge raw files, load all dimensions and refresh the dashboard, in one run."""
    metrics = publish_delivery(
        _open_warehouse(args), args.source, args.staging, args.zones_csv
    )
    _write_or_show(metrics.as_table(), args)


def dashboard(args: Namespace) -> None:
    """Compute all dashboard panels for the selected months."""
    if args.url is not None:
        database = _open_database(args)
        facts_df = database.read(FACT_TABLE, PICKUP, args.months)
        zones_df = database.read(ZONE_TABLE) if database.has(ZONE_TABLE) else None
        metrics = refresh_dashboard(facts_df, zones_df, args.months)
    elif (warehouse := _open_warehouse(args)).has(FACT_TABLE):
        metrics = load_dashboard(warehouse, args.months)
    else:
        raise ValueError(
            f"Nothing has been loaded into the warehouse {args.database!r}"
        )
    _write_or_show(metrics.as_table(), args)


def summarize(args: Namespace) -> None:
    """Rebuild the summary tables. Required after another tool modifies the fact table."""
    summarize_facts(_open_warehouse(args), args.months)


def report(args: Namespace) -> None:
    """Run a report or model on the warehouse."""
    _write_or_show(run_report(_open_warehouse(args), args.report, args.months), args)


def audit(args: Namespace) -> None:
    """Run a data quality audit on raw files before loading them."""
    _write_or_show(run_audit(_get_spark_session(), args.audit, args.source), args)


def export_csv(args: Namespace) -> None:
    """Export the fact table as headerless CSV for a bulk loader, replacing an earlier export."""
    export_fact_csv(_open_warehouse(args).facts(), args.destination)


def footprint(args: Namespace) -> None:
    """Show the trip count, file count and size in bytes for each month of the fact table."""
    _write_or_show(
        upkeep.storage_footprint(_open_warehouse(args)).orderBy("month"), args
    )


def recluster(args: Namespace) -> None:
    """Compact the fact table's files and cluster them primarily by one lookup key."""
    upkeep.recluster_facts(_open_warehouse(args), args.by, args.months)


def lookup_copy(args: Namespace) -> None:
    """Write an additional copy of the fact table, clustered by another lookup key."""
    print(upkeep.copy_facts_for_lookup(_open_warehouse(args), args.by))


def remove_repeats(args: Namespace) -> None:
    """Deduplicate identical fact rows in months that were appended twice."""
    upkeep.deduplicate_facts(_open_warehouse(args), args.months)


def delete_year(args: Namespace) -> None:
    """Delete all trips with the given pickup year."""
    if args.url is not None:
        relational.delete_database_year(_open_database(args), args.year)
    else:
        upkeep.delete_year(_open_warehouse(args), args.year)


def reset(args: Namespace) -> None:
    """Drop the fact table and the three dimensions."""
    if args.url is not None:
        relational.reset_database(_open_database(args))
    else:
        upkeep.reset_warehouse(_open_warehouse(args))


def stream(args: Namespace) -> None:
    """Run a streaming job over the unprocessed files in a landing folder."""
    feed = Feed(_get_spark_session(), args.landing, interval=args.interval)
    job = _STREAMS[args.job]
    if job is live_figures.track_top_zones:
        zones_df = (
            load.read_zone_dimension(feed.spark, args.zones) if args.zones else None
        )
        job = partial(job, zones=zones_df)
    job(feed, args.destination).awaitTermination()


def queries(_args: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in ready_made_queries().items():
        print(f"{name:32} {query_fn.__doc__}")


def query(args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    query_fn = ready_made_queries().get(args.name)
    if query_fn is None:
        raise ValueError(f"There is no query named {args.name!r}")
    _write_or_show(query_fn(_get_spark_session(), args.data_dir), args)


_COMMANDS: dict[str, tuple[Callable[[Namespace], None], Sequence[str]]] = {
    "backfill": (
        backfill,
        [
            "landing",
            "--staging",
            "--year",
            "--zones",
            *_RECOVERY_OPTIONS,
            *_WAREHOUSE_OPTIONS,
        ],
    ),
    "clean": (clean, ["source", "destination", "--month", "--fleet"]),
    "load": (load_cleaned, ["cleaned", *_LOAD_OPTIONS, *_WAREHOUSE_OPTIONS]),
    "load-zones": (load_zones, ["zones_csv", *_WAREHOUSE_OPTIONS]),
    "load-database": (
        load_database,
        [
            "cleaned",
            "url",
            "--zones",
            "--table",
            "--connections",
            "--load-id",
            *_LOAD_OPTIONS,
        ],
    ),
    "backfill-database": (
        backfill_database,
        [
            "landing",
            "url",
            "--staging",
            "--year",
            "--zones",
            "--connections",
            *_RETRY_OPTIONS,
        ],
    ),
    "index-database": (index_database, ["url", "--table", "--connections"]),
    "import-database": (import_database, ["url", "--connections", *_WAREHOUSE_OPTIONS]),
    "merge": (merge, ["source", "--staging", "--fleet", *_WAREHOUSE_OPTIONS]),
    "publish": (
        publish,
        ["source", "zones_csv", "--staging", *_WAREHOUSE_OPTIONS, *_OUTPUT_OPTIONS],
    ),
    "dashboard": (dashboard, ["--months", *_STORAGE_OPTIONS, *_OUTPUT_OPTIONS]),
    "summarize": (summarize, ["--months", *_WAREHOUSE_OPTIONS]),
    "report": (report, ["report", "--months", *_WAREHOUSE_OPTIONS, *_OUTPUT_OPTIONS]),
    "audit": (audit, ["audit", "source", *_OUTPUT_OPTIONS]),
    "export-csv": (export_csv, ["destination", *_WAREHOUSE_OPTIONS]),
    "footprint": (footprint, [*_WAREHOUSE_OPTIONS, *_OUTPUT_OPTIONS]),
    "recluster": (recluster, ["--by", "--months", *_WAREHOUSE_OPTIONS]),
    "lookup-copy": (lookup_copy, ["--by", *_WAREHOUSE_OPTIONS]),
    "remove-repeats": (remove_repeats, ["months", *_WAREHOUSE_OPTIONS]),
    "delete-year": (delete_year, ["year", *_STORAGE_OPTIONS]),
    "reset": (reset, _STORAGE_OPTIONS),
    "stream": (stream, ["job", "landing", "destination", "--zones", "--interval"]),
    "queries": (queries, []),
    "query": (query, ["name", "data_dir", *_OUTPUT_OPTIONS]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripmart", description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        args.run(args)
    except (AnalysisException, BackfillError, OSError, ValueError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _get_spark_session(metastore: bool = False) -> SparkSession:
    builder = SparkSession.builder.appName("tripmart")
    return SparkSession.getActiveSession() or (
        (builder.enableHiveSupport() if metastore else builder).getOrCreate()
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    """Open the warehouse with the Hive metastore so table metadata persists between commands."""
    return Warehouse.create(
        _get_spark_session(metastore=True), args.database, args.location
    )


def _open_database(args: Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _JDBC_VARIABLES.items()
        if name in os.environ
    }
    return Database(_get_spark_session(), args.url, credentials, args.connections)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _print_cleaning_summary(cleaning_report: CleaningReport) -> None:
    for result in cleaning_report.months:
        print(f"{result.month} cleaned: {result.rows_kept} of {result.rows_in} rows")
    for name, reason in cleaning_report.refused.items():
        print(f"{name} refused: {reason}")


def _print_month_results(results: Sequence[MonthResult]) -> None:
    for result in results:
        detail = result.reason or f"{result.rows_loaded} of {result.rows_in} rows"
        print(f"{result.month} {result.status}: {detail}")
