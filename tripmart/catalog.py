"""Registry of warehouse reports, raw file audits and predefined queries, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tripmart.dashboard import panels
from tripmart.dashboard.summary import list_stored_months
from tripmart.models import forecast, outliers, tariffs, zone_types
from tripmart.operators.facts import select_months
from tripmart.quality import billing, integrity, rejections
from tripmart.reports import demand, estimates, network, revenue, traffic
from tripmart.schema import PAYMENT_TABLE, RATECODE_TABLE, ZONE_TABLE
from tripmart.sources.trip_files import (
    check_file_integrity,
    list_trip_files,
    scan_files,
)
from tripmart.sources.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]

# Maps each report name to its function and the dimension tables passed after the fact table.
REPORTS = {
    "available_months": (panels.available_months,),
    "monthly_totals": (integrity.monthly_totals,),
    "repeated_facts": (integrity.repeated_facts,),
    "orphan_codes": (integrity.orphan_codes, PAYMENT_TABLE, RATECODE_TABLE, ZONE_TABLE),
    "vendor_reporting_gaps": (integrity.vendor_reporting_gaps,),
    "daily_trips_trend": (demand.daily_trips_trend,),
    "weekday_hour_demand": (demand.weekday_hour_demand,),
    "unusual_demand_days": (demand.unusual_demand_days, ZONE_TABLE),
    "zone_busiest_hour": (demand.zone_busiest_hour,),
    "shareable_trips": (demand.shareable_trips,),
    "monthly_kpi_comparison": (revenue.monthly_kpi_comparison,),
    "payment_rate_cube": (revenue.payment_rate_cube, PAYMENT_TABLE, RATECODE_TABLE),
    "zone_revenue_rollup": (revenue.zone_revenue_rollup, ZONE_TABLE),
    "top_zones_per_month": (revenue.top_zones_per_month, ZONE_TABLE),
    "borough_flow_matrix": (revenue.borough_flow_matrix, ZONE_TABLE),
    "incident_causes_by_zone": (revenue.incident_causes_by_zone,),
    "robust_cost_per_mile": (revenue.robust_cost_per_mile,),
    "route_duration_percentiles": (traffic.route_duration_percentiles,),
    "speed_by_hour": (traffic.speed_by_hour, ZONE_TABLE),
    "peak_concurrent_trips": (traffic.peak_concurrent_trips,),
    "zone_net_flow_by_hour": (traffic.zone_net_flow_by_hour,),
    "wait_for_next_pickup": (traffic.wait_for_next_pickup,),
    "zone_flow_rank": (network.zone_flow_rank,),
    "zone_travel_time_matrix": (network.zone_travel_time_matrix,),
    "zone_catchments": (network.zone_catchments,),
    "approx_trip_quantiles": (estimates.trip_quantiles,),
    "approx_busiest_routes": (estimates.busiest_routes,),
    "fare_model_by_rate_code": (tariffs.fit_tariffs,),
    "forecast_zone_demand": (forecast.backtest_zone_demand,),
    "zone_demand_outlook": (forecast.zone_demand_outlook,),
    "cluster_zones_by_hourly_profile": (zone_types.cluster_zones,),
    "score_suspicious_trips": (outliers.rank_suspicious_trips,),
}

AUDITS = {
    "row_count_audit": rejections.row_count_audit,
    "rejected_rows_by_rule": rejections.rejected_rows_by_rule,
    "misfiled_trips": rejections.misfiled_trips,
    "total_reconciliation": billing.total_reconciliation,
    "reversed_trip_revenue": billing.reversed_trip_revenue,
}

_QUERY_PACKAGES = (
    "dashboard",
    "plans",
    "sources",
    "operators",
    "functions",
    "quality",
    "reports",
    "models",
    "streaming",
)


def run_report(
    warehouse: Warehouse, name: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Run a report from ``REPORTS`` on the fact table, optionally filtered to ``months``."""
    report_fn, *dimension_tables = REPORTS[name]
    if report_fn is panels.available_months:
        return list_stored_months(warehouse, months)
    facts_df = (
        warehouse.facts()
        if months is None
        else select_months(warehouse.facts(), months)
    )
    return report_fn(facts_df, *map(warehouse.read, dimension_tables))


def run_audit(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run an audit from ``AUDITS`` on one fleet's raw file or directory; schemas may differ."""
    files = list_trip_files(spark, source)
    if not files:
        raise FileNotFoundError(f"{source} holds no trip files")
    check_file_integrity(spark, [file.path for file in files])
    return AUDITS[name](scan_files(spark, files))


def ready_made_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.
    """
    modules = [
        import_module(f"tripmart.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
