"""End-to-end pipeline from raw files to dashboard metrics."""

from tripmart.dashboard.refresh import Dashboard
from tripmart.dashboard.summary import load_dashboard
from tripmart.plans.load import load_code_dimensions, load_zones, merge_delivery
from tripmart.sources.warehouse import Warehouse

DASHBOARD_TABLE = "dashboard"


def publish_delivery(
    warehouse: Warehouse, source: str, staging_dir: str, zones_csv: str
) -> Dashboard:
    """Clean and load raw files and all dimensions, then refresh the dashboard for every month.

    Metrics come from the stored summaries, so only trips in the delivered months are scanned. The
    metrics are returned and also written to the ``dashboard`` table for BI tools.
    """
    merge_delivery(warehouse, source, staging_dir)
    load_code_dimensions(warehouse)
    load_zones(warehouse, zones_csv)
    dashboard = load_dashboard(warehouse)
    warehouse.replace(DASHBOARD_TABLE, dashboard.as_table())
    return dashboard
