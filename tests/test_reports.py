import pytest

from shipflow.jobs import reports
from tests.oracle import assert_same

ORDERED = {
    "region_options",
    "status_options",
    "carrier_performance",
    "carrier_performance_filtered",
    "regional_summary",
    "recent_shipments",
    "recent_shipments_filtered_search",
    "top_carriers_by_volume",
}
REPORTS = [
    "kpi_summary",
    "kpi_summary_default_page",
    "kpi_summary_filtered",
    "region_options",
    "status_options",
    "ship_date_bounds",
    "carrier_performance",
    "carrier_performance_filtered",
    "regional_summary",
    "recent_shipments",
    "recent_shipments_filtered_search",
    "shipment_id_search",
    "carrier_scorecard",
    "monthly_kpi_trend",
    "region_status_rollup",
    "carrier_region_transit",
    "daily_shipment_volume",
    "rolling_7day_carrier_volume",
    "carrier_speed_rank_by_region",
    "top_carriers_by_volume",
    "order_rollup",
    "pending_backlog_aging",
    "transit_days_histogram",
    "warehouse_daily_throughput",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, mid_dir, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(job(spark, mid_dir), sql, mid_dir, ordered=name in ORDERED)
