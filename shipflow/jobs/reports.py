"""Dashboard and KPI reports over gold, computed from a source's landings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shipflow.jobs.common import GOLD_SQL_CTES, TODAY, duck_round_ratio, gold
from shipflow.operators.filters import ReportFilter
from shipflow.plans import reports


def region_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_options(gold(spark, source_dir))


def status_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_options(gold(spark, source_dir))


def ship_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ship_date_bounds(gold(spark, source_dir), TODAY)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_summary(gold(spark, source_dir))


def kpi_summary_default_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_summary_default_page(gold(spark, source_dir), TODAY)


# The filtered page: North region, delivered shipments, fourth quarter of 2025.
NORTH_DELIVERED_Q4 = ReportFilter(
    region="North", status="Delivered", ship_from=date(2025, 10, 1), ship_to=date(2025, 12, 31)
)


def kpi_summary_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_summary(gold(spark, source_dir), NORTH_DELIVERED_Q4)


def carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_performance(gold(spark, source_dir))


# Carrier chart filtered to the West region in the first quarter of 2026.
WEST_Q1 = ReportFilter(region="West", ship_from=date(2026, 1, 1), ship_to=date(2026, 3, 31))


def carrier_performance_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_performance(gold(spark, source_dir), WEST_Q1)


def regional_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.regional_summary(gold(spark, source_dir))


def recent_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_shipments(gold(spark, source_dir), k=100)


# Pending shipments shipped between June 2025 and June 2026 whose id contains "7c".
PENDING_SEARCH = ReportFilter(status="Pending", ship_from=date(2025, 6, 1), ship_to=date(2026, 6, 30), search="7c")


def recent_shipments_filtered_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_shipments(gold(spark, source_dir), PENDING_SEARCH, k=100)


def shipment_id_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipment_id_search(gold(spark, source_dir), "a0f")


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_scorecard(gold(spark, source_dir))


def monthly_kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_kpi_trend(gold(spark, source_dir))


def region_status_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_status_rollup(gold(spark, source_dir))


def carrier_region_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_region_transit(gold(spark, source_dir))


def daily_shipment_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_shipment_volume(gold(spark, source_dir))


def rolling_7day_carrier_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_7day_carrier_volume(gold(spark, source_dir))


def carrier_speed_rank_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_speed_rank_by_region(gold(spark, source_dir), min_shipments=30)


def top_carriers_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_carriers_by_volume(gold(spark, source_dir), k=10)


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_rollup(gold(spark, source_dir))


def pending_backlog_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pending_backlog_aging(gold(spark, source_dir), TODAY)


def transit_days_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.transit_days_histogram(gold(spark, source_dir))


def warehouse_daily_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.warehouse_daily_throughput(gold(spark, source_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, used by the tests.

_R = duck_round_ratio
_KPI_SELECT = f"""
  count(*) AS total_shipments,
  {_R("sum(delivery_date - ship_date)", "count(delivery_date - ship_date)")} AS avg_days_in_transit,
  CAST(round(sum(CAST(weight AS DECIMAL(28,6))), 1) AS DOUBLE) AS total_weight_kg,
  count(*) FILTER (WHERE status = 'Pending') AS pending_shipments,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
  count(*) FILTER (WHERE status IN ('Failed', 'NA')) AS failed_shipments,
  {_R("100 * count(*) FILTER (WHERE status = 'Delivered')", "count(*) FILTER (WHERE status IN ('Delivered', 'Failed', 'NA'))")} AS success_rate"""


def _with_gold(select: str) -> str:
    return f"WITH {GOLD_SQL_CTES}\n{select}"


KPI_SUMMARY_SQL = _with_gold(f"SELECT {_KPI_SELECT} FROM gold")
KPI_SUMMARY_DEFAULT_PAGE_SQL = _with_gold(
    f"SELECT {_KPI_SELECT} FROM gold WHERE ship_date BETWEEN (SELECT min(ship_date) FROM gold) "
    "AND (SELECT max(ship_date) FROM gold)"
)
KPI_SUMMARY_FILTERED_SQL = _with_gold(
    f"SELECT {_KPI_SELECT} FROM gold WHERE region = 'North' AND status = 'Delivered' "
    "AND ship_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'"
)
REGION_OPTIONS_SQL = _with_gold("SELECT DISTINCT region FROM gold ORDER BY region ASC NULLS LAST")
STATUS_OPTIONS_SQL = _with_gold("SELECT DISTINCT status FROM gold ORDER BY status")
SHIP_DATE_BOUNDS_SQL = _with_gold(
    "SELECT coalesce(min(ship_date), DATE '2026-07-14') AS min_s, coalesce(max(ship_date), DATE '2026-07-21') AS max_s "
    "FROM gold"
)
_AVG_DAYS = _R("sum(delivery_date - ship_date)", "count(*)")
CARRIER_PERFORMANCE_SQL = _with_gold(
    f"SELECT carrier_name, {_AVG_DAYS} AS avg_days FROM gold "
    "WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY carrier_name "
    "ORDER BY avg_days, carrier_name NULLS LAST"
)
CARRIER_PERFORMANCE_FILTERED_SQL = _with_gold(
    f"SELECT carrier_name, {_AVG_DAYS} AS avg_days FROM gold "
    "WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL AND region = 'West' "
    "AND ship_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY carrier_name "
    "ORDER BY avg_days, carrier_name NULLS LAST"
)
REGIONAL_SUMMARY_SQL = _with_gold(
    f"SELECT region AS warehouse_region, count(*) AS total_shipments, {_AVG_DAYS} AS avg_days FROM gold "
    "WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY region "
    "ORDER BY total_shipments DESC, warehouse_region NULLS LAST"
)
_DETAIL = "shipment_id, order_id, carrier_name, region, ship_date, delivery_date, status, weight"
RECENT_SHIPMENTS_SQL = _with_gold(f"SELECT {_DETAIL} FROM gold ORDER BY copied_at DESC, shipment_id LIMIT 100")
RECENT_SHIPMENTS_FILTERED_SEARCH_SQL = _with_gold(
    f"SELECT {_DETAIL} FROM gold WHERE status = 'Pending' "
    "AND ship_date BETWEEN DATE '2025-06-01' AND DATE '2026-06-30' AND shipment_id ILIKE '%7c%' "
    "ORDER BY copied_at DESC, shipment_id LIMIT 100"
)
SHIPMENT_ID_SEARCH_SQL = _with_gold(f"SELECT {_DETAIL} FROM gold WHERE shipment_id ILIKE '%a0f%'")
CARRIER_SCORECARD_SQL = _with_gold(
    f"""SELECT carrier_name, count(*) AS total_shipments,
  count(*) FILTER (WHERE status = 'Pending') AS pending_shipments,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
  count(*) FILTER (WHERE status IN ('Failed', 'NA')) AS failed_shipments,
  {_R("100 * count(*) FILTER (WHERE status = 'Delivered')", "count(*) FILTER (WHERE status <> 'Pending')")} AS success_rate,
  {_R("sum(delivery_date - ship_date)", "count(delivery_date - ship_date)")} AS avg_days_in_transit,
  CAST(round(sum(CAST(weight AS DECIMAL(28,6))), 1) AS DOUBLE) AS total_weight_kg
FROM gold GROUP BY carrier_name"""
)
MONTHLY_KPI_TREND_SQL = _with_gold(
    f"SELECT date_trunc('month', ship_date)::DATE AS ship_month, {_KPI_SELECT} FROM gold "
    "WHERE ship_date IS NOT NULL GROUP BY 1"
)
REGION_STATUS_ROLLUP_SQL = _with_gold(
    """SELECT 0 AS level, region, status, count(*) AS shipments FROM gold GROUP BY region, status
UNION ALL SELECT 1, region, NULL, count(*) FROM gold GROUP BY region
UNION ALL SELECT 2, NULL, NULL, count(*) FROM gold"""
)
CARRIER_REGION_TRANSIT_SQL = _with_gold(
    f"SELECT carrier_name, region, count(*) AS shipments, {_AVG_DAYS} AS avg_days FROM gold "
    "WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY carrier_name, region"
)
DAILY_SHIPMENT_VOLUME_SQL = _with_gold(
    "SELECT ship_date, count(*) AS shipments, count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments, "
    "CAST(round(sum(CAST(weight AS DECIMAL(28,6))), 1) AS DOUBLE) AS total_weight_kg "
    "FROM gold WHERE ship_date IS NOT NULL GROUP BY ship_date"
)
ROLLING_7DAY_CARRIER_VOLUME_SQL = _with_gold(
    """, daily AS (SELECT carrier_name, ship_date, count(*) AS shipments FROM gold
  WHERE ship_date IS NOT NULL GROUP BY carrier_name, ship_date)
SELECT a.carrier_name, a.ship_date, a.shipments,
  (SELECT sum(b.shipments) FROM daily b WHERE b.carrier_name IS NOT DISTINCT FROM a.carrier_name
     AND b.ship_date BETWEEN a.ship_date - 6 AND a.ship_date) AS rolling_7d
FROM daily a"""
).replace("\n)\n, daily", "\n), daily")
CARRIER_SPEED_RANK_BY_REGION_SQL = _with_gold(
    """, g AS (SELECT region, carrier_name, count(*) AS shipments,
    sum(delivery_date - ship_date) / count(*) AS avg_days FROM gold
  WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL AND carrier_name IS NOT NULL AND region IS NOT NULL
  GROUP BY region, carrier_name HAVING count(*) >= 30)
SELECT region, carrier_name, shipments, avg_days,
  CAST(rank() OVER (PARTITION BY region ORDER BY avg_days) AS INTEGER) AS speed_rank FROM g"""
)
TOP_CARRIERS_BY_VOLUME_SQL = _with_gold(
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, carrier_name) AS INTEGER) AS rank, carrier_name,
  count(*) AS shipments FROM gold WHERE carrier_name IS NOT NULL GROUP BY carrier_name
ORDER BY shipments DESC, carrier_name LIMIT 10"""
)
ORDER_ROLLUP_SQL = _with_gold(
    """SELECT order_id, count(*) AS shipments, count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
  count(*) = count(*) FILTER (WHERE status = 'Delivered') AS all_delivered,
  CAST(round(sum(CAST(weight AS DECIMAL(28,6))), 1) AS DOUBLE) AS total_weight_kg,
  min(ship_date) AS first_ship_date, max(delivery_date) AS last_delivery_date
FROM gold WHERE order_id IS NOT NULL GROUP BY order_id"""
)
PENDING_BACKLOG_AGING_SQL = _with_gold(
    """SELECT CASE WHEN ship_date IS NULL THEN 'unknown'
    WHEN DATE '2026-07-21' - ship_date <= 2 THEN '0-2'
    WHEN DATE '2026-07-21' - ship_date <= 7 THEN '3-7'
    WHEN DATE '2026-07-21' - ship_date <= 30 THEN '8-30' ELSE '31+' END AS bucket,
  count(*) AS shipments, CAST(round(sum(CAST(weight AS DECIMAL(28,6))), 1) AS DOUBLE) AS total_weight_kg
FROM gold WHERE status = 'Pending' GROUP BY 1"""
)
TRANSIT_DAYS_HISTOGRAM_SQL = _with_gold(
    "SELECT CAST(delivery_date - ship_date AS INTEGER) AS days, count(*) AS shipments FROM gold "
    "WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY 1"
)
WAREHOUSE_DAILY_THROUGHPUT_SQL = _with_gold(
    "SELECT warehouse_id, any_value(region) AS region, ship_date, count(*) AS shipments, "
    "CAST(round(sum(CAST(weight AS DECIMAL(28,6))), 1) AS DOUBLE) AS total_weight_kg "
    "FROM gold WHERE ship_date IS NOT NULL GROUP BY warehouse_id, ship_date"
)
