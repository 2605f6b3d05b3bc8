"""The dashboard's summary table, and reports on feeds, promises and weight units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.jobs.common import GOLD_SQL_CTES, duck_canonical_status, duck_parse_date, duck_round_ratio, gold, landings
from shipflow.plans import summary
from shipflow.plans.history import current_and_first_landing
from shipflow.sources.store import new_job_dir


def dashboard_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written summary from which the dashboard answers any combination of its filters."""
    table = summary.dashboard_summary(gold(spark, source_dir))
    path = f"{new_job_dir(spark, 'dashboard_summary_table')}/summary"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def carrier_feed_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from shipping to first landing, per carrier feed and ship month."""
    return summary.carrier_feed_latency(landings(spark, source_dir).shipments)


def on_time_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each carrier delivers by the date first promised."""
    return summary.on_time_delivery(gold(spark, source_dir), summary.promised_dates(landings(spark, source_dir).shipments))


def weight_unit_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments whose weight was sent in grams."""
    return summary.weight_unit_errors(gold(spark, source_dir), current_and_first_landing(landings(spark, source_dir).shipments))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

DASHBOARD_SUMMARY_TABLE_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT region, status, ship_date, carrier_name, count(*) AS shipments, count(delivery_date - ship_date) AS dated_shipments,
  coalesce(sum(delivery_date - ship_date), 0) AS transit_days, sum(CAST(weight AS DECIMAL(28,6))) AS weight_kg
FROM gold GROUP BY ALL"""
CARRIER_FEED_LATENCY_SQL = f"""WITH {GOLD_SQL_CTES},
f AS (SELECT shipment_id, arg_min(_landed_at, (_batch, _landed_at)) AS landed FROM shipment_landings
  WHERE shipment_id IS NOT NULL GROUP BY shipment_id),
h AS (SELECT b.carrier_id, {duck_parse_date('b.ship_date')} AS ship_date, f.landed FROM bronze_s b JOIN f USING (shipment_id)),
w AS (SELECT carrier_id, CAST(date_trunc('month', ship_date) AS DATE) AS ship_month,
  (epoch_us(landed) - epoch_us(CAST(ship_date AS TIMESTAMP))) / 3600000000.0 AS hours FROM h WHERE ship_date IS NOT NULL)
SELECT carrier_id, ship_month, count(*) AS shipments, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM w GROUP BY ALL"""
ON_TIME_DELIVERY_SQL = f"""WITH {GOLD_SQL_CTES},
l AS (SELECT *, {duck_parse_date('ship_date')} AS s, {duck_parse_date('delivery_date')} AS d FROM shipment_landings
  WHERE {duck_canonical_status('status')} = 'Pending'),
p AS (SELECT shipment_id, CASE WHEN d < s THEN s + 2 ELSE d END AS promised FROM l WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _batch, _landed_at, promised) = 1),
r AS (SELECT carrier_name, delivery_date - promised AS late FROM gold JOIN p USING (shipment_id)
  WHERE status = 'Delivered' AND delivery_date IS NOT NULL),
t AS (SELECT carrier_name, count(*) AS n, count(*) FILTER (late <= 0) AS good, sum(late) AS late FROM r GROUP BY carrier_name)
SELECT carrier_name, n AS shipments, good AS on_time_shipments, {duck_round_ratio('good * 100', 'n')} AS on_time_pct,
  {duck_round_ratio('late', 'n')} AS avg_days_late FROM t"""
WEIGHT_UNIT_ERRORS_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT shipment_id, b.carrier_id, gold.weight, gold.weight / 1000 AS corrected_weight FROM gold JOIN bronze_s b USING (shipment_id)
WHERE gold.weight > 100 * (SELECT median(weight) FROM gold)"""
