"""Audit jobs over a source's landing tables and its bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES, register_sql_functions
from shipflow.jobs.common import (
    GOLD_SQL_CTES,
    RUN_TS,
    duck_canonical_carrier,
    duck_canonical_status,
    duck_parse_date,
    landings,
    require_ids,
)
from shipflow.plans import audits, history, layers
from shipflow.sources.store import new_job_dir


def _bronze(spark: SparkSession, source_dir: str, *checked: str):
    land = require_ids(landings(spark, source_dir), *checked)
    return (
        land,
        layers.bronze_shipments(land.shipments, RUN_TS),
        layers.bronze_carriers(land.carriers),
        layers.bronze_warehouses(land.warehouses),
    )


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.date_parse_audit(landings(spark, source_dir).shipments)


def carrier_name_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.carrier_name_mapping(landings(spark, source_dir).carriers)


def status_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.status_mapping(landings(spark, source_dir).shipments)


def delivery_date_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bronze, _, _ = _bronze(spark, source_dir, "shipments")
    return audits.delivery_date_repairs(bronze)


def weight_nullified_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bronze, _, _ = _bronze(spark, source_dir, "shipments")
    return audits.weight_nullified_rows(bronze)


def landing_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.landing_key_report(landings(spark, source_dir).shipments)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bronze, carriers, warehouses = _bronze(spark, source_dir, "shipments", "carriers", "warehouses")
    return audits.orphan_references(bronze, carriers, warehouses)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined landing rows, written with the clean rows to separate folders and read back."""
    land = landings(spark, source_dir)
    checked = audits.quarantine_checked(land.shipments, land.carriers, land.warehouses)
    rows = f"{new_job_dir(spark, 'quarantine')}/rows"
    audits.write_quarantine(checked, rows)
    # Read by outcome, as a clean feed leaves no quarantine folder.
    return spark.read.schema(checked.schema).parquet(rows).where("outcome = 'quarantine'").drop("outcome")


def resend_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.resend_conflicts(landings(spark, source_dir).shipments)


def exact_duplicate_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.exact_duplicate_landings(landings(spark, source_dir).shipments)


def landing_quality_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    land = landings(spark, source_dir)
    return audits.landing_quality_by_batch(land.shipments, land.carriers)


def landing_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.landing_column_profile(landings(spark, source_dir).shipments)


def late_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    current = history.current_and_first_landing(landings(spark, source_dir).shipments)
    return audits.late_landing_report(current)


def unmatched_carrier_names(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bronze, carriers, _ = _bronze(spark, source_dir, "shipments", "carriers")
    return audits.unmatched_carrier_names(carriers, bronze)


def warehouse_region_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouses landed with more than one region text, and those texts."""
    return audits.warehouse_region_spellings(landings(spark, source_dir).warehouses)


def sql_callable_cleansers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing row cleansed through the SQL functions safe_date and canonical_status."""
    register_sql_functions(spark)
    return spark.sql(
        "SELECT shipment_id, safe_date(ship_date) AS ship_date, safe_date(delivery_date) AS delivery_date, "
        "canonical_status(status) AS status, _batch FROM {landings}",
        landings=landings(spark, source_dir).shipments,
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the audits, used by the tests.

_CTES = GOLD_SQL_CTES
DATE_PARSE_AUDIT_SQL = f"""WITH t AS (
  SELECT ship_date AS raw_text, 1 AS s, 0 AS d FROM shipment_landings
  UNION ALL SELECT delivery_date, 0, 1 FROM shipment_landings)
SELECT raw_text, {duck_parse_date('raw_text')} AS parsed, CAST(sum(s) AS BIGINT) AS ship_rows,
  CAST(sum(d) AS BIGINT) AS delivery_rows
FROM t WHERE raw_text IS NOT NULL GROUP BY raw_text"""
CARRIER_NAME_MAPPING_SQL = f"""SELECT carrier_name, {duck_canonical_carrier('carrier_name')} AS canonical_name,
  count(DISTINCT carrier_id) AS carrier_ids
FROM carrier_landings WHERE carrier_name IS NOT NULL GROUP BY carrier_name"""
STATUS_MAPPING_SQL = f"""SELECT status AS raw_status, {duck_canonical_status('status')} AS canonical, count(*) AS rows
FROM shipment_landings GROUP BY status"""
DELIVERY_DATE_REPAIRS_SQL = f"""WITH {_CTES}, p AS (
  SELECT shipment_id, {duck_parse_date('ship_date')} AS ship_date,
         {duck_parse_date('delivery_date')} AS original_delivery_date FROM bronze_s)
SELECT shipment_id, ship_date, original_delivery_date, ship_date + 2 AS repaired_delivery_date
FROM p WHERE original_delivery_date < ship_date"""
WEIGHT_NULLIFIED_ROWS_SQL = f"WITH {_CTES} SELECT shipment_id, weight AS raw_weight FROM bronze_s WHERE weight <= 0"
LANDING_KEY_REPORT_SQL = """WITH v AS (
  SELECT shipment_id, count(*) AS versions FROM (
    SELECT DISTINCT shipment_id, order_id, carrier_id, warehouse_id, ship_date, delivery_date, status, weight
    FROM shipment_landings) GROUP BY shipment_id),
r AS (SELECT shipment_id, count(*) AS landed_rows, min(_batch) AS first_batch, max(_batch) AS last_batch
  FROM shipment_landings GROUP BY shipment_id)
SELECT r.shipment_id, landed_rows, versions, first_batch, last_batch
FROM r JOIN v ON r.shipment_id IS NOT DISTINCT FROM v.shipment_id
WHERE landed_rows > 1 OR r.shipment_id IS NULL"""
ORPHAN_REFERENCES_SQL = f"""WITH {_CTES}
SELECT 'carrier' AS ref_kind, carrier_id AS ref_id, count(*) AS shipments FROM bronze_s
WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM bronze_c) GROUP BY carrier_id
UNION ALL
SELECT 'warehouse', warehouse_id, count(*) FROM bronze_s
WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM bronze_w) GROUP BY warehouse_id"""
QUARANTINE_INVALID_ROWS_SQL = f"""WITH r AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN shipment_id IS NULL THEN 'null_id' END,
    CASE WHEN ship_date IS NOT NULL AND {duck_parse_date('ship_date')} IS NULL THEN 'bad_ship_date' END,
    CASE WHEN delivery_date IS NOT NULL AND {duck_parse_date('delivery_date')} IS NULL THEN 'bad_delivery_date' END,
    CASE WHEN weight <= 0 THEN 'bad_weight' END,
    CASE WHEN {duck_canonical_status('status')} = 'NA' THEN 'bad_status' END,
    CASE WHEN carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM carrier_landings
      WHERE carrier_id IS NOT NULL) THEN 'unknown_carrier' END,
    CASE WHEN warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse_landings
      WHERE warehouse_id IS NOT NULL) THEN 'unknown_warehouse' END], lambda x: x IS NOT NULL)) AS reasons
  FROM shipment_landings)
SELECT * FROM r WHERE len(reasons) > 0"""
RESEND_CONFLICTS_SQL = """WITH latest AS (
  SELECT * FROM shipment_landings WHERE shipment_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY shipment_id ORDER BY _batch DESC, _landed_at DESC) = 1),
v AS (SELECT DISTINCT shipment_id, _batch, _landed_at, order_id, carrier_id, warehouse_id, ship_date,
  delivery_date, status, weight FROM latest)
SELECT shipment_id, _batch, _landed_at, count(*) AS versions,
  list_sort(list_distinct(list(status))) AS statuses
FROM v GROUP BY shipment_id, _batch, _landed_at HAVING count(*) > 1"""
EXACT_DUPLICATE_LANDINGS_SQL = """SELECT shipment_id, order_id, carrier_id, warehouse_id, ship_date, delivery_date,
  status, weight, _batch, _landed_at, count(*) AS copies FROM shipment_landings
GROUP BY ALL HAVING count(*) > 1"""
LANDING_QUALITY_BY_BATCH_SQL = f"""SELECT _batch, count(*) AS rows, count(DISTINCT shipment_id) AS distinct_shipments,
  count(*) FILTER (WHERE ship_date IS NULL) AS null_ship_dates,
  count(*) FILTER (WHERE ship_date IS NOT NULL AND {duck_parse_date('ship_date')} IS NULL) AS bad_ship_dates,
  count(*) FILTER (WHERE delivery_date IS NOT NULL AND {duck_parse_date('delivery_date')} IS NULL) AS bad_delivery_dates,
  count(*) FILTER (WHERE weight <= 0) AS non_positive_weights,
  count(*) FILTER (WHERE {duck_canonical_status('status')} = 'NA') AS na_statuses,
  count(*) FILTER (WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM carrier_landings
    WHERE carrier_id IS NOT NULL)) AS unknown_carriers,
  count(*) FILTER (WHERE CAST(_landed_at AS DATE) - {duck_parse_date('ship_date')} > 7) AS late_rows
FROM shipment_landings GROUP BY _batch"""
_PROFILE_PARTS = []
for _name, _is_text in [
    ("shipment_id", True), ("order_id", True), ("carrier_id", True), ("warehouse_id", True),
    ("ship_date", True), ("delivery_date", True), ("status", True), ("weight", False),
    ("_batch", False), ("_landed_at", False),
]:
    _lengths = (
        f"CAST(min(length({_name})) AS INTEGER) AS min_length, CAST(max(length({_name})) AS INTEGER) AS max_length"
        if _is_text
        else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
    )
    _PROFILE_PARTS.append(
        f"SELECT '{_name}' AS column_name, count(*) FILTER (WHERE {_name} IS NULL) AS null_count, "
        f"count(DISTINCT {_name}) AS distinct_count, {_lengths} FROM shipment_landings"
    )
LANDING_COLUMN_PROFILE_SQL = (
    "SELECT column_name, null_count, distinct_count, min_length, max_length FROM ("
    + " UNION ALL ".join(f"SELECT * FROM ({p})" for p in _PROFILE_PARTS)
    + ")"
)
LATE_LANDING_REPORT_SQL = f"""WITH {_CTES}, first AS (
  SELECT shipment_id, min(_landed_at) FILTER (WHERE _batch = fb) AS first_landed FROM (
    SELECT shipment_id, _batch, _landed_at, min(_batch) OVER (PARTITION BY shipment_id) AS fb
    FROM shipment_landings WHERE shipment_id IS NOT NULL) GROUP BY shipment_id)
SELECT b.carrier_id, count(*) AS shipments,
  count(*) FILTER (WHERE CAST(f.first_landed AS DATE) - {duck_parse_date('b.ship_date')} > 7) AS late_shipments,
  count(*) FILTER (WHERE CAST(f.first_landed AS DATE) - {duck_parse_date('b.ship_date')} > 7) / count(*) AS late_share
FROM bronze_s b JOIN first f ON b.shipment_id = f.shipment_id GROUP BY b.carrier_id"""
_RULE_MATCH = " OR ".join(f"contains(lower(carrier_name), '{n}')" for n, _ in DEFAULT_CARRIER_RULES)
UNMATCHED_CARRIER_NAMES_SQL = f"""WITH {_CTES}
SELECT c.carrier_name, count(DISTINCT c.carrier_id) AS carrier_ids, count(s.shipment_id) AS shipments
FROM bronze_c c LEFT JOIN bronze_s s ON s.carrier_id = c.carrier_id
WHERE c.carrier_name IS NOT NULL AND NOT ({_RULE_MATCH}) GROUP BY c.carrier_name"""
SQL_CALLABLE_CLEANSERS_SQL = f"""SELECT shipment_id, {duck_parse_date('ship_date')} AS ship_date,
  {duck_parse_date('delivery_date')} AS delivery_date, {duck_canonical_status('status')} AS status, _batch
FROM shipment_landings"""
WAREHOUSE_REGION_SPELLINGS_SQL = """SELECT warehouse_id, count(*) AS spellings,
  list_sort(list(coalesce(region, '<NULL>'))) AS regions
FROM (SELECT DISTINCT warehouse_id, region FROM warehouse_landings WHERE warehouse_id IS NOT NULL)
GROUP BY warehouse_id HAVING count(*) > 1"""
