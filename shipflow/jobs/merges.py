"""Keyed merge jobs: each splits the landings at a cut-off run and merges the later part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.jobs.common import CUTOFF_BATCH, RUN_TS, gold_sql_ctes, landings, require_ids
from shipflow.operators import merge
from shipflow.plans import layers
from shipflow.schemas import SHIPMENT_PAYLOAD

# Cut-off run of the warehouse insert example; warehouses opening later are the new ids.
WAREHOUSE_CUTOFF_BATCH = 100


def carriers_upsert_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    carriers = require_ids(landings(spark, source_dir), "carriers").carriers
    target = layers.bronze_carriers(carriers.where(F.col("_batch") <= CUTOFF_BATCH))
    source = layers.bronze_carriers(carriers.where(F.col("_batch") > CUTOFF_BATCH))
    return merge.upsert_overwrite(target, source, ["carrier_id"], ["carrier_name"])


def warehouses_insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouses = require_ids(landings(spark, source_dir), "warehouses").warehouses
    target = layers.bronze_warehouses(warehouses.where(F.col("_batch") <= WAREHOUSE_CUTOFF_BATCH))
    later = warehouses.where(F.col("_batch") > WAREHOUSE_CUTOFF_BATCH)
    # Repeated source ids: the earliest landing of a new id decides its region.
    source = merge.earliest_per_key(later, ["warehouse_id"], ["_batch", "_landed_at", "region"])
    return merge.insert_if_absent(target, source.select("warehouse_id", "region"), ["warehouse_id"])


def warehouses_fill_null(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouses = require_ids(landings(spark, source_dir), "warehouses").warehouses
    target = layers.bronze_warehouses(warehouses.where(F.col("_batch") == 1))
    later = warehouses.where(F.col("_batch") > 1)
    source = merge.latest_per_key(later, ["warehouse_id"], ["_batch", "_landed_at", "region"])
    return merge.upsert_fill_null(target, source.select("warehouse_id", "region"), ["warehouse_id"], ["region"])


def shipment_state_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    shipments = require_ids(landings(spark, source_dir), "shipments").shipments
    target = layers.bronze_shipments(shipments.where(F.col("_batch") <= CUTOFF_BATCH), RUN_TS).select(*SHIPMENT_PAYLOAD)
    source = layers.bronze_shipments(shipments.where(F.col("_batch") > CUTOFF_BATCH), RUN_TS).select(*SHIPMENT_PAYLOAD)
    return merge.replace_rows(target, source, ["shipment_id"])


def high_water_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    shipments = landings(spark, source_dir).shipments
    loaded = shipments.where(F.col("_batch") <= CUTOFF_BATCH)
    return merge.rows_after_high_water(shipments, loaded, "_landed_at")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the merge jobs, used by the tests.

def _latest_carriers(where: str) -> str:
    return (
        f"SELECT carrier_id, carrier_name FROM carrier_landings WHERE {where} "
        "QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY _batch DESC, _landed_at DESC, "
        "carrier_name DESC NULLS LAST) = 1"
    )


CARRIERS_UPSERT_OVERWRITE_SQL = f"""WITH t AS ({_latest_carriers('_batch <= 600')}),
s AS ({_latest_carriers('_batch > 600')})
SELECT carrier_id, carrier_name FROM s
UNION ALL SELECT carrier_id, carrier_name FROM t WHERE carrier_id NOT IN (SELECT carrier_id FROM s)"""
WAREHOUSES_INSERT_IF_ABSENT_SQL = """WITH first AS (
  SELECT warehouse_id, region, _batch FROM warehouse_landings
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _batch, _landed_at, region NULLS FIRST) = 1)
SELECT warehouse_id, region FROM first"""
WAREHOUSES_FILL_NULL_SQL = """WITH t AS (
  SELECT warehouse_id, region FROM warehouse_landings WHERE _batch = 1
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _landed_at, region NULLS FIRST) = 1),
s AS (
  SELECT warehouse_id, region FROM warehouse_landings WHERE _batch > 1
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _batch DESC, _landed_at DESC,
    region DESC NULLS LAST) = 1)
SELECT coalesce(t.warehouse_id, s.warehouse_id) AS warehouse_id,
  CASE WHEN t.warehouse_id IS NULL THEN s.region ELSE coalesce(t.region, s.region) END AS region
FROM t FULL OUTER JOIN s ON t.warehouse_id = s.warehouse_id"""
_PAYLOAD = "shipment_id, order_id, carrier_id, warehouse_id, ship_date, delivery_date, status, weight"
SHIPMENT_STATE_REPLACE_SQL = f"WITH {gold_sql_ctes()} SELECT {_PAYLOAD} FROM bronze_s"
HIGH_WATER_ROWS_SQL = """SELECT * FROM shipment_landings WHERE _landed_at > (
  SELECT coalesce(max(_landed_at), TIMESTAMP '1970-01-01 00:00:00') FROM shipment_landings WHERE _batch <= 600)"""
