"""Landing jobs: append arriving batches to the raw tables without touching their content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.jobs.common import landings
from shipflow.sources.landing import (
    CARRIERS,
    SHIPMENTS,
    WAREHOUSES,
    append_batches,
    first_landings,
    read_raw_table,
)
from shipflow.sources.store import new_job_dir


def land_shipment_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw shipment table after appending every landing batch, read back.

    The batches are landed twice, as a restart after a stop would: the second pass finds every
    batch already landed and appends nothing.
    """
    raw = f"{new_job_dir(spark, 'land_shipment_batches')}/raw/fact_shipments"
    incoming = landings(spark, source_dir).shipments
    append_batches(incoming, raw)
    append_batches(incoming, raw)
    return read_raw_table(spark, raw, SHIPMENTS)


def land_new_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows kept by the landing filter (ids new at their batch), appended and read back."""
    land = landings(spark, source_dir)
    out = new_job_dir(spark, "land_new_dimension_rows")
    kept = {
        CARRIERS: first_landings(land.carriers, "carrier_id"),
        WAREHOUSES: first_landings(land.warehouses, "warehouse_id"),
    }
    for table, rows in kept.items():
        append_batches(rows, f"{out}/raw/{table}")
    carriers = read_raw_table(spark, f"{out}/raw/{CARRIERS}", CARRIERS).select(
        F.lit("carrier").alias("dimension"), F.col("carrier_id").alias("id"), F.col("carrier_name").alias("value"), "_batch"
    )
    warehouses = read_raw_table(spark, f"{out}/raw/{WAREHOUSES}", WAREHOUSES).select(
        F.lit("warehouse").alias("dimension"), F.col("warehouse_id").alias("id"), F.col("region").alias("value"), "_batch"
    )
    return reduce(DataFrame.unionByName, [carriers, warehouses])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

LAND_SHIPMENT_BATCHES_SQL = "SELECT * FROM shipment_landings"
LAND_NEW_DIMENSION_ROWS_SQL = """SELECT 'carrier' AS dimension, carrier_id AS id, carrier_name AS value, _batch
FROM carrier_landings c WHERE carrier_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM carrier_landings e WHERE e.carrier_id = c.carrier_id AND e._batch < c._batch)
UNION ALL
SELECT 'warehouse', warehouse_id, region, _batch FROM warehouse_landings w WHERE warehouse_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM warehouse_landings e WHERE e.warehouse_id = w.warehouse_id AND e._batch < w._batch)"""
