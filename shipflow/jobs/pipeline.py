"""Refresh jobs: full refresh, rule backfill, publication and layer checks.

Each job writes into a fresh folder under the session's work root (spark.checkpoint.dir) and
returns its result read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES
from shipflow.jobs.common import (
    CUTOFF_BATCH,
    GOLD_SQL,
    GOLD_SQL_CTES,
    RUN_TS,
    checked_landings,
    duck_canonical_carrier,
    gold_sql_ctes,
    landings,
)
from shipflow.plans.bucketed import merge_into_buckets
from shipflow.plans.layers import bronze_carriers, bronze_warehouses
from shipflow.plans.refresh import refresh, withdraw_runs
from shipflow.schemas import GOLD_SHIPMENTS, LAYER_TABLES
from shipflow.sources.catalog import expose
from shipflow.sources.landing import CARRIERS, SHIPMENTS, WAREHOUSES
from shipflow.sources.store import LayerStore, new_job_dir, publish_snapshot, read_snapshot

# The twelve-hourly landing schedule: run 1 at 2025-01-01 07:00, one run per 12 hours.
FIRST_RUN = datetime(2025, 1, 1, 7, 0, 0)
RUN_INTERVAL = timedelta(hours=12)
# Clock of the run that had seen landings up to the cut-off.
EARLIER_RUN_TS = datetime(2025, 11, 1, 0, 0, 0)
# Landing runs (first and last) that the withdrawal example takes back.
WITHDRAWN_RUNS = (700, 719)
# Rule list of the backfill example: two new brands ahead of the standard rules.
BACKFILL_RULES = [("northwind", "Northwind Group"), ("bluewater", "Bluewater Lines")] + DEFAULT_CARRIER_RULES


def _refreshed_store(spark: SparkSession, source_dir: str, job: str) -> LayerStore:
    store = LayerStore(spark, new_job_dir(spark, job))
    refresh(spark, landings(spark, source_dir), store, RUN_TS)
    return store


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after one full refresh of all landed rows, read back from the published run."""
    store = _refreshed_store(spark, source_dir, "full_refresh")
    return store.read("gold", "obt_shipments")


def raw_files(source_dir: str) -> dict[str, str]:
    """Where the files of each raw table lie in a source folder."""
    tables = {"dim_carriers": CARRIERS, "dim_warehouses": WAREHOUSES, "fact_shipments": SHIPMENTS}
    return {name: f"{source_dir.rstrip('/')}/{table}*.parquet" for name, table in tables.items()}


LAYER_TRACE = """WITH landed AS (SELECT shipment_id, count(*) AS landed_rows FROM raw.fact_shipments GROUP BY shipment_id)
SELECT b.shipment_id, l.landed_rows, c.carrier_name AS bronze_carrier_name, g.carrier_name AS golden_carrier_name,
  g.region AS golden_region, b.ship_date AS bronze_ship_date, s.ship_date AS silver_ship_date,
  b.delivery_date AS bronze_delivery_date, s.delivery_date AS silver_delivery_date, b.status AS bronze_status,
  s.status AS silver_status, b.weight AS bronze_weight, s.weight AS silver_weight
FROM bronze.fact_shipments b
JOIN landed l ON l.shipment_id = b.shipment_id
JOIN silver.fact_shipments s ON s.shipment_id = b.shipment_id
JOIN golden.obt_shipments g ON g.shipment_id = b.shipment_id
LEFT JOIN bronze.dim_carriers c ON c.carrier_id = b.carrier_id"""


def sql_layer_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment's values in every layer, from a SQL statement over the layer tables' names."""
    store = _refreshed_store(spark, source_dir, "sql_layer_trace")
    expose(store, raw_files(source_dir))
    return spark.sql(LAYER_TRACE)


def refresh_new_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after two refreshes: one of the first landing runs, then one of the rows that landed since."""
    store = LayerStore(spark, new_job_dir(spark, "refresh_new_landings"))
    land = landings(spark, source_dir)
    refresh(spark, land.through_batch(CUTOFF_BATCH), store, EARLIER_RUN_TS, last_batch=CUTOFF_BATCH)
    return refresh(spark, land.after_batch(CUTOFF_BATCH), store, RUN_TS).gold


def withdraw_landing_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after the landing runs of WITHDRAWN_RUNS turned out faulty and were taken back."""
    store = LayerStore(spark, new_job_dir(spark, "withdraw_landing_runs"))
    land = landings(spark, source_dir)
    refresh(spark, land, store, RUN_TS)
    return withdraw_runs(spark, land, store, *WITHDRAWN_RUNS, RUN_TS + RUN_INTERVAL).gold


def gold_bucketed_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold read by name after two merges into shipment tables that are bucketed by shipment id."""
    land, _ = checked_landings(spark, source_dir)
    root = new_job_dir(spark, "gold_bucketed_layers")
    early = land.through_batch(CUTOFF_BATCH)
    for known, new, run_ts in ((early, early, EARLIER_RUN_TS), (land, land.after_batch(CUTOFF_BATCH), RUN_TS)):
        merge_into_buckets(new.shipments, bronze_carriers(known.carriers), bronze_warehouses(known.warehouses), root, run_ts)
    return spark.table("golden.obt_shipments")


def recleanse_with_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rebuilt over the whole history with two carrier rules added ahead of the others."""
    store = LayerStore(spark, new_job_dir(spark, "recleanse_with_rules"))
    result = refresh(spark, landings(spark, source_dir), store, RUN_TS, rules=BACKFILL_RULES, rebuild=True)
    return result.gold


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw, bronze and silver tables after a full refresh."""
    store = _refreshed_store(spark, source_dir, "table_census")
    land = landings(spark, source_dir)
    raw = {"dim_carriers": land.carriers, "dim_warehouses": land.warehouses, "fact_shipments": land.shipments}
    parts = [_count(df, layer="raw", table_name=name) for name, df in raw.items()]
    for layer in ("bronze", "silver"):
        for name in LAYER_TABLES[layer]:
            parts.append(_count(store.read(layer, name), layer=layer, table_name=name))
    return reduce(DataFrame.unionByName, parts)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows and distinct ids in the raw, bronze, silver and gold shipment tables."""
    store = _refreshed_store(spark, source_dir, "layer_reconciliation")
    tables = [
        ("raw", landings(spark, source_dir).shipments),
        ("bronze", store.read("bronze", "fact_shipments")),
        ("silver", store.read("silver", "fact_shipments")),
        ("gold", store.read("gold", "obt_shipments")),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("shipment_id").alias("distinct_ids")).select(
            F.lit(layer).alias("layer"), "row_count", "distinct_ids"
        )
        for layer, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


PARTITIONED_GOLD = StructType(GOLD_SHIPMENTS.fields + [StructField("ship_month", DateType(), True)])


def publish_gold_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold published as a ship-month partitioned snapshot and read back by a reader."""
    gold = full_refresh(spark, source_dir)
    root = new_job_dir(spark, "gold_snapshots")
    publish_snapshot(gold.withColumn("ship_month", F.trunc("ship_date", "month")), root, "ship_month")
    return read_snapshot(spark, root, PARTITIONED_GOLD)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the refresh jobs, used by the tests.

FULL_REFRESH_SQL = GOLD_SQL
GOLD_BUCKETED_LAYERS_SQL = GOLD_SQL
_LAST_RUN_TS = (
    "(TIMESTAMP '2025-01-01 07:00:00' + INTERVAL 12 HOUR * ((SELECT max(b) FROM (SELECT max(_batch) AS b "
    "FROM shipment_landings UNION ALL SELECT max(_batch) FROM carrier_landings UNION ALL "
    "SELECT max(_batch) FROM warehouse_landings)) - 1))"
)
RECLEANSE_WITH_RULES_SQL = f"WITH {gold_sql_ctes(rules=BACKFILL_RULES)} SELECT * FROM gold"
PUBLISH_GOLD_PARTITIONED_SQL = (
    f"WITH {GOLD_SQL_CTES} SELECT *, CAST(date_trunc('month', ship_date) AS DATE) AS ship_month FROM gold"
)
TABLE_CENSUS_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT 'raw' AS layer, 'dim_carriers' AS table_name, count(*) AS row_count FROM carrier_landings
UNION ALL SELECT 'raw', 'dim_warehouses', count(*) FROM warehouse_landings
UNION ALL SELECT 'raw', 'fact_shipments', count(*) FROM shipment_landings
UNION ALL SELECT 'bronze', 'dim_carriers', count(*) FROM bronze_c
UNION ALL SELECT 'bronze', 'dim_warehouses', count(*) FROM bronze_w
UNION ALL SELECT 'bronze', 'fact_shipments', count(*) FROM bronze_s
UNION ALL SELECT 'silver', 'dim_carriers', count(DISTINCT {duck_canonical_carrier('carrier_name')}) FROM bronze_c
UNION ALL SELECT 'silver', 'dim_warehouses', count(*) FROM bronze_w
UNION ALL SELECT 'silver', 'fact_shipments', count(*) FROM silver_s"""
LAYER_RECONCILIATION_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT 'raw' AS layer, count(*) AS row_count, count(DISTINCT shipment_id) AS distinct_ids FROM shipment_landings
UNION ALL SELECT 'bronze', count(*), count(DISTINCT shipment_id) FROM bronze_s
UNION ALL SELECT 'silver', count(*), count(DISTINCT shipment_id) FROM silver_s
UNION ALL SELECT 'gold', count(*), count(DISTINCT shipment_id) FROM gold"""
WITHDRAW_LANDING_RUNS_SQL = f"WITH {gold_sql_ctes(without=WITHDRAWN_RUNS)} SELECT * EXCLUDE (copied_at) FROM gold"
REFRESH_NEW_LANDINGS_SQL = f"""WITH {gold_sql_ctes('old_', CUTOFF_BATCH)}, {GOLD_SQL_CTES}
SELECT gold.* REPLACE (CASE WHEN old_gold.shipment_id IS NULL OR EXISTS (
    SELECT 1 FROM shipment_landings l WHERE l.shipment_id = gold.shipment_id AND l._batch > {CUTOFF_BATCH})
  OR (old_gold.carrier_name, old_gold.region) IS DISTINCT FROM (gold.carrier_name, gold.region)
  THEN gold.copied_at ELSE TIMESTAMP '{EARLIER_RUN_TS}' END AS copied_at)
FROM gold LEFT JOIN old_gold ON old_gold.shipment_id = gold.shipment_id"""
SQL_LAYER_TRACE_SQL = f"""WITH {GOLD_SQL_CTES}
SELECT b.shipment_id, (SELECT count(*) FROM shipment_landings l WHERE l.shipment_id = b.shipment_id) AS landed_rows,
  c.carrier_name AS bronze_carrier_name, g.carrier_name AS golden_carrier_name, g.region AS golden_region,
  b.ship_date AS bronze_ship_date, g.ship_date AS silver_ship_date, b.delivery_date AS bronze_delivery_date,
  g.delivery_date AS silver_delivery_date, b.status AS bronze_status, g.status AS silver_status,
  b.weight AS bronze_weight, g.weight AS silver_weight
FROM bronze_s b JOIN gold g USING (shipment_id) LEFT JOIN bronze_c c ON c.carrier_id = b.carrier_id"""
