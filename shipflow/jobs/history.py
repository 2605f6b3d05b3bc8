"""History and change-feed jobs over a source's landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.jobs.common import (
    CUTOFF_BATCH,
    duck_canonical_carrier,
    duck_canonical_status,
    gold,
    gold_sql_ctes,
    landings,
)
from shipflow.plans import history, layers


def carrier_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.carrier_name_history(landings(spark, source_dir).carriers)


def shipment_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.shipment_status_history(landings(spark, source_dir).shipments)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of canonical status transitions over every shipment's landing history."""
    return history.status_transitions(history.shipment_status_history(landings(spark, source_dir).shipments))


def shipment_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold changes between the refresh after the cut-off run and the refresh of all runs."""
    return history.change_feed(gold(spark, source_dir, last_batch=CUTOFF_BATCH), gold(spark, source_dir))


def dimension_change_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    land = landings(spark, source_dir)
    latest = layers.current_shipments(land.shipments).select("shipment_id", "_batch")
    return history.dimension_change_propagation(
        gold(spark, source_dir, last_batch=CUTOFF_BATCH), gold(spark, source_dir), latest, CUTOFF_BATCH
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the history jobs, used by the tests.

CARRIER_NAME_HISTORY_SQL = f"""WITH r AS (SELECT DISTINCT * FROM carrier_landings),
o AS (SELECT *, lag(carrier_name) OVER w AS prev, row_number() OVER w AS rn FROM r
  WINDOW w AS (PARTITION BY carrier_id ORDER BY _batch, _landed_at, carrier_name NULLS FIRST)),
v AS (SELECT * FROM o WHERE rn = 1 OR carrier_name IS DISTINCT FROM prev)
SELECT carrier_id, _landed_at AS valid_from,
  lead(_landed_at) OVER (PARTITION BY carrier_id ORDER BY _batch, _landed_at, carrier_name NULLS FIRST) AS valid_to,
  carrier_name, {duck_canonical_carrier('carrier_name')} AS canonical_name,
  lead(_landed_at) OVER (PARTITION BY carrier_id ORDER BY _batch, _landed_at, carrier_name NULLS FIRST) IS NULL
    AS is_current
FROM v"""
SHIPMENT_STATUS_HISTORY_SQL = f"""WITH r AS (SELECT DISTINCT * FROM shipment_landings WHERE shipment_id IS NOT NULL),
o AS (SELECT *, {duck_canonical_status('status')} AS canon,
  lag({duck_canonical_status('status')}) OVER (PARTITION BY shipment_id ORDER BY _batch, _landed_at,
    status NULLS FIRST, order_id NULLS FIRST, carrier_id NULLS FIRST, warehouse_id NULLS FIRST,
    ship_date NULLS FIRST, delivery_date NULLS FIRST, weight NULLS FIRST) AS prev FROM r)
SELECT shipment_id, CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY _batch, _landed_at,
    status NULLS FIRST, order_id NULLS FIRST, carrier_id NULLS FIRST, warehouse_id NULLS FIRST,
    ship_date NULLS FIRST, delivery_date NULLS FIRST, weight NULLS FIRST) AS INTEGER) AS seq,
  canon AS status, status AS raw_status, _batch, _landed_at
FROM o WHERE prev IS NULL OR prev <> canon"""
_COMPARED = ["carrier_name", "delivery_date", "order_id", "region", "ship_date", "status", "warehouse_id", "weight"]
_DIFFS = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)
SHIPMENT_CHANGE_FEED_SQL = f"""WITH {gold_sql_ctes('old_', last_batch=CUTOFF_BATCH)}, {gold_sql_ctes('new_')},
f AS (SELECT n.shipment_id, CASE WHEN o.shipment_id IS NULL THEN 'insert' ELSE 'update' END AS change,
  CASE WHEN o.shipment_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{_DIFFS}], lambda x: x IS NOT NULL) END
    AS changed_columns
  FROM new_gold n LEFT JOIN old_gold o ON n.shipment_id = o.shipment_id)
SELECT * FROM f WHERE change = 'insert' OR len(changed_columns) > 0"""
DIMENSION_CHANGE_PROPAGATION_SQL = f"""WITH {gold_sql_ctes('old_', last_batch=CUTOFF_BATCH)}, {gold_sql_ctes('new_')}
SELECT n.shipment_id, o.carrier_name AS old_carrier_name, n.carrier_name AS new_carrier_name,
  o.region AS old_region, n.region AS new_region
FROM new_gold n JOIN old_gold o ON n.shipment_id = o.shipment_id
JOIN new_bronze_s b ON b.shipment_id = n.shipment_id
WHERE b._batch <= {CUTOFF_BATCH} AND (o.carrier_name IS DISTINCT FROM n.carrier_name OR o.region IS DISTINCT FROM n.region)"""
STATUS_TRANSITIONS_SQL = f"""WITH h AS ({SHIPMENT_STATUS_HISTORY_SQL}),
t AS (SELECT lag(status) OVER (PARTITION BY shipment_id ORDER BY seq) AS from_status, status AS to_status FROM h)
SELECT from_status, to_status, count(*) AS transitions FROM t WHERE from_status IS NOT NULL GROUP BY 1, 2"""
