"""Gold from what all landings of a shipment tell, not only the last one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES, safe_date
from shipflow.operators.joins import lookup
from shipflow.operators.merge import earliest_per_key
from shipflow.plans.history import differing_columns
from shipflow.plans.layers import GOLD_COLUMNS, SHIPMENT_VERSION_ORDER, bronze_carriers, bronze_warehouses, cleanse_shipments, gold_rows
from shipflow.schemas import SHIPMENT_PAYLOAD


def gold_without_gaps(
    shipment_landings: DataFrame,
    carrier_landings: DataFrame,
    warehouse_landings: DataFrame,
    run_ts: datetime,
    rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES,
    small_carriers: bool | None = None,
    small_warehouses: bool | None = None,
) -> DataFrame:
    """Gold in which a later landing that blanks or garbles a value does not hide an earlier good one.

    Order, carrier, warehouse, ship date and weight come from the latest landing where they are usable: present, known
    to the dimension, a date, above zero. A warehouse has its first region that is not NULL. `changed_columns`
    names what differs from plain gold. Both golds are made of one row per shipment, so the landings are shuffled once.
    """
    carriers, warehouses = bronze_carriers(carrier_landings), bronze_warehouses(warehouse_landings)
    rows = lookup(shipment_landings, carriers.withColumn("_carrier", F.lit(True)), "carrier_id", "carrier_id", ["_carrier"], small_carriers)
    rows = lookup(rows, warehouses.withColumn("_warehouse", F.lit(True)), "warehouse_id", "warehouse_id", ["_warehouse"], small_warehouses)
    usable = {
        "order_id": F.col("order_id").isNotNull(),
        "carrier_id": F.col("_carrier"),
        "warehouse_id": F.col("_warehouse"),
        "ship_date": safe_date("ship_date").isNotNull(),
        "weight": F.col("weight") > 0,
    }
    version = F.struct(*SHIPMENT_VERSION_ORDER)
    best = [F.max(F.when(good, version))[c].alias(f"_{c}") for c, good in usable.items()]
    found = rows.groupBy("shipment_id").agg(F.max(version).alias("_v"), *best)
    payload = SHIPMENT_PAYLOAD[1:]
    plain = F.struct(*[F.col(f"_v.{c}").alias(c) for c in payload]).alias("_plain")
    mended = found.select("shipment_id", *[F.coalesce(f"_{c}", f"_v.{c}").alias(c) if c in usable else F.col(f"_v.{c}").alias(c) for c in payload], plain)

    known = warehouse_landings.where(F.col("region").isNotNull())
    regions = earliest_per_key(known, ["warehouse_id"], ["_batch", "_landed_at", "region"])

    def gold(bronze: DataFrame, regions: DataFrame, keep: str) -> DataFrame:
        silver = cleanse_shipments(bronze, carriers, run_ts, rules, small_carriers=small_carriers, keep=[keep])
        return gold_rows(silver, regions, small_warehouses, keep=[keep])

    after = gold(mended, regions, "_plain").select("shipment_id", "_plain.*", F.struct(*GOLD_COLUMNS).alias("_mended"))
    compared = sorted(c for c in GOLD_COLUMNS if c not in ("shipment_id", "copied_at"))
    both = gold(after, warehouses, "_mended").select("_mended.*", *[F.col(c).alias(f"_old_{c}") for c in compared])
    return both.select(*GOLD_COLUMNS, differing_columns(compared).alias("changed_columns"))
