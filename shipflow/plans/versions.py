"""What the layers showed in the past: names in force, gold's versions run by run, and restated KPIs.

A carrier's and a warehouse's versions are few, so each is kept as one list in one dimension row. Facts look their
list up by id and pick the version in force at their own landing run; no join compares runs with runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES, canonical_carrier, canonical_status, positive_or_null, repair_delivery_date, safe_date
from shipflow.functions.metrics import KPI_COLUMNS, kpi_aggregates
from shipflow.operators.joins import lookup
from shipflow.operators.merge import earliest_per_key
from shipflow.plans.history import current_and_first_landing
from shipflow.plans.layers import GOLD_COLUMNS, SHIPMENT_VERSION_ORDER

Rules = Sequence[tuple[str, str]]


def carrier_versions(carrier_landings: DataFrame, rules: Rules = DEFAULT_CARRIER_RULES) -> DataFrame:
    """carrier_id and its canonical names as `names`: structs of run and name, in the order of runs."""
    latest = F.max(F.struct("_landed_at", "carrier_name")).alias("_v")
    by_run = carrier_landings.groupBy("carrier_id", "_batch").agg(latest)
    version = F.struct(F.col("_batch").alias("run"), canonical_carrier("_v.carrier_name", rules).alias("name"))
    return by_run.groupBy("carrier_id").agg(F.sort_array(F.collect_list(version)).alias("names"))


def name_at(names: str, run: Column) -> Column:
    """The name in force after `run`; NULL if none had landed by then."""
    return F.try_element_at(F.filter(names, lambda v: v["run"] <= run), F.lit(-1))["name"]


def carrier_name_at_landing(
    shipment_landings: DataFrame, carrier_landings: DataFrame, rules: Rules = DEFAULT_CARRIER_RULES, small_carriers: bool | None = None
) -> DataFrame:
    """Each shipment with the carrier name in force when it first landed, and today's."""
    ships = current_and_first_landing(shipment_landings)
    named = lookup(ships, carrier_versions(carrier_landings, rules), "carrier_id", "carrier_id", ["names"], small_carriers)
    then = name_at("names", F.col("_first_batch"))
    return named.select("shipment_id", "carrier_id", F.col("_first_batch").alias("first_batch"), then.alias("name_then"), F.try_element_at("names", F.lit(-1))["name"].alias("name_now"))


def gold_versions(
    shipment_landings: DataFrame,
    carrier_landings: DataFrame,
    warehouse_landings: DataFrame,
    rules: Rules = DEFAULT_CARRIER_RULES,
    small_carriers: bool | None = None,
    small_warehouses: bool | None = None,
) -> DataFrame:
    """Every version of a shipment that gold has shown, from run `valid_from` up to, not including, `valid_to`.

    A version can start with a landing row of the shipment, a new name of its carrier or the first landing of its
    warehouse. Starts that change no gold column are dropped. One shuffle by shipment id serves all steps.
    """
    by_run = shipment_landings.repartition("shipment_id").groupBy("shipment_id", "_batch")
    winners = by_run.agg(F.max(F.struct(*SHIPMENT_VERSION_ORDER)).alias("_v"))
    by_shipment = Window.partitionBy("shipment_id")
    until = F.lead("_batch").over(by_shipment.orderBy("_batch"))
    landed = winners.select("shipment_id", "_batch", until.alias("_until"), *[F.col(f"_v.{c}").alias(c) for c in SHIPMENT_VERSION_ORDER[2:]])

    first = earliest_per_key(warehouse_landings, ["warehouse_id"], ["_batch", "_landed_at", "region"])
    regions = first.select("warehouse_id", F.struct(F.col("_batch").alias("run"), F.col("region").alias("name")).alias("_region"))
    wide = lookup(landed, carrier_versions(carrier_landings, rules), "carrier_id", "carrier_id", ["names"], small_carriers)
    wide = lookup(wide, regions, "warehouse_id", "warehouse_id", ["_region"], small_warehouses)

    others = F.concat(F.coalesce("names.run", F.array().cast("array<bigint>")), F.array("_region.run"))
    between = F.filter(others, lambda run: (run > F.col("_batch")) & (F.col("_until").isNull() | (run < F.col("_until"))))
    starts = F.array_distinct(F.concat(F.array("_batch"), between))
    ship = safe_date("ship_date")
    shown = wide.select(
        "shipment_id", "order_id", "warehouse_id", ship.alias("ship_date"), repair_delivery_date(ship, safe_date("delivery_date")).alias("delivery_date"),
        canonical_status("status").alias("status"), positive_or_null("weight").alias("weight"), "names", "_region", F.explode(starts).alias("valid_from"),
    )
    run = F.col("valid_from")
    region = F.when(F.col("_region.run") <= run, F.col("_region.name"))
    shown = shown.withColumn("carrier_name", name_at("names", run)).withColumn("region", region).drop("names", "_region")

    columns = [c for c in GOLD_COLUMNS if c != "copied_at"]
    order = by_shipment.orderBy("valid_from")
    row = F.struct(*columns)
    changed = shown.withColumn("_before", F.lag(row).over(order)).where(~row.eqNullSafe(F.col("_before")))
    return changed.select(*columns, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def restated_kpis(versions: DataFrame, reports: Sequence[tuple[date, int]]) -> DataFrame:
    """The KPIs of each ship month as each report showed them.

    `reports` gives every report's month and the last run that it saw. A version of a shipment counts in the reports
    drawn while it was valid.
    """
    drawn = F.array(*[F.struct(F.lit(month).alias("month"), F.lit(run).cast("long").alias("run")) for month, run in reports])
    seen = F.filter(drawn, lambda r: (r["run"] >= F.col("valid_from")) & (F.col("valid_to").isNull() | (r["run"] < F.col("valid_to"))))
    rows = versions.where(F.col("ship_date").isNotNull()).withColumn("_report", F.explode(seen))
    aggregates = kpi_aggregates()
    by_month = rows.groupBy(F.col("_report.month").alias("report_month"), F.trunc("ship_date", "month").alias("ship_month"))
    return by_month.agg(*[aggregates[c].alias(c) for c in KPI_COLUMNS])
