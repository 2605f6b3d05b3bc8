"""The dashboard from a small summary instead of gold, and reports that need more than gold's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DELIVERED, FAILED_CLASS, PENDING, canonical_status, repair_delivery_date, safe_date
from shipflow.functions.metrics import WEIGHT_DECIMAL, kpis_from_totals, round_ratio, transit_days
from shipflow.operators.filters import ReportFilter, apply_filters
from shipflow.operators.quantiles import exact_quantiles
from shipflow.plans.history import current_and_first_landing

MICROSECONDS_PER_HOUR = 3_600_000_000


def dashboard_summary(gold: DataFrame) -> DataFrame:
    """Gold's addable measures for each region, status, ship date and carrier.

    Its size follows the number of such combinations, not of shipments, and the three functions below
    answer any of the dashboard's filters from it exactly.
    """
    days = transit_days()
    return gold.groupBy("region", "status", "ship_date", "carrier_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(days).alias("dated_shipments"),
        F.coalesce(F.sum(days), F.lit(0)).cast("long").alias("transit_days"),
        F.sum(F.col("weight").cast(WEIGHT_DECIMAL)).cast("decimal(38,6)").alias("weight_kg"),
    )


def _total(column: str, condition=None):
    value = F.col(column) if condition is None else F.when(condition, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def summary_kpis(summary: DataFrame, filters: ReportFilter | None = None) -> DataFrame:
    """The headline KPIs of `plans.reports.kpi_summary`."""
    status = F.col("status")
    totals = apply_filters(summary, filters).agg(
        _total("shipments").alias("n"),
        _total("dated_shipments").alias("n_days"),
        _total("transit_days").alias("sum_days"),
        F.count("weight_kg").alias("n_weight"),
        F.sum("weight_kg").alias("sum_weight"),
        _total("shipments", status == PENDING).alias("pending"),
        _total("shipments", status == DELIVERED).alias("delivered"),
        _total("shipments", status.isin(*FAILED_CLASS)).alias("failed"),
    )
    return kpis_from_totals(totals)


def _averages(summary: DataFrame, filters: ReportFilter | None, group: str, name: str) -> DataFrame:
    rows = apply_filters(summary, filters).where("dated_shipments > 0").groupBy(F.col(group).alias(name))
    return rows.agg(_total("dated_shipments").alias("total_shipments"), round_ratio(F.sum("transit_days"), F.sum("dated_shipments")).alias("avg_days"))


def summary_carrier_performance(summary: DataFrame, filters: ReportFilter | None = None) -> DataFrame:
    """The carrier ranking of `plans.reports.carrier_performance`."""
    rows = _averages(summary, filters, "carrier_name", "carrier_name").drop("total_shipments")
    return rows.orderBy(F.col("avg_days").asc_nulls_last(), F.col("carrier_name").asc_nulls_last())


def summary_regions(summary: DataFrame, filters: ReportFilter | None = None) -> DataFrame:
    """The regional table of `plans.reports.regional_summary`."""
    rows = _averages(summary, filters, "region", "warehouse_region")
    return rows.orderBy(F.col("total_shipments").desc(), F.col("warehouse_region").asc_nulls_last())


def carrier_feed_latency(shipment_landings: DataFrame) -> DataFrame:
    """Median and 90th percentile of the hours from shipping to first landing, per carrier feed and ship month."""
    ships = current_and_first_landing(shipment_landings).withColumn("ship_date", safe_date("ship_date"))
    waited = F.expr("timestampdiff(MICROSECOND, CAST(ship_date AS TIMESTAMP_NTZ), _first_landed_at)")
    rows = ships.where(F.col("ship_date").isNotNull()).select("carrier_id", F.trunc("ship_date", "month").alias("ship_month"), waited.alias("waited"))
    found = exact_quantiles(rows, ["carrier_id", "ship_month"], "waited", [0.5, 0.9], MICROSECONDS_PER_HOUR)

    def hours(i: int):
        return (F.col(f"lower_{i}") + F.col(f"fraction_{i}") * (F.col(f"upper_{i}") - F.col(f"lower_{i}"))) / MICROSECONDS_PER_HOUR

    return found.select("carrier_id", "ship_month", F.col("n").alias("shipments"), hours(0).alias("median_hours"), hours(1).alias("p90_hours"))


def promised_dates(shipment_landings: DataFrame) -> DataFrame:
    """shipment_id and the delivery date of its earliest pending landing that has one."""
    ship, delivery = safe_date("ship_date"), safe_date("delivery_date")
    rows = shipment_landings.where(canonical_status("status") == PENDING)
    rows = rows.select("shipment_id", "_batch", "_landed_at", repair_delivery_date(ship, delivery).alias("promised")).where(F.col("promised").isNotNull())
    return rows.groupBy("shipment_id").agg(F.min(F.struct("_batch", "_landed_at", "promised"))["promised"].alias("promised"))


def on_time_delivery(gold: DataFrame, promised: DataFrame) -> DataFrame:
    """Per carrier, how many delivered shipments arrived by the date first promised, and by how many days they missed it."""
    rows = gold.where((F.col("status") == DELIVERED) & F.col("delivery_date").isNotNull()).join(promised, "shipment_id")
    late = F.datediff("delivery_date", "promised")
    in_time = F.count_if(late <= 0)
    return rows.groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        in_time.alias("on_time_shipments"),
        round_ratio(in_time * 100, F.count(F.lit(1))).alias("on_time_pct"),
        round_ratio(F.sum(late), F.count(F.lit(1))).alias("avg_days_late"),
    )


def weight_unit_errors(gold: DataFrame, carriers_of: DataFrame, factor: int = 100) -> DataFrame:
    """Shipments that weigh over `factor` times the median, as weights sent in grams do, with the weight in kilograms.

    `carriers_of` gives each shipment's raw carrier_id.
    """
    rows = gold.where(F.col("weight").isNotNull()).select("shipment_id", "weight", F.lit(1).alias("all"))
    median = exact_quantiles(rows, ["all"], "weight", [0.5], 1.0)
    # Both sides as decimals and doubled, so that exactly `factor` times the typical weight is not above it.
    typical = median.select((F.col("lower_0").cast(WEIGHT_DECIMAL) + F.col("upper_0").cast(WEIGHT_DECIMAL)).alias("twice")).scalar()
    heavy = rows.where(F.col("weight").cast(WEIGHT_DECIMAL) * 2 > typical * factor)
    joined = heavy.join(carriers_of.select("shipment_id", "carrier_id"), "shipment_id", "left")
    return joined.select("shipment_id", "carrier_id", "weight", (F.col("weight") / 1000).alias("corrected_weight"))
