"""Reports over the gold table: the dashboard's queries and the wider KPI analytics.

Every report takes a gold DataFrame and returns a small result DataFrame. Grouped reports
aggregate with partial (map-side) aggregation, so only one row per group and task crosses
the shuffle regardless of skew. Orderings are total (ties broken by the group name), so
results are reproducible.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DELIVERED, PENDING
from shipflow.functions.metrics import (
    KPI_COLUMNS,
    kpi_aggregates,
    mean_days,
    total_weight,
    transit_days,
)
from shipflow.operators.filters import ReportFilter, apply_filters, search_predicate

DETAIL_COLUMNS = [
    "shipment_id",
    "order_id",
    "carrier_name",
    "region",
    "ship_date",
    "delivery_date",
    "status",
    "weight",
]


def _both_dates(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("ship_date").isNotNull() & F.col("delivery_date").isNotNull())


def region_options(gold: DataFrame) -> DataFrame:
    """Distinct regions for the region filter, ascending by code point, NULL last."""
    return gold.select("region").distinct().orderBy(F.col("region").asc_nulls_last())


def status_options(gold: DataFrame) -> DataFrame:
    """Distinct canonical statuses for the status filter, ascending."""
    return gold.select("status").distinct().orderBy(F.col("status").asc_nulls_last())


def ship_date_bounds(gold: DataFrame, today: date) -> DataFrame:
    """Earliest and latest ship date; the week before `today` when gold has no ship date."""
    return gold.agg(
        F.coalesce(F.min("ship_date"), F.lit(today - timedelta(days=7))).alias("min_s"),
        F.coalesce(F.max("ship_date"), F.lit(today)).alias("max_s"),
    )


def kpi_summary(gold: DataFrame, filters: ReportFilter | None = None) -> DataFrame:
    """The seven headline KPIs in one row (always one row, even when nothing matches)."""
    aggs = kpi_aggregates()
    return apply_filters(gold, filters).agg(*[aggs[c].alias(c) for c in KPI_COLUMNS])


def default_page_filter(gold: DataFrame, today: date) -> ReportFilter:
    """The filter the dashboard opens with: the full ship-date range (drops undated rows)."""
    bounds = ship_date_bounds(gold, today).first()
    return ReportFilter(ship_from=bounds["min_s"], ship_to=bounds["max_s"])


def kpi_summary_default_page(gold: DataFrame, today: date) -> DataFrame:
    """KPIs restricted to [min ship date, max ship date], as the page first shows them.

    Every non-NULL ship date lies within the bounds by their definition, and when gold has no
    ship date at all no row can match the fallback range either, so the range filter keeps
    exactly the dated rows: one pass over gold, no bounds query first. `today` only matters
    for the displayed range (see `default_page_filter`), not for the result.
    """
    aggs = kpi_aggregates()
    return gold.where(F.col("ship_date").isNotNull()).agg(*[aggs[c].alias(c) for c in KPI_COLUMNS])


def carrier_performance(gold: DataFrame, filters: ReportFilter | None = None) -> DataFrame:
    """Mean transit days per carrier over rows with both dates; fastest first."""
    rows = _both_dates(apply_filters(gold, filters))
    return (
        rows.groupBy("carrier_name")
        .agg(mean_days(transit_days()).alias("avg_days"))
        .orderBy(F.col("avg_days").asc_nulls_last(), F.col("carrier_name").asc_nulls_last())
    )


def regional_summary(gold: DataFrame, filters: ReportFilter | None = None) -> DataFrame:
    """Shipments and mean transit days per region over rows with both dates; busiest first."""
    rows = _both_dates(apply_filters(gold, filters))
    return (
        rows.groupBy(F.col("region").alias("warehouse_region"))
        .agg(F.count(F.lit(1)).alias("total_shipments"), mean_days(transit_days()).alias("avg_days"))
        .orderBy(F.col("total_shipments").desc(), F.col("warehouse_region").asc_nulls_last())
    )


def recent_shipments(gold: DataFrame, filters: ReportFilter | None = None, k: int = 100) -> DataFrame:
    """The k most recently loaded shipments (ties by id); filters and id search applied.

    Sort + limit plans as a TakeOrderedAndProject: each task keeps its own top k and only
    those reach the final merge, so no full sort or shuffle of gold happens.
    """
    rows = apply_filters(gold, filters, with_search=True)
    return (
        rows.orderBy(F.col("copied_at").desc_nulls_last(), F.col("shipment_id").asc_nulls_last())
        .limit(k)
        .select(*DETAIL_COLUMNS)
    )


def shipment_id_search(gold: DataFrame, text: str) -> DataFrame:
    """Every gold shipment whose id contains `text`, ignoring case; no row limit."""
    return gold.where(search_predicate(text)).select(*DETAIL_COLUMNS)


def carrier_scorecard(gold: DataFrame) -> DataFrame:
    """The headline KPIs per carrier (NULL carrier its own group)."""
    aggs = kpi_aggregates()
    cols = [
        "total_shipments",
        "pending_shipments",
        "delivered_shipments",
        "failed_shipments",
        "success_rate",
        "avg_days_in_transit",
        "total_weight_kg",
    ]
    return gold.groupBy("carrier_name").agg(*[aggs[c].alias(c) for c in cols])


def monthly_kpi_trend(gold: DataFrame) -> DataFrame:
    """The headline KPIs per calendar month of ship date (undated rows left out)."""
    aggs = kpi_aggregates()
    return (
        gold.where(F.col("ship_date").isNotNull())
        .groupBy(F.trunc("ship_date", "month").alias("ship_month"))
        .agg(*[aggs[c].alias(c) for c in KPI_COLUMNS])
    )


def region_status_rollup(gold: DataFrame) -> DataFrame:
    """Shipments by (region, status) with region subtotals and a grand total.

    `level` is 0 for a pair, 1 for a region subtotal and 2 for the grand total, so a subtotal
    is never confused with a genuine NULL region. One ROLLUP aggregate computes all levels.
    """
    return gold.rollup("region", "status").agg(
        F.grouping_id().cast("int").alias("_gid"), F.count(F.lit(1)).alias("shipments")
    ).select(
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).alias("level"),
        "region",
        "status",
        "shipments",
    )


def carrier_region_transit(gold: DataFrame) -> DataFrame:
    """Shipments and mean transit days per (carrier, region) over rows with both dates."""
    return (
        _both_dates(gold)
        .groupBy("carrier_name", "region")
        .agg(F.count(F.lit(1)).alias("shipments"), mean_days(transit_days()).alias("avg_days"))
    )


def daily_shipment_volume(gold: DataFrame) -> DataFrame:
    """Shipments, deliveries and weight per ship date (days without shipments are absent)."""
    return (
        gold.where(F.col("ship_date").isNotNull())
        .groupBy("ship_date")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("status") == DELIVERED).alias("delivered_shipments"),
            total_weight().alias("total_weight_kg"),
        )
    )


def rolling_7day_carrier_volume(gold: DataFrame) -> DataFrame:
    """Each carrier's daily shipments and the total of the seven calendar days ending that day.

    The daily counts are aggregated first (partial aggregation absorbs carrier skew); the
    rolling sum is a RANGE window over day numbers, so days without rows count as zero.
    The window is partitioned by carrier over already-aggregated daily rows: at most one row
    per carrier and day, so even the largest carrier's partition stays small.
    """
    daily = (
        gold.where(F.col("ship_date").isNotNull())
        .groupBy("carrier_name", "ship_date")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )
    day_number = F.unix_date(F.col("ship_date"))
    window = Window.partitionBy("carrier_name").orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("shipments").over(window))


def carrier_speed_rank_by_region(gold: DataFrame, min_shipments: int = 30) -> DataFrame:
    """Rank carriers by mean transit days within each region, among carriers with enough rows.

    Equal means share a rank and the next rank is skipped (RANK semantics). The mean is exact
    (sum / count as a double of integer totals).
    """
    rows = _both_dates(gold).where(F.col("carrier_name").isNotNull() & F.col("region").isNotNull())
    grouped = (
        rows.groupBy("region", "carrier_name")
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum(transit_days()).alias("_days"))
        .where(F.col("shipments") >= min_shipments)
        .withColumn("avg_days", F.col("_days") / F.col("shipments"))
    )
    # Division is correctly rounded, so equal fractions give equal doubles and share a rank.
    window = Window.partitionBy("region").orderBy(F.col("avg_days").asc())
    return grouped.withColumn("speed_rank", F.rank().over(window).cast("int")).select(
        "region", "carrier_name", "shipments", "avg_days", "speed_rank"
    )


def top_carriers_by_volume(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the most shipments, ranked 1..k (ties by name)."""
    counted = gold.where(F.col("carrier_name").isNotNull()).groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("shipments")
    )
    top = counted.orderBy(F.col("shipments").desc(), F.col("carrier_name").asc()).limit(k)
    window = Window.orderBy(F.col("shipments").desc(), F.col("carrier_name").asc())
    return top.select(F.row_number().over(window).cast("int").alias("rank"), "carrier_name", "shipments")


def order_rollup(gold: DataFrame) -> DataFrame:
    """Shipments rolled up to orders: counts, deliveries, weight and date span per order."""
    return (
        gold.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("status") == DELIVERED).alias("delivered_shipments"),
            total_weight().alias("total_weight_kg"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("delivery_date").alias("last_delivery_date"),
        )
        .select(
            "order_id",
            "shipments",
            "delivered_shipments",
            (F.col("shipments") == F.col("delivered_shipments")).alias("all_delivered"),
            "total_weight_kg",
            "first_ship_date",
            "last_delivery_date",
        )
    )


def pending_backlog_aging(gold: DataFrame, as_of: date) -> DataFrame:
    """Pending shipments bucketed by age in days since shipping, as of a date."""
    age = F.datediff(F.lit(as_of), F.col("ship_date"))
    bucket = (
        F.when(F.col("ship_date").isNull(), "unknown")
        .when(age <= 2, "0-2")
        .when(age <= 7, "3-7")
        .when(age <= 30, "8-30")
        .otherwise("31+")
    )
    return (
        gold.where(F.col("status") == PENDING)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("shipments"), total_weight().alias("total_weight_kg"))
    )


def transit_days_histogram(gold: DataFrame) -> DataFrame:
    """Number of shipments per whole transit-day value, over rows with both dates."""
    return _both_dates(gold).groupBy(transit_days().alias("days")).agg(F.count(F.lit(1)).alias("shipments"))


def warehouse_daily_throughput(gold: DataFrame) -> DataFrame:
    """Shipments and weight per (warehouse, ship date), with the warehouse's region."""
    return (
        gold.where(F.col("ship_date").isNotNull())
        .groupBy("warehouse_id", "ship_date")
        .agg(
            F.first("region", ignorenulls=True).alias("region"),
            F.count(F.lit(1)).alias("shipments"),
            total_weight().alias("total_weight_kg"),
        )
        .select("warehouse_id", "region", "ship_date", "shipments", "total_weight_kg")
    )
