"""Approximate statistics, audit sampling and volume forecasting over gold and landings.

Approximate aggregates use Spark's mergeable sketches (Greenwald-Khanna quantiles,
HyperLogLog++), which aggregate partially per task, so their memory is fixed per group
whatever the group's size, including the largest carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.metrics import transit_days

# Quantile sketches answer within 1/accuracy of the exact rank.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_transit_percentiles(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile transit days per carrier (values present in the data)."""
    days = transit_days()
    rows = gold.where(days.isNotNull())
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return rows.groupBy("carrier_name").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q")).select(
        "carrier_name",
        "shipments",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_distinct_orders_by_region(gold: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact shipments and estimated distinct orders per region (HyperLogLog++)."""
    return gold.groupBy("region").agg(
        F.count(F.lit(1)).alias("shipments"), F.approx_count_distinct("order_id", rsd).alias("approx_orders")
    )


def carrier_heavy_hitters(shipment_landings: DataFrame, share: float = 0.05) -> DataFrame:
    """Raw carrier ids holding at least `share` of all landed rows, with their row counts.

    Counting per id aggregates partially in every task (one row per id and task crosses the
    shuffle), so the hot ids that this report looks for cost nothing extra. The threshold is
    applied with the total as a scalar subquery of the same plan.
    """
    total = shipment_landings.select(F.count(F.lit(1))).scalar()
    counts = shipment_landings.where(F.col("carrier_id").isNotNull()).groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.where(F.col("approx_rows") >= total * F.lit(share))


def approx_weight_quantiles(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Weight quartiles per warehouse (values present in the data)."""
    rows = gold.where(F.col("weight").isNotNull())
    q = F.percentile_approx("weight", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q")).select(
        "warehouse_id",
        "shipments",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def stratified_sample(gold: DataFrame, stratum: str, rate: float, seed: int, key: str = "shipment_id") -> DataFrame:
    """A reproducible sample of about `rate` of every stratum, with at least one row each.

    Each row gets a pseudo-random draw from a hash of (seed, key): rows with a draw below
    `rate` are taken, and so is the row with the smallest draw of every stratum. Draws are
    uniform and independent of the data order, so every row of a stratum has the same chance,
    and the same seed always gives the same rows. The per-stratum minimum is a partial
    aggregate, so even a stratum holding a third of all rows costs one row per task.
    """
    draw = (F.abs(F.xxhash64(F.lit(seed), F.col(key))) % F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = gold.withColumn("_draw", draw)
    firsts = drawn.groupBy(stratum).agg(F.min(F.struct("_draw", key)).alias("_m")).select(
        F.col(f"_m.{key}").alias(key)
    )
    by_rate = drawn.where(F.col("_draw") < rate).select(key)
    chosen = by_rate.unionByName(firsts).distinct()
    return drawn.join(chosen, key, "left_semi").drop("_draw")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL equals NULL, so shipments without a region keep their history."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    matches = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, matches, "left").drop(*(f"_right_{k}" for k in keys))


def daily_volume_forecast(gold: DataFrame, horizon_days: int = 14, history_weeks: int = 8) -> DataFrame:
    """Shipments per region for each of the next `horizon_days` days after the last ship date.

    Seasonal-naive by weekday: the forecast for a day is the mean daily volume on the same
    weekday over the last `history_weeks` weeks of the region's history (days without
    shipments count as zero), scaled by the ratio of the last four weeks' volume to the
    whole window's weekly average, which carries a recent trend forward.
    """
    rows = gold.where(F.col("ship_date").isNotNull())
    daily = rows.groupBy("region", "ship_date").agg(F.count(F.lit(1)).alias("shipments"))
    last_day = rows.select(F.max("ship_date")).scalar()
    window_days = 7 * history_weeks
    regions = daily.select("region").distinct()
    # Every (region, day) of the history window, zero-filled: a generated calendar per region.
    grid = regions.select(
        "region", F.explode(F.sequence(F.date_sub(last_day, window_days - 1), last_day)).alias("ship_date")
    )
    filled = _join_null_safe(grid, daily, ["region", "ship_date"]).fillna(0, ["shipments"])
    recent = F.datediff(last_day, F.col("ship_date")) < 28
    per_region = filled.groupBy("region").agg(
        (F.sum(F.when(recent, F.col("shipments")).otherwise(0)) / 4.0).alias("_recent_week"),
        (F.sum("shipments") / float(history_weeks)).alias("_avg_week"),
    )
    by_weekday = filled.groupBy("region", F.dayofweek("ship_date").alias("_dow")).agg(
        F.avg("shipments").alias("_dow_mean")
    )
    plan = regions.select(
        "region", F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon_days))).alias("forecast_date")
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    trend = F.when(F.col("_avg_week") > 0, F.col("_recent_week") / F.col("_avg_week")).otherwise(F.lit(1.0))
    return (
        _join_null_safe(_join_null_safe(plan, by_weekday, ["region", "_dow"]), per_region, ["region"])
        .select(
            "region",
            "forecast_date",
            F.round(F.coalesce(F.col("_dow_mean"), F.lit(0.0)) * trend, 2).alias("forecast_shipments"),
        )
    )
