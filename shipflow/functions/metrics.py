"""Exact KPI aggregates shared by every report.

Means and ratios are rounded half away from zero to one decimal with integer arithmetic, so
results do not depend on summation order or double rounding. Weights are summed as
DECIMAL(28,6), which is exact and still a fixed-width buffer for the hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DELIVERED, FAILED_CLASS, PENDING

WEIGHT_DECIMAL = "decimal(28,6)"


def round_ratio(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """numerator / denominator rounded half away from zero to `digits` decimals, as a double.

    Both sides are integral (long) columns; the result is NULL when the denominator is 0 or
    NULL. Uses only integer arithmetic before the final scaling, so it is exact.
    """
    scale = 10**digits
    num = numerator.cast("long")
    den = denominator.cast("long")
    twice = F.abs(num) * (2 * scale) + den
    quotient = (twice - F.pmod(twice, 2 * den)) / (2 * den)
    return F.when(den > 0, F.signum(num) * quotient / scale)


def transit_days(ship: Column | str = "ship_date", delivery: Column | str = "delivery_date") -> Column:
    """Whole days from shipping to delivery; NULL unless both dates are present."""
    ship = F.col(ship) if isinstance(ship, str) else ship
    delivery = F.col(delivery) if isinstance(delivery, str) else delivery
    return F.datediff(delivery, ship)


def mean_days(days: Column) -> Column:
    """Exact mean of a day count over non-NULL values, rounded to one decimal."""
    return round_ratio(F.sum(days), F.count(days))


def total_weight(weight: Column | str = "weight") -> Column:
    """Sum of non-NULL weights, each taken to six decimals, rounded to one decimal; NULL if none."""
    weight = F.col(weight) if isinstance(weight, str) else weight
    return F.round(F.sum(weight.cast(WEIGHT_DECIMAL)), 1).cast("double")


def kpi_aggregates(status: str = "status") -> dict[str, Column]:
    """The seven headline KPIs as aggregate expressions, keyed by output column name.

    One pass over the rows computes all of them; counts are 0 on empty input.
    """
    s = F.col(status)
    delivered = F.count_if(s == DELIVERED)
    failed = F.count_if(s.isin(*FAILED_CLASS))
    return {
        "total_shipments": F.count(F.lit(1)),
        "avg_days_in_transit": mean_days(transit_days()),
        "total_weight_kg": total_weight(),
        "pending_shipments": F.count_if(s == PENDING),
        "delivered_shipments": delivered,
        "failed_shipments": failed,
        "success_rate": round_ratio(delivered * 100, delivered + failed),
    }


KPI_COLUMNS = [
    "total_shipments",
    "avg_days_in_transit",
    "total_weight_kg",
    "pending_shipments",
    "delivered_shipments",
    "failed_shipments",
    "success_rate",
]


def kpi_totals(gold_rows: DataFrame, sign: Column | None = None) -> DataFrame:
    """Additive raw totals behind the KPIs of a set of gold rows (one row).

    Every total is a count or an exact sum, so totals of disjoint row sets add up. With a
    `sign` column of +1/-1, rows marked -1 are subtracted: the streaming KPI job stores the
    totals of new rows minus those of the rows they replace.
    """
    one = F.lit(1) if sign is None else sign
    s = F.col("status")
    days = transit_days()

    def signed_count(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, one).otherwise(0)), F.lit(0)).cast("long")

    return gold_rows.agg(
        signed_count(F.lit(True)).alias("n"),
        signed_count(days.isNotNull()).alias("n_days"),
        F.coalesce(F.sum(days * one), F.lit(0)).cast("long").alias("sum_days"),
        signed_count(F.col("weight").isNotNull()).alias("n_weight"),
        F.coalesce(F.sum(F.col("weight").cast(WEIGHT_DECIMAL) * one), F.lit(0)).cast("decimal(38,6)").alias(
            "sum_weight"
        ),
        signed_count(s == PENDING).alias("pending"),
        signed_count(s == DELIVERED).alias("delivered"),
        signed_count(s.isin(*FAILED_CLASS)).alias("failed"),
    )


TOTAL_COLUMNS = ["n", "n_days", "sum_days", "n_weight", "sum_weight", "pending", "delivered", "failed"]


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """The seven KPIs from summed raw totals (see `kpi_totals`)."""
    return totals.select(
        F.col("n").alias("total_shipments"),
        round_ratio(F.col("sum_days"), F.col("n_days")).alias("avg_days_in_transit"),
        F.when(F.col("n_weight") > 0, F.round(F.col("sum_weight"), 1).cast("double")).alias("total_weight_kg"),
        F.col("pending").alias("pending_shipments"),
        F.col("delivered").alias("delivered_shipments"),
        F.col("failed").alias("failed_shipments"),
        round_ratio(F.col("delivered") * 100, F.col("delivered") + F.col("failed")).alias("success_rate"),
    )
