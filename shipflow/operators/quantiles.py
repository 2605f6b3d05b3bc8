"""Exact quantiles of groups of any size, without bringing a group together in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float], width: float) -> DataFrame:
    """`keys`, n (non-NULL values) and, for quantile i, lower_i, upper_i and fraction_i.

    The quantile is lower + fraction * (upper - lower): with the values in ascending order, the one
    at position 1 + q(n - 1), interpolated between neighbours. NULL keys form groups.

    Values are first counted in steps of `width`. These counts tell in which step each wanted position lies, and
    only the values of those steps are counted one by one. Both counts start within the tasks that hold
    the rows, so a group with a third of all rows costs no task more than a small one.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.floor(F.col(value) / width).alias("_step"), F.col(value).alias("_value"))
    counted = counted.agg(F.count(F.lit(1)).alias("_n"))
    steps = counted.groupBy(*keys, "_step").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(*keys)
    running = whole.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("n", F.sum("_n").over(whole)).withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    ranks = []
    for i, q in enumerate(quantiles):
        position = F.lit(q) * (F.col("n") - 1)
        ranks += [F.struct(F.lit(2 * i).alias("which"), F.floor(position).alias("rank")), F.struct(F.lit(2 * i + 1).alias("which"), F.ceil(position).alias("rank"))]
    inside = F.filter(F.array(*ranks), lambda r: (r["rank"] >= F.col("_before")) & (r["rank"] < F.col("_before") + F.col("_n")))
    wanted = steps.withColumn("_ranks", inside).where(F.size("_ranks") > 0).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_step").alias("_at"), "n", "_before", "_ranks")

    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_step") == F.col("_at"))
    near = counted.join(wanted, same)
    up_to = Window.partitionBy(*keys, "_step").orderBy("_value")
    near = near.withColumn("_end", F.col("_before") + F.sum("_n").over(up_to))
    hit = F.filter("_ranks", lambda r: (r["rank"] >= F.col("_end") - F.col("_n")) & (r["rank"] < F.col("_end")))
    found = near.select(*keys, "n", "_value", F.explode(hit).alias("_rank"))
    columns = []
    for i, q in enumerate(quantiles):
        position = F.lit(q) * (F.col("n") - 1)
        for which, name in ((2 * i, "lower"), (2 * i + 1, "upper")):
            columns.append(F.max(F.when(F.col("_rank.which") == which, F.col("_value"))).alias(f"{name}_{i}"))
        columns.append(F.max(position - F.floor(position)).alias(f"fraction_{i}"))
    return found.groupBy(*keys, "n").agg(*columns)
