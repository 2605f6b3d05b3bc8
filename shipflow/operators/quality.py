"""Key constraints re-expressed as checks: NULL keys, repeated keys and orphan references.

`guard_*` functions are lazy: they return the same rows with an assertion evaluated as the
data flows, so a bad key fails the job that consumes them without an extra pass.
`require_*` functions are eager and cheap checks run before anything is written: an IS NULL
filter is pushed to the Parquet reader, whose row-group statistics skip clean files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A NULL or repeated key where a unique, non-NULL key is required."""


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def guard_non_null_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail any job reading these rows when a key column is NULL; otherwise pass rows through."""
    message = f"NULL key in {what} ({', '.join(keys)})"
    return df.withColumn(keys[0], F.when(_any_null(keys), F.raise_error(F.lit(message))).otherwise(F.col(keys[0])))


def guard_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail any job reading these rows when a key occurs twice (a merge may touch a row once)."""
    message = f"repeated key in {what} ({', '.join(keys)})"
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    # The check rewrites a key column that later steps use, so the optimizer cannot prune it.
    checked = F.when(F.col("_key_rows") > 1, F.raise_error(F.lit(message))).otherwise(F.col(keys[0]))
    return counted.withColumn(keys[0], checked).drop("_key_rows")


def require_non_null_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise KeyViolation before any write when some key column is NULL."""
    if not df.select(*keys).where(_any_null(keys)).isEmpty():
        raise KeyViolation(f"NULL key in {what} ({', '.join(keys)})")


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row count `n`."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | _any_null(keys))
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key exactly."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return child.where(F.col(child_key).isNotNull()).join(
        parents, F.col(child_key) == F.col("_parent_key"), "left_anti"
    )
