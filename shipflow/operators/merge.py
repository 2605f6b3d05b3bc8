"""Keyed merges, deduplication and high-water selection over plain DataFrames.

Each merge takes the current target state and a source and returns the new state; nothing
is ever deleted. Merges are joins and unions on the key, so they shuffle once on the key
(or not at all when one side is broadcast by the caller). Source keys must be unique: a
repeated source key fails the job unless the caller vouches for uniqueness with
`assume_unique=True` (for example after `latest_per_key`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.operators.quality import guard_unique_keys

EPOCH = datetime(1970, 1, 1)


def _order(columns: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        # NULL ranks below every value: last when taking the greatest, first for the smallest.
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def _one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], descending: bool) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*_order(order, descending))
    # row_number() == 1 plans as a WindowGroupLimit: each map task keeps only its best row per
    # key before the shuffle, so even a key holding a large share of the rows moves one row
    # per task, not all of them.
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole row with the greatest `order` tuple for every key (NULL lowest)."""
    return _one_per_key(df, keys, order, descending=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole row with the smallest `order` tuple for every key (NULL lowest)."""
    return _one_per_key(df, keys, order, descending=False)


def ntz_literal(ts: datetime) -> Column:
    """A timestamp-without-time-zone literal. Built from text, so neither the Python process's
    nor the session's time zone can shift it."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_load_time(df: DataFrame, run_ts: datetime, column: str = "copied_at") -> DataFrame:
    """Add the run's clock as a literal column; one value for the whole run."""
    return df.withColumn(column, ntz_literal(run_ts))


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        c = F.col(f"_t_{k}") == F.col(f"_s_{k}")
        cond = c if cond is None else cond & c
    return t.join(s, cond, "full_outer")


def _key_value(k: str) -> Column:
    return F.when(F.col("_in_s"), F.col(f"_s_{k}")).otherwise(F.col(f"_t_{k}")).alias(k)


def upsert_overwrite(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    assume_unique: bool = False,
) -> DataFrame:
    """Insert new keys; on a match overwrite the listed columns from the source, NULLs included.

    Other target columns keep their values. The source must have unique keys.
    """
    if not assume_unique:
        source = guard_unique_keys(source, keys, "upsert source")
    j = _joined(target, source, keys)
    out = [_key_value(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in columns:
            out.append(F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            fallback = F.col(f"_s_{c}") if c in source.columns else F.lit(None)
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(fallback).alias(c))
    return j.select(*out)


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], assume_unique: bool = False
) -> DataFrame:
    """Insert source rows whose key is not in the target; matched target rows stay untouched."""
    if not assume_unique:
        source = guard_unique_keys(source, keys, "insert source")
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def upsert_fill_null(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    assume_unique: bool = False,
) -> DataFrame:
    """Insert new keys; on a match set a listed column only where the stored value is NULL."""
    if not assume_unique:
        source = guard_unique_keys(source, keys, "fill source")
    j = _joined(target, source, keys)
    out = [_key_value(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in columns:
            out.append(
                F.when(F.col("_in_t"), F.coalesce(F.col(f"_t_{c}"), F.col(f"_s_{c}")))
                .otherwise(F.col(f"_s_{c}"))
                .alias(c)
            )
        else:
            fallback = F.col(f"_s_{c}") if c in source.columns else F.lit(None)
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(fallback).alias(c))
    return j.select(*out)


def replace_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], assume_unique: bool = False
) -> DataFrame:
    """Insert or replace whole rows by key: the source row wins wherever the key exists.

    An anti-join keeps the target rows the source does not touch; the union adds the source.
    Unlike a full outer join this keeps the source side's partitioning and can broadcast a
    small source.
    """
    if not assume_unique:
        source = guard_unique_keys(source, keys, "replace source")
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def rows_after_high_water(
    source: DataFrame, loaded: DataFrame, column: str, floor: datetime = EPOCH
) -> DataFrame:
    """Source rows strictly newer than the greatest `column` of what was already loaded.

    The mark falls back to `floor` when nothing was loaded; NULL stamps never qualify. The mark
    is a scalar subquery, so it stays one plan and shows up as a pushed-down scan filter.
    """
    mark = loaded.select(F.coalesce(F.max(column), ntz_literal(floor))).scalar()
    return source.where(F.col(column) > mark)
