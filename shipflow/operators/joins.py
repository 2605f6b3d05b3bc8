"""Dimension lookups with a checked broadcast.

A dimension is broadcast only after a bounded count proves it small; beyond the bound the
join is left to the planner (sort-merge with AQE skew splitting), so a dimension that grows
with the data never becomes an oversized broadcast. Facts never move for a small dimension,
which also makes the lookup immune to skewed keys such as one carrier holding a third of all
shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension is not broadcast. Dimension rows here are a key and one or two
# short strings, so this bound keeps a broadcast to a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the DataFrame holds at most `max_rows` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def rows_at_most(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when a table has at most `max_rows` rows. On an unfiltered Parquet scan the count is
    answered from file footers, so this proves a bound for everything derived from the table."""
    return df.count() <= max_rows


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The dimension with a broadcast hint when it is proven small, else unchanged."""
    return F.broadcast(dim) if is_small(dim, max_rows) else dim


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: list[str],
    small: bool | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join `columns` of a dimension onto facts by exact key; unknown keys give NULLs.

    The dimension key must be unique (callers pass a keyed layer table), so the fact row count
    is preserved. `small` says whether the caller has already proven the dimension small (for
    example from the row count of the table it was derived from); None checks it here.
    """
    d = dim.select(F.col(dim_key).alias("_dim_key"), *columns)
    if small is None:
        small = is_small(d, max_rows)
    d = F.broadcast(d) if small else d
    return fact.join(d, fact[fact_key] == d["_dim_key"], "left").drop("_dim_key")
