"""Handing bounded results to a caller (a dashboard, a notebook) as pandas frames.

Only small, already-aggregated results should leave the cluster. `to_pandas` refuses a result
larger than its bound instead of pulling an unbounded table into the driver; the transfer
itself is Arrow-batched.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame

DEFAULT_MAX_ROWS = 100_000


class ResultTooLarge(ValueError):
    """A result meant for a caller has more rows than the caller accepts."""


def to_pandas(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> pd.DataFrame:
    """The rows of a bounded result as a pandas frame; raises when there are more than max_rows."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    try:
        frame = df.limit(max_rows + 1).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", previous)
    if len(frame) > max_rows:
        raise ResultTooLarge(f"result has more than {max_rows} rows")
    return frame


def preview(df: DataFrame, n: int = 5, order_by: list[str | Column] | None = None) -> pd.DataFrame:
    """A few rows of a table for a quick look; ordered (hence repeatable) when `order_by` is given.

    Sort + limit plans as a top-k per task, so previewing a large table never sorts it whole.
    """
    rows = df.orderBy(*order_by) if order_by else df
    return to_pandas(rows.limit(n), n)
