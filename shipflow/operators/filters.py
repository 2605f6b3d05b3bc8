"""Dashboard filters and the shipment id search as Column predicates.

Values are compared as literals, never pasted into SQL text, so quotes, backslashes, `%` and
`_` in user input are matched as themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportFilter:
    """Filters of the report page; a field left as None switches that filter off.

    region and status match exactly (case-sensitive, no trimming), so a NULL region never
    matches. The date range applies to ship_date, both ends included, only when both ends are
    given; it drops undated rows. search keeps shipment ids containing the text, ignoring case.
    """

    region: str | None = None
    status: str | None = None
    ship_from: date | None = None
    ship_to: date | None = None
    search: str | None = None


def filter_predicate(f: ReportFilter) -> Column:
    """The AND of the active region, status and ship-date filters (TRUE when none is active)."""
    cond = F.lit(True)
    if f.region is not None:
        cond = cond & (F.col("region") == F.lit(f.region))
    if f.status is not None:
        cond = cond & (F.col("status") == F.lit(f.status))
    if f.ship_from is not None and f.ship_to is not None:
        cond = cond & F.col("ship_date").between(F.lit(f.ship_from), F.lit(f.ship_to))
    return cond


def search_predicate(text: str | None, column: str = "shipment_id") -> Column:
    """Case-insensitive literal substring match; an empty or absent text matches every row."""
    if not text:
        return F.lit(True)
    return F.lower(F.col(column)).contains(text.lower())


def apply_filters(df: DataFrame, f: ReportFilter | None, with_search: bool = False) -> DataFrame:
    """Rows passing the filter (and the id search when `with_search`).

    On a gold snapshot partitioned by `ship_month`, the ship-date range is also stated on the
    partition column, so only the months in range are read.
    """
    if f is None:
        return df
    cond = filter_predicate(f)
    if "ship_month" in df.columns and f.ship_from is not None and f.ship_to is not None:
        cond = cond & F.col("ship_month").between(F.trunc(F.lit(f.ship_from), "month"), F.trunc(F.lit(f.ship_to), "month"))
    if with_search:
        cond = cond & search_predicate(f.search)
    return df.where(cond)
