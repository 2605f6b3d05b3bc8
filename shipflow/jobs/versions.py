"""What past dashboards showed: names at landing, gold's versions and monthly restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.jobs.common import GOLD_SQL_CTES, checked_landings, duck_canonical_carrier
from shipflow.jobs.pipeline import FIRST_RUN, RUN_INTERVAL
from shipflow.plans import versions
from shipflow.sources.store import new_job_dir


def carrier_name_at_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment's carrier name when it first landed, beside today's."""
    land, checks = checked_landings(spark, source_dir)
    return versions.carrier_name_at_landing(land.shipments, land.carriers, small_carriers=checks.small_carriers)


def gold_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written history of gold: every version of every shipment with the runs that showed it."""
    land, checks = checked_landings(spark, source_dir)
    history = versions.gold_versions(
        land.shipments, land.carriers, land.warehouses, small_carriers=checks.small_carriers, small_warehouses=checks.small_warehouses
    )
    path = f"{new_job_dir(spark, 'gold_version_history')}/versions"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def month_end_runs(last_run: int) -> list[tuple[date, int]]:
    """Each calendar month up to that of `last_run`, with the last run that takes place in it."""
    last_of: dict[date, int] = {}
    for run in range(1, last_run + 1):
        last_of[(FIRST_RUN + RUN_INTERVAL * (run - 1)).date().replace(day=1)] = run
    return sorted(last_of.items())


def monthly_kpi_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ship month's KPIs in every month-end report."""
    land, _ = checked_landings(spark, source_dir)
    last = max(df.agg(F.coalesce(F.max("_batch"), F.lit(0))).first()[0] for df in (land.shipments, land.carriers, land.warehouses))
    return versions.restated_kpis(gold_version_history(spark, source_dir), month_end_runs(last))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

CARRIER_NAME_AT_LANDING_SQL = f"""WITH {GOLD_SQL_CTES},
f AS (SELECT shipment_id, min(_batch) AS first_batch FROM shipment_landings GROUP BY shipment_id)
SELECT b.shipment_id, b.carrier_id, f.first_batch, {duck_canonical_carrier('''(
    SELECT arg_max(c.carrier_name, (c._batch, c._landed_at, coalesce(c.carrier_name, ''), c.carrier_name IS NOT NULL))
    FROM carrier_landings c WHERE c.carrier_id = b.carrier_id AND c._batch <= f.first_batch)''')} AS name_then,
  g.carrier_name AS name_now
FROM bronze_s b JOIN f USING (shipment_id) JOIN gold g USING (shipment_id)"""
