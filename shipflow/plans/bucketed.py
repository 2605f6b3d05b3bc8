"""Shipment tables in the catalog, bucketed by shipment id so that merges leave stored rows where they are.

bronze.fact_shipments, silver.fact_shipments and golden.obt_shipments are split into the same number of buckets.
A merge shuffles only the newly landed rows to the buckets of their shipments; each task then joins one stored
bucket with its new rows and writes the bucket's next version, and silver and gold follow bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES
from shipflow.operators.merge import stamp_load_time
from shipflow.operators.quality import require_non_null_keys
from shipflow.plans import layers
from shipflow.sources.catalog import adopt_table, table_location
from shipflow.sources.store import new_run_id

BRONZE, SILVER, GOLD = "bronze.fact_shipments", "silver.fact_shipments", "golden.obt_shipments"
_VERSION = layers.SHIPMENT_VERSION_ORDER


def merge_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row for each shipment of either side, the one that landed last; neither side may repeat an id."""
    old = stored.select("shipment_id", F.struct(*_VERSION).alias("_old"))
    new = landed.select("shipment_id", F.struct(*_VERSION).alias("_new"))
    return old.join(new, "shipment_id", "full_outer").select("shipment_id", F.greatest("_old", "_new").alias("_v")).select("shipment_id", "_v.*")


@contextmanager
def _bucket_by_bucket(spark: SparkSession) -> Iterator[None]:
    """Makes scans read one bucket in each task even where no join asks for it, so that each bucket stays one file."""
    name = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def merge_into_buckets(
    shipment_landings: DataFrame,
    carriers: DataFrame,
    warehouses: DataFrame,
    root: str,
    run_ts: datetime,
    buckets: int = 32,
    rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES,
) -> DataFrame:
    """Merge landed shipments into the three tables, whose files lie under `root`, and return gold.

    `carriers` and `warehouses` are the bronze dimensions as of this run. Bronze also keeps each row's landing
    run and instant (_batch, _landed_at), so that late rows never win. The tables' names move to the new
    files when all three are written; a run that fails, as with a NULL shipment id, leaves the previous tables.
    """
    spark = shipment_landings.sparkSession
    require_non_null_keys(shipment_landings, ["shipment_id"], "shipment landings")
    run_id = new_run_id()
    written: dict[str, str] = {}

    def write(df: DataFrame, name: str) -> DataFrame:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        written[name] = f"{name}_{run_id.replace('-', '_')}"
        df.write.bucketBy(buckets, "shipment_id").option("path", f"{root}/{name}/run={run_id}").format("parquet").saveAsTable(written[name])
        return spark.table(written[name])

    with _bucket_by_bucket(spark):
        bronze = layers.current_shipments(shipment_landings).select("shipment_id", *_VERSION)
        if (table_location(spark, BRONZE) or "").find(f"{root}/{BRONZE}/") >= 0:
            bronze = merge_versions(spark.table(BRONZE), bronze)
        else:
            bronze = bronze.repartition(buckets, "shipment_id")
        bronze = write(stamp_load_time(bronze, run_ts), BRONZE)
        silver = write(layers.silver_shipments(bronze, carriers, run_ts, rules=rules), SILVER)
        write(layers.gold_shipments(silver, layers.silver_warehouses(warehouses, run_ts)), GOLD)
    for name, new in written.items():
        adopt_table(spark, new, name)
    return spark.table(GOLD)
