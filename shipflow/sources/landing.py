"""Reading the raw landing tables and appending new landing batches.

Landing tables are read with explicit schemas. Landing batches are appended to the raw
tables partitioned by `_batch`; a replayed batch overwrites its own partition instead of
duplicating it, so landing is idempotent per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow import schemas

SHIPMENTS, CARRIERS, WAREHOUSES = "shipment_landings", "carrier_landings", "warehouse_landings"
LANDING_SCHEMAS = {
    SHIPMENTS: schemas.SHIPMENT_LANDING,
    CARRIERS: schemas.CARRIER_LANDING,
    WAREHOUSES: schemas.WAREHOUSE_LANDING,
}

#: File streams pass over files a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"


def read_landing(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One landing table, every file `<source_dir>/<table>*.parquet`, with its explicit schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


@dataclass(frozen=True)
class Landings:
    """The three landing tables of one source: shipment facts and the two dimensions."""

    shipments: DataFrame
    carriers: DataFrame
    warehouses: DataFrame

    def through_batch(self, last_batch: int) -> Landings:
        """The landings as they stood after run `last_batch` (rows with _batch <= last_batch)."""
        keep = F.col("_batch") <= F.lit(last_batch)
        return Landings(self.shipments.where(keep), self.carriers.where(keep), self.warehouses.where(keep))

    def after_batch(self, last_batch: int) -> Landings:
        """Only the rows that landed after run `last_batch`."""
        keep = F.col("_batch") > F.lit(last_batch)
        return Landings(self.shipments.where(keep), self.carriers.where(keep), self.warehouses.where(keep))


def read_landings(spark: SparkSession, source_dir: str) -> Landings:
    """All three landing tables of a source folder."""
    return Landings(
        read_landing(spark, source_dir, SHIPMENTS),
        read_landing(spark, source_dir, CARRIERS),
        read_landing(spark, source_dir, WAREHOUSES),
    )


def landing_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A landing table read as a stream: every file `<source_dir>/<table>*.parquet`, as it lands."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).option("maxFileAge", ANY_AGE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def raw_table_stream(
    spark: SparkSession, raw_path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table written by `append_batches` (one folder per `_batch`) read as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_path)


def read_raw_table(spark: SparkSession, raw_path: str, table: str) -> DataFrame:
    """A raw table written by `append_batches`, with its landing schema and column order."""
    schema = LANDING_SCHEMAS[table]
    return spark.read.schema(schema).parquet(raw_path).select(*schema.names)


def new_dimension_rows(incoming: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """Incoming dimension rows whose id has not landed before (exact text); NULL ids are kept.

    Rows repeated within the incoming batch are all kept. An absent landed table counts as
    empty: pass an empty DataFrame.
    """
    known = landed.select(key).where(F.col(key).isNotNull()).distinct()
    return incoming.join(known, incoming[key].eqNullSafe(known[key]), "left_anti")


def first_landings(dimension: DataFrame, key: str) -> DataFrame:
    """Over a whole landing history: rows that landed in the first batch of their id.

    Equivalent to applying `new_dimension_rows` batch by batch in `_batch` order; NULL ids are
    always kept.
    """
    from pyspark.sql import Window

    first = F.min("_batch").over(Window.partitionBy(key))
    flagged = dimension.withColumn("_first_batch", first)
    return flagged.where(F.col(key).isNull() | (F.col("_batch") == F.col("_first_batch"))).drop("_first_batch")


def landed_batches(spark: SparkSession, raw_path: str) -> DataFrame:
    """The distinct `_batch` values already present in a raw table (empty when it is absent).

    Only the partition column is read, so this lists folders rather than scanning data.
    """
    try:
        return spark.read.parquet(raw_path).select("_batch").distinct()
    except Exception as exc:  # an absent raw table has no batches yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "_batch bigint")
        raise


def append_batches(incoming: DataFrame, raw_path: str, skip_landed: bool = True) -> None:
    """Append incoming landing rows to a raw table, one partition folder per `_batch`.

    Rows are written exactly as they arrive: nothing is parsed, trimmed, deduplicated or
    rejected. Batches already present are skipped when `skip_landed`; each batch is written
    with dynamic partition overwrite, so a replay after a crash replaces its own folder and
    can never duplicate it. Input splits are written in place (the writer sorts each task's
    rows by batch), so no shuffle is needed even when one batch is very large.
    """
    spark = incoming.sparkSession
    if skip_landed:
        # One row per landing run: bounded by the run count (two a day), not by the data.
        landed = landed_batches(spark, raw_path)
        incoming = incoming.join(F.broadcast(landed), "_batch", "left_anti")
    incoming.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(raw_path)


def land_batch(incoming: DataFrame, raw_path: str, batch: int) -> None:
    """Append one arriving landing batch to a raw table as run `batch`, exactly as sent.

    Re-landing the same batch replaces its folder, so a replay never duplicates rows.
    """
    append_batches(incoming.withColumn("_batch", F.lit(batch).cast("long")), raw_path, skip_landed=False)
