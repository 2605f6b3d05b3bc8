"""Feed monitoring on the shipment landing stream: arrival windows, per-feed counts, late
alerts and the quarantine router.

Counts use Spark's stateful streaming aggregation (state store, restored from the
checkpoint after a restart). Distinct shipment counts come from a second query that first
drops repeated (group, shipment) pairs with stateful deduplication. No watermark is set: the
reports must keep every row however late it lands, so their state keeps every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.cleanse import safe_date
from shipflow.operators.merge import latest_per_key
from shipflow.plans.audits import is_late, quarantine_checked
from shipflow.streaming.batch_folders import BatchFolders, BatchMarkers


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def grouped_counts(
    spark: SparkSession,
    stream: DataFrame,
    groups: Sequence[Column],
    id_column: str,
    out_dir: str,
) -> DataFrame:
    """Rows and distinct non-NULL ids per group of a stream, kept current by two queries.

    Each query runs in update mode: a trigger writes only the groups it changed, with their
    new totals, into its batch folder. The current value of a group is the one written by the
    newest batch that touched it; the returned DataFrame joins the current values of both.
    """
    keyed = stream.select(*groups, F.col(id_column).alias("_id"))
    names = [c for c in keyed.columns if c != "_id"]
    rows_schema = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("rows")).schema
    rows_out = BatchFolders(spark, f"{out_dir}/rows", rows_schema)
    rows_query = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("rows"))
    _run(
        rows_query.writeStream.outputMode("update").foreachBatch(lambda df, b: rows_out.write(df, b)),
        f"{out_dir}/_checkpoint_rows",
    )
    distinct_query = (
        keyed.where(F.col("_id").isNotNull())
        .dropDuplicates([*names, "_id"])
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("ids"))
    )
    ids_out = BatchFolders(spark, f"{out_dir}/ids", distinct_query.schema)
    _run(
        distinct_query.writeStream.outputMode("update").foreachBatch(lambda df, b: ids_out.write(df, b)),
        f"{out_dir}/_checkpoint_ids",
    )
    rows = latest_per_key(rows_out.read(), names, ["batch_id"]).drop("batch_id")
    ids = latest_per_key(ids_out.read(), names, ["batch_id"]).drop("batch_id")
    cond = None
    for n in names:
        c = rows[n].eqNullSafe(ids[n])
        cond = c if cond is None else cond & c
    joined = rows.join(ids, cond, "left")
    return joined.select(*[rows[n] for n in names], "rows", F.coalesce(ids["ids"], F.lit(0)).alias("ids"))


def landing_windows(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Landed rows and distinct shipments per one-hour arrival window [start, start + 1h)."""
    window = F.window("_landed_at", "1 hour")
    counts = grouped_counts(spark, stream, [window.start.alias("window_start")], "shipment_id", out_dir)
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "rows",
        F.col("ids").alias("distinct_shipments"),
    )


def carrier_daily_counts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Landed rows and distinct shipments per raw carrier id and landing day."""
    counts = grouped_counts(
        spark, stream, [F.col("carrier_id"), F.to_date("_landed_at").alias("landing_day")], "shipment_id", out_dir
    )
    return counts.select("carrier_id", "landing_day", "rows", F.col("ids").alias("shipments"))


LATE_ALERT_COLUMNS = ["shipment_id", "carrier_id", "ship_date", "_batch", "_landed_at", "days_late"]


def late_arrival_alerts(stream: DataFrame) -> DataFrame:
    """One alert per landing row that arrives more than a week after its parsed ship date."""
    ship = safe_date("ship_date")
    return stream.where(is_late(F.col("ship_date"), F.col("_landed_at"))).select(
        "shipment_id",
        "carrier_id",
        ship.alias("ship_date"),
        "_batch",
        "_landed_at",
        F.datediff(F.to_date("_landed_at"), ship).alias("days_late"),
    )


def run_late_arrival_alerts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Alerts appended to a Parquet sink (exactly-once through the sink's commit log)."""
    alerts = late_arrival_alerts(stream)
    sink = alerts.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/alerts")
    _run(sink, f"{out_dir}/_checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts")


def run_quarantine(
    spark: SparkSession,
    stream: DataFrame,
    carrier_landings: DataFrame,
    warehouse_landings: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Route each arriving landing row to the quarantine sink (with reasons) or the clean sink.

    Dimension ids come from static tables joined with a broadcast. Every micro-batch writes
    its rows once, into `rows/batch_id=<n>/outcome=quarantine|clean`, and then marks itself
    done, so a replay rewrites the same folder and a finished batch is skipped.
    """
    checked = quarantine_checked(stream, carrier_landings, warehouse_landings)
    schema = checked.drop("outcome").schema
    markers = BatchMarkers(spark, f"{out_dir}/_done")

    def route(batch: DataFrame, batch_id: int) -> None:
        if markers.done(batch_id):
            return
        # One write per trigger, partitioned by outcome; a replay overwrites the same folder. Tasks keep a file open
        # for each of the two outcomes, where they would otherwise sort all their rows first. The session is the query's own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
        batch.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/rows/batch_id={batch_id}")
        markers.mark(batch_id)

    _run(checked.writeStream.foreachBatch(route), f"{out_dir}/_checkpoint")
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/rows/batch_id=*/outcome=quarantine")
    except Exception as exc:  # no trigger quarantined anything
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
