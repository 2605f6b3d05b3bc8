"""Incremental layers from the landing streams: bronze upsert, silver and gold refresh and live KPIs.

The current version of every key lives in Spark's state store: a streaming aggregation keeps
the greatest version struct per shipment and carrier and the earliest per warehouse, so a
late row with an older batch can never win, whatever order files arrive in. In update mode
each trigger emits only the keys it touched, with their current version. `foreachBatch` carries these
through the layer store like any refresh (`plans.refresh.publish_changes`): a trigger adds its changed
rows to bronze, silver and gold and reads stored shipments only where a carrier or warehouse changed.
All layers of a trigger are published together with its number, so a replayed trigger is skipped or starts over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from shipflow import schemas
from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES
from shipflow.functions.metrics import TOTAL_COLUMNS, kpi_totals, kpis_from_totals
from shipflow.operators.merge import latest_per_key, replace_rows, stamp_load_time
from shipflow.operators.quality import KeyViolation
from shipflow.plans import layers
from shipflow.plans.refresh import Changes, publish_changes
from shipflow.schemas import SHIPMENT_PAYLOAD
from shipflow.sources.store import LayerStore, PublishedRun
from shipflow.streaming.batch_folders import BatchFolders, BatchMarkers

Rules = Sequence[tuple[str, str]]

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
#: All state stores of an executor share one bounded cache. A session that names another provider keeps it.
STATE_ON_DISK = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_VERSION_FIELDS = [c for c in layers.SHIPMENT_VERSION_ORDER]  # _batch, _landed_at, payload...
BRONZE_STATE = StructType(
    [f for f in schemas.SHIPMENT_LANDING.fields if f.name in SHIPMENT_PAYLOAD]
    + [f for f in schemas.SHIPMENT_LANDING.fields if f.name in ("_batch", "_landed_at")]
)
KPI_DELTA = StructType(
    [StructField(c, LongType()) for c in TOTAL_COLUMNS if c != "sum_weight"]
    + [StructField("sum_weight", DecimalType(38, 6))]
)


def _run(spark: SparkSession, writer, checkpoint: str) -> StreamingQuery:
    """Process what has landed. Current versions of all keys outgrow the executors' memory, so they are kept on disk."""
    kept = {name: spark.conf.get(name, None) for name in STATE_ON_DISK} if spark.conf.get(STATE_PROVIDER) == IN_MEMORY else {}
    try:
        for name in kept:
            spark.conf.set(name, STATE_ON_DISK[name])
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in kept.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return query


def _current(log: BatchFolders, keys: list[str], before: int | None = None) -> DataFrame:
    return latest_per_key(log.read(before), keys, ["batch_id"]).drop("batch_id")


def _save_state(updates: DataFrame) -> None:
    """A trigger that is replayed although its results are in must still save its part of the state store."""
    updates.write.format("noop").mode("append").save()


def _shipment_versions(stream: DataFrame) -> DataFrame:
    """Per shipment, the greatest version struct seen so far (stateful streaming aggregate)."""
    version = F.struct(*[F.col(c) for c in _VERSION_FIELDS])
    return stream.groupBy("shipment_id").agg(F.max(version).alias("v"))


def _refuse_null_keys(updates: DataFrame, key: str, what: str) -> None:
    """A NULL id reaches the aggregate as one NULL-key group; refuse the trigger before writing.

    Checking the trigger's aggregated output costs one row per touched key, not one per
    landing row."""
    if not updates.where(F.col(key).isNull()).isEmpty():
        raise KeyViolation(f"NULL key in {what}")


def _flatten_shipments(versions: DataFrame) -> DataFrame:
    return versions.select(
        "shipment_id", *[F.col(f"v.{c}").alias(c) for c in SHIPMENT_PAYLOAD if c != "shipment_id"],
        F.col("v._batch").alias("_batch"), F.col("v._landed_at").alias("_landed_at"),
    ).select(*[f.name for f in BRONZE_STATE.fields])


def run_bronze_upsert(spark: SparkSession, shipments: DataFrame, out_dir: str) -> DataFrame:
    """Keep the current row of every shipment from the landing stream; returns the state table."""
    log = BatchFolders(spark, f"{out_dir}/bronze", BRONZE_STATE)
    markers = BatchMarkers(spark, f"{out_dir}/_done")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if markers.done(batch_id):
            _save_state(batch)
            return
        _refuse_null_keys(batch, "shipment_id", "shipment landings")
        log.write(_flatten_shipments(batch), batch_id)
        markers.mark(batch_id)

    _run(spark, _shipment_versions(shipments).writeStream.outputMode("update").foreachBatch(apply), f"{out_dir}/_checkpoint")
    return _current(log, ["shipment_id"]).select(*SHIPMENT_PAYLOAD)


def _envelope(shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The three landing streams as one stream of (kind, key, version fields)."""
    s = shipments.select(F.lit("shipment").alias("kind"), F.col("shipment_id").alias("key"), *_VERSION_FIELDS)
    c = carriers.select(
        F.lit("carrier").alias("kind"), F.col("carrier_id").alias("key"), "_batch", "_landed_at",
        F.col("carrier_name").alias("name"),
    )
    w = warehouses.select(
        F.lit("warehouse").alias("kind"), F.col("warehouse_id").alias("key"), "_batch", "_landed_at", "region"
    )
    return s.unionByName(c, allowMissingColumns=True).unionByName(w, allowMissingColumns=True)


def _current_versions(envelope: DataFrame) -> DataFrame:
    """Latest version per shipment and carrier, earliest per warehouse, in one aggregation."""
    latest = F.struct(*[F.col(c) for c in _VERSION_FIELDS], F.col("name"))
    earliest = F.struct("_batch", "_landed_at", "region")
    return envelope.groupBy("kind", "key").agg(F.max(latest).alias("v"), F.min(earliest).alias("first"))


class IncrementalRefresh:
    """The streaming raw-to-gold refresh, with its layers, progress and KPI totals under one folder.

    After every `compact_every` triggers the shipment tables are replaced by one snapshot each, so that
    readers never merge more than that many later triggers; 0 never compacts. With `track_kpis`, each
    trigger also writes by how much it changed the KPI totals, for which it looks up the gold rows it replaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        rules: Rules = DEFAULT_CARRIER_RULES,
        compact_every: int = 5,
        track_kpis: bool = False,
    ):
        self.out_dir = out_dir.rstrip("/")
        self.rules = rules
        self.compact_every = compact_every
        self.track_kpis = track_kpis
        self.store = LayerStore(spark, f"{self.out_dir}/layers")
        self.kpi = BatchFolders(spark, f"{self.out_dir}/kpi_deltas", KPI_DELTA)

    def compact_if_due(self) -> None:
        """Compact after every so many triggers. A stop in between leaves it due at the next start."""
        run = self.store.latest()
        if self.compact_every and run is not None and (run.trigger + 1) % self.compact_every == 0:
            self.store.compact()
            self.store.keep_newest(self.compact_every, replaced=True)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one trigger's changed keys into all layers."""
        previous = self.store.latest()
        if previous is not None and previous.trigger >= batch_id:
            _save_state(updates)
            return
        updates = updates.persist()
        _refuse_null_keys(updates, "key", "landings (shipment, carrier or warehouse id)")
        now = datetime.now().replace(microsecond=0)
        run_ts = max(now, previous.run_ts + timedelta(seconds=1)) if previous else now
        ships = _flatten_shipments(updates.where(F.col("kind") == "shipment").withColumnRenamed("key", "shipment_id"))
        carriers = updates.where(F.col("kind") == "carrier").select(
            F.col("key").alias("carrier_id"), F.col("v.name").alias("carrier_name"), "v._batch", "v._landed_at"
        )
        warehouses = updates.where(F.col("kind") == "warehouse").select(F.col("key").alias("warehouse_id"), "first.region", "first._batch", "first._landed_at")
        changes = Changes(stamp_load_time(ships, run_ts), self._merged(carriers, "dim_carriers", previous), self._merged(warehouses, "dim_warehouses", previous))

        def write_kpis(gold: DataFrame) -> None:
            signed = gold.withColumn("_sign", F.lit(1))
            if previous is not None:
                replaced = self.store.read("gold", "obt_shipments", previous).join(gold.select("shipment_id"), "shipment_id", "left_semi")
                signed = signed.unionByName(replaced.withColumn("_sign", F.lit(-1)), allowMissingColumns=True)
            self.kpi.write(kpi_totals(signed, F.col("_sign")), batch_id)

        check = write_kpis if self.track_kpis else None
        publish_changes(self.store, previous, changes, run_ts, self.rules, before_publishing=check, trigger=batch_id)
        updates.unpersist()
        self.compact_if_due()

    def _merged(self, updates: DataFrame, table: str, previous: PublishedRun | None) -> DataFrame:
        """All current rows of a dimension: the trigger's own, and stored ones that it did not touch."""
        if previous is None:
            return updates
        stored = self.store.read("bronze", table, previous, stored=True).select(*updates.columns)
        return replace_rows(stored, updates, updates.columns[:1], assume_unique=True)

    def run(self, shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> None:
        """Process everything that has landed, resuming where the last run stopped."""
        self.store.declare()
        self.compact_if_due()
        versions = _current_versions(_envelope(shipments, carriers, warehouses))
        _run(self.store.spark, versions.writeStream.outputMode("update").foreachBatch(self.apply), f"{self.out_dir}/_checkpoint")

    def current_gold(self) -> DataFrame:
        return self.store.read("gold", "obt_shipments")

    def current_kpis(self) -> DataFrame:
        run = self.store.latest()
        deltas = self.kpi.read(run.trigger + 1 if run else 0)
        return kpis_from_totals(deltas.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTAL_COLUMNS]))
