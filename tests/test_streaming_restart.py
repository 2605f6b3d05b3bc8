"""Streaming jobs over a raw folder that fills up between runs, with small triggers."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shipflow.jobs.common import RUN_TS
from shipflow.plans.layers import bronze_shipments, gold_from_landings
from shipflow.schemas import SHIPMENT_PAYLOAD
from shipflow.sources.landing import (
    CARRIERS,
    LANDING_SCHEMAS,
    SHIPMENTS,
    WAREHOUSES,
    append_batches,
    landing_stream,
    raw_table_stream,
    read_landings,
)
from shipflow.streaming.monitors import run_quarantine
from shipflow.streaming.refresh import IN_MEMORY, STATE_PROVIDER, IncrementalRefresh, _run, _shipment_versions, run_bronze_upsert


def _land(land, raw_root, cond):
    for table, df in ((SHIPMENTS, land.shipments), (CARRIERS, land.carriers), (WAREHOUSES, land.warehouses)):
        append_batches(df.where(cond), f"{raw_root}/{table}")


def _streams(spark, raw_root, files_per_trigger):
    return [raw_table_stream(spark, f"{raw_root}/{t}", t, files_per_trigger) for t in (SHIPMENTS, CARRIERS, WAREHOUSES)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_full_refresh_after_restart(spark, small_dir, tmp_path):
    land = read_landings(spark, small_dir)
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    _land(land, raw, F.col("_batch") <= 500)
    IncrementalRefresh(spark, out).run(*_streams(spark, raw, 300))
    # More batches land while the job is stopped; the restart resumes from its checkpoint.
    _land(land, raw, F.col("_batch") > 500)
    refresh = IncrementalRefresh(spark, out)
    refresh.run(*_streams(spark, raw, 300))

    want = gold_from_landings(land.shipments, land.carriers, land.warehouses, RUN_TS).drop("copied_at")
    got = refresh.current_gold()
    assert got.where(F.col("copied_at").isNull()).isEmpty()
    assert _rows(got.drop("copied_at")) == _rows(want)


def test_bronze_upsert_stream_ignores_arrival_order(spark, small_dir, tmp_path):
    land = read_landings(spark, small_dir)
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    # Late batches land first: an older version arriving afterwards must not win.
    append_batches(land.shipments.where(F.col("_batch") > 700), f"{raw}/{SHIPMENTS}")
    run_bronze_upsert(spark, raw_table_stream(spark, f"{raw}/{SHIPMENTS}", SHIPMENTS, 200), out)
    append_batches(land.shipments.where(F.col("_batch") <= 700), f"{raw}/{SHIPMENTS}")
    got = run_bronze_upsert(spark, raw_table_stream(spark, f"{raw}/{SHIPMENTS}", SHIPMENTS, 200), out)
    want = bronze_shipments(land.shipments, RUN_TS).select(*SHIPMENT_PAYLOAD)
    assert _rows(got) == _rows(want)


def test_a_stop_during_compaction_loses_and_repeats_nothing(spark, tmp_path):
    """A made-up carrier is renamed while no shipment arrives; the job stops before the snapshot is published."""
    t0 = RUN_TS
    ships = [(f"S{i}", "O", f"CR-{i % 2}", "WH-1", "2026-03-01", None, "PENDING", 1.0, 1, t0) for i in range(4)]
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")

    def land(batch, shipments=(), carriers=(), warehouses=()):
        for table, rows in ((SHIPMENTS, shipments), (CARRIERS, carriers), (WAREHOUSES, warehouses)):
            spark.createDataFrame(list(rows), LANDING_SCHEMAS[table]).write.parquet(f"{raw}/{table}-{batch}.parquet")

    def run(refresh):
        refresh.run(*(landing_stream(spark, raw, table) for table in (SHIPMENTS, CARRIERS, WAREHOUSES)))

    land(1, ships, [("CR-0", "Acme", 1, t0), ("CR-1", "DHL", 1, t0)], [("WH-1", "North", 1, t0)])
    run(IncrementalRefresh(spark, out, compact_every=2))
    land(2, carriers=[("CR-0", "Fedex", 2, t0)])
    stopped = IncrementalRefresh(spark, out, compact_every=2)

    def stop():
        raise RuntimeError("made-up stop")

    stopped.store.compact = stop
    with pytest.raises(Exception, match="made-up stop"):
        run(stopped)
    again = IncrementalRefresh(spark, out, compact_every=2)
    assert len(again.store.latest().parts["silver.fact_shipments"]) == 2
    run(again)
    assert len(again.store.latest().parts["silver.fact_shipments"]) == 1
    silver = again.store.read("silver", "fact_shipments").collect()
    assert sorted((r.shipment_id, r.carrier_name) for r in silver) == [("S0", "FedEx"), ("S1", "DHL"), ("S2", "FedEx"), ("S3", "DHL")]
    assert {r.carrier_name for r in again.store.read("silver", "dim_carriers").collect()} == {"Acme", "DHL", "FedEx"}


def test_current_versions_are_kept_on_disk(spark, small_dir, tmp_path):
    """Every shipment has one, so in memory they would outgrow the executors."""
    versions = _shipment_versions(landing_stream(spark, small_dir, SHIPMENTS))
    query = _run(spark, versions.writeStream.outputMode("update").format("noop"), str(tmp_path))
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(STATE_PROVIDER) == IN_MEMORY


def test_upsert_takes_large_landings_in_several_triggers(spark, small_dir, tmp_path):
    ships = read_landings(spark, small_dir).shipments
    ships.repartition(3).write.parquet(f"{tmp_path}/in/{SHIPMENTS}.parquet")
    stream = landing_stream(spark, f"{tmp_path}/in", SHIPMENTS, max_bytes_per_trigger=1)
    got = run_bronze_upsert(spark, stream, str(tmp_path / "out"))
    assert _rows(got) == _rows(bronze_shipments(ships, RUN_TS).select(*SHIPMENT_PAYLOAD))
    assert len(list((tmp_path / "out" / "bronze").glob("batch_id=*"))) == 3


def test_quarantine_writes_both_outcomes_without_sorting(spark, small_dir, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        seen[path] = self._spark.conf.get(setting)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    land, before = read_landings(spark, small_dir), spark.conf.get(setting)
    run_quarantine(spark, landing_stream(spark, small_dir, SHIPMENTS), land.carriers, land.warehouses, str(tmp_path))
    assert seen[f"{tmp_path}/rows/batch_id=0"] == "2"
    assert spark.conf.get(setting) == before
