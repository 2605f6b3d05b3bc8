"""Landing batches into raw tables: exactly as sent, once per batch, replay-safe."""

from datetime import datetime

from pyspark.sql import functions as F

from shipflow.schemas import CARRIER_LANDING, SHIPMENT_LANDING
from shipflow.sources.landing import (
    SHIPMENTS,
    append_batches,
    land_batch,
    landed_batches,
    new_dimension_rows,
    read_raw_table,
)

T = datetime(2026, 1, 1, 6, 0)
# Made-up landing rows for the test, including an exact duplicate, NULLs, padding and a
# negative weight, which must all land unchanged.
ROWS = [
    ("S1", "O1", "CR-001", "WH-01", " 2026-01-01 ", None, "DELIVERED", -1.0, 1, T),
    ("S1", "O1", "CR-001", "WH-01", " 2026-01-01 ", None, "DELIVERED", -1.0, 1, T),
    (None, None, None, None, None, None, None, None, 1, T),
    ("S2", "O2", "cr-017 ", "wh-05", "TBD", "2026-01-03", "in transit", 12.5, 2, T),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batches_land_unchanged_and_replays_add_nothing(spark, tmp_path):
    raw = str(tmp_path / "raw" / SHIPMENTS)
    incoming = spark.createDataFrame(ROWS, SHIPMENT_LANDING)
    assert landed_batches(spark, raw).count() == 0
    append_batches(incoming.where(F.col("_batch") == 1), raw)
    append_batches(incoming, raw)  # a restart: batch 1 is skipped, batch 2 lands
    append_batches(incoming, raw)  # a replay: nothing new
    assert _rows(read_raw_table(spark, raw, SHIPMENTS)) == _rows(incoming)
    land_batch(incoming.where(F.col("_batch") == 2).drop("_batch"), raw, 2)  # re-landing replaces
    assert _rows(read_raw_table(spark, raw, SHIPMENTS)) == _rows(incoming)


def test_only_new_dimension_ids_are_kept(spark):
    landed = spark.createDataFrame([("CR-001", "DHL", 1, T)], CARRIER_LANDING)
    incoming = spark.createDataFrame(
        [("CR-001", "DHL Express", 2, T), ("CR-002", "UPS", 2, T), ("CR-002", "UPS", 2, T), (None, "x", 2, T)],
        CARRIER_LANDING,
    )
    kept = new_dimension_rows(incoming, landed, "carrier_id")
    assert sorted((r.carrier_id or "", r.carrier_name) for r in kept.collect()) == [
        ("", "x"), ("CR-002", "UPS"), ("CR-002", "UPS"),
    ]


def test_bounded_results_for_callers(spark):
    import pytest

    from shipflow.sources.client import ResultTooLarge, preview, to_pandas

    df = spark.range(50).withColumnRenamed("id", "n")
    assert list(preview(df, 3, ["n"])["n"]) == [0, 1, 2]
    assert len(to_pandas(df, 50)) == 50
    with pytest.raises(ResultTooLarge):
        to_pandas(df, 49)


def test_batch_and_stream_read_every_file_whatever_its_age(spark, tmp_path):
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    from shipflow.sources.landing import CARRIERS, landing_stream, read_landing

    for i, days in enumerate((0, 10)):
        part = f"{tmp_path}/carrier_landings-{i}.parquet"
        row = {"carrier_id": [f"CR-00{i}"], "carrier_name": ["DHL"], "_batch": [1], "_landed_at": pa.array([0], pa.timestamp("us"))}
        pq.write_table(pa.table(row), part)
        old = time.time() - days * 86_400
        os.utime(part, (old, old))
    query = landing_stream(spark, str(tmp_path), CARRIERS, 1).writeStream.format("memory").queryName("landed").option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed").count() == read_landing(spark, str(tmp_path), CARRIERS).count() == 2
