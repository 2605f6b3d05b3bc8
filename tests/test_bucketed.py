"""Bucketed shipment tables: merges don't move stored rows, buckets agree, failed runs change nothing. All rows are made up."""

import contextlib
import io
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shipflow.operators.quality import KeyViolation
from shipflow.plans.bucketed import BRONZE, GOLD, SILVER, merge_into_buckets, merge_versions
from shipflow.schemas import BRONZE_CARRIERS, BRONZE_WAREHOUSES, SHIPMENT_LANDING

T0 = datetime(2026, 3, 5, 6, 0)


def ships(spark, batch, ids, status="PENDING"):
    rows = [(f"S{i}" if i is not None else None, "O", "CR-1", "WH-1", "2026-03-01", None, status, 1.0, batch, T0) for i in ids]
    return spark.createDataFrame(rows, SHIPMENT_LANDING)


def merge(spark, landed, root, day, buckets):
    carriers = spark.createDataFrame([("CR-1", "DHL")], BRONZE_CARRIERS)
    warehouses = spark.createDataFrame([("WH-1", "North")], BRONZE_WAREHOUSES)
    return merge_into_buckets(landed, carriers, warehouses, root, T0 + timedelta(days=day), buckets)


def bucket_of(spark, name):
    number = F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c", 1).cast("int")
    return {r[0]: r[1] for r in spark.table(name).select("shipment_id", number).collect()}


@pytest.mark.parametrize("buckets", [3, 7])
def test_merges(spark, tmp_path, buckets):
    root = str(tmp_path / "buckets")
    merge(spark, ships(spark, 5, range(40)), root, 1, buckets)
    merge(spark, ships(spark, 6, range(30, 50), "DELIVERED"), root, 2, buckets)
    gold = merge(spark, ships(spark, 2, range(60), "fail"), root, 3, buckets)
    wanted = {f"S{i}": "Pending" if i < 30 else "Delivered" if i < 50 else "Failed" for i in range(60)}
    assert {r.shipment_id: r.status for r in gold.collect()} == wanted and gold.count() == 60
    places = bucket_of(spark, BRONZE)
    assert places == bucket_of(spark, SILVER) == bucket_of(spark, GOLD)
    assert set(places.values()) == set(range(buckets))

    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        merge_versions(spark.table(BRONZE), ships(spark, 9, [1])).explain()
    stored = printed.getvalue().partition("Bucketed: true")[0].partition("SortMergeJoin")[2]
    assert stored and "Exchange" not in stored

    with pytest.raises(KeyViolation):
        merge(spark, ships(spark, 10, [None]), root, 4, buckets)
    assert {r.shipment_id: r.status for r in spark.table(GOLD).collect()} == wanted
