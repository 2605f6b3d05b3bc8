"""Cleansing rules and keyed merges on small hand-made rows, including odd values."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructField, StructType

from shipflow.functions.cleanse import (
    DEFAULT_CARRIER_RULES,
    canonical_carrier,
    canonical_status,
    positive_or_null,
    register_sql_functions,
    repair_delivery_date,
    safe_date,
)
from shipflow.operators import merge
from shipflow.operators.quality import KeyViolation, key_violations, orphan_rows, require_non_null_keys
from shipflow.plans.audits import landing_key_report
from shipflow.sources.landing import LANDING_SCHEMAS

D = date(2026, 3, 5)
# The texts below are made up for the test: good spellings and deliberately broken ones.
DATE_CASES = [
    ("2026-03-05", D), ("2026-3-5", D), ("2026/03/05", D), ("20260305", D), ("03-05-2026", D),
    ("03/05/2026", D), ("2026-03-05 10:00:00", D), ("  2026-03-05  ", D), (" 03/05/2026 ", D),
    ("2024-02-29", date(2024, 2, 29)), ("2026-03-05 23:59:59", D), ("0001-01-01", date(1, 1, 1)),
    ("2026/02/31", None), ("04-06-202X", None), ("2026-13-01", None), ("0000-00-00", None),
    ("2026-02-30", None), ("2026-02-29", None), ("2026", None), ("2026-03", None),
    ("2026-03-05 junk", None), ("0000-01-01", None), ("", None), (None, None),
    ("2026-03-05 24:00:00", None), ("2026-03-05 10:60:00", None), ("31.12.2025", None), ("TBD", None),
    ("Mar 5 2026", None), ("2026-003-05", None), ("20260230", None), ("2026-03-05T10:00:00", None),
    ("2026-03-05\n", None), ("１２３４-01-01", None),
]


def test_safe_date_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r.d for r in df.select(safe_date("t").alias("d")).collect()]
    assert got == [want for _, want in DATE_CASES]


def test_sql_functions_equal_column_rules(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    rows = spark.sql(
        "SELECT safe_date(t) AS a, canonical_status(t) AS b, canonical_carrier(t) AS c FROM {df}", df=df
    ).collect()
    want = df.select(safe_date("t"), canonical_status("t"), canonical_carrier("t")).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in want]


# Made-up carrier names for the test, some deliberately garbled.
CARRIER_CASES = [
    ("Fedex Express - ERR", "FedEx"), ("AmazonLogistics##", "Amazon"), ("UPS_Deliv_Fail", "UPS"),
    ("USPS_MESS", "USPS"), ("U.S. Postal Service?", "U.S. Postal Service?"), ("FedEx via DHL", "DHL"),
    ("Golden Freight", "Old Dominion"), (None, None), ("", ""), ("  plain  ", "  plain  "),
] + [(label, label) for _, label in DEFAULT_CARRIER_RULES if label not in ("Old Dominion",)]


def test_canonical_carrier_cases(spark):
    df = spark.createDataFrame(CARRIER_CASES, "name string, want string")
    for r in df.select(canonical_carrier("name").alias("got"), "want").collect():
        assert r.got == r.want


def test_canonical_carrier_rules_are_a_parameter(spark):
    rules = [("northwind", "Northwind Group")] + DEFAULT_CARRIER_RULES
    df = spark.createDataFrame([("NorthWind DHL",), ("DHL",)], "name string")
    assert [r[0] for r in df.select(canonical_carrier("name", rules)).collect()] == ["Northwind Group", "DHL"]


# Made-up status texts for the test, including junk.
STATUS_CASES = [
    ("DELIVERED", "Delivered"), ("DELIV@RED", "Delivered"), ("del", "Delivered"), ("Delayed", "Delivered"),
    ("PENDING", "Pending"), ("PNDG_ERR", "Pending"), ("IN_TRANSIT_ERROR", "Pending"), ("Invalid", "Pending"),
    ("in transit", "Pending"), ("fail", "Failed"), ("FAIL", "Failed"), ("FAILED", "NA"), ("NULL_VAL", "NA"),
    ("UNKNOWN_STATUS", "NA"), (" DELIVERED", "NA"), ("FAIL ", "NA"), ("", "NA"), (None, "NA"), ("??", "NA"),
]


def test_canonical_status_cases(spark):
    df = spark.createDataFrame(STATUS_CASES, "s string, want string")
    rows = df.select(canonical_status("s").alias("got"), "want", canonical_status(canonical_status("s")).alias("again"))
    for r in rows.collect():
        assert r.got == r.want
        assert r.again == ("NA" if r.got == "Failed" else r.got)


def test_repair_and_weight_rules(spark):
    rows = [
        (date(2026, 3, 2), date(2026, 2, 28), date(2026, 3, 4)),
        (date(2026, 12, 31), date(2026, 12, 30), date(2027, 1, 2)),
        (date(2026, 3, 2), date(2026, 3, 2), date(2026, 3, 2)),
        (None, date(2026, 2, 28), date(2026, 2, 28)),
        (date(2026, 3, 2), None, None),
    ]
    df = spark.createDataFrame(rows, "ship date, delivery date, want date")
    for r in df.select(repair_delivery_date("ship", "delivery").alias("got"), "want").collect():
        assert r.got == r.want
    weights = spark.createDataFrame([(-99.0,), (0.0,), (None,), (0.01,), (500.0,), (-0.0,)], "w double")
    assert [r[0] for r in weights.select(positive_or_null("w")).collect()] == [None, None, None, 0.01, 500.0, None]


@pytest.fixture
def target(spark):
    return spark.createDataFrame([("a", 1), ("b", None), ("c", 3), ("e", 5)], "key string, value int")


@pytest.fixture
def source(spark):
    return spark.createDataFrame([("a", 10), ("b", 20), ("c", None), ("d", 40)], "key string, value int")


def _as_dict(df):
    return {r.key: r.value for r in df.collect()}


def test_merges(target, source):
    overwrite = {"a": 10, "b": 20, "c": None, "d": 40, "e": 5}
    assert _as_dict(merge.upsert_overwrite(target, source, ["key"], ["value"])) == overwrite
    assert _as_dict(merge.replace_rows(target, source, ["key"])) == overwrite
    assert _as_dict(merge.insert_if_absent(target, source, ["key"])) == {"a": 1, "b": None, "c": 3, "d": 40, "e": 5}
    assert _as_dict(merge.upsert_fill_null(target, source, ["key"], ["value"])) == {
        "a": 1, "b": 20, "c": 3, "d": 40, "e": 5,
    }


def test_merge_rejects_repeated_source_keys(spark, target):
    repeated = spark.createDataFrame([("a", 1), ("a", 2)], "key string, value int")
    with pytest.raises(Exception, match="repeated key"):
        merge.upsert_overwrite(target, repeated, ["key"], ["value"]).collect()


def test_high_water_mark(spark):
    stamps = [datetime(2026, 1, 1, h) for h in (9, 10, 11)] + [None]
    source = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, ts timestamp_ntz")
    loaded = spark.createDataFrame([(datetime(2026, 1, 1, 10),)], "ts timestamp_ntz")
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert [r.id for r in merge.rows_after_high_water(source, loaded, "ts").collect()] == [2]
    assert sorted(r.id for r in merge.rows_after_high_water(source, empty, "ts").collect()) == [0, 1, 2]


def test_latest_and_earliest_per_key_put_null_lowest(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 1, "x"), ("k", 0, "z"), (None, 5, "n")], "k string, b int, v string")
    assert {(r.k, r.v) for r in merge.latest_per_key(df, ["k"], ["b", "v"]).collect()} == {("k", "x"), (None, "n")}
    assert {(r.k, r.v) for r in merge.earliest_per_key(df, ["k"], ["b", "v"]).collect()} == {("k", "z"), (None, "n")}


def test_key_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert {(r.k, r.n) for r in key_violations(df, ["k"]).collect()} == {("a", 2), (None, 1)}
    with pytest.raises(KeyViolation):
        require_non_null_keys(df, ["k"], "test rows")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in orphan_rows(df, parent, "k").collect()] == ["b"]


def test_column_profile_counts_negative_zero_once(spark):
    from shipflow.plans.audits import landing_column_profile

    df = spark.createDataFrame([(0.0, "a"), (-0.0, "bb"), (None, None), (1.5, "a")], "w double, s string")
    got = {r.column_name: tuple(r)[1:] for r in landing_column_profile(df).collect()}
    assert got == {"w": (1, 2, None, None), "s": (1, 2, 1, 2)}


# Every default rule, written out: a made-up name that only this rule or an earlier one can match, and its label.
CARRIER_LABELS = {
    "x DHL x": "DHL", "my FedX": "FedEx", "uPs": "UPS", "u_USPS": "USPS", "amazon 1": "Amazon", "Maersk!!": "Maersk", "ch robinson": "C.H. Robinson",
    "XPO": "XPO Logistics", "jb hunt": "J.B. Hunt", "kintetsu": "Kintetsu World Express", "NIPPON": "Nippon Express", "db schenker": "DB Schenker",
    "schneider": "Schneider National", "swift": "Knight-Swift", "landstar": "Landstar", "werner": "Werner Enterprises", "old dom": "Old Dominion",
    "estes": "Estes Express", "yrc": "YRC Freight", "dpd": "DPD", "royal": "Royal Mail", "canada": "Canada Post", "australia": "Australia Post",
    "japan": "Japan Post", "la poste": "La Poste",
}


def test_every_default_carrier_rule(spark):
    df = spark.createDataFrame([(name,) for name in CARRIER_LABELS], "name string")
    assert {r.name: r.label for r in df.select("name", canonical_carrier("name").alias("label")).collect()} == CARRIER_LABELS


def test_forecast_counts_shipments_without_a_region(spark):
    from datetime import date, timedelta

    from shipflow.plans.analytics import daily_volume_forecast

    days = [(region, date(2026, 1, 1) + timedelta(days=i)) for i in range(60) for region in (None, "North")]
    rows = daily_volume_forecast(spark.createDataFrame(days, "region string, ship_date date")).collect()
    assert {r.region for r in rows} == {None, "North"} and all(r.forecast_shipments == 1 for r in rows)


def test_key_report_tells_versions_apart_by_where_a_null_is(spark):
    schema = LANDING_SCHEMAS["shipment_landings"]
    rows = [{"shipment_id": "s", "order_id": a, "carrier_id": b} for a, b in (("x", None), (None, "x"), ("x", None))]
    frame = spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], StructType([StructField(f.name, f.dataType) for f in schema]))
    assert [(r.landed_rows, r.versions) for r in landing_key_report(frame).collect()] == [(3, 2)]
