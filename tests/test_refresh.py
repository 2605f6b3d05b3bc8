"""The refresh job end to end on a hand-made landing set, and its failure behaviour."""

import contextlib
import io
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shipflow.operators.filters import ReportFilter
from shipflow.operators.quality import KeyViolation
from shipflow.plans import reports
from shipflow.plans.layers import gold_from_landings
from shipflow.plans.refresh import RunClockError, refresh, scheduled_refresh
from shipflow.schemas import CARRIER_LANDING, SHIPMENT_LANDING, WAREHOUSE_LANDING
from shipflow.sources.landing import Landings
from shipflow.sources.store import LayerStore

T0 = datetime(2026, 3, 5, 6, 0)
RUN1 = datetime(2026, 3, 6, 0, 0)

# Made-up landing rows for the test: four carriers, two warehouses and six shipments covering a
# renamed-by-rule carrier, an unknown carrier and warehouse, a delivery before shipping, an
# impossible date, a junk status and non-positive weights.
CARRIERS = [
    ("CR-001", "Fedex Express - ERR", 1, T0),
    ("CR-002", "DHL_ERR", 1, T0),
    ("CR-003", "U.S. Postal Service?", 1, T0),
    ("CR-004", "DHL Express", 1, T0),
]
WAREHOUSES = [("WH-01", "North", 1, T0), ("WH-02", "South", 1, T0)]
SHIPMENTS = [
    ("S1", "O1", "CR-001", "WH-01", "2026-03-01", "2026-03-04", "DELIVERED", 10.5, 1, T0),
    ("S2", "O2", "CR-002", "WH-01", "2026-03-02", "2026-02-28", "PENDING", 20.0, 1, T0),
    ("S3", "O3", "CR-004", "WH-02", "2026-03-02", "2026-03-03", "DELIV@RED", -99.0, 1, T0),
    ("S4", "O4", "CR-003", "WH-02", "2026-02-30", "2026-03-05", "DELIVERED", 7.0, 1, T0),
    ("S5", "O5", "CR-001", "WH-02", "2026-03-03", None, "NULL_VAL", 30.2, 1, T0),
    ("S6", "O6", "CR-099", "WH-99", "2026-03-03", "2026-03-03", "fail", 0.0, 1, T0),
]
GOLD = {  # shipment -> (carrier_name, region, ship_date, delivery_date, status, weight)
    "S1": ("FedEx", "North", date(2026, 3, 1), date(2026, 3, 4), "Delivered", 10.5),
    "S2": ("DHL", "North", date(2026, 3, 2), date(2026, 3, 4), "Pending", 20.0),
    "S3": ("DHL", "South", date(2026, 3, 2), date(2026, 3, 3), "Delivered", None),
    "S4": ("U.S. Postal Service?", "South", None, date(2026, 3, 5), "Delivered", 7.0),
    "S5": ("FedEx", "South", date(2026, 3, 3), None, "NA", 30.2),
    "S6": (None, None, date(2026, 3, 3), date(2026, 3, 3), "Failed", None),
}


def _landings(spark, shipments=SHIPMENTS, carriers=CARRIERS, warehouses=WAREHOUSES):
    return Landings(
        spark.createDataFrame(shipments, SHIPMENT_LANDING),
        spark.createDataFrame(carriers, CARRIER_LANDING),
        spark.createDataFrame(warehouses, WAREHOUSE_LANDING),
    )


def _gold_map(df):
    return {
        r.shipment_id: (r.carrier_name, r.region, r.ship_date, r.delivery_date, r.status, r.weight) for r in df.collect()
    }


def test_hand_worked_refresh_and_reports(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    result = refresh(spark, _landings(spark), store, RUN1)
    gold = store.read("gold", "obt_shipments")
    assert _gold_map(gold) == GOLD
    assert {r.copied_at for r in gold.collect()} == {RUN1}
    assert result.run.run_seq == 1
    assert sorted(r.carrier_name for r in store.read("silver", "dim_carriers").collect()) == [
        "DHL", "FedEx", "U.S. Postal Service?",
    ]

    def kpi(f=None):
        return tuple(reports.kpi_summary(gold, f).first())

    assert kpi() == (6, 1.5, 67.7, 1, 3, 2, 60.0)
    page = reports.default_page_filter(gold, date(2026, 3, 6))
    assert (page.ship_from, page.ship_to) == (date(2026, 3, 1), date(2026, 3, 3))
    assert kpi(page) == (5, 1.5, 60.7, 1, 2, 2, 50.0)
    assert tuple(reports.kpi_summary_default_page(gold, date(2026, 3, 6)).first()) == (5, 1.5, 60.7, 1, 2, 2, 50.0)
    assert kpi(ReportFilter(status="Pending")) == (1, 2.0, 20.0, 1, 0, 0, None)
    assert kpi(ReportFilter(region="West")) == (0, None, None, 0, 0, 0, None)
    assert [r.region for r in reports.region_options(gold).collect()] == ["North", "South", None]
    assert [r.status for r in reports.status_options(gold).collect()] == ["Delivered", "Failed", "NA", "Pending"]
    assert [tuple(r) for r in reports.carrier_performance(gold).collect()] == [(None, 0.0), ("DHL", 1.5), ("FedEx", 3.0)]
    assert [tuple(r) for r in reports.regional_summary(gold).collect()] == [("North", 2, 2.5), ("South", 1, 1.0), (None, 1, 0.0)]
    assert [r.shipment_id for r in reports.recent_shipments(gold, ReportFilter(search="s4")).collect()] == ["S4"]
    # '_' is matched literally, not as a wildcard.
    assert reports.recent_shipments(gold, ReportFilter(search="s_")).count() == 0
    assert reports.recent_shipments(gold, ReportFilter(search="S")).count() == 6


def test_lazy_gold_equals_published_gold(spark, tmp_path):
    land = _landings(spark)
    store = LayerStore(spark, str(tmp_path / "store"))
    refresh(spark, land, store, RUN1)
    lazy = gold_from_landings(land.shipments, land.carriers, land.warehouses, RUN1)
    assert _gold_map(lazy) == _gold_map(store.read("gold", "obt_shipments"))


def test_rerun_changes_only_the_stamp_and_needs_a_later_clock(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    land = _landings(spark)
    refresh(spark, land, store, RUN1)
    with pytest.raises(RunClockError):
        refresh(spark, land, store, RUN1)
    later = datetime(2026, 3, 6, 12, 0)
    refresh(spark, land, store, later)
    gold = store.read("gold", "obt_shipments")
    assert _gold_map(gold) == GOLD
    assert {r.copied_at for r in gold.collect()} == {later}
    assert store.latest().run_seq == 2


def test_null_key_fails_before_anything_is_published(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    bad = SHIPMENTS + [(None, "O9", "CR-001", "WH-01", "2026-03-01", None, "PENDING", 1.0, 1, T0)]
    with pytest.raises(KeyViolation):
        refresh(spark, _landings(spark, shipments=bad), store, RUN1)
    assert store.latest() is None
    assert store.read("gold", "obt_shipments").count() == 0


def test_null_canonical_name_fails_the_run(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    carriers = CARRIERS + [("CR-005", None, 1, T0)]
    with pytest.raises(KeyViolation):
        refresh(spark, _landings(spark, carriers=carriers), store, RUN1)
    assert store.latest() is None


def test_resend_in_a_later_batch_wins_and_two_batches_equal_one_load(spark, tmp_path):
    later = datetime(2026, 3, 6, 18, 0)
    resent = SHIPMENTS + [("S2", "O2", "CR-002", "WH-01", "2026-03-02", "2026-03-07", "DELIVERED", 20.0, 2, later)]
    land = _landings(spark, shipments=resent)
    batched = LayerStore(spark, str(tmp_path / "batched"))
    scheduled_refresh(spark, land, batched, RUN1, later - RUN1, 1)
    assert batched.latest().last_batch == 1
    scheduled_refresh(spark, land, batched, RUN1, later - RUN1, 2)
    once = LayerStore(spark, str(tmp_path / "once"))
    refresh(spark, land, once, RUN1)
    a, b = _gold_map(batched.read("gold", "obt_shipments")), _gold_map(once.read("gold", "obt_shipments"))
    assert a == b
    assert a["S2"][3:5] == (date(2026, 3, 7), "Delivered")


def test_results_do_not_depend_on_partitioning(spark):
    land = _landings(spark)
    spread = Landings(land.shipments.repartition(5), land.carriers.repartition(3), land.warehouses)
    a = gold_from_landings(land.shipments, land.carriers, land.warehouses, RUN1)
    b = gold_from_landings(spread.shipments, spread.carriers, spread.warehouses, RUN1)
    assert _gold_map(a) == _gold_map(b)


def test_plan_uses_no_python_and_broadcasts_dimensions(spark):
    land = _landings(spark)
    gold = gold_from_landings(land.shipments, land.carriers, land.warehouses, RUN1)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        gold.explain()
    plan = printed.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_reports_on_a_published_snapshot_prune_months_and_push_filters(spark, tmp_path):
    from shipflow.jobs.pipeline import PARTITIONED_GOLD
    from shipflow.sources.store import publish_snapshot, read_snapshot

    land = _landings(spark)
    gold = gold_from_landings(land.shipments, land.carriers, land.warehouses, RUN1)
    root = str(tmp_path / "snapshots")
    publish_snapshot(gold.withColumn("ship_month", F.trunc("ship_date", "month")), root, "ship_month")
    snapshot = read_snapshot(spark, root, PARTITIONED_GOLD)
    page = ReportFilter(region="North", ship_from=date(2026, 3, 1), ship_to=date(2026, 3, 3))
    result = reports.kpi_summary(snapshot, page)
    assert tuple(result.first()) == tuple(reports.kpi_summary(gold, page).first())
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        result.explain()
    plan = printed.getvalue()
    assert "PartitionFilters: [isnotnull(ship_month" in plan
    assert "PushedFilters: [IsNotNull(region), IsNotNull(ship_date), EqualTo(region,North)" in plan
    assert "ReadSchema: struct<ship_date:date,delivery_date:date,status:string,weight:double,region:string>" in plan


def test_a_run_on_new_landings_alone_keeps_earlier_shipments(spark, tmp_path):
    later = datetime(2026, 3, 6, 18, 0)
    resent = SHIPMENTS + [("S2", "O2", "CR-002", "WH-01", "2026-03-02", "2026-03-07", "DELIVERED", 20.0, 2, later)]
    land = _landings(spark, shipments=resent)
    results = []
    for name, second in (("all", land), ("new", land.after_batch(1))):
        store = LayerStore(spark, str(tmp_path / f"store-{name}"))
        refresh(spark, land.through_batch(1), store, RUN1)
        refresh(spark, second, store, later)
        results.append(_gold_map(store.read("gold", "obt_shipments")))
    assert results[0] == results[1]
    assert len(results[1]) == len(GOLD)


def test_run_clock_does_not_depend_on_the_session_time_zone(spark):
    land = _landings(spark)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            gold = gold_from_landings(land.shipments, land.carriers, land.warehouses, RUN1)
            assert {r.copied_at for r in gold.collect()} == {RUN1}
            assert _gold_map(gold) == GOLD
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
