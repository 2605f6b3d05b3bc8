"""Refreshes over stored layers: late files, changed names and regions, withdrawn runs and compaction.

All rows are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest

from shipflow.operators.quality import KeyViolation
from shipflow.plans.refresh import refresh, withdraw_runs
from shipflow.schemas import CARRIER_LANDING, SHIPMENT_LANDING, SILVER_SHIPMENTS, WAREHOUSE_LANDING
from shipflow.sources.catalog import expose, free_name
from shipflow.sources.landing import Landings
from shipflow.sources.store import LayerStore

T0 = datetime(2026, 3, 5, 6, 0)
RUN = [datetime(2026, 3, 6) + timedelta(hours=12 * i) for i in range(9)]


def ship(key, batch, status="PENDING", carrier="CR-001", warehouse="WH-01"):
    return (key, "O", carrier, warehouse, "2026-03-01", "2026-03-04", status, 1.0, batch, T0 + timedelta(hours=batch))


def land(spark, ships=(), carriers=(), warehouses=()):
    def rows(values, schema):
        return spark.createDataFrame([v if len(v) == len(schema) else (*v, T0 + timedelta(hours=v[-1])) for v in values], schema)

    return Landings(rows(ships, SHIPMENT_LANDING), rows(carriers, CARRIER_LANDING), rows(warehouses, WAREHOUSE_LANDING))


def gold(store):
    rows = store.read("gold", "obt_shipments").collect()
    assert len({r.shipment_id for r in rows}) == len(rows)
    return {r.shipment_id: (r.status, r.carrier_name, r.region, RUN.index(r.copied_at)) for r in rows}


@pytest.fixture
def store(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    first = land(
        spark,
        [ship("A", 5, "DELIVERED"), ship("B", 5, carrier="CR-002"), ship("C", 5, warehouse="WH-02")],
        [("CR-001", "DHL", 5), ("CR-002", "Acme", 5)],
        [("WH-01", "North", 5)],
    )
    refresh(spark, first, store, RUN[0])
    return store


def test_a_late_file_changes_nothing_but_stamps(spark, store):
    late = land(spark, [ship("A", 3, "PENDING", "CR-002")], [("CR-001", "UPS", 3)], [("WH-01", "South", 7)])
    refresh(spark, late, store, RUN[1])
    assert gold(store) == {"A": ("Delivered", "DHL", "North", 1), "B": ("Pending", "Acme", "North", 0), "C": ("Pending", "DHL", None, 0)}


def test_an_earlier_region_and_a_later_name_reach_stored_rows(spark, store):
    refresh(spark, land(spark, [], [("CR-002", "Acme Fedex", 8)], [("WH-01", "West", 2), ("WH-02", "East", 9)]), store, RUN[1])
    assert gold(store) == {"A": ("Delivered", "DHL", "West", 1), "B": ("Pending", "FedEx", "West", 1), "C": ("Pending", "DHL", "East", 1)}
    names = {r.carrier_name for r in store.read("silver", "dim_carriers").collect()}
    assert names == {"DHL", "Acme", "FedEx"}


def test_a_run_without_rows_changes_nothing(spark, store):
    before = gold(store)
    refresh(spark, land(spark), store, RUN[1])
    assert gold(store) == before


def test_a_null_key_leaves_the_stored_layers(spark, store):
    before = gold(store)
    for bad in (land(spark, [ship(None, 9)]), land(spark, [ship("D", 9)], [("CR-009", None, 9)]), land(spark, [], [], [(None, "East", 9)])):
        with pytest.raises(KeyViolation):
            refresh(spark, bad, store, RUN[1])
    assert gold(store) == before and store.latest().run_seq == 1


def test_withdrawn_runs_fall_back_and_stay_away(spark, tmp_path):
    ships = [ship("A", 1), ship("A", 3, "DELIVERED"), ship("B", 3), ship("C", 1), ship("C", 4, "DELIVERED"), ship("D", 1, carrier="CR-002", warehouse="WH-02")]
    carriers = [("CR-001", "DHL", 1), ("CR-001", "UPS", 3), ("CR-002", "Acme", 3)]
    every = land(spark, ships, carriers, [("WH-01", "North", 1), ("WH-02", "South", 3), ("WH-02", "East", 4)])
    store = LayerStore(spark, str(tmp_path / "store"))
    refresh(spark, every, store, RUN[0])
    withdraw_runs(spark, every, store, 9, 8, RUN[1])
    assert {v[3] for v in gold(store).values()} == {0}
    withdraw_runs(spark, every, store, 3, 3, RUN[2])
    left = {"A": ("Pending", "DHL", "North", 2), "C": ("Delivered", "DHL", "North", 2), "D": ("Pending", None, "East", 2)}
    assert gold(store) == left
    assert [r.carrier_name for r in store.read("silver", "dim_carriers").collect()] == ["DHL"]
    assert store.read("bronze", "fact_shipments").count() == store.read("silver", "fact_shipments").count() == 3
    withdraw_runs(spark, every, store, 3, 3, RUN[3])
    assert gold(store) == left
    refresh(spark, every, store, RUN[4])
    assert {k: v[:3] for k, v in gold(store).items()} == {k: v[:3] for k, v in left.items()}


def test_compaction_keeps_the_rows_and_readers_of_the_state_before(spark, store):
    for i in range(1, 4):
        refresh(spark, land(spark, [ship("A", 5 + i, "DELIVERED" if i % 2 else "PENDING"), ship(f"N{i}", 5 + i)]), store, RUN[i])
    before, open_run = gold(store), store.latest()
    assert len(open_run.parts["gold.obt_shipments"]) == 4
    compacted = store.compact()
    assert gold(store) == before and len(compacted.parts["gold.obt_shipments"]) == 1
    assert store.read("gold", "obt_shipments", open_run).count() == len(before)
    assert store.compact() == compacted
    refresh(spark, land(spark, [ship("Z", 9)]), store, RUN[4])
    store.compact()
    assert set(gold(store)) == {*before, "Z"}
    store.keep_newest(2, replaced=True)
    assert store.read("gold", "obt_shipments", compacted).count() == len(before)
    store.keep_newest(1)
    assert set(gold(store)) == {*before, "Z"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read("gold", "obt_shipments", compacted).count()


def test_compaction_copies_nothing_that_the_last_run_wrote_whole(spark, store):
    every = land(spark, [*(ship(key, 6) for key in gold(store)), ship("N", 6)])
    last = refresh(spark, every, store, RUN[1]).run
    before = gold(store)
    assert store.compact().parts["gold.obt_shipments"] == [last.run_id]
    assert gold(store) == before and "N" in before


def test_a_kept_refresh_can_be_put_back(spark, store):
    states = [gold(store)]
    for i in (1, 2):
        refresh(spark, land(spark, [ship("A", 5 + i, "fail"), ship(f"N{i}", 5 + i)], [("CR-001", f"Name {i}", 5 + i)]), store, RUN[i])
        store.compact()
        states.append(gold(store))
    assert store.restore(RUN[2]) == store.latest()
    store.keep_newest(2)
    with pytest.raises(LookupError):
        store.restore(RUN[0])
    assert gold(store) == states[2]
    store.restore(RUN[1])
    assert gold(store) == states[1]
    assert {r.carrier_name for r in store.read("bronze", "dim_carriers").collect()} == {"Name 1", "Acme"}
    refresh(spark, land(spark, [ship("A", 7, "fail"), ship("N2", 7)], [("CR-001", "Name 2", 7)]), store, RUN[3])
    assert {k: v[:3] for k, v in gold(store).items()} == {k: v[:3] for k, v in states[2].items()}


def test_a_run_number_is_published_once(spark, store):
    class Stale(LayerStore):
        def latest(self):
            return None

    with pytest.raises(Exception, match="already exists"):
        Stale(spark, store.root).publish("other", RUN[1], {})


def test_sql_names_follow_the_published_run(spark, store, tmp_path):
    raw = {name: str(tmp_path / name) for name in ("dim_carriers", "dim_warehouses", "fact_shipments")}
    landed = land(spark, [ship("A", 6, "fail"), ship("D", 6)], [("CR-001", "UPS", 6)], [("WH-02", "East", 6)])
    for name, rows in zip(("fact_shipments", "dim_carriers", "dim_warehouses"), (landed.shipments, landed.carriers, landed.warehouses)):
        rows.write.parquet(raw[name])
    expose(LayerStore(spark, str(tmp_path / "new")), raw)
    assert spark.table("golden.obt_shipments").isEmpty() and spark.table("silver.fact_shipments").schema == SILVER_SHIPMENTS
    query = "SELECT shipment_id, status, carrier_name, region FROM golden.obt_shipments"
    expose(store, raw)
    assert {tuple(r) for r in spark.sql(query).collect()} == {(k, *v[:3]) for k, v in gold(store).items()}
    refresh(spark, landed, store, RUN[1])
    expose(store, raw)
    assert {tuple(r) for r in spark.sql(query).collect()} == {(k, *v[:3]) for k, v in gold(store).items()}
    counts = {(d, t): spark.table(f"{d}.{t}").count() for d in ("raw", "bronze", "silver") for t in raw}
    assert counts["bronze", "fact_shipments"] == counts["silver", "fact_shipments"] == 4
    assert (counts["raw", "fact_shipments"], counts["bronze", "dim_warehouses"], counts["silver", "dim_carriers"]) == (2, 2, 3)


def test_names_of_others_are_left_alone(spark, store):
    spark.sql("CREATE DATABASE IF NOT EXISTS made_up")
    spark.sql("CREATE OR REPLACE VIEW made_up.theirs AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="not a layer table"):
        free_name(spark, "made_up.theirs")
    assert spark.table("made_up.theirs").count() == 1
