from shipflow.jobs import common
from shipflow.plans.repair import gold_without_gaps
from shipflow.sources.landing import read_landings
from tests.oracle import assert_same


def test_gold_matches_reference_sql(spark, mid_dir):
    n = assert_same(common.gold(spark, mid_dir), common.GOLD_SQL, mid_dir)
    assert n > 0


def test_gap_repair_shuffles_the_landings_once(spark, small_dir):
    land = read_landings(spark, small_dir)
    table = gold_without_gaps(land.shipments, land.carriers, land.warehouses, common.RUN_TS, small_carriers=True, small_warehouses=True)
    assert "Join Inner" not in table._jdf.queryExecution().optimizedPlan().toString()
