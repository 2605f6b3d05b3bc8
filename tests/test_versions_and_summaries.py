"""Laws of the version history, the restated KPIs, the dashboard summary and exact quantiles."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shipflow.jobs import common, reports as report_jobs, summary as summary_jobs, versions as version_jobs
from shipflow.operators.filters import ReportFilter
from shipflow.operators.quantiles import exact_quantiles
from shipflow.plans import reports, summary
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["dashboard_summary_table", "carrier_feed_latency", "on_time_delivery", "weight_unit_errors"])
def test_summaries_match_reference_sql(spark, mid_dir, name):
    assert_same(getattr(summary_jobs, name)(spark, mid_dir), getattr(summary_jobs, name.upper() + "_SQL"), mid_dir)


def test_names_at_landing_match_reference_sql(spark, mid_dir):
    assert_same(version_jobs.carrier_name_at_landing(spark, mid_dir), version_jobs.CARRIER_NAME_AT_LANDING_SQL, mid_dir)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_versions_give_gold_after_any_run(spark, small_dir):
    versions = version_jobs.gold_version_history(spark, small_dir).cache()
    for run in (1, 333, 700, 1200):
        valid = versions.where((F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (F.col("valid_to") > run)))
        gold = common.gold(spark, small_dir, last_batch=run).drop("copied_at")
        assert _rows(valid.select(*gold.columns)) == _rows(gold)
    columns = [c for c in versions.columns if not c.startswith("valid")]
    following = versions.alias("a").join(versions.alias("b"), F.expr("a.shipment_id = b.shipment_id AND a.valid_to = b.valid_from"))
    assert following.count() == versions.where("valid_to IS NOT NULL").count()
    assert following.where(F.struct(*[f"a.{c}" for c in columns]) == F.struct(*[f"b.{c}" for c in columns])).isEmpty()


def test_the_last_report_is_the_current_trend(spark, small_dir):
    restated = version_jobs.monthly_kpi_restatements(spark, small_dir)
    last = restated.agg(F.max("report_month")).first()[0]
    trend = report_jobs.monthly_kpi_trend(spark, small_dir)
    assert _rows(restated.where(F.col("report_month") == last).select(*trend.columns)) == _rows(trend)
    month, run = version_jobs.month_end_runs(1200)[5]
    assert (month, run) == (date(2025, 6, 1), 362)
    gold = common.gold(spark, small_dir, last_batch=run).where("ship_date IS NOT NULL")
    totals = gold.groupBy(F.trunc("ship_date", "month").alias("m")).agg(F.count("*").alias("n"))
    assert _rows(totals) == _rows(restated.where(F.col("report_month") == month).select(F.col("ship_month").alias("m"), F.col("total_shipments").alias("n")))


def test_the_summary_answers_every_filter_like_gold(spark, mid_dir):
    gold = common.gold(spark, mid_dir).cache()
    table = summary.dashboard_summary(gold).cache()
    quarter = {"ship_from": date(2025, 10, 1), "ship_to": date(2025, 12, 31)}
    for options in ({}, {"region": "North"}, {"status": "Failed"}, quarter, {"region": "West", "status": "Delivered", **quarter}, {"region": "none"}):
        page = ReportFilter(**options)
        assert summary.summary_kpis(table, page).collect() == reports.kpi_summary(gold, page).collect()
        assert summary.summary_carrier_performance(table, page).collect() == reports.carrier_performance(gold, page).collect()
        assert summary.summary_regions(table, page).collect() == reports.regional_summary(gold, page).collect()


def test_quantiles_of_one_large_and_many_small_groups(spark):
    rng = random.Random(4)
    rows = [("hot" if i % 3 else rng.choice([None, "", "b", "c"]), rng.choice([None, -5, 0, 0, 7, rng.randrange(-(10**6), 10**6)])) for i in range(6000)]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v bigint"), ["k"], "v", [0.0, 0.5, 0.9, 1.0], 1000)
    seen = 0
    for row in found.collect():
        values = sorted(v for k, v in rows if k == row.k and v is not None)
        assert row.n == len(values)
        for i, q in enumerate([0.0, 0.5, 0.9, 1.0]):
            position = q * (len(values) - 1)
            assert row[f"lower_{i}"] == values[int(position)] and row[f"upper_{i}"] == values[-int(-position // 1)]
            assert row[f"fraction_{i}"] == position - int(position)
        seen += 1
    assert seen == len({k for k, v in rows})
