"""Plan shape (no Python UDFs, no cartesian products, pushdown, pruning) and metric laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainpulse import jobs, testing
from chainpulse.plans import network
from chainpulse.sources.tables import ChainTables

PLAIN_JOBS = [
    "per_epoch_reward_actual", "absolute_qa_power_distribution", "relative_token_distribution",
    "absolute_token_distribution", "reward_vesting_per_day", "verified_client_deals_proportion",
    "number_of_terminated_deals", "distinct_deals_made_daily", "provider_deal_summary",
    "sector_expiration_schedule_daily", "daily_sector_onboarding", "provider_sector_summary",
    "projection_distribution_hourly", "approx_projection_quantiles_hourly",
    "approx_distinct_deals_made_daily", "approx_active_providers_daily", "hourly_network_overview",
    "header_fanout_profile", "orphan_fact_audit", "token_price_history", "reward_value_usd_hourly",
    "circulating_value_usd_daily", "upcoming_sector_expiration_observed",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_expiration_filter_reaches_the_scan(spark, sf001):
    df = jobs.upcoming_sector_expiration_observed(spark, sf001, as_of=1716091200)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(expiration_epoch), GreaterThan(expiration_epoch," in plan


def test_header_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.per_epoch_reward_actual(spark, sf001))
    assert "parent_weight" not in plan and "parent_base_fee" not in plan


def test_running_total_ends_at_total(spark, sf001):
    rows = jobs.number_of_deals_made(spark, sf001).collect()
    assert rows[-1].number_of_deals_made_cumulated == sum(r.number_of_deals_made for r in rows)
    hourly = jobs.hourly_deals_made(spark, sf001).agg(F.sum("number_of_deals_made")).first()[0]
    daily = jobs.daily_deals_made(spark, sf001).agg(F.sum("number_of_deals_made")).first()[0]
    assert hourly == daily == rows[-1].number_of_deals_made_cumulated


def test_repeating_every_block_leaves_means_unchanged(spark, sf001):
    t = ChainTables(spark, sf001)
    h = t.block_headers
    doubled = h.unionByName(h.withColumn("cid", F.concat("cid", F.lit("-copy"))))
    a = network.network_rb_power_distribution(t.chain_powers, h)
    b = network.network_rb_power_distribution(t.chain_powers, doubled)
    assert not testing.compare(testing.spark_frame(a), testing.spark_frame(b), rel=1e-12)


def test_repartitioning_changes_nothing(spark, sf001):
    t = ChainTables(spark, sf001)
    a = network.per_epoch_reward_actual(t.chain_rewards, t.block_headers)
    b = network.per_epoch_reward_actual(t.chain_rewards.repartition(7), t.block_headers.repartition(3))
    assert not testing.compare(testing.spark_frame(a), testing.spark_frame(b), rel=1e-12)


def test_sector_summaries_agree(spark, sf001):
    daily = jobs.daily_sector_onboarding(spark, sf001)
    per_miner = (jobs.miner_onboarding_daily(spark, sf001).groupBy("date")
                 .agg(F.sum("n_sectors").alias("n_sectors")))
    a = {r.date: r.n_sectors for r in daily.collect()}
    b = {r.date: r.n_sectors for r in per_miner.collect()}
    assert a == b
    distinct = spark.read.parquet(f"{sf001}/miner_sector_infos.parquet") \
        .select("miner_id", "sector_id").distinct().count()
    assert sum(a.values()) == distinct


def test_approximations_within_stated_error(spark, sf001):
    est = {r.date: r.est_deals for r in jobs.approx_distinct_deals_made_daily(spark, sf001).collect()}
    exact = testing.duckdb_frame("""
        WITH b AS (SELECT DISTINCT * FROM block_headers),
        c AS (SELECT s.deal_id, b."timestamp" AS bt FROM market_deal_states s
              LEFT JOIN b ON b.parent_state_root = s.state_root WHERE s.last_update_epoch > 0)
        SELECT make_timestamp(MIN(bt) * 1000000) AS date, COUNT(DISTINCT deal_id) AS n
        FROM c GROUP BY bt // 86400""", sf001)
    for d, n in zip(exact["date"], exact["n"]):
        key = None if str(d) == "NaT" else d.to_pydatetime()
        got = est[key]
        assert abs(got - n) <= (2 if n < 40 else 0.05 * n)

    q = jobs.approx_projection_quantiles_hourly(spark, sf001).collect()
    exact = {(r.time): r for r in jobs.projection_distribution_hourly(spark, sf001)
             .where("projection = 'pledge_per_32gib'").collect()}
    assert q
    for r in q:
        e = exact[r.time]
        assert r.n_values == e.n_values
        for a, b in ((r.q1, e.q1), (r.median, e.median), (r.q3, e.q3)):
            assert e.min_value <= a <= e.max_value
            assert a == pytest.approx(b, rel=0.01)


def test_repeating_every_block_doubles_counts(spark, sf001):
    t = ChainTables(spark, sf001)
    h = t.block_headers
    doubled = h.unionByName(h.withColumn("cid", F.concat("cid", F.lit("-copy"))))
    from chainpulse.plans import deals
    a = {r.date: r.number_of_deals_made for r in deals.hourly_deals_made(t.market_deal_states, h).collect()}
    b = {r.date: r.number_of_deals_made
         for r in deals.hourly_deals_made(t.market_deal_states, doubled).collect()}
    assert {k: (v if k is None else 2 * v) for k, v in a.items()} == b


def test_ad_hoc_sql_agrees_with_the_hourly_job(spark, sf001):
    adhoc = jobs.ad_hoc_chain_sql(spark, sf001)
    hourly = jobs.hourly_deals_made(spark, sf001)
    a = sorted((r.first_block, r.state_rows) for r in adhoc.where("hour IS NOT NULL").collect())
    b = sorted((r.date, r.number_of_deals_made) for r in hourly.where("date IS NOT NULL").collect())
    assert a == b


@pytest.mark.parametrize("name,column", [("number_of_deals_made", "last_update_epoch"),
                                         ("number_of_terminated_deals", "slash_epoch")])
def test_epoch_marker_filters_reach_the_scan(spark, sf001, name, column):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert f"GreaterThan({column},0)" in plan


def test_active_providers_estimate_within_stated_error(spark, sf001):
    est = {r.date: r.est_providers for r in jobs.approx_active_providers_daily(spark, sf001).collect()}
    exact = testing.duckdb_frame("""
        WITH b AS (SELECT DISTINCT * FROM block_headers),
        c AS (SELECT s.miner_id, b."timestamp" AS bt FROM miner_sector_infos s
              LEFT JOIN b ON b.parent_state_root = s.state_root)
        SELECT make_timestamp(MIN(bt) * 1000000) AS date, COUNT(DISTINCT miner_id) AS n
        FROM c GROUP BY bt // 86400""", sf001)
    assert len(est) == len(exact)
    for d, n in zip(exact["date"], exact["n"]):
        key = None if str(d) == "NaT" else d.to_pydatetime()
        assert abs(est[key] - n) <= (2 if n < 40 else 0.05 * n)
