"""Every job with a reference SQL statement agrees with it on the bundled exports.

The reference SQL computes each metric literally (fact rows joined to every
block, then aggregated) in DuckDB; the jobs compute the same numbers with
pre-aggregation.  Both run on the clean sf0.01 export and on ``odd``, a copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from chainpulse import jobs, testing
from chainpulse.plans import (
    audit_sql, blocks_sql, deals_sql, network_sql, prices_sql, providers_sql, report_sql, sectors_sql,
    supply_sql,
)

CASES = {
    "streaming_missed_deal_starts": deals_sql.MISSED_DEAL_STARTS_SQL,
    "provider_income_monthly": providers_sql.PROVIDER_INCOME_MONTHLY_SQL,
    "provider_outage_impact": providers_sql.PROVIDER_OUTAGE_IMPACT_SQL,
    "verified_client_spread": deals_sql.VERIFIED_CLIENT_SPREAD_SQL,
    "upcoming_sector_expiration_by_expiry": sectors_sql.UPCOMING_SECTOR_EXPIRATION_BY_EXPIRY_SQL,
    "provider_power_share_daily": providers_sql.PROVIDER_POWER_SHARE_DAILY_SQL,
    "provider_win_luck_monthly": providers_sql.PROVIDER_WIN_LUCK_MONTHLY_SQL,
    "active_deal_storage_daily": deals_sql.ACTIVE_DEAL_STORAGE_DAILY_SQL,
    "sector_renewal_monthly": sectors_sql.SECTOR_RENEWAL_MONTHLY_SQL,
    "chain_gap_ranges": audit_sql.CHAIN_GAP_RANGES_SQL,
    "chain_tables_publish_daily": audit_sql.CHAIN_TABLES_PUBLISH_DAILY_SQL,
    "per_epoch_reward_actual": network_sql.PER_EPOCH_REWARD_ACTUAL_SQL,
    "per_epoch_reward_estimate": network_sql.PER_EPOCH_REWARD_ESTIMATE_SQL,
    "per_epoch_reward_velocity_estimate": network_sql.PER_EPOCH_REWARD_VELOCITY_ESTIMATE_SQL,
    "per_epoch_reward_actual_root_weighted": network_sql.PER_EPOCH_REWARD_ACTUAL_ROOT_WEIGHTED_SQL,
    "network_rb_power_distribution": network_sql.NETWORK_RB_POWER_DISTRIBUTION_SQL,
    "absolute_qa_power_distribution": network_sql.ABSOLUTE_QA_POWER_DISTRIBUTION_SQL,
    "absolute_qa_power_distribution_root_weighted":
        network_sql.ABSOLUTE_QA_POWER_DISTRIBUTION_ROOT_WEIGHTED_SQL,
    "relative_qa_power_distribution": network_sql.RELATIVE_QA_POWER_DISTRIBUTION_SQL,
    "qa_power_velocity_estimate": network_sql.QA_POWER_VELOCITY_ESTIMATE_SQL,
    "initial_storage_pledge_per_32gib": network_sql.INITIAL_STORAGE_PLEDGE_PER_32GIB_SQL,
    "projection_of_the_fault_fee_per_unit_of_qa_power":
        network_sql.PROJECTION_OF_THE_FAULT_FEE_PER_UNIT_OF_QA_POWER_SQL,
    "fault_fee_components": network_sql.FAULT_FEE_COMPONENTS_SQL,
    "projection_distribution_hourly": network_sql.PROJECTION_DISTRIBUTION_HOURLY_SQL,
    "hourly_network_overview": network_sql.HOURLY_NETWORK_OVERVIEW_SQL,
    "relative_token_distribution": supply_sql.RELATIVE_TOKEN_DISTRIBUTION_SQL,
    "relative_token_distribution_by_root": supply_sql.RELATIVE_TOKEN_DISTRIBUTION_BY_ROOT_SQL,
    "absolute_token_distribution": supply_sql.ABSOLUTE_TOKEN_DISTRIBUTION_SQL,
    "daily_token_supply_dense": supply_sql.DAILY_TOKEN_SUPPLY_DENSE_SQL,
    "reward_vesting_per_day": supply_sql.REWARD_VESTING_PER_DAY_SQL,
    "reward_vesting_per_day_carry": supply_sql.REWARD_VESTING_PER_DAY_CARRY_SQL,
    "reward_vesting_per_day_root_weighted": supply_sql.REWARD_VESTING_PER_DAY_ROOT_WEIGHTED_SQL,
    "verified_client_deals_proportion": deals_sql.VERIFIED_CLIENT_DEALS_PROPORTION_SQL,
    "verified_share_preview": deals_sql.VERIFIED_SHARE_PREVIEW_SQL,
    "verified_deal_share_hourly": deals_sql.VERIFIED_DEAL_SHARE_HOURLY_SQL,
    "number_of_terminated_deals": deals_sql.NUMBER_OF_TERMINATED_DEALS_SQL,
    "number_of_deals_made": deals_sql.NUMBER_OF_DEALS_MADE_SQL,
    "hourly_deals_made": deals_sql.HOURLY_DEALS_MADE_SQL,
    "daily_deals_made": deals_sql.DAILY_DEALS_MADE_SQL,
    "distinct_deals_made_daily": deals_sql.DISTINCT_DEALS_MADE_DAILY_SQL,
    "distinct_deals_terminated_daily": deals_sql.DISTINCT_DEALS_TERMINATED_DAILY_SQL,
    "provider_deal_summary": deals_sql.PROVIDER_DEAL_SUMMARY_SQL,
    "verified_data_onboarded_daily": deals_sql.VERIFIED_DATA_ONBOARDED_DAILY_SQL,
    "deal_lifecycle_daily": deals_sql.DEAL_LIFECYCLE_DAILY_SQL,
    "upcoming_sector_expiration_by_epoch": sectors_sql.UPCOMING_SECTOR_EXPIRATION_BY_EPOCH_SQL,
    "upcoming_sector_expiration_observed": sectors_sql.UPCOMING_SECTOR_EXPIRATION_OBSERVED_SQL,
    "sector_expiration_schedule_daily": sectors_sql.SECTOR_EXPIRATION_SCHEDULE_DAILY_SQL,
    "daily_sector_onboarding": sectors_sql.DAILY_SECTOR_ONBOARDING_SQL,
    "miner_onboarding_daily": sectors_sql.MINER_ONBOARDING_DAILY_SQL,
    "provider_sector_summary": sectors_sql.PROVIDER_SECTOR_SUMMARY_SQL,
    "token_price_history": prices_sql.TOKEN_PRICE_HISTORY_SQL,
    "price_payload_samples": prices_sql.PRICE_PAYLOAD_SAMPLES_SQL,
    "price_daily_close": prices_sql.PRICE_DAILY_CLOSE_SQL,
    "price_history_ingest": prices_sql.PRICE_HISTORY_SQL,
    "reward_value_usd_hourly": prices_sql.REWARD_VALUE_USD_HOURLY_SQL,
    "circulating_value_usd_daily": prices_sql.CIRCULATING_VALUE_USD_DAILY_SQL,
    "header_fanout_profile": audit_sql.HEADER_FANOUT_PROFILE_SQL,
    "orphan_fact_audit": audit_sql.ORPHAN_FACT_AUDIT_SQL,
    "root_time_index_build": audit_sql.ROOT_TIME_INDEX_BUILD_SQL,
    "chain_tables_validate": audit_sql.CHAIN_TABLES_VALIDATE_SQL,
    "current_sector_state_merge": report_sql.CURRENT_SECTOR_STATE_MERGE_SQL,
    "current_deal_state_merge": report_sql.CURRENT_DEAL_STATE_MERGE_SQL,
    "report_result_sizes": report_sql.REPORT_RESULT_SIZES_SQL,
    "health_report_build": report_sql.HEALTH_REPORT_BUILD_SQL,
    "miner_block_wins_daily": blocks_sql.MINER_BLOCK_WINS_DAILY_SQL,
    "base_fee_hourly": blocks_sql.BASE_FEE_HOURLY_SQL,
    "deal_price_summary_daily": deals_sql.DEAL_PRICE_SUMMARY_DAILY_SQL,
    "power_growth_daily": network_sql.POWER_GROWTH_DAILY_SQL,
    "deal_duration_quantiles_daily": deals_sql.DEAL_DURATION_QUANTILES_DAILY_SQL,
}

ORDERED = {"per_epoch_reward_actual", "relative_token_distribution", "daily_token_supply_dense",
           "reward_vesting_per_day", "number_of_terminated_deals", "token_price_history",
           "verified_share_preview", "power_growth_daily"}


def _check(spark, base, name, tmp_path):
    fn = getattr(jobs, name)
    kwargs = {"out_dir": str(tmp_path / name)} if "out_dir" in fn.__code__.co_varnames else {}
    got = testing.spark_frame(fn(spark, base, **kwargs))
    want = testing.duckdb_frame(CASES[name], base)
    problems = testing.compare(got, want, rel=1e-9)
    assert not problems, problems
    if name in ORDERED:
        assert not testing.compare(got, want, rel=1e-9, ordered=True), "order differs"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name, tmp_path):
    _check(spark, sf001, name, tmp_path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_data(spark, odd, name, tmp_path):
    _check(spark, odd, name, tmp_path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_match_reference_sql(spark, request, folder, tmp_path):
    """A spread within rounding of the baseline has no exact digits, so it is compared as 0."""
    base = request.getfixturevalue(folder)
    got = testing.spark_frame(jobs.health_report_alerts(spark, base, out_dir=str(tmp_path / "alerts")))
    want = testing.duckdb_frame(report_sql.HEALTH_REPORT_ALERTS_SQL, base)
    for frame in (got, want):
        frame.loc[frame["spread"] <= 1e-9 * frame["baseline"].abs(), "spread"] = 0.0
    problems = testing.compare(got, want, rel=1e-9)
    assert not problems, problems
    alerts = spark.read.parquet(str(tmp_path / "alerts" / "alerts"))
    assert alerts.count() == got["is_alert"].sum()
