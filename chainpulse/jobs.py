"""Runnable jobs: each takes a Spark session and the folder holding the tables.

``<job>(spark, base_dir, **options) -> DataFrame``.  A job reads the chain
tables it needs from ``base_dir`` (one Parquet dataset per table, see
``chainpulse.sources.tables``) and returns the lazy result; the only value
brought to the driver is the export's latest block time, when an ``as_of``
default needs it.  Jobs that keep state (ingest, validation, merges, the report and
the streams) write under a folder given as ``out_dir``, or else under the
session's shared ``spark.checkpoint.dir``.

``as_of`` options default to the latest block time in the tables, the chain's
own "now" for that export, so that results do not depend on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.functions.units import GENESIS
from chainpulse.plans import (
    adhoc, alerts, audit, blocks, clients, deals, forecast, gaps, income, live_deals, maintenance, network, outages, prices, providers,
    publish, refresh, report, sectors, supply,
)
from chainpulse.session import configure, scratch_path
from chainpulse.sources.bucketed import BucketedTables
from chainpulse.sources.tables import ChainTables
from chainpulse.streaming import rollups


def _tables(spark: SparkSession, base_dir: str) -> ChainTables:
    configure(spark)
    return ChainTables(spark, base_dir)


def chain_now_of(headers: DataFrame) -> int:
    """Latest block timestamp of an export (one scalar aggregate)."""
    v = headers.agg(F.max("timestamp")).first()[0]
    return int(v) if v is not None else 0


def chain_now(t: ChainTables) -> int:
    """Latest block timestamp of the tables' export."""
    return chain_now_of(t.block_headers)


# ------------------------------------------------------------ network

def network_rb_power_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly block-weighted mean raw-byte power and raw bytes committed, in PiB."""
    t = _tables(spark, base_dir)
    return network.network_rb_power_distribution(t.chain_powers, t.block_headers)


def absolute_qa_power_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly block-weighted mean QA power, QA committed and smoothed position, in PiB."""
    t = _tables(spark, base_dir)
    return network.absolute_qa_power_distribution(t.chain_powers, t.block_headers)


def absolute_qa_power_distribution_root_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The QA power series with each state root counted once, not once per block."""
    t = _tables(spark, base_dir)
    return network.absolute_qa_power_distribution(t.chain_powers, t.block_headers, weighting="root")


def relative_qa_power_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean ratios of committed power and smoothed position to QA power."""
    t = _tables(spark, base_dir)
    return network.relative_qa_power_distribution(t.chain_powers, t.block_headers)


def qa_power_velocity_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean smoothed velocity of QA power, in PiB per epoch."""
    t = _tables(spark, base_dir)
    return network.qa_power_velocity_estimate(t.chain_powers, t.block_headers)


def per_epoch_reward_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly block-weighted mean reward paid per epoch, in tokens, null-time group last."""
    t = _tables(spark, base_dir)
    return network.per_epoch_reward_actual(t.chain_rewards, t.block_headers)


def per_epoch_reward_actual_root_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly per-epoch reward with each state root counted once."""
    t = _tables(spark, base_dir)
    return network.per_epoch_reward_actual(t.chain_rewards, t.block_headers, weighting="root")


def per_epoch_reward_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean smoothed estimate of the per-epoch reward, in tokens."""
    t = _tables(spark, base_dir)
    return network.per_epoch_reward_estimate(t.chain_rewards, t.block_headers)


def per_epoch_reward_velocity_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean smoothed velocity of the per-epoch reward."""
    t = _tables(spark, base_dir)
    return network.per_epoch_reward_velocity_estimate(t.chain_rewards, t.block_headers)


def initial_storage_pledge_per_32gib(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean projected initial pledge per 32 GiB of QA power (20-day horizon)."""
    t = _tables(spark, base_dir)
    return network.initial_storage_pledge_per_32gib(t.chain_rewards, t.chain_powers, t.block_headers)


def projection_of_the_fault_fee_per_unit_of_qa_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean projected fault fee per PiB of QA power (2.14-day horizon)."""
    t = _tables(spark, base_dir)
    return network.projection_of_the_fault_fee_per_unit_of_qa_power(
        t.chain_rewards, t.chain_powers, t.block_headers)


def fault_fee_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unaggregated fault-fee components per reward row and block, still Q.128 scaled."""
    t = _tables(spark, base_dir)
    return network.fault_fee_components(t.chain_rewards, t.block_headers, t.chain_powers)


def projection_distribution_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact five-number summary per hour of both reward projections."""
    t = _tables(spark, base_dir)
    return network.projection_distribution_hourly(t.chain_rewards, t.chain_powers, t.block_headers)


def approx_projection_quantiles_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated quartiles per hour of the pledge projection."""
    t = _tables(spark, base_dir)
    return network.approx_projection_quantiles_hourly(t.chain_rewards, t.chain_powers, t.block_headers)


def hourly_network_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per UTC hour of mean power, reward and supply figures."""
    t = _tables(spark, base_dir)
    return network.hourly_network_overview(t.chain_powers, t.chain_rewards, t.chain_economics,
                                           t.block_headers)


def power_growth_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense daily raw and QA power with day-over-day and 7-day growth."""
    t = _tables(spark, base_dir)
    return network.power_growth_daily(t.chain_powers, t.block_headers)


def reward_value_usd_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly block-weighted reward valued at the latest price at or before the hour's time."""
    t = _tables(spark, base_dir)
    r = network.per_epoch_reward_actual(t.chain_rewards, t.block_headers)
    r = r.where(F.col("time").isNotNull()).select("time", F.col("value").alias("reward"))
    px = prices.price_as_of(r, "time", prices.price_history(t.price_payloads), inclusive=True)
    return px.select("time", "reward", "usd_price",
                     (F.col("reward") * F.col("usd_price")).alias("reward_usd"))


# ------------------------------------------------------------- supply

def relative_token_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean share of each token status, pairing roots that share a timestamp."""
    t = _tables(spark, base_dir)
    return supply.relative_token_distribution(t.chain_economics, t.block_headers)


def relative_token_distribution_by_root(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean share of each token status in its own root's supply."""
    t = _tables(spark, base_dir)
    return supply.relative_token_distribution_by_root(t.chain_economics, t.block_headers)


def absolute_token_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean token amount per status, each root once."""
    t = _tables(spark, base_dir)
    return supply.absolute_token_distribution(t.chain_economics, t.block_headers)


def daily_token_supply_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense daily calendar of mean token amounts with the daily change of mined tokens."""
    t = _tables(spark, base_dir)
    return supply.daily_token_supply_dense(t.chain_economics, t.block_headers)


def circulating_value_usd_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense daily circulating supply valued at the last price before the next day."""
    t = _tables(spark, base_dir)
    d = supply.daily_supply(t.chain_economics, t.block_headers).select(
        "date", F.col("circulating_fil").alias("circulating"))
    d = d.withColumn("_next", F.timestamp_seconds((F.unix_date("date").cast("long") + 1) * 86400))
    px = prices.price_as_of(d, "_next", prices.price_history(t.price_payloads), inclusive=False)
    return px.select("date", "circulating", "usd_price",
                     (F.col("circulating") * F.col("usd_price")).alias("circulating_usd"))


def reward_vesting_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily supply, sector onboarding and 180-day linear vesting of mined tokens."""
    t = _tables(spark, base_dir)
    return supply.reward_vesting_per_day(t.chain_economics, t.block_headers, t.sector_info)


def reward_vesting_per_day_carry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vesting series with the mined total carried across days without data."""
    t = _tables(spark, base_dir)
    return supply.reward_vesting_per_day_carry(t.chain_economics, t.block_headers, t.sector_info)


def reward_vesting_per_day_root_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vesting series with sector pledge and capacity counted once per sector row."""
    t = _tables(spark, base_dir)
    return supply.reward_vesting_per_day_root_weighted(t.chain_economics, t.block_headers,
                                                       t.sector_info)


# -------------------------------------------------------------- deals

def verified_client_deals_proportion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly verified share of proposals by truncating integer division."""
    t = _tables(spark, base_dir)
    return deals.verified_client_deals_proportion(t.market_deal_proposals, t.block_headers)


def verified_share_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten hourly rows of the verified fraction, earliest first."""
    t = _tables(spark, base_dir)
    return deals.verified_share_preview(t.market_deal_proposals, t.block_headers)


def verified_deal_share_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly true verified share of proposals, with the number of copies."""
    t = _tables(spark, base_dir)
    return deals.verified_deal_share_hourly(t.market_deal_proposals, t.block_headers)


def number_of_terminated_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily block-weighted count of terminated deal-state rows and its running total."""
    t = _tables(spark, base_dir)
    return deals.number_of_terminated_deals(t.market_deal_states, t.block_headers)


def number_of_deals_made(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily block-weighted count of updated deal-state rows and its running total."""
    t = _tables(spark, base_dir)
    return deals.number_of_deals_made(t.market_deal_states, t.block_headers)


def hourly_deals_made(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly block-weighted count of updated deal-state rows."""
    t = _tables(spark, base_dir)
    return deals.hourly_deals_made(t.market_deal_states, t.block_headers)


def daily_deals_made(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily block-weighted count of updated deal-state rows."""
    t = _tables(spark, base_dir)
    return deals.daily_deals_made(t.market_deal_states, t.block_headers)


def distinct_deals_made_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct deals per day of their first update, with running total."""
    t = _tables(spark, base_dir)
    return deals.distinct_deals_made_daily(t.market_deal_states, t.block_headers)


def distinct_deals_terminated_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct deals per day of their first termination, with running total."""
    t = _tables(spark, base_dir)
    return deals.distinct_deals_terminated_daily(t.market_deal_states, t.block_headers)


def approx_distinct_deals_made_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HLL estimate of distinct updated deals per block-time day."""
    t = _tables(spark, base_dir)
    return deals.approx_distinct_deals_made_daily(t.market_deal_states, t.block_headers)


def provider_deal_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider: deals, verified deals, padded bytes, activated and slashed deals."""
    t = _tables(spark, base_dir)
    return deals.provider_deal_summary(t.market_deal_proposals, t.market_deal_states)


def verified_data_onboarded_daily(spark: SparkSession, base_dir: str, genesis: int = GENESIS):
    """Per publication date: deals and padded bytes by verified class."""
    t = _tables(spark, base_dir)
    return deals.verified_data_onboarded_daily(t.market_deal_proposals, genesis)


def deal_lifecycle_daily(spark: SparkSession, base_dir: str, genesis: int = GENESIS):
    """Per date: deals published, first activated and first slashed."""
    t = _tables(spark, base_dir)
    return deals.deal_lifecycle_daily(t.market_deal_proposals, t.market_deal_states, genesis)


def deal_price_summary_daily(spark: SparkSession, base_dir: str, genesis: int = GENESIS):
    """Per publication date: deals, bytes, price per GiB-epoch, free share, collateral."""
    t = _tables(spark, base_dir)
    return deals.deal_price_summary_daily(t.market_deal_proposals, genesis)


def deal_duration_quantiles_daily(spark: SparkSession, base_dir: str,
                                  genesis: int = GENESIS) -> DataFrame:
    """Per publication date: deals and exact quartiles of deal duration in days."""
    t = _tables(spark, base_dir)
    return deals.deal_duration_quantiles_daily(t.market_deal_proposals, genesis)


# ------------------------------------------------------------- blocks

def miner_block_wins_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider and day: blocks, election wins and share of the day's blocks."""
    t = _tables(spark, base_dir)
    return blocks.miner_block_wins_daily(t.block_headers)


def base_fee_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: blocks and mean, lowest and highest base fee."""
    t = _tables(spark, base_dir)
    return blocks.base_fee_hourly(t.block_headers)


def provider_power_share_daily(spark: SparkSession, base_dir: str, genesis: int = GENESIS) -> DataFrame:
    """Per provider and date: quality-adjusted power and its share of the network's."""
    return providers.provider_power_share_daily(_tables(spark, base_dir).power_actor_claims, genesis)


# ------------------------------------------------------------ sectors

def upcoming_sector_expiration_by_epoch(spark: SparkSession, base_dir: str, as_of: int | None = None):
    """Hourly count of sector rows whose expiration, read as Unix seconds, is after as_of (default: now)."""
    t = _tables(spark, base_dir)
    return sectors.upcoming_sector_expiration_by_epoch(t.miner_sector_infos, t.block_headers, as_of)


def upcoming_sector_expiration_observed(spark: SparkSession, base_dir: str, as_of: int | None = None,
                                        genesis: int = GENESIS):
    """Hourly count of sector rows whose expiry height falls after as_of."""
    t = _tables(spark, base_dir)
    as_of = chain_now(t) if as_of is None else as_of
    return sectors.upcoming_sector_expiration_observed(t.miner_sector_infos, t.block_headers,
                                                       as_of, genesis)


def upcoming_sector_expiration_by_expiry(spark: SparkSession, base_dir: str, as_of: int | None = None, genesis: int = GENESIS):
    """Hourly count of sector rows still to expire, at the hour in which they expire."""
    t = _tables(spark, base_dir)
    as_of = chain_now(t) if as_of is None else as_of
    return sectors.upcoming_sector_expiration_by_expiry(t.miner_sector_infos, t.block_headers, as_of, genesis)


def sector_expiration_schedule_daily(spark: SparkSession, base_dir: str, as_of: int | None = None,
                                     genesis: int = GENESIS):
    """Sectors, providers and pledge due to expire per future day (latest records)."""
    t = _tables(spark, base_dir)
    as_of = chain_now(t) if as_of is None else as_of
    return sectors.sector_expiration_schedule_daily(t.miner_sector_infos, as_of, genesis)


def daily_sector_onboarding(spark: SparkSession, base_dir: str, genesis: int = GENESIS):
    """Sectors, capacity, pledge and verified sectors per activation day."""
    t = _tables(spark, base_dir)
    return sectors.daily_sector_onboarding(t.miner_sector_infos, genesis)


def miner_onboarding_daily(spark: SparkSession, base_dir: str, genesis: int = GENESIS):
    """Sectors and pledge per provider and activation day."""
    t = _tables(spark, base_dir)
    return sectors.miner_onboarding_daily(t.miner_sector_infos, genesis)


def provider_sector_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider: sectors, records, current pledge, first activation, last expiration."""
    t = _tables(spark, base_dir)
    return sectors.provider_sector_summary(t.miner_sector_infos)


def approx_active_providers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HLL estimate of distinct providers with sector rows per block-time day."""
    t = _tables(spark, base_dir)
    return sectors.approx_active_providers_daily(t.miner_sector_infos, t.block_headers)


# ------------------------------------------------------------- prices

def token_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price per stored instant after 2020-09-01, latest fetch winning."""
    t = _tables(spark, base_dir)
    return prices.token_price_history(t.price_payloads)


def price_payload_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price pair of every usable payload, before de-duplication."""
    t = _tables(spark, base_dir)
    return prices.payload_samples(t.price_payloads)


def price_daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last price sample of each UTC day and the day's sample count."""
    t = _tables(spark, base_dir)
    return prices.price_daily_close(t.price_payloads)


# ---------------------------------------------------- storage and providers

def active_deal_storage_daily(spark: SparkSession, base_dir: str, genesis: int = GENESIS) -> DataFrame:
    """Deals live at the end of each day, their providers, clients and bytes."""
    t = _tables(spark, base_dir)
    return live_deals.active_deal_storage_daily(t.market_deal_proposals, t.market_deal_states, genesis)


def provider_win_luck_monthly(spark: SparkSession, base_dir: str, genesis: int = GENESIS) -> DataFrame:
    """Election wins per provider and month against the wins that its power would give."""
    t = _tables(spark, base_dir)
    return providers.provider_win_luck_monthly(t.block_headers, t.power_actor_claims, genesis)


def provider_income_monthly(spark: SparkSession, base_dir: str, genesis: int = GENESIS) -> DataFrame:
    """Block rewards and storage fees per provider and month, in tokens and US dollars."""
    t = _tables(spark, base_dir)
    return income.provider_income_monthly(t.chain_rewards, t.block_headers, t.market_deal_proposals, t.market_deal_states,
                                          t.price_payloads, genesis)


def provider_outage_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of storage providers with the power lost and the deals, clients and data hit."""
    t = _tables(spark, base_dir)
    return outages.provider_outage_impact(t.power_actor_claims, t.market_deal_proposals, t.market_deal_states)


def verified_client_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each client's verified data spreads over providers, and how much of it is distinct."""
    t = _tables(spark, base_dir)
    return clients.verified_client_spread(t.market_deal_proposals)


def sector_renewal_monthly(spark: SparkSession, base_dir: str, genesis: int = GENESIS) -> DataFrame:
    """Sector commitments due per month and the share extended in time."""
    t = _tables(spark, base_dir)
    return sectors.sector_renewal_monthly(t.miner_sector_infos, genesis)


# -------------------------------------------------------------- audits

def chain_gap_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of heights at which a per-root table lacks states that other tables know."""
    t = _tables(spark, base_dir)
    return gaps.chain_gap_ranges({n: t[n] for n in gaps.TABLES})


def header_fanout_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: blocks, roots, most blocks on one root, roots with several heights."""
    t = _tables(spark, base_dir)
    return audit.header_fanout_profile(t.block_headers)


def orphan_fact_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact table: rows and roots, and those whose root has no block."""
    t = _tables(spark, base_dir)
    return audit.orphan_fact_audit({n: t[n] for n in audit.FACT_TABLES}, t.block_headers)




# ------------------------------------------------- jobs that write tables

def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or scratch_path(spark, name)


def price_history_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Parse stored payloads into one price per instant; quarantine bad payloads."""
    t = _tables(spark, base_dir)
    return maintenance.ingest_price_history(t.price_payloads, _out(spark, "price_history", out_dir))


def chain_tables_validate(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Validate the seven chain tables; write valid and quarantined rows; summarise."""
    configure(spark)
    return maintenance.validate_chain_tables(spark, base_dir, _out(spark, "validated", out_dir))


def root_time_index_build(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Write the per-root block time index (first time, first height, blocks)."""
    t = _tables(spark, base_dir)
    return maintenance.build_root_time_index(t.block_headers, _out(spark, "root_time_index", out_dir))


def current_sector_state_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               batch_id: str = "full"):
    """Merge the sector table into the current-sectors table under ``out_dir``."""
    t = _tables(spark, base_dir)
    tables = BucketedTables(spark, _out(spark, "current_sectors", out_dir))
    return maintenance.merge_sector_state(tables, t.miner_sector_infos, batch_id)


def current_deal_state_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             batch_id: str = "full"):
    """Merge deal states and proposals into the current-deals table under ``out_dir``."""
    t = _tables(spark, base_dir)
    tables = BucketedTables(spark, _out(spark, "current_deals", out_dir))
    return maintenance.merge_deal_state(tables, t.market_deal_states, t.market_deal_proposals, batch_id)


def chain_tables_publish_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Publish the fact tables by day under ``out_dir``, rewriting only days that changed."""
    t = _tables(spark, base_dir)
    return publish.publish({n: t[n] for n in publish.FACT_TABLES}, t.block_headers, _out(spark, "published", out_dir))


# ------------------------------------------------------------- report

def _report_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, base_dir)
    t.check(report.REPORT_TABLES)        # fail before any metric if a column is missing
    return {n: t[n] for n in report.REPORT_TABLES}


def health_report_build(spark: SparkSession, base_dir: str, as_of: int | None = None, out_dir: str | None = None):
    """Evaluate the fifteen dashboard metrics and write one long report table."""
    tables = _report_tables(spark, base_dir)
    as_of = chain_now_of(tables["block_headers"]) if as_of is None else as_of
    path = _out(spark, "health_report", out_dir)
    report.write_report(report.health_report(tables, as_of), path)
    return spark.read.parquet(path).select("position", "metric", "time", "variable", "value")


def health_report_alerts(spark: SparkSession, base_dir: str, as_of: int | None = None, out_dir: str | None = None):
    """Score every report point against its recent history; write all scores and, apart, the alerts."""
    path = _out(spark, "health_report_alerts", out_dir)
    report_rows = health_report_build(spark, base_dir, as_of, f"{path}/report")
    alerts.score_report(report_rows).write.mode("errorifexists").parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    alerts.write_alerts(scored, f"{path}/alerts")
    return scored


def health_report_forecast(spark: SparkSession, base_dir: str, as_of: int | None = None, out_dir: str | None = None):
    """Forecast every report series 30 days ahead and test it on its last 30; write forecasts and, apart, expected declines."""
    path = _out(spark, "health_report_forecast", out_dir)
    report_rows = health_report_build(spark, base_dir, as_of, f"{path}/report")
    forecast.forecast_report(report_rows).write.mode("errorifexists").parquet(f"{path}/forecasts")
    forecasts = spark.read.parquet(f"{path}/forecasts")
    forecast.expected_declines(forecasts).write.mode("errorifexists").parquet(f"{path}/declines")
    return forecasts


def report_result_sizes(spark: SparkSession, base_dir: str, as_of: int | None = None):
    """Row and column counts of each dashboard metric's result."""
    tables = _report_tables(spark, base_dir)
    as_of = chain_now_of(tables["block_headers"]) if as_of is None else as_of
    return report.report_result_sizes(tables, as_of)


def ad_hoc_chain_sql(spark: SparkSession, base_dir: str, query: str | None = None):
    """Run analyst SQL over the chain tables registered as temporary views."""
    t = _tables(spark, base_dir)
    return adhoc.run_sql(spark, t, query or adhoc.EXAMPLE_QUERY)


def health_report_incremental_refresh(spark: SparkSession, base_dir: str, as_of: int | None = None,
                                      out_dir: str | None = None):
    """Bring the report under ``out_dir`` up to date with the tables' new files."""
    tables = _report_tables(spark, base_dir)
    as_of = chain_now_of(tables["block_headers"]) if as_of is None else as_of
    return refresh.run_refresh(spark, base_dir, _out(spark, "health_report_live", out_dir), as_of)


# ------------------------------------------------------------ streams

def streaming_reward_rollup_hourly(spark: SparkSession, base_dir: str, out_dir: str | None = None, **kw):
    """Hourly per-epoch reward maintained from reward and block streams."""
    configure(spark)
    return rollups.reward_rollup_hourly(spark, base_dir, _out(spark, "reward_stream", out_dir), **kw)


def streaming_power_rollup_hourly(spark: SparkSession, base_dir: str, out_dir: str | None = None, **kw):
    """Hourly QA power series maintained from power and block streams."""
    configure(spark)
    return rollups.power_rollup_hourly(spark, base_dir, _out(spark, "power_stream", out_dir), **kw)


def streaming_deal_activity_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None, **kw):
    """Daily deal states made and terminated, maintained from deal-state and block streams."""
    configure(spark)
    return rollups.deal_activity_daily(spark, base_dir, _out(spark, "deal_stream", out_dir), **kw)


def streaming_price_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None, **kw):
    """Price payloads ingested as a stream into a de-duplicated price table."""
    configure(spark)
    return rollups.price_ingest(spark, base_dir, _out(spark, "price_stream", out_dir), **kw)


def streaming_missed_deal_starts(spark: SparkSession, base_dir: str, out_dir: str | None = None, **kw):
    """Deals that weren't started by the agreed height, maintained from proposal and deal-state streams."""
    configure(spark)
    return rollups.missed_deal_starts(spark, base_dir, _out(spark, "missed_deal_stream", out_dir), **kw)


def streaming_sector_onboarding_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                      genesis: int = GENESIS, **kw):
    """Daily sector onboarding maintained from a stream of sector rows."""
    configure(spark)
    return rollups.sector_onboarding_daily(spark, base_dir, _out(spark, "sector_stream", out_dir),
                                           genesis, **kw)
