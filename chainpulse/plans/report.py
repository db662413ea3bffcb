"""The dashboard report: fifteen metrics in display order as one long table.

Every metric is reshaped to ``(position, metric, time, variable, value)``:
long metrics keep their variable and value, wide ones give one row per
non-time column with the value cast to double.  The fifteen results are
unioned into a single plan, so Spark evaluates them in one job and reuses
identical sub-plans (the block index, the header scan) across metrics.  A
metric that yields no rows simply adds none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.operators import timeline as tl
from chainpulse.operators.series import to_long
from chainpulse.plans import deals, network, prices, sectors, supply

Tables = Mapping[str, DataFrame]

REPORT_TABLES = [
    "block_headers", "chain_economics", "chain_powers", "chain_rewards", "miner_sector_infos",
    "market_deal_states", "market_deal_proposals", "price_payloads",
]


@dataclass(frozen=True)
class Metric:
    name: str
    build: Callable[[Tables, int], DataFrame]
    time_col: str
    columns: tuple[str, ...]          # the metric's own output columns
    grain: str | None                 # 'hour' or 'day' of its buckets; None for prices
    # (fact family, measures): an hourly block-weighted mean over one per-root
    # fact table, which the report computes once for all metrics of the family.
    shared: tuple[str, Callable[[], dict]] | None = None

    @property
    def is_long(self) -> bool:
        return "variable" in self.columns


def _h(t: Tables) -> DataFrame:
    return t["block_headers"]


DASHBOARD: list[Metric] = [
    Metric("relative_token_distribution",
           lambda t, a: supply.relative_token_distribution(t["chain_economics"], _h(t), ordered=False),
           "timestamp", ("timestamp", "variable", "value"), "hour"),
    Metric("absolute_token_distribution",
           lambda t, a: supply.absolute_token_distribution(t["chain_economics"], _h(t), ordered=False),
           "time", ("time", "variable", "value"), "hour"),
    Metric("token_price_history",
           lambda t, a: prices.token_price_history(t["price_payloads"], ordered=False),
           "timestamp", ("timestamp", "price"), None),
    Metric("network_rb_power_distribution",
           lambda t, a: network.network_rb_power_distribution(t["chain_powers"], _h(t)),
           "time", ("time", "variable", "value"), "hour", ("powers", network.rb_power_means)),
    Metric("absolute_qa_power_distribution",
           lambda t, a: network.absolute_qa_power_distribution(t["chain_powers"], _h(t)),
           "time", ("time", "variable", "value"), "hour", ("powers", network.qa_power_means)),
    Metric("relative_qa_power_distribution",
           lambda t, a: network.relative_qa_power_distribution(t["chain_powers"], _h(t)),
           "time", ("time", "variable", "value"), "hour", ("powers", network.relative_qa_means)),
    Metric("qa_power_velocity_estimate",
           lambda t, a: network.qa_power_velocity_estimate(t["chain_powers"], _h(t)),
           "time", ("time", "variable", "value"), "hour", ("powers", network.velocity_means)),
    Metric("per_epoch_reward_actual",
           lambda t, a: network.per_epoch_reward_actual(t["chain_rewards"], _h(t), ordered=False),
           "time", ("time", "variable", "value"), "hour",
           ("rewards", lambda: network.reward_means("actual"))),
    Metric("per_epoch_reward_estimate",
           lambda t, a: network.per_epoch_reward_estimate(t["chain_rewards"], _h(t), ordered=False),
           "time", ("time", "variable", "value"), "hour",
           ("rewards", lambda: network.reward_means("estimate"))),
    Metric("per_epoch_reward_velocity_estimate",
           lambda t, a: network.per_epoch_reward_velocity_estimate(t["chain_rewards"], _h(t),
                                                                   ordered=False),
           "time", ("time", "variable", "value"), "hour",
           ("rewards", lambda: network.reward_means("velocity"))),
    Metric("upcoming_sector_expiration_by_epoch",
           lambda t, a: sectors.upcoming_sector_expiration_by_epoch(t["miner_sector_infos"], _h(t), a),
           "time", ("time", "upcoming_sector_expiration"), "hour"),
    Metric("verified_client_deals_proportion",
           lambda t, a: deals.verified_client_deals_proportion(t["market_deal_proposals"], _h(t)),
           "time", ("time", "verified_fraction"), "hour"),
    Metric("number_of_terminated_deals",
           lambda t, a: deals.number_of_terminated_deals(t["market_deal_states"], _h(t), ordered=False),
           "date", ("date", "number_of_terminated_deals", "number_of_terminated_deals_cumulated"),
           "day"),
    Metric("initial_storage_pledge_per_32gib",
           lambda t, a: network.initial_storage_pledge_per_32gib(t["chain_rewards"], t["chain_powers"],
                                                                 _h(t)),
           "time", ("time", "value"), "hour",
           ("rewards", lambda: {"value": network.projection(*network.PROJECTIONS["pledge_per_32gib"])})),
    Metric("projection_of_the_fault_fee_per_unit_of_qa_power",
           lambda t, a: network.projection_of_the_fault_fee_per_unit_of_qa_power(
               t["chain_rewards"], t["chain_powers"], _h(t)),
           "time", ("time", "value"), "hour",
           ("rewards", lambda: {"value": network.projection(*network.PROJECTIONS["fault_fee_per_pib"])})),
]

# The per-root fact table each family of shared metrics averages over.
FAMILY_FACTS: dict[str, Callable[[Tables], DataFrame]] = {
    "powers": lambda t: t["chain_powers"],
    "rewards": lambda t: network.rewards_with_power(t["chain_rewards"], t["chain_powers"]),
}

METRICS = {m.name: m for m in DASHBOARD}


def as_report_rows(m: Metric, position: int, df: DataFrame) -> DataFrame:
    """One metric's result in the report's long shape."""
    if m.is_long:
        long = df.select(F.col(m.time_col).alias("time"), "variable", F.col("value").cast("double"))
    else:
        values = [c for c in m.columns if c != m.time_col]
        long = to_long(df.select(F.col(m.time_col).alias("time"), *values), ["time"], values)
    return long.select(F.lit(position).cast("int").alias("position"),
                       F.lit(m.name).alias("metric"), "time", "variable", "value")


def _shared_results(tables: Tables, chosen: list[Metric]) -> dict[str, DataFrame]:
    """Each shared metric's result, from one hourly aggregate per fact family.

    The metrics of one family differ only in the measures they average over
    the same block-weighted copies, so a single aggregate with all their
    measures serves them all: the fact table is scanned, joined to the block
    index and shuffled once for the family instead of once per metric.
    """
    families: dict[str, dict[str, Column]] = {}
    for m in chosen:
        if m.shared:
            fam, means = m.shared
            families.setdefault(fam, {}).update(
                {f"{m.name}__{k}": e for k, e in means().items()})
    wide = {fam: tl.with_time(tl.weighted_rollup(FAMILY_FACTS[fam](tables), "state_root",
                                                 tables["block_headers"], "hour", means=ms,
                                                 unique_root=True))
            for fam, ms in families.items()}
    out = {}
    for m in chosen:
        if m.shared:
            fam, means = m.shared
            names = list(means())
            df = wide[fam].select("time", *[F.col(f"{m.name}__{k}").alias(k) for k in names])
            out[m.name] = to_long(df, ["time"], names) if m.is_long else df
    return out


def metric_results(tables: Tables, as_of: int,
                   metrics: list[Metric] | None = None) -> dict[str, DataFrame]:
    """Each chosen metric's own result, shared families computed once."""
    chosen = metrics or DASHBOARD
    shared = _shared_results(tables, chosen)
    return {m.name: shared[m.name] if m.name in shared else m.build(tables, as_of) for m in chosen}


def health_report(tables: Tables, as_of: int, metrics: list[Metric] | None = None) -> DataFrame:
    """The long report of the dashboard metrics (all fifteen by default)."""
    chosen = metrics or DASHBOARD
    results = metric_results(tables, as_of, chosen)
    parts = [as_report_rows(m, DASHBOARD.index(m) + 1, results[m.name]) for m in chosen]
    return reduce(DataFrame.unionByName, parts)


def report_result_sizes(tables: Tables, as_of: int) -> DataFrame:
    """Rows and columns of every dashboard metric's own result."""
    parts = []
    for m in DASHBOARD:
        n = m.build(tables, as_of).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(n.select(F.lit(m.name).alias("metric"), F.col("n_rows").cast("long"),
                              F.lit(len(m.columns)).cast("int").alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report partitioned by metric into a new folder."""
    report.write.mode("errorifexists").partitionBy("metric").parquet(path)
