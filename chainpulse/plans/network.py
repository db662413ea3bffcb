"""Hourly network series: power, rewards and the pledge / fault-fee projections.

Each metric is the block-weighted hourly mean of one or more per-root
measures (see ``chainpulse.operators.timeline``), returned in long form
``(time, variable, value)`` or, for the projections, wide ``(time, value)``.
``weighting="root"`` counts each state root once instead of once per block.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.functions.units import (
    ATTO, EPOCHS_PER_DAY, FAULT_FEE_DAYS, GIB32, PIB, PLEDGE_DAYS, Q128, big, floor_seconds,
    safe_ratio, ts, utc_date,
)
from chainpulse.operators import timeline as tl
from chainpulse.operators.quantiles import estimated_percentiles, exact_percentiles
from chainpulse.operators.series import on_calendar, to_long
from chainpulse.session import written_once


def _root_weighted(facts: DataFrame, root: str, headers: DataFrame,
                   means: Mapping[str, Column]) -> DataFrame:
    """Each fact row once, timed by its root's earliest block."""
    first = tl.root_first_time(headers)
    j = facts.join(first, facts[root] == first[tl.ROOT], "left")
    return (j.groupBy(floor_seconds(tl.FIRST, "hour").alias(tl.BUCKET))
            .agg(F.min(tl.FIRST).alias(tl.FIRST),
                 *[F.avg(e).alias(n) for n, e in means.items()]))


def hourly_means(facts: DataFrame, root: str, headers: DataFrame,
                 means: Mapping[str, Column], weighting: str = "block",
                 unique_root: bool = True) -> DataFrame:
    """Wide hourly means ``(time, <names>)`` of per-row expressions."""
    if weighting == "block":
        wide = tl.weighted_rollup(facts, root, headers, "hour", means=means,
                                  unique_root=unique_root)
    elif weighting == "root":
        wide = _root_weighted(facts, root, headers, means)
    else:
        raise ValueError("weighting must be 'block' or 'root'")
    return tl.with_time(wide)


def _long(wide: DataFrame, names: list[str], ordered: bool) -> DataFrame:
    out = to_long(wide, ["time"], names)
    return out.orderBy(F.col("time").asc_nulls_last(), "variable") if ordered else out


# ----------------------------------------------------------------- power

def rb_power_means() -> dict[str, Column]:
    return {
        "total_power": big("total_raw_bytes_power") * F.lit(1.0 / PIB),
        "total_committed": big("total_raw_bytes_committed") * F.lit(1.0 / PIB),
    }


def qa_power_means() -> dict[str, Column]:
    return {
        "total_power": big("total_qa_bytes_power") * F.lit(1.0 / PIB),
        "total_committed": big("total_qa_bytes_committed") * F.lit(1.0 / PIB),
        "position_estimate": big("qa_smoothed_position_estimate") * F.lit(1.0 / (Q128 * PIB)),
    }


def relative_qa_means() -> dict[str, Column]:
    """Per-copy ratios to QA power; null when the power is zero."""
    q = big("total_qa_bytes_power")
    return {
        "total_committed": safe_ratio(big("total_qa_bytes_committed"), q),
        "position_estimate": safe_ratio(big("qa_smoothed_position_estimate") * F.lit(1.0 / Q128), q),
    }


def velocity_means() -> dict[str, Column]:
    return {"velocity_estimate": big("qa_smoothed_velocity_estimate") * F.lit(1.0 / (Q128 * PIB))}


def network_rb_power_distribution(powers: DataFrame, headers: DataFrame,
                                  weighting: str = "block") -> DataFrame:
    """Mean raw-byte power and raw bytes committed per hour, in PiB."""
    means = rb_power_means()
    return _long(hourly_means(powers, "state_root", headers, means, weighting), list(means), False)


def absolute_qa_power_distribution(powers: DataFrame, headers: DataFrame,
                                   weighting: str = "block") -> DataFrame:
    """Mean quality-adjusted power, committed power and position estimate, in PiB."""
    means = qa_power_means()
    return _long(hourly_means(powers, "state_root", headers, means, weighting), list(means), False)


def relative_qa_power_distribution(powers: DataFrame, headers: DataFrame,
                                   weighting: str = "block") -> DataFrame:
    """Mean per-copy ratios of committed power and position to QA power.

    Means of ratios, not ratios of means; a zero power gives a null ratio.
    """
    means = relative_qa_means()
    return _long(hourly_means(powers, "state_root", headers, means, weighting), list(means), False)


def qa_power_velocity_estimate(powers: DataFrame, headers: DataFrame,
                               weighting: str = "block") -> DataFrame:
    """Mean smoothed QA-power velocity per hour, in PiB per epoch."""
    means = velocity_means()
    return _long(hourly_means(powers, "state_root", headers, means, weighting), list(means), False)


# --------------------------------------------------------------- rewards

def reward_means(kind: str) -> dict[str, Column]:
    """The per-epoch reward measure: ``actual``, ``estimate`` or ``velocity``."""
    if kind == "actual":
        return {"per_epoch_reward_actual": big("new_reward") / F.lit(ATTO)}
    col = {"estimate": "new_reward_smoothed_position_estimate",
           "velocity": "new_reward_smoothed_velocity_estimate"}[kind]
    name = {"estimate": "per_epoch_reward_position_estimate",
            "velocity": "per_epoch_reward_velocity_estimate"}[kind]
    return {name: big(col) * F.lit(1.0 / Q128) / F.lit(ATTO)}


def per_epoch_reward_actual(rewards: DataFrame, headers: DataFrame,
                            weighting: str = "block", ordered: bool = True) -> DataFrame:
    """Mean reward paid per epoch, in tokens, ordered by time (null last)."""
    means = reward_means("actual")
    return _long(hourly_means(rewards, "state_root", headers, means, weighting), list(means), ordered)


def per_epoch_reward_estimate(rewards: DataFrame, headers: DataFrame,
                              weighting: str = "block", ordered: bool = True) -> DataFrame:
    """Mean smoothed reward position estimate, in tokens per epoch."""
    means = reward_means("estimate")
    return _long(hourly_means(rewards, "state_root", headers, means, weighting), list(means), ordered)


def per_epoch_reward_velocity_estimate(rewards: DataFrame, headers: DataFrame,
                                       weighting: str = "block", ordered: bool = True) -> DataFrame:
    """Mean smoothed reward velocity estimate, in tokens per epoch per epoch."""
    means = reward_means("velocity")
    return _long(hourly_means(rewards, "state_root", headers, means, weighting), list(means), ordered)


# ----------------------------------------------------------- projections

def projection(days: float, unit_bytes: float) -> Column:
    """Smoothed reward extrapolated over ``days``, per ``unit_bytes`` of QA power.

    (position + days x 2880 x velocity) / (2^128 x 1e18) / (qa_power / unit),
    null when an operand is null or the power is zero.  This is one epoch's
    reward estimate stretched to the horizon, not a protocol quantity.
    """
    p = big("new_reward_smoothed_position_estimate")
    v = big("new_reward_smoothed_velocity_estimate")
    q = big("total_qa_bytes_power")
    num = (p + F.lit(days * EPOCHS_PER_DAY) * v) / F.lit(Q128 * ATTO)
    return safe_ratio(num, q / F.lit(unit_bytes))


PROJECTIONS = {
    "pledge_per_32gib": (PLEDGE_DAYS, GIB32),
    "fault_fee_per_pib": (FAULT_FEE_DAYS, PIB),
}


def rewards_with_power(rewards: DataFrame, powers: DataFrame) -> DataFrame:
    """Rewards left-joined to the power row of the same root (unique per root)."""
    p = powers.select(F.col("state_root").alias("_p_root"), "total_qa_bytes_power")
    return rewards.join(p, rewards["state_root"] == p["_p_root"], "left").drop("_p_root")


def projection_hourly(rewards: DataFrame, powers: DataFrame, headers: DataFrame,
                      days: float, unit_bytes: float) -> DataFrame:
    """Wide ``(time, value)``: hourly block-weighted mean of a projection."""
    facts = rewards_with_power(rewards, powers)
    wide = tl.weighted_rollup(facts, "state_root", headers, "hour",
                              means={"value": projection(days, unit_bytes)}, unique_root=True)
    return tl.with_time(wide).select("time", "value")


def initial_storage_pledge_per_32gib(rewards: DataFrame, powers: DataFrame,
                                     headers: DataFrame) -> DataFrame:
    """Projected initial pledge per 32 GiB of QA power (20-day horizon)."""
    return projection_hourly(rewards, powers, headers, *PROJECTIONS["pledge_per_32gib"])


def projection_of_the_fault_fee_per_unit_of_qa_power(rewards: DataFrame, powers: DataFrame,
                                                     headers: DataFrame) -> DataFrame:
    """Projected fault fee per PiB of QA power (2.14-day horizon)."""
    return projection_hourly(rewards, powers, headers, *PROJECTIONS["fault_fee_per_pib"])


def fault_fee_components(rewards: DataFrame, headers: DataFrame,
                         powers: DataFrame | None = None) -> DataFrame:
    """One row per reward row and distinct block: raw position and velocity term.

    Values stay Q.128-scaled atto-token amounts.  Joining the power row of
    the block's root would contribute no column and, power being unique per
    root, no rows, so it is left out of the plan.
    """
    facts = rewards.select(
        "state_root",
        big("new_reward_smoothed_position_estimate").alias("position"),
        (F.lit(FAULT_FEE_DAYS * EPOCHS_PER_DAY)
         * big("new_reward_smoothed_velocity_estimate")).alias("fee"))
    rows = tl.copy_rows(facts, "state_root", headers)
    return rows.select("position", "fee", ts("block_ts").alias("time"))


def _weighted_projection_values(rewards: DataFrame, powers: DataFrame, headers: DataFrame,
                                name: str) -> DataFrame:
    """``(_bucket, _first_ts, value, _n_blocks)``: one projection per root and hour."""
    days, unit = PROJECTIONS[name]
    facts = rewards_with_power(rewards, powers).select(
        "state_root", projection(days, unit).alias("value"))
    return tl.attach_blocks(facts, "state_root", tl.block_index(headers, "hour"))


def projection_distribution_hourly(rewards: DataFrame, powers: DataFrame,
                                   headers: DataFrame) -> DataFrame:
    """Exact five-number summary per hour of both projections.

    A root's k blocks in an hour give k equal values, so each per-root value
    carries weight k instead of being replicated.  Both projections are
    attached to the block index in one join and stacked, the projection name
    becoming part of the group key.  The result of this join, one short row per root
    and hour, is written once; groups, ranks and values all start from it.  Percentiles are exact
    (``chainpulse.operators.quantiles``): only values in the narrow bins that hold
    a wanted rank are ranked, so neither an hour nor the null-time group is ever
    held whole in one task.
    """
    facts = rewards_with_power(rewards, powers).select(
        "state_root", *[projection(*PROJECTIONS[n]).alias(n) for n in PROJECTIONS])
    attached = written_once(
        tl.attach_blocks(facts, "state_root", tl.block_index(headers, "hour")).drop("state_root"), "projections")
    stacked = attached.unpivot(
        [tl.BUCKET, tl.FIRST, tl.WEIGHT], list(PROJECTIONS), "projection", "value")
    v = stacked.withColumns({"_kb": F.coalesce(F.col(tl.BUCKET), F.lit(0)),
                             "_kn": F.col(tl.BUCKET).isNull()})
    keys = ["projection", "_kb", "_kn"]
    groups = v.groupBy(*keys).agg(F.min(tl.FIRST).alias(tl.FIRST))
    q = exact_percentiles(v, keys, "value", tl.WEIGHT, [0.25, 0.5, 0.75])
    out = groups.join(q, keys, "left")
    return out.select(
        "projection", ts(tl.FIRST).alias("time"),
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        "min_value", F.col("p0").alias("q1"), F.col("p1").alias("median"),
        F.col("p2").alias("q3"), "max_value")


def approx_projection_quantiles_hourly(rewards: DataFrame, powers: DataFrame,
                                       headers: DataFrame) -> DataFrame:
    """Estimated quartiles per hour of the pledge projection, within 1% of the exact ones.

    Values are counted in bins 0.5% wide, so the memory per hour does not grow with
    the rows.  A root's value weighs as much as it has blocks; the count is exact.
    """
    v = _weighted_projection_values(rewards, powers, headers, "pledge_per_32gib")
    v = (v.where(F.col("value").isNotNull())
         .withColumns({"_kb": F.coalesce(F.col(tl.BUCKET), F.lit(0)), "_kn": F.col(tl.BUCKET).isNull()}))
    keys = ["_kb", "_kn"]
    counts = v.groupBy(*keys).agg(F.min(tl.FIRST).alias(tl.FIRST), F.sum(tl.WEIGHT).cast("long").alias("n_values"))
    return (counts.join(estimated_percentiles(v, keys, "value", tl.WEIGHT, [0.25, 0.5, 0.75]), keys)
            .select(ts(tl.FIRST).alias("time"), "n_values", F.col("p0").alias("q1"), F.col("p1").alias("median"),
                    F.col("p2").alias("q3")))


# ------------------------------------------------------------- overview

def hourly_network_overview(powers: DataFrame, rewards: DataFrame, economics: DataFrame,
                            headers: DataFrame) -> DataFrame:
    """One wide row per UTC hour start: power, reward and supply means.

    The three per-root tables are stacked into one sparse fact frame keyed by
    root, so a single block-index join and one aggregate serve all of them.
    """
    dbl = "double"
    facts = (
        powers.select(F.col("state_root").alias("_r"),
                      (big("total_raw_bytes_power") / F.lit(PIB)).alias("raw_power_pib"),
                      (big("total_qa_bytes_power") / F.lit(PIB)).alias("qa_power_pib"),
                      F.lit(None).cast(dbl).alias("new_reward"),
                      F.lit(None).cast(dbl).alias("circulating"),
                      F.lit(None).cast(dbl).alias("locked"))
        .unionByName(rewards.select(
            F.col("state_root").alias("_r"),
            F.lit(None).cast(dbl).alias("raw_power_pib"), F.lit(None).cast(dbl).alias("qa_power_pib"),
            (big("new_reward") / F.lit(ATTO)).alias("new_reward"),
            F.lit(None).cast(dbl).alias("circulating"), F.lit(None).cast(dbl).alias("locked")))
        .unionByName(economics.select(
            F.col("parent_state_root").alias("_r"),
            F.lit(None).cast(dbl).alias("raw_power_pib"), F.lit(None).cast(dbl).alias("qa_power_pib"),
            F.lit(None).cast(dbl).alias("new_reward"),
            (big("circulating_fil") / F.lit(ATTO)).alias("circulating"),
            (big("locked_fil") / F.lit(ATTO)).alias("locked")))
    )
    names = ["raw_power_pib", "qa_power_pib", "new_reward", "circulating", "locked"]
    per_root = facts.groupBy("_r").agg(
        *[F.sum(n).alias(f"_s_{n}") for n in names], *[F.count(n).alias(f"_c_{n}") for n in names])
    j = tl.attach_blocks(per_root, "_r", tl.block_index(headers, "hour"))
    w = F.col(tl.WEIGHT)
    aggs = []
    for n in names:
        den = F.sum(F.col(f"_c_{n}") * w)
        aggs.append(F.when(den > 0, F.sum(F.col(f"_s_{n}") * w) / den).alias(n))
    # (root, bucket) pairs are unique after the join, so a row count is the
    # number of distinct roots in the hour.
    out = j.groupBy(tl.BUCKET).agg(*aggs, F.count(F.lit(1)).alias("n_roots"))
    return out.select(ts(tl.BUCKET).alias("hour"), *names, "n_roots")


def power_growth_daily(powers: DataFrame, headers: DataFrame) -> DataFrame:
    """Dense daily raw and QA power (PiB) with day-over-day and 7-day growth.

    Each state root counts once, on the UTC date of its earliest block; roots
    without a block are left out.  Changes are null where either day has no
    value; the 7-day change compares with the same calendar day a week
    earlier (the calendar is dense, so 7 rows are 7 days).
    """
    first = tl.root_first_time(headers)
    p = powers.select("state_root", (big("total_raw_bytes_power") / F.lit(PIB)).alias("_raw"),
                      (big("total_qa_bytes_power") / F.lit(PIB)).alias("_qa"))
    j = p.join(first, p["state_root"] == first[tl.ROOT], "inner")
    daily = j.groupBy(utc_date(tl.FIRST).alias("date")).agg(
        F.avg("_raw").alias("raw_power_pib"), F.avg("_qa").alias("qa_power_pib"))
    dense = on_calendar(daily, "date")
    w = Window.orderBy("date")
    return dense.select(
        "date", "raw_power_pib", "qa_power_pib",
        (F.col("raw_power_pib") - F.lag("raw_power_pib").over(w)).alias("raw_change"),
        (F.col("qa_power_pib") - F.lag("qa_power_pib").over(w)).alias("qa_change"),
        (F.col("qa_power_pib") - F.lag("qa_power_pib", 7).over(w)).alias("qa_change_7d"),
    ).orderBy("date")
