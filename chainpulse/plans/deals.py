"""Storage-deal series: verified share, deals made and terminated, lifecycle.

Deal-state counts follow the dashboard: they count state rows (after exact
repeats are removed), copied once per block of the row's state root, so they
are block-weighted row counts rather than distinct deals.  The ``distinct_*``
variants count each deal once, in the bucket of its first qualifying block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import (
    EPOCHS_PER_DAY, FALSE_WORDS, GENESIS, TRUE_WORDS, big, epoch_date, flag_text, is_true, tokens, ts, utc_date,
)
from chainpulse.operators import timeline as tl
from chainpulse.operators.quantiles import exact_percentiles
from chainpulse.operators.series import running_total


def distinct_states(states: DataFrame) -> DataFrame:
    """Deal-state rows with exact repeats removed (rows equal in deal and root are copies)."""
    return states.dropDuplicates(["deal_id", "state_root"])


# -------------------------------------------------------- verified share

def _verified_rollup(proposals: DataFrame, headers: DataFrame) -> DataFrame:
    """Hourly block-weighted counts of verified proposals and of deal ids."""
    facts = proposals.select(
        "state_root",
        F.when(is_true("is_verified"), F.lit(1)).alias("_v"),
        F.col("deal_id"))
    wide = tl.weighted_rollup(facts, "state_root", headers, "hour",
                              counts={"n_verified": F.col("_v"), "n_copies": F.col("deal_id")})
    return tl.with_time(wide)


def verified_client_deals_proportion(proposals: DataFrame, headers: DataFrame,
                                     integer_division: bool = True) -> DataFrame:
    """Hourly verified fraction of proposals by truncating integer division.

    As on the dashboard the ratio of two counts is truncated, so it is 1 only
    in an hour where every proposal is verified; ``integer_division=False``
    returns the real share.
    """
    r = _verified_rollup(proposals, headers)
    n, d = F.col("n_verified"), F.col("n_copies")
    frac = F.when(d > 0, F.expr("n_verified div n_copies") if integer_division else n / d)
    return r.select("time", frac.alias("verified_fraction"))


def verified_share_preview(proposals: DataFrame, headers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` hourly rows of the verified fraction, earliest first."""
    return (verified_client_deals_proportion(proposals, headers)
            .orderBy(F.col("time").asc_nulls_last()).limit(n))


def verified_deal_share_hourly(proposals: DataFrame, headers: DataFrame) -> DataFrame:
    """Hourly true verified share (a double) and the number of copies."""
    r = _verified_rollup(proposals, headers)
    d = F.col("n_copies")
    return r.select("time", F.when(d > 0, F.col("n_verified") / d).alias("verified_share"),
                    d.alias("n_copies"))


# ------------------------------------------------- made and terminated

def made():
    """A state row that records an update: ``last_update_epoch > 0``."""
    return F.col("last_update_epoch") > 0


def terminated():
    """A state row that records a slash: ``slash_epoch > 0``."""
    return F.col("slash_epoch") > 0


def state_counts(states: DataFrame, headers: DataFrame, grain: str, condition,
                 name: str) -> DataFrame:
    """Block-weighted count of qualifying state rows per UTC bucket: ``(date, name)``."""
    facts = distinct_states(states.where(condition))
    wide = tl.weighted_rollup(facts, "state_root", headers, grain,
                              counts={name: F.col("deal_id")})
    return tl.with_time(wide, "date").select("date", name)


def with_running_total(df: DataFrame, name: str, ordered: bool = True) -> DataFrame:
    """Adds ``<name>_cumulated`` over dates in order, the null-date group last."""
    out = df.withColumn(f"{name}_cumulated", running_total(name, "date").cast("long"))
    return out.orderBy(F.col("date").asc_nulls_last()) if ordered else out


def number_of_terminated_deals(states: DataFrame, headers: DataFrame,
                               ordered: bool = True) -> DataFrame:
    name = "number_of_terminated_deals"
    return with_running_total(state_counts(states, headers, "day", terminated(), name), name,
                              ordered)


def number_of_deals_made(states: DataFrame, headers: DataFrame, ordered: bool = True) -> DataFrame:
    name = "number_of_deals_made"
    return with_running_total(state_counts(states, headers, "day", made(), name), name, ordered)


def hourly_deals_made(states: DataFrame, headers: DataFrame) -> DataFrame:
    return state_counts(states, headers, "hour", made(), "number_of_deals_made")


def daily_deals_made(states: DataFrame, headers: DataFrame) -> DataFrame:
    return state_counts(states, headers, "day", made(), "number_of_deals_made")


def approx_distinct_deals_made_daily(states: DataFrame, headers: DataFrame,
                                     lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct deals with a positive update per block-time day.

    A mergeable HyperLogLog sketch of deal ids is built per state root on the
    map side; the per-root sketches meet the block index and are unioned per
    day.  Memory per day is one sketch however many deals it holds, and
    repeated rows or repeated blocks cannot change a sketch.
    """
    per_root = (states.where(made()).groupBy(F.col("state_root").alias("_r"))
                .agg(F.hll_sketch_agg("deal_id", lg_config_k).alias("_sk")))
    j = tl.attach_blocks(per_root, "_r", tl.block_index(headers, "day"))
    out = j.groupBy(tl.BUCKET).agg(F.min(tl.FIRST).alias(tl.FIRST),
                                   F.hll_union_agg("_sk").alias("_u"))
    return out.select(ts(tl.FIRST).alias("date"),
                      F.hll_sketch_estimate("_u").cast("double").alias("est_deals"))


def _distinct_first(states: DataFrame, headers: DataFrame, condition, name: str) -> DataFrame:
    """Each qualifying deal once, on the day of its earliest qualifying block."""
    first = tl.root_first_time(headers)
    q = states.where(condition).select("deal_id", "state_root")
    per_deal = (q.join(first, q["state_root"] == first[tl.ROOT], "left")
                .groupBy("deal_id").agg(F.min(tl.FIRST).alias("_t")))
    per_day = (per_deal.groupBy(utc_date("_t").alias("_d"))
               .agg(F.min("_t").alias("_t"), F.count(F.lit(1)).alias(name)))
    return with_running_total(per_day.select(ts("_t").alias("date"), name), name)


def distinct_deals_made_daily(states: DataFrame, headers: DataFrame) -> DataFrame:
    return _distinct_first(states, headers, made(), "number_of_deals_made")


def distinct_deals_terminated_daily(states: DataFrame, headers: DataFrame) -> DataFrame:
    return _distinct_first(states, headers, terminated(), "number_of_terminated_deals")


# ------------------------------------------------------ deal summaries

def provider_deal_summary(proposals: DataFrame, states: DataFrame) -> DataFrame:
    """Per provider: deals, verified deals, padded bytes, activated and slashed deals."""
    flags = (states.groupBy("deal_id")
             .agg(F.max((F.col("sector_start_epoch") > 0).cast("int")).alias("_act"),
                  F.max((F.col("slash_epoch") > 0).cast("int")).alias("_sl")))
    # deal_id is unique among proposals, so each row is one distinct deal and
    # plain counts replace distinct counts (no expand, full map-side combine).
    p = proposals.select("deal_id", "provider_id", "padded_piece_size",
                         is_true("is_verified").alias("_v"))
    j = p.join(flags, "deal_id", "left")
    v = F.col("_v")
    return j.groupBy("provider_id").agg(
        F.count("deal_id").alias("n_deals"),
        F.count(F.when(v, F.col("deal_id"))).alias("n_verified"),
        F.coalesce(F.sum("padded_piece_size"), F.lit(0)).cast("long").alias("total_padded_bytes"),
        F.coalesce(F.sum(F.when(v, F.col("padded_piece_size"))), F.lit(0)).cast("long")
        .alias("verified_padded_bytes"),
        F.count(F.when(F.col("_act") == 1, F.col("deal_id"))).alias("n_activated"),
        F.count(F.when(F.col("_sl") == 1, F.col("deal_id"))).alias("n_slashed"))


def verified_data_onboarded_daily(proposals: DataFrame, genesis: int = GENESIS) -> DataFrame:
    """Per publication date: proposals and padded bytes by verified class."""
    t = flag_text("is_verified")
    cls = F.when(t.isin(TRUE_WORDS), "v").when(t.isin(FALSE_WORDS), "u").otherwise("x")
    # deal_id is unique among proposals, so no row repeats.
    p = proposals.select(epoch_date("height", genesis).alias("date"),
                                          cls.alias("_k"), "padded_piece_size")
    aggs = []
    for k, name in (("v", "verified"), ("u", "unverified"), ("x", "unknown")):
        aggs.append(F.count(F.when(F.col("_k") == k, 1)).alias(f"n_{name}"))
    for k, name in (("v", "verified"), ("u", "unverified"), ("x", "unknown")):
        aggs.append(F.coalesce(F.sum(F.when(F.col("_k") == k, F.col("padded_piece_size"))),
                               F.lit(0)).cast("long").alias(f"{name}_bytes"))
    return p.groupBy("date").agg(*aggs)


def deal_lifecycle_daily(proposals: DataFrame, states: DataFrame,
                         genesis: int = GENESIS) -> DataFrame:
    """Per date: deals published, activated (first sector start) and slashed (first slash)."""
    pub = proposals.select("deal_id", F.col("height").alias("_e"))  # one row per deal
    firsts = states.groupBy("deal_id").agg(
        F.min(F.when(F.col("sector_start_epoch") > 0, F.col("sector_start_epoch"))).alias("_a"),
        F.min(F.when(F.col("slash_epoch") > 0, F.col("slash_epoch"))).alias("_s"))
    happened = F.array(F.struct(F.col("_a").alias("_e"), F.lit(1).alias("a"), F.lit(0).alias("s")),
                       F.struct(F.col("_s").alias("_e"), F.lit(0).alias("a"), F.lit(1).alias("s")))
    events = (pub.select("_e", F.lit(1).alias("p"), F.lit(0).alias("a"), F.lit(0).alias("s"))
              .unionByName(firsts.select(F.explode(happened).alias("_h")).select("_h.*", F.lit(0).alias("p"))
                           .where(F.col("_e").isNotNull()))
              .withColumn("date", epoch_date("_e", genesis)))
    return events.groupBy("date").agg(
        F.sum("p").cast("long").alias("n_published"), F.sum("a").cast("long").alias("n_activated"),
        F.sum("s").cast("long").alias("n_slashed"))


def deal_price_summary_daily(proposals: DataFrame, genesis: int = GENESIS) -> DataFrame:
    """Per publication date: deal count, data size, storage price and collateral.

    ``mean_price_per_gib_epoch`` is the mean over deals of the storage price per
    epoch divided by the padded size in GiB (atto-tokens per GiB per epoch);
    ``free_share`` is the share of deals with a zero price.  Collateral totals
    are in tokens.  Deal ids are unique among proposals, so rows are deals.
    """
    gib = F.col("padded_piece_size") / F.lit(float(2 ** 30))
    price = big("storage_price_per_epoch")
    p = proposals.select(
        epoch_date("height", genesis).alias("date"), "padded_piece_size",
        F.when(gib > 0, price / gib).alias("_ppg"), (price == 0).alias("_free"),
        tokens("provider_collateral").alias("_pc"), tokens("client_collateral").alias("_cc"))
    return p.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.coalesce(F.sum("padded_piece_size"), F.lit(0)).cast("long").alias("padded_bytes"),
        F.avg("_ppg").alias("mean_price_per_gib_epoch"),
        F.when(F.count("_free") > 0,
               F.count(F.when(F.col("_free"), 1)) / F.count("_free")).alias("free_share"),
        F.coalesce(F.sum("_pc"), F.lit(0.0)).alias("provider_collateral"),
        F.coalesce(F.sum("_cc"), F.lit(0.0)).alias("client_collateral"))


def deal_duration_quantiles_daily(proposals: DataFrame, genesis: int = GENESIS) -> DataFrame:
    """Per publication date: deals and the five-number summary of deal duration in days.

    Duration is ``(end_epoch - start_epoch) / 2880``.  Percentiles are exact
    (linear interpolation between closest ranks) and come from the bracketed
    percentile operator, so a day with very many deals is never ranked whole
    in one task.
    """
    d = proposals.select(
        epoch_date("height", genesis).alias("date"),
        ((F.col("end_epoch") - F.col("start_epoch")) / F.lit(float(EPOCHS_PER_DAY))).alias("_days"),
        F.lit(1).alias("_w"))
    q = exact_percentiles(d, ["date"], "_days", "_w", [0.25, 0.5, 0.75])
    return q.select("date", F.col("n_values").alias("n_deals"), F.col("min_value").alias("min_days"),
                    F.col("p0").alias("q1_days"), F.col("p1").alias("median_days"),
                    F.col("p2").alias("q3_days"), F.col("max_value").alias("max_days"))
