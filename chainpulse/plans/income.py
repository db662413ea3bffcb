"""What storage providers earn: block rewards and the fees of their deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import EPOCH_SECONDS, GENESIS, epoch_date, tokens, utc_date
from chainpulse.plans.live_deals import deal_terms
from chainpulse.plans.prices import price_daily_close


def _rewards(rewards: DataFrame, headers: DataFrame) -> DataFrame:
    """Each root's reward split among its blocks by election wins: miner_id, month, reward."""
    month = F.trunc(utc_date("timestamp"), "MM")
    won = (headers.select("cid", "parent_state_root", "miner", "timestamp", "win_count").dropDuplicates(["cid"])
           .groupBy(F.col("parent_state_root").alias("state_root"), F.col("miner").alias("miner_id"), month.alias("month"))
           .agg(F.sum("win_count").alias("wins")))
    total = won.groupBy("state_root").agg(F.sum("wins").alias("total")).where("total > 0")
    paid = (rewards.select("state_root", "height", "new_reward").distinct()
            .groupBy("state_root").agg(F.sum(tokens("new_reward")).alias("paid")))
    per_win = paid.join(total, "state_root").select("state_root", (F.col("paid") / F.col("total")).alias("per_win"))
    return won.join(per_win, "state_root").groupBy("miner_id", "month").agg(F.sum(F.col("wins") * F.col("per_win")).alias("reward"))


def _fees(proposals: DataFrame, states: DataFrame, genesis: int) -> DataFrame:
    """What running deals pay up to the highest deal state: miner_id, month, fees."""
    def first_epoch(month):
        return F.ceil((F.unix_date(month).cast("long") * 86400 - genesis) / EPOCH_SECONDS)

    last = states.agg(F.max("height").alias("last"))  # one row
    running = (deal_terms(proposals, states, "provider_id", tokens("storage_price_per_epoch").alias("price"))
               .where("price != 0").join(F.broadcast(last)).withColumn("end", F.least("end", F.col("last") + 1)).where("start < end"))
    months = F.sequence(F.trunc(epoch_date("start", genesis), "MM"), F.trunc(epoch_date(F.col("end") - 1, genesis), "MM"),
                        F.expr("interval 1 month"))
    epochs = (F.least("end", first_epoch(F.add_months("month", 1))) - F.greatest("start", first_epoch(F.col("month"))))
    return (running.select("provider_id", "price", "start", "end", F.explode(months).alias("month"))
            .groupBy(F.col("provider_id").alias("miner_id"), "month").agg(F.sum(F.col("price") * epochs).alias("fees")))


def provider_income_monthly(rewards: DataFrame, headers: DataFrame, proposals: DataFrame, states: DataFrame, payloads: DataFrame,
                            genesis: int = GENESIS) -> DataFrame:
    """Per provider and month: block rewards and deal fees in tokens, and their value in US dollars.

    A root's reward is split among its blocks by ``win_count``, and nobody gets it if these
    sum to 0.  A deal pays its price for every epoch that it runs, up to the highest deal
    state.  Income is valued at the mean daily closing price of the month, and is null in
    months without one.  Amounts that are null or no numbers count as 0.
    """
    zero = F.lit(0.0)
    both = (_rewards(rewards, headers).withColumn("fees", zero)
            .unionByName(_fees(proposals, states, genesis).withColumn("reward", zero))
            .groupBy("miner_id", "month").agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in ("reward", "fees"))))
    price = price_daily_close(payloads).groupBy(F.trunc("date", "MM").alias("month")).agg(F.avg("close_price").alias("price"))
    return both.where("reward != 0 OR fees != 0").join(price, "month", "left").select(
        "miner_id", "month", "reward", "fees", ((F.col("reward") + F.col("fees")) * F.col("price")).alias("income_usd"))
